"""Validity checks and missing-value handling for measures.

A *reading* is a finite value above the missing-value sentinel. Anything else is *missing*: the
sentinel itself, values below it, null, NaN and the infinities.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from gaugebook.schemas import MEASURES, MISSING_CODE


def has_valid_readings(*measures: str) -> Column:
    """True where all of ``measures`` are valid readings.

    Spark orders NaN above infinity, so two plain comparisons cover every case, and both can be
    pushed down to a Parquet scan.
    """
    predicates = (
        f"{name} > {MISSING_CODE} AND {name} < double('infinity')" for name in measures
    )
    return expr(" AND ".join(predicates))


def reading_or_null(measure: str) -> Column:
    """Return the value of ``measure``, or null where it is missing."""
    return when(has_valid_readings(measure), col(measure))


def readings(*measures: str) -> dict[str, Column]:
    """Map each measure (all five by default) to :func:`reading_or_null`, for ``withColumns``."""
    return {measure: reading_or_null(measure) for measure in measures or MEASURES}


def has_both_temps() -> Column:
    """True where the maximum and minimum temperatures are both valid readings."""
    return has_valid_readings("max_temp", "min_temp")


def midpoint_temp() -> Column:
    """Return the mean of the maximum and minimum temperatures, or null if either is missing.

    The result keeps full double precision, which determines whether two midpoints tie.
    """
    return when(has_both_temps(), expr("(max_temp + min_temp) / 2"))
