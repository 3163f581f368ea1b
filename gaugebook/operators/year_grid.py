"""Monthly series packed into one row per station and year.

Most statistics start by aggregating a station's rows to one value per month. Grouping by month
would shuffle nearly every row. Grouping by year, with the twelve months in an array, lets map-side
partial aggregation reduce the rows twelvefold before the shuffle, and far more for a pooled
station. Each station is left with one row per calendar year, which is small enough for a single
window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    lag,
    lit,
    posexplode_outer,
    when,
)

from gaugebook.functions.months import (
    MONTHS_PER_YEAR,
    aggregate_by_month,
    is_calendar_month,
    month_mask,
)
from gaugebook.functions.readings import has_both_temps, midpoint_temp

MONTHS_PER_HALF = 6


def build_year_grid(
    observations: DataFrame, agg_func: str, **values: Column
) -> DataFrame:
    """Aggregate observations with a valid calendar month to one row per station and year.

    Each of ``values`` becomes a 12-element array holding each month's result of the SQL aggregate
    ``agg_func``, or null. ``present`` is a bitmask of the months with at least one row.
    """
    return (
        observations.filter(is_calendar_month())
        .withColumns(values)
        .groupBy("station", "year")
        .agg(
            month_mask().alias("present"),
            *[aggregate_by_month(agg_func, name) for name in values],
        )
    )


def build_half_year_grid(
    observations: DataFrame, agg_func: str, **values: Column
) -> DataFrame:
    """Like :func:`build_year_grid`, but with 6-element arrays starting at ``first_month`` 1 or 7.

    Full years of all five measures would need more than 100 aggregation buffer fields, above which
    Spark disables whole-stage code generation and the aggregation runs at half the speed.
    """
    first_month = when(col("month") <= MONTHS_PER_HALF, 1).otherwise(
        MONTHS_PER_HALF + 1
    )
    aggregations = [
        aggregate_by_month(agg_func, name, MONTHS_PER_HALF) for name in values
    ]
    return (
        observations.filter(is_calendar_month())
        .withColumns(values)
        .groupBy("station", "year", first_month.alias("first_month"))
        .agg(month_mask().alias("present"), *aggregations)
    )


def build_temp_grid(observations: DataFrame) -> DataFrame:
    """Build a year grid of monthly mean midpoint ``temp`` from the rows with both temperatures."""
    return build_year_grid(
        observations.filter(has_both_temps()), "avg", temp=midpoint_temp()
    )


def with_previous_year(grid: DataFrame, *array_cols: str) -> DataFrame:
    """Extend each array to 24 months by prepending the previous year, or nulls if it is missing."""
    window = Window.partitionBy("station").orderBy("year")
    has_previous_year = lag("year").over(window) + 1 == col("year")
    null_months = array_repeat(lit(None), MONTHS_PER_YEAR)

    def prepend_previous_year(name: str) -> Column:
        return concat(
            when(has_previous_year, lag(name).over(window)).otherwise(null_months), name
        )

    return grid.withColumns({name: prepend_previous_year(name) for name in array_cols})


def explode_grid_months(
    grid: DataFrame,
    id_cols: Sequence[str],
    array_cols: Sequence[str],
    first_month: Column | int = 1,
) -> DataFrame:
    """Explode monthly arrays into one row per ``month``, dropping months where all values are null."""
    return (
        grid.select("*", posexplode_outer(array_cols[0]).alias("_position", "_value"))
        .withColumn("month", col("_position") + first_month)
        .selectExpr(
            *id_cols, "month", *[f"{name}[_position] AS {name}" for name in array_cols]
        )
        .dropna(how="all", subset=list(array_cols))
    )
