"""Merge points and intervals into maximal contiguous spans (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, expr, lit

from gaugebook.functions.months import (
    explode_months,
    month_index,
    month_from_index,
    year_from_index,
)


def merge_spans(
    intervals: DataFrame, by: Sequence[str], max_step: Column, *aggregations: Column
) -> DataFrame:
    """Merge the intervals ``(first, last)`` of each group that are at most ``max_step`` apart.

    Intervals may overlap. Any extra ``aggregations`` are computed over the intervals of each span.
    Each group is a single window partition, so callers should first reduce it to a bounded number
    of intervals.
    """
    window = Window.partitionBy(*by).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", col("first") - max_previous_end > max_step)
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*by, "_span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggregations)
        .drop("_span")
    )


def find_month_runs(
    station_years: DataFrame, mask_col: str, counted: Sequence[str] = ()
) -> DataFrame:
    """Find each station's maximal runs of consecutive months, across year boundaries.

    ``station_years`` has one row per station and year, with a bit set in ``mask_col`` for each
    month that belongs to a run. ``first`` and ``last`` in the result are month indexes. Each
    bitmask column in ``counted`` becomes a count of its set months within the run.
    """
    is_run_start = expr(f"(shiftright(shiftleft({mask_col}, 1), month - 1) & 3) = 2")
    # Adding a run's lowest bit carries through the run, and so clears exactly its bits.
    run_mask = expr(f"{mask_col} & ~({mask_col} + shiftleft(1, month - 1))")
    yearly_runs = (
        station_years.withColumn("month", explode_months())
        .filter(is_run_start)
        .select(
            "station",
            month_index().alias("first"),
            (month_index() + bit_count(run_mask) - 1).alias("last"),
            *[
                bit_count(run_mask.bitwiseAND(col(name))).alias(name)
                for name in counted
            ],
        )
    )
    totals = [F.sum(name).alias(name) for name in counted]
    return merge_spans(yearly_runs, ["station"], lit(1), *totals)


def build_span_columns(first_index: Column, last_index: Column) -> list[Column]:
    """Convert a span of month indexes to start and end year/month columns and a ``months`` length."""
    return [
        year_from_index(first_index).alias("from_year"),
        month_from_index(first_index).alias("from_month"),
        year_from_index(last_index).alias("to_year"),
        month_from_index(last_index).alias("to_month"),
        (last_index - first_index + 1).alias("months"),
    ]
