"""Detect values repeated in consecutive months, a sign of a stuck sensor or forward-filled data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    element_at,
    lit,
    size,
    when,
    zip_with,
)

from gaugebook.functions.months import MONTHS_PER_YEAR, explode_months, month_index
from gaugebook.functions.readings import readings
from gaugebook.operators.spans import build_span_columns, merge_spans
from gaugebook.operators.year_grid import with_previous_year, build_year_grid
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations

# Frost is excluded because it is a count of days, so repeated values are common.
CONTINUOUS_MEASURES = ("max_temp", "min_temp", "rain", "sun")
MIN_STUCK_MONTHS = 3


def find_stuck_runs(
    observations: DataFrame,
    measures: Sequence[str] = CONTINUOUS_MEASURES,
    min_months: int = MIN_STUCK_MONTHS,
) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months with an identical ``value``.

    Months with multiple readings use the maximum. Zeros are never flagged, since droughts and
    polar nights can last for months.

    Most short runs are coincidental. ``expected_by_chance`` is the expected number of runs of this
    length, given the month-to-month repeat rate in the rest of the series. Review the runs with
    the lowest expected count first.
    """
    grid = with_previous_year(
        build_year_grid(observations, "max", **readings(*measures)), *measures
    )
    current, lagged = (
        F.slice("two_years", MONTHS_PER_YEAR + n, MONTHS_PER_YEAR) for n in (1, 0)
    )
    series_window = Window.partitionBy("station", "measure")
    repeats = (
        grid.unpivot(["station", "year"], list(measures), "measure", "two_years")
        .withColumn(
            "same", zip_with(current, lagged, lambda a, b: when(a != 0, a == b))
        )
        .withColumn("pairs", F.sum(size(array_compact("same"))).over(series_window))
        .withColumn(
            "repeats", F.sum(size(F.filter("same", lambda x: x))).over(series_window)
        )
        .withColumn("month", explode_months())
        .filter(element_at("same", col("month")))
        .withColumn("value", element_at(current, col("month")))
        .withColumns({"first": month_index() - 1, "last": month_index()})
    )
    run_keys = ["station", "measure", "value"]
    run_pairs = col("last") - col("first")
    # Estimate the repeat rate from month pairs outside the run (Laplace's rule of succession).
    repeat_rate = (col("repeats") - run_pairs + 1) / (col("pairs") - run_pairs + 2)
    expected_runs = (col("pairs") * F.pow(repeat_rate, run_pairs)).alias(
        "expected_by_chance"
    )
    return (
        merge_spans(repeats, [*run_keys, "pairs", "repeats"], max_step=lit(0))
        .select(
            *run_keys, *build_span_columns(col("first"), col("last")), expected_runs
        )
        .filter(col("months") >= min_months)
    )


@job
def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more identical monthly readings, with the count expected by chance."""
    return find_stuck_runs(read_observations(spark, data_dir))
