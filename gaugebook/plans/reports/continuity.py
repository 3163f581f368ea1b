"""Contiguous runs and gaps in each station's monthly time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead

from gaugebook.functions.months import is_calendar_month, month_mask
from gaugebook.functions.readings import has_both_temps, has_valid_readings
from gaugebook.operators.spans import build_span_columns, find_month_runs
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations

_READING_COUNT_COLUMNS = ("temp_months", "rain_months", "sun_months")


def find_coverage_runs(observations: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive months with any row, and count months with readings."""
    yearly_masks = (
        observations.filter(is_calendar_month())
        .groupBy("station", "year")
        .agg(
            month_mask().alias("present"),
            month_mask(has_both_temps()).alias("temp_months"),
            month_mask(has_valid_readings("rain")).alias("rain_months"),
            month_mask(has_valid_readings("sun")).alias("sun_months"),
        )
    )
    return find_month_runs(yearly_masks, "present", counted=_READING_COUNT_COLUMNS)


def compute_completeness(observations: DataFrame) -> DataFrame:
    """Compute each station's time span, months present, months with readings and longest run."""
    run_length = col("last") - col("first") + 1
    return (
        find_coverage_runs(observations)
        .groupBy("station")
        .agg(
            (F.max("last") - F.min("first") + 1).alias("span_months"),
            F.sum(run_length).alias("months_present"),
            *[F.sum(name).alias(name) for name in _READING_COUNT_COLUMNS],
            F.max(run_length).alias("longest_run"),
        )
    )


def find_coverage_gaps(observations: DataFrame) -> DataFrame:
    """Return one row per range of missing months between a station's coverage runs."""
    next_run_start = lead("first").over(Window.partitionBy("station").orderBy("first"))
    return (
        find_coverage_runs(observations)
        .withColumn("resumed", next_run_start)
        .filter(isnotnull("resumed"))
        .select("station", *build_span_columns(col("last") + 1, col("resumed") - 1))
    )


@job
def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per station, to identify series suitable for long-term statistics."""
    return compute_completeness(read_observations(spark, data_dir))


@job
def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of months missing from each station's series."""
    return find_coverage_gaps(read_observations(spark, data_dir))
