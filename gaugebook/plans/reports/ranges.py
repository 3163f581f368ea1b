"""Minimum and maximum values, reported as aggregates rather than as the matching rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, negate, struct, when

from gaugebook.functions.months import MAY
from gaugebook.functions.readings import midpoint_temp, reading_or_null
from gaugebook.operators.extremes import Direction, Extreme
from gaugebook.registry import job
from gaugebook.schemas import RAIN_AND_SUN, STATION_MONTH
from gaugebook.sources.tables import read_observations

REPORTED_MEASURES = (*RAIN_AND_SUN, "may_temp")
STATION_RECORDS = {
    "max_rain": Extreme("rain", Direction.MAX),
    "min_rain": Extreme("rain", Direction.MIN),
    "max_sun": Extreme("sun", Direction.MAX),
    "min_sun": Extreme("sun", Direction.MIN),
    "warmest_may": Extreme("may_temp", Direction.MAX),
    "coldest_may": Extreme("may_temp", Direction.MIN),
}


def select_reported_values(observations: DataFrame) -> DataFrame:
    """Select ``rain``, ``sun`` and the May-only midpoint ``may_temp``, with nulls where missing."""
    return observations.select(
        *STATION_MONTH,
        *[reading_or_null(measure).alias(measure) for measure in RAIN_AND_SUN],
        when(col("month") == MAY, midpoint_temp()).alias("may_temp"),
    )


def compute_value_ranges(
    values: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and measure with its count (``readings``), ``lowest`` and ``highest``.

    The measures are unpivoted after aggregation, so the input is scanned once in wide format.
    """

    def build_range_struct(measure: str) -> Column:
        return struct(
            count(measure).alias("readings"),
            F.min(measure).alias("lowest"),
            F.max(measure).alias("highest"),
        ).alias(measure)

    return (
        values.groupBy(*by)
        .agg(*map(build_range_struct, measures))
        .unpivot(list(by), list(measures), "measure", "range")
        .select(*by, "measure", "range.*")
    )


def build_fact_sheets(observations: DataFrame) -> DataFrame:
    """Return one row per station with its coverage, six extremes and the latest year of each.

    Comparing (value, year) structs forces a sort-based aggregate, so the input is first
    pre-aggregated to one row per station and year with a hash aggregate.
    """
    yearly_stats = (
        select_reported_values(observations)
        .groupBy("station", "year")
        .agg(
            count("*").alias("measures"),
            *[
                extreme.aggregate().alias(name)
                for name, extreme in STATION_RECORDS.items()
            ],
        )
    )
    extreme_aggs = []
    for name, extreme in STATION_RECORDS.items():
        sort_value = col(name) if extreme.direction is Direction.MAX else negate(name)
        sort_key = when(isnotnull(name), struct(sort_value, "year"))
        extreme_aggs += [
            extreme.direction.extreme(name).alias(name),
            max_by("year", sort_key).alias(f"{name}_year"),
        ]
    return yearly_stats.groupBy("station").agg(
        F.sum("measures").alias("measures"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *extreme_aggs,
    )


@job
def measure_ranges_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum rainfall and sunshine across the whole archive."""
    return compute_value_ranges(
        select_reported_values(read_observations(spark, data_dir)), RAIN_AND_SUN
    )


@job
def measure_ranges_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's minimum and maximum rainfall, sunshine and May temperature."""
    values = select_reported_values(read_observations(spark, data_dir))
    return compute_value_ranges(values, REPORTED_MEASURES, by=["station"])


@job
def station_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station with its coverage, its six extremes and their years."""
    return build_fact_sheets(read_observations(spark, data_dir))
