"""Detect years of data duplicated across stations.

These duplicates cause false ties in the reports and double-count a site in averages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, size

from gaugebook.functions.months import ALL_MONTHS_MASK
from gaugebook.functions.readings import has_valid_readings
from gaugebook.operators.components import connected_components
from gaugebook.operators.joins import lookup_join, with_group_stats
from gaugebook.operators.year_grid import build_year_grid
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations
from gaugebook.workspace import materialize

# With fewer distinct values, such as at desert sites, two stations could match by chance.
MIN_DISTINCT_VALUES = 6


def find_copied_years(observations: DataFrame) -> DataFrame:
    """Return ``station, year, first_station`` for complete rainfall years duplicated across stations.

    Each month uses its maximum reading. Stations sharing a year are paired only with the first by
    name, so the output grows linearly rather than quadratically with the number of copies.
    """
    # Adding zero normalizes -0.0 to 0.0.
    rain = col("rain") + 0.0
    station_years = materialize(
        build_year_grid(
            observations.filter(has_valid_readings("rain")), "max", rain=rain
        )
        .filter(col("present") == ALL_MONTHS_MASK)
        .filter(size(array_distinct("rain")) >= MIN_DISTINCT_VALUES)
    )
    duplicate_groups = (
        station_years.groupBy("year", "rain")
        .agg(F.min("station").alias("first_station"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    duplicates = lookup_join(
        station_years, materialize(duplicate_groups), ["year", "rain"]
    )
    return duplicates.select("station", "year", "first_station")


def find_copy_groups(observations: DataFrame) -> DataFrame:
    """Return stations linked by copied years, with their component's first station by name and size."""
    components = connected_components(
        find_copied_years(observations), "station", "first_station"
    )
    return with_group_stats(
        components, ["component"], count("*").alias("group_size")
    ).select(
        col("node").alias("station"),
        col("component").alias("group_station"),
        "group_size",
    )


@job
def copied_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations that share copied years of rainfall, directly or transitively."""
    return find_copy_groups(read_observations(spark, data_dir))


@job
def copied_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicated station-years so that each can be traced to its source station."""
    return find_copied_years(read_observations(spark, data_dir))
