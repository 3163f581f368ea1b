"""Record counts and first reporting year per station.

All rows are counted, including duplicates, invalid months and rows with no readings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gaugebook.operators.extremes import Direction, extreme_rows
from gaugebook.operators.joins import with_group_stats
from gaugebook.plans.reports.ordering import sort_by_station
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations


def compute_station_coverage(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each station's first year (``online_since``) and record count (``measures``).

    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    return observations.groupBy("station").agg(
        F.min("year").alias("online_since"), count("*").alias("measures"), *extra_aggs
    )


def find_stations_with_most_records(coverage: DataFrame) -> DataFrame:
    """Filter :func:`compute_station_coverage` output to the stations tied for the most records."""
    return extreme_rows(
        coverage.select("station", "measures"), "measures", Direction.MAX
    )


def with_record_count(observations: DataFrame) -> DataFrame:
    """Add the station's record count to every row as ``measures``."""
    return with_group_stats(observations, ["station"], count("*").alias("measures"))


def compute_network_size(observations: DataFrame) -> DataFrame:
    """Count stations reporting, starting and ending each year, with a running total of starts."""
    # Both windows run over aggregated rows, at most one per calendar year in each partition.
    station_window = Window.partitionBy("station")
    cumulative_window = Window.orderBy("year")
    year = col("year")
    return (
        observations.select("station", "year")
        .distinct()
        .select(
            "year",
            (year == F.min("year").over(station_window)).alias("is_first"),
            (year == F.max("year").over(station_window)).alias("is_last"),
        )
        .groupBy("year")
        .agg(
            count("*").alias("reporting"),
            count_if("is_first").alias("started"),
            count_if("is_last").alias("ended"),
        )
        .withColumn("started_so_far", F.sum("started").over(cumulative_window))
    )


@job
def station_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly records per station."""
    return compute_station_coverage(read_observations(spark, data_dir)).select(
        "station", "measures"
    )


@job
def longest_running_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations with the most records, which do not necessarily span the most years."""
    return find_stations_with_most_records(
        compute_station_coverage(read_observations(spark, data_dir))
    )


@job
def station_online_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first year and record count, sorted by station."""
    return sort_by_station(compute_station_coverage(read_observations(spark, data_dir)))


@job
def observations_with_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the station's record count to every row, for weighting or filtering by series length."""
    return with_record_count(read_observations(spark, data_dir))


@job
def network_size_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the station network and how it changed each year."""
    return compute_network_size(read_observations(spark, data_dir))
