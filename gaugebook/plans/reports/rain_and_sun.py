"""Reports on the months with the highest and lowest rainfall and sunshine.

Missing values are ignored when computing extremes. Ties and duplicate rows are preserved, and
neither values nor months are validated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.readings import has_valid_readings, readings
from gaugebook.operators.extremes import (
    Direction,
    Extreme,
    max_and_min_extremes,
    extreme_rows,
    labelled_extremes,
    top_rows,
)
from gaugebook.plans.reports.ordering import sort_by_station
from gaugebook.registry import job
from gaugebook.schemas import RAIN_AND_SUN, STATION_MONTH
from gaugebook.sources.tables import read_observations
from gaugebook.workspace import materialize

PER_STATION = ("station",)


def find_extreme_months(
    observations: DataFrame, measure: str, direction: Direction, by: Sequence[str] = ()
) -> DataFrame:
    """Return the records with the maximum or minimum ``measure``, overall or per group."""
    return extreme_rows(
        _select_valid_readings(observations, measure), measure, direction, by
    )


def find_top_months(
    observations: DataFrame, measure: str, direction: Direction, max_rank: int = 10
) -> DataFrame:
    """Rank each station's records by ``measure`` and return those up to ``max_rank``, with ranks."""
    ranked = top_rows(
        _select_valid_readings(observations, measure),
        measure,
        direction,
        PER_STATION,
        max_rank,
    )
    return ranked.withColumnRenamed("rank", f"{measure}_rank")


def find_maxima_or_all_rows(observations: DataFrame) -> DataFrame:
    """Return each station's wettest and sunniest months, or all its rows for a measure it lacks."""
    maxima = [Extreme(measure, Direction.MAX) for measure in RAIN_AND_SUN]
    extremes_df = labelled_extremes(
        _select_rain_and_sun(observations), maxima, PER_STATION, keep_missing=True
    )
    return extremes_df.select("measure", *STATION_MONTH, "value")


def find_extremes_by_year(observations: DataFrame) -> DataFrame:
    """Return the records with each year's highest and lowest rain and sunshine across stations."""
    extremes_df = labelled_extremes(
        _select_rain_and_sun(observations),
        max_and_min_extremes(*RAIN_AND_SUN),
        ["year"],
    )
    return extremes_df.select(
        "year", "measure", "direction", "station", "month", "value"
    )


def _select_valid_readings(observations: DataFrame, measure: str) -> DataFrame:
    return observations.filter(has_valid_readings(measure)).select(
        *STATION_MONTH, measure
    )


def _select_rain_and_sun(observations: DataFrame) -> DataFrame:
    return observations.select(*STATION_MONTH, *RAIN_AND_SUN).withColumns(
        readings(*RAIN_AND_SUN)
    )


def _get_sorted_station_extremes(
    observations: DataFrame, measure: str, direction: Direction
) -> DataFrame:
    """Return each station's extreme months, sorted by station.

    The rows are materialized first because a sort reads its input twice: once to sample the range
    partition bounds and once to shuffle.
    """
    extremes_df = find_extreme_months(observations, measure, direction, PER_STATION)
    return sort_by_station(materialize(extremes_df))


@job
def max_rain_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wettest months across all stations."""
    return find_extreme_months(
        read_observations(spark, data_dir), "rain", Direction.MAX
    )


@job
def min_rain_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driest months across all stations."""
    return find_extreme_months(
        read_observations(spark, data_dir), "rain", Direction.MIN
    )


@job
def max_sun_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sunniest months across all stations."""
    return find_extreme_months(read_observations(spark, data_dir), "sun", Direction.MAX)


@job
def min_sun_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least sunny months across all stations."""
    return find_extreme_months(read_observations(spark, data_dir), "sun", Direction.MIN)


@job
def max_rain_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wettest months."""
    return find_extreme_months(
        read_observations(spark, data_dir), "rain", Direction.MAX, PER_STATION
    )


@job
def min_rain_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's driest months."""
    return find_extreme_months(
        read_observations(spark, data_dir), "rain", Direction.MIN, PER_STATION
    )


@job
def max_sun_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's sunniest months, sorted by station."""
    return _get_sorted_station_extremes(
        read_observations(spark, data_dir), "sun", Direction.MAX
    )


@job
def min_sun_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's least sunny months, sorted by station."""
    return _get_sorted_station_extremes(
        read_observations(spark, data_dir), "sun", Direction.MIN
    )


@job
def station_maxima_keep_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wettest and sunniest months, including stations with no readings."""
    return find_maxima_or_all_rows(read_observations(spark, data_dir))


@job
def yearly_extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's wettest, driest, sunniest and least sunny station-months network-wide."""
    return find_extremes_by_year(read_observations(spark, data_dir))


@job
def top_wettest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's ten wettest months by rank, including ties."""
    return find_top_months(read_observations(spark, data_dir), "rain", Direction.MAX)
