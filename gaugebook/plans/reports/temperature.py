"""Reports on the warmest and coldest years for a calendar month, by midpoint temperature.

Rows are compared individually: multiple rows for the same month are not averaged, and two years
tie only if their midpoints are exactly equal.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gaugebook.functions.months import (
    MAY,
    MONTHS_PER_YEAR,
    aggregate_by_month,
    is_calendar_month,
)
from gaugebook.functions.readings import has_both_temps, midpoint_temp
from gaugebook.functions.vectors import elementwise
from gaugebook.operators.extremes import Direction, extremes_of_small_groups
from gaugebook.operators.year_grid import explode_grid_months
from gaugebook.plans.reports.ordering import sort_by_station
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations


def compute_month_midpoints(observations: DataFrame, month: int = MAY) -> DataFrame:
    """Return ``station, year, temp`` for each row in ``month`` that has both temperatures."""
    return observations.filter((col("month") == month) & has_both_temps()).select(
        "station", "year", midpoint_temp().alias("temp")
    )


def find_extreme_years(
    observations: DataFrame, direction: Direction, month: int = MAY
) -> DataFrame:
    """Return the distinct years with each station's highest or lowest midpoint in ``month``."""
    yearly_extremes = (
        compute_month_midpoints(observations, month)
        .groupBy("station", "year")
        .agg(direction.extreme("temp").alias("average_temp"))
    )
    return extremes_of_small_groups(
        yearly_extremes, "average_temp", direction, by=["station"]
    )


def count_extremes_by_year(observations: DataFrame, month: int = MAY) -> DataFrame:
    """Count, per year, the stations reporting ``month`` and those with a record high or low."""
    station_window = Window.partitionBy("station")
    return (
        compute_month_midpoints(observations, month)
        .groupBy("station", "year")
        .agg(F.max("temp").alias("high"), F.min("temp").alias("low"))
        .select(
            "year",
            (col("high") == F.max("high").over(station_window)).alias("is_warmest"),
            (col("low") == F.min("low").over(station_window)).alias("is_coldest"),
        )
        .groupBy("year")
        .agg(
            count("*").alias("stations"),
            count_if("is_warmest").alias("warmest"),
            count_if("is_coldest").alias("coldest"),
        )
    )


def find_temp_extremes_by_month(observations: DataFrame) -> DataFrame:
    """Return the distinct warmest and coldest years for each station and calendar month."""
    agg_by_kind = {"warmest": "max", "coldest": "min"}

    def mask_non_extremes(kind: str) -> Column:
        extreme_sql = f"{agg_by_kind[kind]}({kind}[{{i}}]) OVER (PARTITION BY station)"
        return elementwise(
            f"if({kind}[{{i}}] = {extreme_sql}, {kind}[{{i}}], NULL)", MONTHS_PER_YEAR
        )

    extremes_grid = (
        observations.filter(is_calendar_month() & has_both_temps())
        .withColumns(dict.fromkeys(agg_by_kind, midpoint_temp()))
        .groupBy("station", "year")
        .agg(
            *[
                aggregate_by_month(aggregate, kind)
                for kind, aggregate in agg_by_kind.items()
            ]
        )
        .withColumns({kind: mask_non_extremes(kind) for kind in agg_by_kind})
        .unpivot(["station", "year"], list(agg_by_kind), "kind", "average_temp")
    )
    extremes = explode_grid_months(
        extremes_grid, ["station", "kind", "year"], ["average_temp"]
    )
    return extremes.select("station", "month", "kind", "year", "average_temp")


@job
def may_midpoint_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoint temperature of each May record, the input to the May reports."""
    return compute_month_midpoints(read_observations(spark, data_dir))


@job
def may_warmest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's warmest May, including ties, sorted by station."""
    return sort_by_station(
        find_extreme_years(read_observations(spark, data_dir), Direction.MAX)
    )


@job
def may_coldest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's coldest May, including ties, sorted by station."""
    return sort_by_station(
        find_extreme_years(read_observations(spark, data_dir), Direction.MIN)
    )


@job
def may_record_years_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations with their warmest or coldest May in each year, to spot unusual years."""
    return count_extremes_by_year(read_observations(spark, data_dir))


@job
def calendar_month_temp_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's warmest and coldest years for all twelve calendar months."""
    return find_temp_extremes_by_month(read_observations(spark, data_dir))
