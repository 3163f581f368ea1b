"""Climate normals (means over a fixed base period) and anomalies relative to them.

Rows are first averaged to one value per month, so every year and station has equal weight
regardless of how often it was reported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, struct

from gaugebook.functions.months import MONTHS_PER_YEAR
from gaugebook.functions.readings import readings
from gaugebook.functions.vectors import elementwise
from gaugebook.operators.year_grid import (
    explode_grid_months,
    build_half_year_grid,
    build_temp_grid,
)
from gaugebook.registry import job
from gaugebook.schemas import MEASURES
from gaugebook.sources.tables import read_observations

BASE_PERIOD = (1991, 2020)
MIN_YEARS_FOR_ANOMALIES = 10


def compute_normals(
    observations: DataFrame, period: tuple[int, int] = BASE_PERIOD
) -> DataFrame:
    """Compute the ``normal`` and its count of ``years`` per station, calendar month and measure."""

    def aggregate_normal(measure: str) -> Column:
        year_count = count(measure).cast("int").alias("years")
        return struct(year_count, avg(measure).alias("normal")).alias(measure)

    grid = build_half_year_grid(
        observations.filter(col("year").between(*period)), "avg", **readings()
    )
    # Repartition by station before exploding, so the monthly aggregation needs no further shuffle.
    return (
        explode_grid_months(
            grid.repartition("station"), ["station"], MEASURES, col("first_month")
        )
        .groupBy("station", "month")
        .agg(*map(aggregate_normal, MEASURES))
        .unpivot(["station", "month"], list(MEASURES), "measure", "summary")
        .select("station", "month", "measure", "summary.*")
        .filter(col("years") > 0)
    )


def compute_temp_anomalies(
    observations: DataFrame,
    period: tuple[int, int] = BASE_PERIOD,
    min_years: int = MIN_YEARS_FOR_ANOMALIES,
) -> DataFrame:
    """Compute each month's temperature ``departure`` from its station's normal.

    Months whose normal is based on fewer than ``min_years`` years are omitted.
    """
    base_temp = f"if(year BETWEEN {period[0]} AND {period[1]}, temp[{{i}}], NULL)"
    year_count, normal = (
        f"{agg_func}({base_temp}) OVER (PARTITION BY station)"
        for agg_func in ("count", "avg")
    )
    departure = f"if({year_count} >= {min_years}, temp[{{i}}] - {normal}, NULL)"
    grid = build_temp_grid(observations).withColumn(
        "departure", elementwise(departure, MONTHS_PER_YEAR)
    )
    return explode_grid_months(grid, ["station", "year"], ["departure"])


def compute_network_anomaly(observations: DataFrame) -> DataFrame:
    """Average the available station temperature anomalies for each year and month."""
    return (
        compute_temp_anomalies(observations)
        .groupBy("year", "month")
        .agg(count("*").alias("stations"), avg("departure").alias("anomaly"))
    )


@job
def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's 1991-2020 normals for every measure and calendar month."""
    return compute_normals(read_observations(spark, data_dir))


@job
def network_temp_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's monthly temperature anomaly, relative to each station's own normal."""
    return compute_network_anomaly(read_observations(spark, data_dir))
