"""Long-term temperature trends for a single calendar month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, regr_slope

from gaugebook.functions.months import MAY
from gaugebook.operators.joins import choose_join_strategy
from gaugebook.plans.reports.temperature import compute_month_midpoints
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations
from gaugebook.workspace import cached, materialize

MIN_YEARS_FOR_TREND = 10
YEARS_PER_DECADE = 10


def compute_yearly_temps(observations: DataFrame, month: int = MAY) -> DataFrame:
    """Return the mean midpoint temperature for ``month`` as ``station, year, temp`` rows."""
    midpoints = compute_month_midpoints(observations, month)
    return midpoints.groupBy("station", "year").agg(avg("temp").alias("temp"))


def fit_temp_trends(
    observations: DataFrame, month: int = MAY, min_years: int = MIN_YEARS_FOR_TREND
) -> DataFrame:
    """Fit a least-squares trend per station in degrees per decade, weighting years equally."""
    return (
        compute_yearly_temps(observations, month)
        .groupBy("station")
        .agg(
            count("*").cast("int").alias("years"),
            avg("temp").alias("mean_temp"),
            (regr_slope("temp", "year") * YEARS_PER_DECADE).alias("trend_per_decade"),
        )
        .filter(col("years") >= min_years)
    )


def fit_network_series(
    observations: DataFrame, month: int = MAY, iterations: int = 10
) -> DataFrame:
    """Return each year's fitted temperature ``level``, ``raw_mean`` and count of ``stations``.

    The raw mean shifts whenever a warm or cold station joins or leaves the network. To correct
    this, temperature is modelled as a yearly level plus a station offset, fitted by alternating
    least squares from zero offsets. Temperatures are repartitioned by station once, so each
    iteration shuffles only per-year partial aggregates.
    """
    station_offset = avg(col("temp") - col("level")).over(Window.partitionBy("station"))
    raw_aggs = [count("*").alias("stations"), avg("temp").alias("raw_mean")]
    partitioned_temps = compute_yearly_temps(observations, month).repartition("station")
    with cached(partitioned_temps.sortWithinPartitions("station")) as temps:
        levels = materialize(
            temps.groupBy("year").agg(*raw_aggs, avg("temp").alias("level"))
        )
        join = choose_join_strategy(levels)
        for _ in range(iterations - 1):
            levels = materialize(
                join(temps, levels.select("year", "level"), ["year"], "inner")
                .withColumn("offset", station_offset)
                .groupBy("year")
                .agg(*raw_aggs, avg(col("temp") - col("offset")).alias("level"))
            )
    return levels


@job
def may_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the May temperature trend for each station with at least ten years of May data."""
    return fit_temp_trends(read_observations(spark, data_dir))


@job
def network_may_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a network-wide May temperature series, adjusted for changes in station coverage."""
    return fit_network_series(read_observations(spark, data_dir))
