"""Annual and seasonal means and totals.

Each monthly value is the mean of that month's readings. Totals require every month in the
period: missing months are never imputed or treated as zero.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    cbrt,
    col,
    count,
    expr,
    lit,
    stddev,
    try_divide,
    when,
)

from gaugebook.functions.months import (
    MONTHS_PER_YEAR,
    explode_months,
    is_calendar_month,
)
from gaugebook.functions.readings import has_valid_readings, midpoint_temp, readings
from gaugebook.functions.vectors import sum_over
from gaugebook.operators.reshape import explode_variants
from gaugebook.operators.year_grid import (
    MONTHS_PER_HALF,
    build_half_year_grid,
    with_previous_year,
    build_year_grid,
)
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations

SEASONS = ("DJF", "MAM", "JJA", "SON")
MONTHS_PER_SEASON = 3
MIN_YEARS_FOR_INDEX = 20
# Treat a coefficient of variation this small as floating-point error in a constant series.
_VARIATION_TOLERANCE = 1e-6


def compute_annual_summaries(observations: DataFrame) -> DataFrame:
    """Compute the count of months with a row, mean temperatures and totals per station-year."""

    def annual_total(measure: str) -> Column:
        half_year_total = sum_over(f"{measure}[{{i}}]", MONTHS_PER_HALF)
        return when(count(half_year_total) == 2, F.sum(half_year_total))

    return (
        build_half_year_grid(observations, "avg", **readings())
        .groupBy("station", "year")
        .agg(
            bit_count(bit_or("present")).alias("months"),
            (annual_total("max_temp") / MONTHS_PER_YEAR).alias("mean_max_temp"),
            (annual_total("min_temp") / MONTHS_PER_YEAR).alias("mean_min_temp"),
            annual_total("air_frost").alias("frost_days"),
            annual_total("rain").alias("total_rain"),
            annual_total("sun").alias("total_sun"),
        )
    )


def compute_seasonal_summaries(observations: DataFrame) -> DataFrame:
    """Compute mean midpoint temperature and total rain and sunshine per station and season.

    Seasons are named by the initials of their months. December is assigned to the following year.
    A season is dropped if all three measures are incomplete.
    """
    shifted_observations = observations.filter(is_calendar_month()).withColumns(
        {"year": expr("year + bigint(month = 12)"), "month": expr("month % 12 + 1")}
    )
    year_grid = build_year_grid(
        shifted_observations, "avg", temp=midpoint_temp(), **readings("rain", "sun")
    )

    def seasonal_total(array_column: str, season_index: int) -> Column:
        return sum_over(
            f"{array_column}[{season_index * MONTHS_PER_SEASON} + {{i}}]",
            MONTHS_PER_SEASON,
        )

    season_columns = (
        {
            "season": lit(name),
            "mean_temp": seasonal_total("temp", season_index) / MONTHS_PER_SEASON,
            "total_rain": seasonal_total("rain", season_index),
            "total_sun": seasonal_total("sun", season_index),
        }
        for season_index, name in enumerate(SEASONS)
    )
    return (
        explode_variants(year_grid, ["station", "year"], season_columns)
        .dropna(how="all", subset=["mean_temp", "total_rain", "total_sun"])
        .withColumn("year", col("year").cast("int"))
    )


def compute_rolling_totals(observations: DataFrame, measure: str = "rain") -> DataFrame:
    """Compute the trailing 12-month total of ``measure`` per station as ``<measure>_12m``."""
    year_grid = build_year_grid(
        observations.filter(has_valid_readings(measure)), "avg", monthly=col(measure)
    )
    rolling_total = sum_over("monthly[month + {i}]", MONTHS_PER_YEAR)
    return (
        with_previous_year(year_grid, "monthly")
        .withColumn("month", explode_months())
        .select("station", "year", "month", rolling_total.alias(f"{measure}_12m"))
        .dropna()
    )


def compute_rain_indexes(
    observations: DataFrame, min_years: int = MIN_YEARS_FOR_INDEX
) -> DataFrame:
    """Compute 12-month rain totals and their standardized precipitation index, ``rain_index``.

    The index is a standard normal score relative to the station's totals ending in the same
    calendar month: -1.5 indicates severe drought in any climate. A gamma distribution is fitted
    by the method of moments, and totals are scored with the Wilson-Hilferty cube-root transform.
    """
    month_window = Window.partitionBy("station", "month")
    mean = col("mean")
    variation = try_divide("sigma", "mean")
    z_score = (cbrt(col("rain_12m") / mean) - 1) * 3 / variation + variation / 3
    agg_funcs = {"years": count, "mean": avg, "sigma": stddev}
    return (
        compute_rolling_totals(observations, "rain")
        .withColumns(
            {
                name: agg("rain_12m").over(month_window)
                for name, agg in agg_funcs.items()
            }
        )
        .filter((col("years") >= min_years) & (variation > _VARIATION_TOLERANCE))
        .select("station", "year", "month", "rain_12m", z_score.alias("rain_index"))
    )


@job
def annual_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual means and totals per station, with nulls for incomplete measures."""
    return compute_annual_summaries(read_observations(spark, data_dir))


@job
def seasonal_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and total rain and sunshine per station and complete season."""
    return compute_seasonal_summaries(read_observations(spark, data_dir))


@job
def rolling_year_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 12-month rainfall per station to identify wet and dry periods."""
    return compute_rolling_totals(read_observations(spark, data_dir))


@job
def standardized_rain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each station's rolling 12-month rainfall for comparison across climates."""
    return compute_rain_indexes(read_observations(spark, data_dir))
