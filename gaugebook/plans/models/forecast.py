"""Forecast each station's monthly temperature several years ahead.

The forecast is the station's climatology for the calendar month plus a network-wide warming trend
estimated from the long series. A single short series cannot support a reliable trend estimate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnotnull,
    lit,
    posexplode,
    regr_avgx,
    regr_slope,
    when,
)

from gaugebook.operators.year_grid import explode_grid_months, build_temp_grid
from gaugebook.plans.models.evaluation import (
    compute_holdout_metrics,
    publish_with_metrics,
)
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations
from gaugebook.workspace import materialize, make_run_path

HOLDOUT_YEARS = 5
MIN_YEARS_FOR_TREND = 30
MIN_YEARS_FOR_TRIMMING = 4
# Number of series at which the trend is shrunk by half: ten stations times twelve months.
_TREND_SHRINKAGE_SERIES = 120
_MAX_ABS_TREND = 0.5
_TREND_DECIMALS = 4


def temp_forecasts(
    observations: DataFrame, held_out_years: int = HOLDOUT_YEARS
) -> DataFrame:
    """Return a ``forecast`` for the latest ``held_out_years``, trained on all earlier years.

    There is one row per holdout month whose station has training data for that calendar month,
    with the observed ``temp`` and the training mean as ``baseline``. The model is first backtested
    on the last training years, and falls back to the baseline unless it has a lower error there.
    ``model`` records which was used: ``warming`` or ``baseline``.
    """
    grid = materialize(build_temp_grid(observations))
    holdout_start = (grid.agg(F.max("year")).first()[0] or 0) - held_out_years + 1
    backtest = _forecast_from(grid, holdout_start - held_out_years, held_out_years)
    metrics = compute_holdout_metrics(backtest, "temp", "forecast").first()
    forecasts = _forecast_from(grid, holdout_start, held_out_years)
    if metrics.held_out and metrics.model_error < metrics.baseline_error:
        return forecasts.withColumn("model", lit("warming"))
    return forecasts.withColumns(
        {"forecast": col("baseline"), "model": lit("baseline")}
    )


def _forecast_from(grid: DataFrame, first_year: int, horizon_years: int) -> DataFrame:
    """Forecast ``horizon_years`` years starting at ``first_year``, training on the earlier years."""
    series = materialize(_fit_series(grid, first_year, horizon_years))
    trend_offset = (col("year") - col("middle_year")) * _estimate_network_trend(series)
    return (
        series.select("*", posexplode("held_out").alias("years_on", "temp"))
        .filter(isnotnull("temp"))
        .withColumn("year", (col("years_on") + first_year).cast("int"))
        .withColumn("forecast", col("usual") + trend_offset)
        .select("station", "year", "month", "temp", "forecast", "baseline")
    )


def _fit_series(grid: DataFrame, holdout_start: int, held_out_years: int) -> DataFrame:
    """Return training statistics and holdout temperatures per station and calendar month.

    ``usual`` is a trimmed mean: it drops the warmest and coldest years to tolerate one entry error.
    """
    year, temp = col("year"), col("temp")
    train_temp = when(year < holdout_start, temp)
    n_years = F.count(train_temp)
    trimmed_mean = (F.sum(train_temp) - F.max(train_temp) - F.min(train_temp)) / (
        n_years - 2
    )
    climatology = when(n_years >= MIN_YEARS_FOR_TRIMMING, trimmed_mean).otherwise(
        avg(train_temp)
    )
    holdout_temps = [
        F.max(when(year == holdout_start + n, temp)) for n in range(held_out_years)
    ]
    return (
        explode_grid_months(grid.repartition("station"), ["station", "year"], ["temp"])
        .groupBy("station", "month")
        .agg(
            avg(train_temp).alias("baseline"),
            climatology.alias("usual"),
            regr_avgx(train_temp, year).alias("middle_year"),
            when(n_years >= MIN_YEARS_FOR_TREND, regr_slope(train_temp, year)).alias(
                "trend"
            ),
            array(*holdout_temps).alias("held_out"),
        )
        .filter(isnotnull("baseline"))
    )


def _estimate_network_trend(series: DataFrame) -> float:
    """Return the long series' median trend in degrees per year, shrunk toward zero if they are few.

    Trends are rounded first, which bounds the memory needed for an exact median.
    """
    trends = series.filter(F.abs("trend") <= _MAX_ABS_TREND)
    median, count = trends.agg(
        F.median(F.round("trend", _TREND_DECIMALS)), F.count("*")
    ).first()
    return (median or 0.0) * count / (count + _TREND_SHRINKAGE_SERIES)


@job
def forecast_monthly_temps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the latest five years from the earlier ones, and store the holdout metrics."""
    forecasts = temp_forecasts(read_observations(spark, data_dir))
    path = output_dir or make_run_path(spark, "forecast")
    return publish_with_metrics(forecasts, "temp", "forecast", path, "model").read(
        "predictions"
    )
