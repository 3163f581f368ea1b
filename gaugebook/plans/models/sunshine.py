"""Estimate sunshine, which many stations do not record, from temperature and rainfall.

Clear months have warm days, cold nights and little rain. The model fits a linear regression per
calendar month, scaled by each station's ratio of observed to predicted sunshine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, least, lit, sqrt

from gaugebook.functions.months import MONTHS_PER_YEAR, is_calendar_month
from gaugebook.functions.readings import (
    has_both_temps,
    has_valid_readings,
    reading_or_null,
)
from gaugebook.operators.joins import lookup_join
from gaugebook.operators.least_squares import (
    cross_products,
    fit_group_regressions,
    predict,
)
from gaugebook.plans.models.evaluation import publish_with_metrics
from gaugebook.registry import job
from gaugebook.schemas import STATION_MONTH
from gaugebook.sources.tables import read_observations
from gaugebook.workspace import materialize, make_run_path

HOLDOUT_INTERVAL_YEARS = 5
BASELINE_FEATURES = ("max_temp", "min_temp", "rain")

# Physical limits. Values beyond them are data entry errors and must not bias the fit.
MAX_SUN_HOURS = 31 * 24
MAX_RAIN_MM = 900
MAX_ABS_TEMP = 60
MAX_DAILY_RANGE = 25

# Prior weights that shrink monthly slopes toward the pooled fit, and station factors toward 1.
_PRIOR_WEIGHT_ROWS = 100
_PRIOR_WEIGHT_HOURS = 300.0


def sunshine_estimates(observations: DataFrame) -> DataFrame:
    """Return a sunshine ``estimate`` for each non-training row with temperatures and rainfall.

    These are the rows without sunshine, plus all rows of every fifth year, whose ``sun`` is held
    out for testing. ``baseline`` is a plain linear regression with an intercept per month. The
    result is empty if there is no training data.
    """
    features = _build_features()
    feature_df = observations.filter(
        is_calendar_month() & has_both_temps() & has_valid_readings("rain")
    )
    feature_df = feature_df.withColumns(features)
    is_training = has_valid_readings("sun") & (
        col("year") % HOLDOUT_INTERVAL_YEARS != 0
    )
    training_df = feature_df.filter(is_training)

    monthly_sums = training_df.groupBy("month").agg(
        cross_products(list(features), "sun", where=_is_plausible()).alias("model"),
        cross_products(BASELINE_FEATURES, "sun", where=lit(True)).alias("baseline"),
    )
    sums_by_month = {row.month: row for row in monthly_sums.collect()}

    def fit_predict(
        model_name: str, feature_cols: list[str], prior_weight: float | None
    ) -> Column:
        sums = [
            sums_by_month[m][model_name] if m in sums_by_month else None
            for m in range(1, MONTHS_PER_YEAR + 1)
        ]
        return predict(
            fit_group_regressions(sums, len(feature_cols), prior_weight),
            col("month") - 1,
            feature_cols,
        )

    expected = _clamp(
        fit_predict("model", list(features), _PRIOR_WEIGHT_ROWS), 0, MAX_SUN_HOURS
    )
    factor = (F.sum("sun") + _PRIOR_WEIGHT_HOURS) / (
        F.sum(expected) + _PRIOR_WEIGHT_HOURS
    )
    station_factors = (
        training_df.filter(_is_plausible())
        .groupBy("station")
        .agg(factor.alias("factor"))
    )
    scoring_df = (
        feature_df.filter(~is_training | isnull("sun"))
        if sums_by_month
        else feature_df.limit(0)
    )
    scoring_df = scoring_df.select(
        *STATION_MONTH,
        reading_or_null("sun").alias("sun"),
        expected.alias("expected"),
        fit_predict("baseline", list(BASELINE_FEATURES), None).alias("baseline"),
    )
    estimate = _clamp(col("expected") * coalesce("factor", lit(1.0)), 0, MAX_SUN_HOURS)
    return lookup_join(
        scoring_df, materialize(station_factors), ["station"], "left"
    ).select(*STATION_MONTH, "sun", estimate.alias("estimate"), "baseline")


def _build_features() -> dict[str, Column]:
    """Build features that are clamped to physical limits and robust to swapped min/max temperatures."""
    rain = _clamp(col("rain"), 0, MAX_RAIN_MM)
    return {
        "night_temp": _clamp(
            least("max_temp", "min_temp"), -MAX_ABS_TEMP, MAX_ABS_TEMP
        ),
        "daily_range": _clamp(
            F.abs(col("max_temp") - col("min_temp")), 0, MAX_DAILY_RANGE
        ),
        "rainfall": rain,
        "root_rainfall": sqrt(rain),
    }


def _is_plausible() -> Column:
    return (
        col("sun").between(0, MAX_SUN_HOURS)
        & col("rain").between(0, MAX_RAIN_MM)
        & (F.abs("max_temp") <= MAX_ABS_TEMP)
        & (F.abs("min_temp") <= MAX_ABS_TEMP)
    )


def _clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


@job
def estimate_missing_sunshine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate missing sunshine values, and store the holdout metrics."""
    estimates = sunshine_estimates(read_observations(spark, data_dir))
    path = output_dir or make_run_path(spark, "sunshine")
    return publish_with_metrics(estimates, "sun", "estimate", path).read("predictions")
