"""Impute missing monthly temperatures from observations at similar stations.

A single missing month invalidates a station's yearly mean, so filling gaps recovers many years.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    inline,
    isnull,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from gaugebook.functions.months import (
    MONTHS_PER_YEAR,
    month_index,
    month_from_index,
    year_from_index,
)
from gaugebook.operators.joins import lookup_join
from gaugebook.operators.partner_series import estimate_from_partners
from gaugebook.operators.spans import find_month_runs
from gaugebook.operators.year_grid import explode_grid_months, build_temp_grid
from gaugebook.plans.models.partners import (
    build_anomaly_series,
    is_plausible,
    find_partner_pairs,
    with_partner_series,
)
from gaugebook.registry import job
from gaugebook.sources.tables import read_observations
from gaugebook.workspace import materialize_as_parquet

MIN_PARTNERS = 3
# A gap longer than any station's lifetime indicates a mistyped year.
MAX_GAP_MONTHS = 300 * MONTHS_PER_YEAR

LONG_GAP = "long_gap"
SHORT_SERIES = "short_series"
FEW_PARTNERS = "few_partners"


def impute_temp_gaps(
    observations: DataFrame, min_partners: int = MIN_PARTNERS
) -> DataFrame:
    """Return one row per station-month to impute, with an ``estimate`` or a failure ``reason``.

    This covers missing months between a station's first and last temperature, and any month with
    an implausible value, which is returned as ``replaces``. The estimate is the station's
    climatology plus the anomaly observed by its ``partners`` that month.

    The estimate is null if too few partners have data (``few_partners``), or if the station has too
    little data for a climatology (``short_series``). A gap of over 300 years yields a single row for
    its first month (``long_gap``) with its length in ``months``, which is 1 on every other row.
    """
    grid = materialize_as_parquet(build_temp_grid(observations))
    series = build_anomaly_series(grid)
    cycles = series.select("station", "cycle")
    gaps = materialize_as_parquet(
        _gaps(grid).unionByName(_find_implausible_months(grid, cycles), True)
    )
    target_months = (
        gaps.filter("months = 1")
        .groupBy("station")
        .agg(collect_list("at").alias("wanted"))
    )
    pairs = find_partner_pairs(series).join(target_months, "station", "left_semi")
    estimates = estimate_from_partners(
        col("wanted"), col("series"), col("partner_series"), min_partners
    )
    anomalies = (
        with_partner_series(
            series.join(target_months, "station"), pairs, series, lookup_join
        )
        .select("station", estimates.alias("found"))
        .select("station", inline("found"))
    )

    month_idx = col("at")
    reason = (
        when(col("months") > 1, LONG_GAP)
        .when(isnull("cycle"), SHORT_SERIES)
        .when(isnull("value"), FEW_PARTNERS)
    )
    return (
        gaps.join(cycles, "station", "left")
        .join(anomalies, ["station", "at"], "left")
        .select(
            "station",
            year_from_index(month_idx).alias("year"),
            month_from_index(month_idx).alias("month"),
            "months",
            (element_at("cycle", month_from_index(month_idx)) + col("value")).alias(
                "estimate"
            ),
            zeroifnull("partners").alias("partners"),
            "replaces",
            reason.alias("reason"),
        )
    )


def _gaps(grid: DataFrame) -> DataFrame:
    """Return ``station, at, months`` for the gaps between runs of months with a temperature."""
    next_run_start = lead("first").over(Window.partitionBy("station").orderBy("first"))
    run_end = col("last")
    gap_length = col("length")
    return (
        find_month_runs(grid, "present")
        .withColumn("length", next_run_start - run_end - 1)
        .filter(gap_length > 0)
        .withColumn(
            "months", when(gap_length > MAX_GAP_MONTHS, gap_length).otherwise(1)
        )
        .withColumn(
            "at", explode(sequence(run_end + 1, run_end + gap_length, col("months")))
        )
        .select("station", "at", "months")
    )


def _find_implausible_months(grid: DataFrame, cycles: DataFrame) -> DataFrame:
    monthly_temps = explode_grid_months(
        grid.join(cycles, "station"), ["station", "year", "cycle"], ["temp"]
    )
    return monthly_temps.filter(
        ~is_plausible(col("temp"), element_at("cycle", col("month")))
    ).select(
        "station",
        month_index().alias("at"),
        lit(1).alias("months"),
        col("temp").alias("replaces"),
    )


@job
def fill_temp_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing months of each station's temperature series from similar stations."""
    return impute_temp_gaps(read_observations(spark, data_dir))
