"""Detect and correct artificial breaks (changepoints) in temperature series.

Moving a station or changing its thermometer shifts all its later values, while warm and cold
spells are shared with similar stations. This follows the pairwise approach of Menne and Williams,
"Homogenization of Temperature Series via Pairwise Comparisons" (2009).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from gaugebook.functions.months import (
    MONTHS_PER_YEAR,
    month_index,
    month_from_index,
    year_from_index,
)
from gaugebook.functions.vectors import array_sum
from gaugebook.operators.joins import (
    ARCHIVE_BROADCAST_FACTOR,
    broadcast_join,
    fits_broadcast,
    choose_join_strategy,
    lookup_join,
)
from gaugebook.operators.partner_series import ChangepointTest
from gaugebook.operators.year_grid import explode_grid_months, build_temp_grid
from gaugebook.plans.models.partners import (
    build_anomaly_series,
    find_partner_pairs,
    with_partner_series,
)
from gaugebook.registry import job
from gaugebook.sizing import tasks_sized_for
from gaugebook.sources.tables import read_observations
from gaugebook.workspace import materialize_as_parquet

logger = logging.getLogger(__name__)

MAX_PASSES = 12


def find_breaks(
    grid: DataFrame,
    test: ChangepointTest = ChangepointTest(),
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return ``station, breaks`` for each testable station in the output of ``build_temp_grid``.

    The first pass compares raw series. Breaks in a partner bias that comparison, so later passes
    retest a station from scratch, against adjusted partners, whenever a partner's break count
    exceeds its previous maximum. The search converges when no count does, so a break oscillating
    between two stations cannot prolong it. Logs a warning if it stops at ``max_passes`` instead.
    """
    series = build_anomaly_series(grid)
    pairs = find_partner_pairs(series)
    join_fn = choose_join_strategy(series)
    breaks_expr = test.steps(col("series"), col("partner_series"))

    def detect_breaks(
        station_series: DataFrame, station_pairs: DataFrame, partner_series: DataFrame
    ) -> DataFrame:
        stations = with_partner_series(
            station_series, station_pairs, partner_series, join_fn
        )
        return stations.select("station", breaks_expr.alias("breaks")).filter(
            isnotnull("breaks")
        )

    breaks = materialize_as_parquet(
        detect_breaks(series, pairs, series).withColumn("most_before", lit(0))
    )
    has_new_breaks = size("breaks") > col("most_before")
    n_passes = 1
    while n_unconverged := breaks.filter(has_new_breaks).count():
        if n_passes == max_passes:
            logger.warning(
                "%d station(s) still showed new jumps in pass %d",
                n_unconverged,
                n_passes,
            )
            break
        changed_partners = breaks.filter(has_new_breaks).selectExpr(
            "station AS partner"
        )
        affected_stations = lookup_join(
            pairs, changed_partners, ["partner"], "left_semi"
        ).select("station")
        retest_pairs = materialize_as_parquet(
            pairs.join(affected_stations, "station", "left_semi")
        )
        station_series, partner_series = _filter_series_for_pairs(retest_pairs, series)
        updated_breaks = detect_breaks(
            station_series,
            retest_pairs,
            _apply_break_adjustments(partner_series, breaks),
        )
        breaks = materialize_as_parquet(
            breaks.join(
                updated_breaks.withColumnRenamed("breaks", "anew"), "station", "left"
            ).select(
                "station",
                coalesce("anew", "breaks").alias("breaks"),
                greatest("most_before", size("breaks")).alias("most_before"),
            )
        )
        n_passes += 1
    return breaks.drop("most_before")


def explode_breaks(breaks: DataFrame) -> DataFrame:
    """Return one row per break: readings are offset by ``shift`` from ``year`` and ``month`` onward.

    ``score`` is the size of the shift in standard errors.
    """
    month_idx = col("at")
    return breaks.select("station", inline("breaks")).select(
        "station",
        year_from_index(month_idx).alias("year"),
        month_from_index(month_idx).alias("month"),
        "shift",
        "score",
    )


def homogenize_temps(
    observations: DataFrame, test: ChangepointTest = ChangepointTest()
) -> DataFrame:
    """Return each station's monthly ``temp``, its ``adjustment`` and their sum, ``homogenized_temp``.

    Earlier months are aligned with the latest segment, so new observations need no adjustment.
    Stations with too little data or too few partners to be ``tested`` are left unchanged.
    """
    grid = materialize_as_parquet(build_temp_grid(observations))
    grid_with_breaks = lookup_join(grid, find_breaks(grid, test), ["station"], "left")
    return (
        explode_grid_months(grid_with_breaks, ["station", "year", "breaks"], ["temp"])
        .withColumn("adjustment", _cumulative_adjustment(month_index()))
        .withColumn("homogenized_temp", col("temp") + col("adjustment"))
        .withColumn("tested", isnotnull("breaks"))
        .drop("breaks")
    )


def _filter_series_for_pairs(
    pairs: DataFrame, series: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the station and partner series for ``pairs``, unfiltered if it cannot be broadcast.

    Later passes involve few stations, so the other series are dropped before the shuffle.
    """
    if not fits_broadcast(pairs, ARCHIVE_BROADCAST_FACTOR):
        return series, series

    def filter_series_by(key_col: str) -> DataFrame:
        join_keys = pairs.select(col(key_col).alias("station")).distinct()
        return broadcast_join(series, join_keys, ["station"], "left_semi")

    return filter_series_by("station"), filter_series_by("partner")


def _apply_break_adjustments(series: DataFrame, breaks: DataFrame) -> DataFrame:
    raw_series = col("series")

    def adjust_value(value: Column, position: Column) -> Column:
        year_start = get(raw_series["starts"], year_from_index(position))
        return value + _cumulative_adjustment(year_start + position % MONTHS_PER_YEAR)

    values = transform(raw_series["values"], adjust_value)
    adjusted_series = raw_series.withField("values", values.cast("array<float>"))
    return series.join(breaks, "station", "left").select(
        "station",
        when(size("breaks") > 0, adjusted_series).otherwise(raw_series).alias("series"),
    )


def _cumulative_adjustment(at: Column) -> Column:
    """Sum the shifts of all ``breaks`` after month index ``at``."""
    later_breaks = F.filter("breaks", lambda changepoint: changepoint["at"] > at)
    return coalesce(array_sum(later_breaks["shift"]), lit(0.0))


@job
def homogenize_temp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct monthly temperatures for breaks caused by station moves and instrument changes."""
    observations = read_observations(spark, data_dir)
    with tasks_sized_for(observations):
        return homogenize_temps(observations)


@job
def temp_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month and size of each temperature break, for checking against station histories."""
    observations = read_observations(spark, data_dir)
    with tasks_sized_for(observations):
        return explode_breaks(find_breaks(build_temp_grid(observations)))
