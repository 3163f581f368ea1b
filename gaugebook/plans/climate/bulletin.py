"""Monthly bulletin comparing each month in the update feed with its station's history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from gaugebook.functions.months import MONTHS_PER_YEAR, explode_months
from gaugebook.functions.readings import midpoint_temp, readings
from gaugebook.functions.vectors import array_sum, elementwise
from gaugebook.operators.joins import (
    ARCHIVE_BROADCAST_FACTOR,
    broadcast_join,
    fits_broadcast,
)
from gaugebook.operators.reshape import explode_variants
from gaugebook.operators.year_grid import build_year_grid
from gaugebook.plans.climate.normals import BASE_PERIOD, MIN_YEARS_FOR_ANOMALIES
from gaugebook.plans.upkeep.corrections import get_latest_updates
from gaugebook.registry import job
from gaugebook.schemas import STATION_MONTH
from gaugebook.sizing import tasks_sized_for
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.storage.stores import publish_tables
from gaugebook.workspace import materialize, make_run_path, materialize_as_parquet

BULLETIN_MEASURES = ("rain", "sun", "temp")
# Means within this tolerance differ only by floating-point summation order and count as ties.
TIE_TOLERANCE = 1e-9


def bulletin(
    observations: DataFrame,
    updates: DataFrame,
    period: tuple[int, int] = BASE_PERIOD,
    min_years: int = MIN_YEARS_FOR_ANOMALIES,
) -> DataFrame:
    """Compare each updated month's rain, sunshine and midpoint temperature with station history.

    ``departure`` is the difference from the station's ``normal`` for that calendar month, which
    requires at least ``min_years`` of data. ``high_rank`` and ``low_rank`` are relative to the
    ``earlier_years`` with a value, so rank 1 is a new or tied record. Updates are applied to the
    history before the comparison.
    """
    year, value = col("year"), col("value")
    base_values = F.filter("years", lambda entry: entry["year"].between(*period))[
        "value"
    ]
    normal = when(
        size(base_values) >= min_years,
        try_divide(array_sum(base_values), size(base_values)),
    )
    series = _collect_updated_series(
        _build_corrected_grid(observations, updates)
    ).withColumn("normal", normal)
    prior_values = F.filter("years", lambda entry: entry["year"] < year)["value"]
    higher_values = F.filter(prior_values, lambda prior: prior - value > TIE_TOLERANCE)
    lower_values = F.filter(prior_values, lambda prior: value - prior > TIE_TOLERANCE)
    return series.select(
        "*", inline(F.filter("years", lambda entry: entry["is_updated"]))
    ).select(
        *STATION_MONTH,
        "measure",
        "value",
        "normal",
        (value - col("normal")).alias("departure"),
        size(prior_values).alias("earlier_years"),
        (size(higher_values) + 1).alias("high_rank"),
        (size(lower_values) + 1).alias("low_rank"),
    )


def _build_corrected_grid(observations: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates into the measures' year grid and add a bitmask of the ``updated`` months.

    Stations without updates are filtered out only if a broadcast join can do so without shuffling
    the archive.
    """
    values = {"temp": midpoint_temp(), **readings("rain", "sun")}
    update_grid = materialize_as_parquet(
        build_year_grid(get_latest_updates(updates), "avg", **values)
    )
    updated_stations = materialize(update_grid.select("station").distinct())
    if fits_broadcast(updated_stations, ARCHIVE_BROADCAST_FACTOR):
        observations = broadcast_join(
            observations, updated_stations, ["station"], "left_semi"
        )
    archive_grid = build_year_grid(
        observations.filter(isnotnull("station")), "avg", **values
    )

    def merge_measure(name: str) -> Column:
        new_value = f"issued.{name}[{{i}}]"
        old_value = f"archived.{name}[{{i}}]"
        month_expr = f"if(getbit(issued.present, {{i}}) = 1, {new_value}, {old_value})"
        return elementwise(month_expr, MONTHS_PER_YEAR).alias(name)

    updated_mask = col("issued.present").alias("updated")
    return (
        archive_grid.alias("archived")
        .join(
            update_grid.alias("issued").hint("shuffle_hash"),
            ["station", "year"],
            "full",
        )
        .select("station", "year", updated_mask, *map(merge_measure, BULLETIN_MEASURES))
    )


def _collect_updated_series(grid: DataFrame) -> DataFrame:
    """Return ``station, month, measure, years`` for each station and calendar month with an update.

    ``years`` is an array of ``year, value, is_updated`` for the years with a non-null value. Each
    station's years are collected before exploding, since one row per month and measure would mean
    sorting 36 times as many rows.
    """

    def build_yearly_series(measure: str) -> Column:
        is_updated = "getbit(y.updated, month - 1) <=> 1 AS is_updated"
        entry = f"struct(y.year AS year, y.{measure}[month - 1] AS value, {is_updated})"
        return expr(
            f"filter(transform(packed, y -> {entry}), y -> y.value IS NOT NULL)"
        )

    updated_months = (
        grid.repartition("station")
        .groupBy("station")
        .agg(
            bit_or("updated").alias("ever_updated"),
            collect_list(struct("year", "updated", *BULLETIN_MEASURES)).alias("packed"),
        )
        .withColumn("packed", sort_array("packed"))
        .withColumn("month", explode_months())
        .filter("getbit(ever_updated, month - 1) = 1")
    )
    measures = (
        {"measure": lit(name), "years": build_yearly_series(name)}
        for name in BULLETIN_MEASURES
    )
    return explode_variants(updated_months, ["station", "month"], measures)


@job
def monthly_climate_bulletin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each reported month's departure from normal and its rank among earlier years."""
    observations = read_observations(spark, data_dir)
    updates = read_table(spark, data_dir, "observation_updates")
    path = output_dir or make_run_path(spark, "bulletin")
    with tasks_sized_for(observations, updates):
        return publish_tables({"bulletin": bulletin(observations, updates)}, path).read(
            "bulletin"
        )
