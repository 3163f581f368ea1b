"""Running aggregates of the update feed.

The feed can deliver updates twice or months late. Duplicates are detected using Spark's streaming
state, and there is no watermark, so the result never depends on arrival order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, month, year

from gaugebook.functions.months import MONTHS_PER_YEAR, month_index
from gaugebook.operators.reshape import explode_variants
from gaugebook.plans.upkeep.corrections import get_latest_updates
from gaugebook.registry import job
from gaugebook.schemas import MEASURES, STATION_MONTH
from gaugebook.sources.tables import read_stream
from gaugebook.storage.stores import KeyedStore
from gaugebook.streaming.stored_stream import StoredStream
from gaugebook.workspace import materialize, make_run_path

BACKDATED_MONTHS = 2


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives (update mode).

    Streaming ``dropDuplicates`` would shuffle every duplicate of a row to the same task, whereas
    an aggregation combines them map-side. A row is new if it occurs only in the current batch.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def live_coverage(updates_df: DataFrame, path: str) -> StoredStream:
    """Maintain ``coverage``: distinct update count, first year and last issue time per station."""
    new_updates_df = deduplicate_stream(
        updates_df.select("update_id", "station", "year", "issued_at")
    )
    increments_df = new_updates_df.selectExpr(
        "station",
        "1L AS measures",
        "year AS online_since",
        "issued_at AS last_issued_at",
    )
    agg_funcs = {"measures": F.sum, "online_since": F.min, "last_issued_at": F.max}
    return _aggregate_stream_by_key(
        increments_df, "station", agg_funcs, path, "coverage"
    )


def live_daily_volume(updates_df: DataFrame, path: str) -> StoredStream:
    """Maintain ``days``: counts of updates, distinct stations and backdated updates per issue date.

    A per-day set of stations would grow without bound. Instead, each update is exploded into two
    events, one for the update and one for its station and day, which are deduplicated and counted.
    """
    issue_month_index = year("issued_at") * MONTHS_PER_YEAR + month("issued_at") - 1
    is_backdated = issue_month_index - month_index() >= BACKDATED_MONTHS
    events_df = explode_variants(
        updates_df.withColumn("issue_date", col("issued_at").cast("date")),
        ["issue_date"],
        [
            {
                "update_id": col("update_id"),
                "sender": lit(None),
                "backdated": is_backdated,
            },
            {"update_id": lit(None), "sender": col("station"), "backdated": lit(False)},
        ],
    )
    increments_df = deduplicate_stream(events_df).selectExpr(
        "issue_date",
        "bigint(update_id IS NOT NULL) AS updates",
        "bigint(sender IS NOT NULL) AS stations",
        "bigint(backdated) AS backdated",
    )
    agg_funcs = {"updates": F.sum, "stations": F.sum, "backdated": F.sum}
    return _aggregate_stream_by_key(
        increments_df, "issue_date", agg_funcs, path, "days"
    )


def live_observations(updates_df: DataFrame, path: str) -> StoredStream:
    """Maintain ``latest``: the last issued update per station-month, in any arrival order."""
    latest_df = get_latest_updates(updates_df).select(
        *STATION_MONTH, "update_id", "issued_at", *MEASURES
    )
    store = KeyedStore(
        updates_df.sparkSession, path, {"latest": latest_df.schema}, STATION_MONTH
    )
    return StoredStream(
        latest_df, store, lambda batch_df: store.upsert({"latest": batch_df}), "update"
    )


def _aggregate_stream_by_key(
    increments_df: DataFrame,
    key: str,
    agg_funcs: dict[str, Callable[[str], Column]],
    path: str,
    table_name: str,
) -> StoredStream:
    """Aggregate a stream into one stored row per key, applying ``agg_funcs`` to each column."""
    store = KeyedStore(
        increments_df.sparkSession, path, {table_name: increments_df.schema}, [key]
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            *[func(name).alias(name) for name, func in agg_funcs.items()]
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        totals_df = aggregate(batch_df)
        if store.commits():
            totals_df = materialize(totals_df)
            totals_df = aggregate(
                totals_df.unionByName(store.read_keys(totals_df)[table_name])
            )
        store.upsert({table_name: totals_df})

    return StoredStream(increments_df, store, upsert_batch, "update")


@job
def stream_station_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each station's update count, first year and last issue time."""
    updates_df = read_stream(spark, data_dir, "observation_updates")
    stream = live_coverage(
        updates_df, output_dir or make_run_path(spark, "live-coverage")
    )
    return stream.catch_up().read("coverage")


@job
def stream_latest_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a table of the last issued update for each station-month."""
    updates_df = read_stream(spark, data_dir, "observation_updates")
    stream = live_observations(
        updates_df, output_dir or make_run_path(spark, "live-observations")
    )
    return stream.catch_up().read("latest")


@job
def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track feed volume by issue date, updating earlier dates when late data arrives."""
    updates_df = read_stream(spark, data_dir, "observation_updates")
    stream = live_daily_volume(
        updates_df, output_dir or make_run_path(spark, "live-volume")
    )
    return stream.catch_up().read("days")
