"""Batch processing of the update feed, which contains new months and corrections.

A station-month may be updated many times. Updates are ordered by ``issued_at`` and then
``update_id``, never by arrival time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampNTZType

from gaugebook.functions.readings import readings
from gaugebook.operators.versions import build_version_history
from gaugebook.registry import job
from gaugebook.schemas import (
    MEASURES,
    OBSERVATIONS_SCHEMA,
    STATION_MONTH,
    extend_schema,
    nullable_fields,
    required_fields,
)
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.storage.stores import KeyedStore, TableStore
from gaugebook.workspace import materialize, make_run_path

UPDATE_ORDER_COLUMNS = ("issued_at", "update_id")
MERGED_OBSERVATIONS_SCHEMA = extend_schema(
    OBSERVATIONS_SCHEMA, update_id=LongType(), issued_at=TimestampNTZType()
)
REVISIONS_SCHEMA = StructType(
    [OBSERVATIONS_SCHEMA[name] for name in STATION_MONTH]
    + required_fields(
        version=IntegerType(), update_id=LongType(), valid_from=TimestampNTZType()
    )
    + nullable_fields(valid_to=TimestampNTZType())
    + [OBSERVATIONS_SCHEMA[name] for name in MEASURES]
)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each station-month, with missing measures set to null.

    Uses an aggregation, which combines rows before the shuffle and also works on streams.
    """
    latest_update = F.max(struct(*UPDATE_ORDER_COLUMNS, *MEASURES))
    return (
        updates.groupBy(*STATION_MONTH)
        .agg(latest_update.alias("latest"))
        .select(*STATION_MONTH, "latest.*")
        .withColumns(readings())
    )


def open_observation_store(spark: SparkSession, path: str) -> KeyedStore:
    """Open a store with an ``observations`` table, keyed by station-month for upserts."""
    return KeyedStore(
        spark, path, {"observations": MERGED_OBSERVATIONS_SCHEMA}, keys=STATION_MONTH
    )


def overwrite_observations(store: KeyedStore, observations: DataFrame) -> None:
    """Overwrite the store with ``observations``, setting the update metadata columns to null."""
    null_metadata = {
        name: lit(None).cast(MERGED_OBSERVATIONS_SCHEMA[name].dataType)
        for name in UPDATE_ORDER_COLUMNS
    }
    store.overwrite(
        {"observations": observations.withColumns(readings() | null_metadata)}
    )


def merge_updates(store: KeyedStore, updates: DataFrame) -> None:
    """Upsert the latest update for each station-month, replacing all stored rows for that key.

    Updates no newer than the one already merged are ignored, so batches can be replayed or arrive
    out of order. Only the applied updates are written; the stored table is not rewritten.
    """
    update_order = struct(*UPDATE_ORDER_COLUMNS)
    applied_updates = (
        store.read("observations")
        .filter(isnotnull("update_id"))
        .select(*STATION_MONTH, update_order.alias("merged"))
    )
    new_updates = materialize(
        get_latest_updates(updates)
        .join(applied_updates, list(STATION_MONTH), "left")
        .filter(isnull("merged") | (update_order > col("merged")))
    )
    if not new_updates.isEmpty():
        store.upsert({"observations": new_updates})


def revisions(updates: DataFrame) -> DataFrame:
    """Return every version of each station-month with its validity interval (SCD Type 2).

    An update with the same measures as the previous one does not create a new version.
    """
    normalized_updates = updates.withColumns(readings())
    history = build_version_history(
        normalized_updates, STATION_MONTH, *UPDATE_ORDER_COLUMNS, MEASURES
    )
    return history.withColumnRenamed("issued_at", "valid_from").select(
        *REVISIONS_SCHEMA.names
    )


@job
def upsert_observation_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the store from the archive if needed, then upsert the update feed into it."""
    store = open_observation_store(
        spark, output_dir or make_run_path(spark, "observations")
    )
    if not store.commits():
        overwrite_observations(store, read_observations(spark, data_dir))
    merge_updates(store, read_table(spark, data_dir, "observation_updates"))
    return store.read("observations").drop("issued_at")


@job
def observation_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each station-month to support point-in-time queries."""
    store = TableStore(
        spark,
        output_dir or make_run_path(spark, "revisions"),
        {"history": REVISIONS_SCHEMA},
    )
    store.overwrite(
        {"history": revisions(read_table(spark, data_dir, "observation_updates"))}
    )
    return store.read("history")
