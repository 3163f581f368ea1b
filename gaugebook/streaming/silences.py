"""Detect stations that stop issuing updates.

The store holds each station's activity spans rather than the gaps between them. Spans only grow
and merge, so a late or duplicate update is just another span to merge, and a station's row count
grows only with its number of gaps.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, isnotnull, lead, lit, timestamp_diff
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from gaugebook.operators.spans import merge_spans
from gaugebook.registry import job
from gaugebook.schemas import nullable_fields, required_fields
from gaugebook.sources.tables import read_stream
from gaugebook.storage.stores import KeyedStore
from gaugebook.streaming.stored_stream import StoredStream
from gaugebook.workspace import materialize, make_run_path

MAX_ACTIVITY_GAP = timedelta(days=45)
ACTIVITY_SPANS = StructType(
    required_fields(
        station=StringType(), first=TimestampNTZType(), last=TimestampNTZType()
    )
    + nullable_fields(resumed=TimestampNTZType())
)


def live_activity(
    updates_df: DataFrame, path: str, max_gap: timedelta = MAX_ACTIVITY_GAP
) -> StoredStream:
    """Maintain ``activity``: each station's spans of updates with no gap longer than ``max_gap``.

    ``first`` and ``last`` are a span's earliest and latest issue times. ``resumed`` is the start
    of the next span, or null if there is none.
    """
    store = KeyedStore(
        updates_df.sparkSession, path, {"activity": ACTIVITY_SPANS}, keys=["station"]
    )
    # A bucket of max_gap / 2 cannot contain a reportable gap, so only its min and max times matter.
    epoch_seconds = timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), "issued_at"
    )
    time_bucket = floor(epoch_seconds / (max_gap.total_seconds() / 2))
    next_span_start = lead("first").over(Window.partitionBy("station").orderBy("first"))

    def upsert_batch(batch_df: DataFrame) -> None:
        buckets_df = batch_df.groupBy("station", time_bucket).agg(
            F.min("issued_at").alias("first"), F.max("issued_at").alias("last")
        )
        spans_df = buckets_df.select("station", "first", "last")
        if store.commits():
            spans_df = materialize(spans_df)
            spans_df = spans_df.unionByName(
                store.read_keys(spans_df)["activity"].drop("resumed")
            )
        merged_df = merge_spans(spans_df, ["station"], lit(max_gap))
        store.upsert({"activity": merged_df.withColumn("resumed", next_span_start)})

    return StoredStream(updates_df.select("station", "issued_at"), store, upsert_batch)


def find_activity_gaps(
    activity_df: DataFrame, max_gap: timedelta = MAX_ACTIVITY_GAP
) -> DataFrame:
    """Return the gaps between activity spans, plus ongoing gaps with a null ``silent_until``.

    Ongoing gaps are measured against the latest issue time of any station, not wall-clock time.
    """
    max_event_time = activity_df.agg(F.max("last")).scalar()
    exceeds_max_gap = max_event_time - col("last") > lit(max_gap)
    return activity_df.filter(isnotnull("resumed") | exceeds_max_gap).select(
        "station",
        col("last").alias("silent_from"),
        col("resumed").alias("silent_until"),
    )


@job
def stream_station_silences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect stations with no updates for more than 45 days, and whether they resumed."""
    updates_df = read_stream(spark, data_dir, "observation_updates")
    stream = live_activity(
        updates_df, output_dir or make_run_path(spark, "live-activity")
    )
    return find_activity_gaps(stream.catch_up().read("activity"))
