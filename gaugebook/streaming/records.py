"""Monitor the update feed for rain and sunshine extremes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from gaugebook.functions.readings import readings
from gaugebook.operators.extremes import (
    Direction,
    max_and_min_extremes,
    labelled_extremes,
)
from gaugebook.operators.joins import choose_join_strategy, lookup_join
from gaugebook.operators.reshape import explode_variants
from gaugebook.registry import job
from gaugebook.schemas import RAIN_AND_SUN, STATION_MONTH, required_fields
from gaugebook.sources.tables import read_observations, read_stream
from gaugebook.storage.stores import KeyedStore, TableStore
from gaugebook.streaming.feed_tables import deduplicate_stream
from gaugebook.streaming.stored_stream import StoredStream
from gaugebook.workspace import materialize, make_run_path

EXTREMES = max_and_min_extremes(*RAIN_AND_SUN)
EXTREME_KEYS = ["station", "measure", "direction"]
EXTREME_HOLDERS = StructType(
    required_fields(station=StringType(), measure=StringType(), direction=StringType())
    + required_fields(
        update_id=LongType(),
        year=IntegerType(),
        month=IntegerType(),
        value=DoubleType(),
    )
)
ALERTS = StructType(
    required_fields(update_id=LongType(), measure=StringType(), direction=StringType())
    + required_fields(station=StringType(), year=IntegerType(), month=IntegerType())
    + required_fields(value=DoubleType(), stored_record=DoubleType())
)


def live_extremes(updates_df: DataFrame, path: str) -> StoredStream:
    """Maintain ``holders``: all updates with their station's max or min rain or sunshine value.

    Any number of updates can tie, so they are stored as table rows rather than in a state value.
    Each micro-batch's extremes are merged with the stored extremes of the same stations.
    """
    store = KeyedStore(
        updates_df.sparkSession, path, {"holders": EXTREME_HOLDERS}, EXTREME_KEYS
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        extremes_df = labelled_extremes(batch_df, EXTREMES, by=["station"])
        if store.commits():
            extremes_df = materialize(extremes_df)
            extremes_df = _get_tied_or_beaten_extremes(
                materialize(store.read_keys(extremes_df)["holders"]), extremes_df
            )
        store.upsert({"holders": extremes_df.distinct()})

    return StoredStream(_extract_rain_and_sun(updates_df), store, upsert_batch)


def record_alerts(
    updates_df: DataFrame, observations_df: DataFrame, path: str
) -> StoredStream:
    """Append to ``alerts`` each update outside its station's min-max range in ``observations_df``.

    The thresholds come from the archive and are never changed by updates. Redelivered updates are
    deduplicated using streaming state, so earlier alerts never need to be read.
    """
    store = TableStore(updates_df.sparkSession, path, {"alerts": ALERTS})
    archive_df = observations_df.withColumns(readings(*RAIN_AND_SUN))
    thresholds_df = materialize(
        archive_df.groupBy("station").agg(
            *[extreme.aggregate() for extreme in EXTREMES]
        )
    )
    join = choose_join_strategy(thresholds_df)
    checks = [
        {
            **extreme.labels(),
            "value": col(extreme.measure),
            "stored_record": col(extreme.name),
            "beaten": extreme.direction.beats(col(extreme.measure), col(extreme.name)),
        }
        for extreme in EXTREMES
    ]

    def append_alerts(batch_df: DataFrame) -> None:
        joined_df = join(materialize(batch_df), thresholds_df, ["station"], "inner")
        alerts_df = explode_variants(
            joined_df, ["update_id", *STATION_MONTH], checks
        ).filter("beaten")
        store.append({"alerts": alerts_df.hint("rebalance")})

    return StoredStream(
        deduplicate_stream(_extract_rain_and_sun(updates_df)),
        store,
        append_alerts,
        "update",
    )


def _extract_rain_and_sun(updates_df: DataFrame) -> DataFrame:
    measures_df = updates_df.select("update_id", *STATION_MONTH, *RAIN_AND_SUN)
    return measures_df.withColumns(readings(*RAIN_AND_SUN))


def _get_tied_or_beaten_extremes(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return all rows at the extreme, for keys where an incoming row ties or sets that extreme."""
    value = col("value")
    signed_value = when(col("direction") == Direction.MAX.value, value).otherwise(
        -value
    )
    candidates_df = (
        stored_df.withColumn("is_new", lit(False))
        .unionByName(incoming_df.withColumn("is_new", lit(True)))
        .withColumn("merit", signed_value)
    )
    changed_keys_df = (
        candidates_df.groupBy(*EXTREME_KEYS)
        .agg(
            F.max("merit").alias("merit"),
            F.max(when(col("is_new"), col("merit"))).alias("new_merit"),
        )
        .filter(col("new_merit") == col("merit"))
    )
    extremes_df = lookup_join(
        candidates_df,
        materialize(changed_keys_df),
        [*EXTREME_KEYS, "merit"],
        "left_semi",
    )
    return extremes_df.select(*EXTREME_HOLDERS.names)


@job
def stream_station_extremes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each station's reported months with the highest and lowest rain and sunshine."""
    updates_df = read_stream(spark, data_dir, "observation_updates")
    stream = live_extremes(
        updates_df, output_dir or make_run_path(spark, "live-extremes")
    )
    return stream.catch_up().read("holders")


@job
def stream_record_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever an update falls outside its station's archived min-max range."""
    updates_df = read_stream(spark, data_dir, "observation_updates")
    path = output_dir or make_run_path(spark, "alerts")
    stream = record_alerts(updates_df, read_observations(spark, data_dir), path)
    return stream.catch_up().read("alerts")
