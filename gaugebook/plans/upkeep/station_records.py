"""Incrementally maintain a table of each station's rain and sunshine extremes.

A correction can lower a maximum as well as raise it, so each extreme is stored with one month in
which it occurred. Unless that month is corrected, the extreme is either unchanged or exceeded, and
the station's history is not needed. Otherwise it is recomputed from the archive and all applied
updates, which are committed together with the extremes and the change log.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    equal_null,
    isnull,
    lit,
    shiftleft,
    struct,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from gaugebook.functions.readings import readings
from gaugebook.operators.extremes import max_and_min_extremes
from gaugebook.operators.joins import lookup_join
from gaugebook.operators.reshape import explode_variants, union_all
from gaugebook.plans.upkeep.corrections import UPDATE_ORDER_COLUMNS, get_latest_updates
from gaugebook.registry import job
from gaugebook.schemas import (
    CATALOG_SCHEMA,
    RAIN_AND_SUN,
    STATION_MONTH,
    UPDATES_SCHEMA,
    extend_schema,
)
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.storage.stores import KeyedStore, Tables
from gaugebook.workspace import materialize, make_run_path

EXTREMES = {extreme.name: extreme for extreme in max_and_min_extremes(*RAIN_AND_SUN)}
STATION_EXTREMES_SCHEMA = extend_schema(
    CATALOG_SCHEMA,
    **{name: DoubleType() for name in EXTREMES},
    **{f"{name}_month": LongType() for name in EXTREMES},
)
APPLIED_UPDATES_SCHEMA = StructType(
    [
        UPDATES_SCHEMA[name]
        for name in STATION_MONTH + UPDATE_ORDER_COLUMNS + RAIN_AND_SUN
    ]
)
CHANGES_SCHEMA = extend_schema(
    CATALOG_SCHEMA,
    measure=StringType(),
    direction=StringType(),
    old_value=DoubleType(),
    new_value=DoubleType(),
    refresh=IntegerType(),
)


def open_extremes_store(spark: SparkSession, path: str) -> KeyedStore:
    """Open the store of per-station ``extremes``, applied updates (``issues``) and ``changes``."""
    schemas = {
        "extremes": STATION_EXTREMES_SCHEMA,
        "issues": APPLIED_UPDATES_SCHEMA,
        "changes": CHANGES_SCHEMA,
    }
    return KeyedStore(spark, path, schemas, keys=["station"])


def compute_station_extremes(observations: DataFrame) -> DataFrame:
    """Return the four extremes per station, each with the key of one month in which it occurred."""
    return _aggregate_station_extremes(_as_candidates(observations))


def refresh_extremes(
    store: KeyedStore, archive: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply a batch of updates to the stored extremes and return the latest refresh's changes.

    ``archive`` must be the same uncorrected table on every call; its extremes initialize an empty
    store. Updates no newer than the one already applied are ignored, so batches can be replayed or
    arrive out of order. A batch with no new updates commits nothing and returns the previous
    refresh's changes.
    """
    if not store.commits():
        store.overwrite(
            store.read_all() | {"extremes": compute_station_extremes(archive)}
        )
    incoming_updates = materialize(
        get_latest_updates(updates).select(*APPLIED_UPDATES_SCHEMA.names)
    )
    update_order = struct(*UPDATE_ORDER_COLUMNS)
    applied_updates = store.read_keys(incoming_updates)["issues"].select(
        *STATION_MONTH, update_order.alias("applied")
    )
    new_updates = materialize(
        incoming_updates.join(applied_updates, list(STATION_MONTH), "left")
        .filter(isnull("applied") | (update_order > col("applied")))
        .drop("applied")
    )
    if not new_updates.isEmpty():
        store.upsert(
            _build_refreshed_tables(
                store.read_keys(new_updates), archive, new_updates, store.next_number()
            )
        )
    return (
        store.read("changes")
        .filter(col("refresh") == store.next_number() - 1)
        .drop("refresh")
    )


def _build_refreshed_tables(
    stored: Tables, archive: DataFrame, new_updates: DataFrame, refresh_id: int
) -> Tables:
    """Build the tables to upsert for the stations in ``new_updates``."""
    retained_updates = stored["issues"].join(
        new_updates, list(STATION_MONTH), "left_anti"
    )
    merged_updates = materialize(retained_updates.unionByName(new_updates))
    extreme_months = array(*[f"{name}_month" for name in EXTREMES])
    stations = materialize(
        new_updates.join(stored["extremes"], "station")
        .groupBy("station")
        .agg(
            (count_if(array_contains(extreme_months, _month_key())) > 0).alias(
                "lost_holder"
            )
        )
    )
    candidates = [
        stored["extremes"].join(
            stations.filter("NOT lost_holder"), "station", "left_semi"
        ),
        _as_candidates(
            _get_uncorrected_observations(
                archive, stations.filter("lost_holder"), merged_updates
            )
        ),
        _as_candidates(merged_updates),
    ]
    extremes = materialize(_aggregate_station_extremes(union_all(candidates)))
    changes = _diff_extremes(stored["extremes"], extremes).withColumn(
        "refresh", lit(refresh_id)
    )
    all_changes = stored["changes"].unionByName(changes)
    return {"extremes": extremes, "issues": merged_updates, "changes": all_changes}


def _get_uncorrected_observations(
    observations: DataFrame, stations: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the observations for ``stations`` that are not superseded by ``updates``."""
    history = lookup_join(observations, stations, ["station"], "left_semi")
    corrected_keys = materialize(
        updates.select(*STATION_MONTH).join(stations, "station", "left_semi")
    )
    return lookup_join(history, corrected_keys, STATION_MONTH, "left_anti")


def _month_key() -> Column:
    """Pack year and month into one bigint key, unique for every pair of 32-bit integers."""
    return shiftleft(col("year").cast("bigint"), 32) + col("month")


def _as_candidates(records: DataFrame) -> DataFrame:
    """Project each record to the extremes schema, as a candidate for all four extremes."""
    measure_cols = readings(*RAIN_AND_SUN)
    month_key = _month_key()
    return records.select(
        "station",
        *[
            measure_cols[extreme.measure].alias(name)
            for name, extreme in EXTREMES.items()
        ],
        *[month_key.alias(f"{name}_month") for name in EXTREMES],
    )


def _aggregate_station_extremes(candidates: DataFrame) -> DataFrame:
    directions = {name: extreme.direction for name, extreme in EXTREMES.items()}
    return candidates.groupBy("station").agg(
        *[
            direction.extreme(name).alias(name)
            for name, direction in directions.items()
        ],
        *[
            direction.holder(f"{name}_month", name).alias(f"{name}_month")
            for name, direction in directions.items()
        ],
    )


def _diff_extremes(old_extremes: DataFrame, new_extremes: DataFrame) -> DataFrame:
    comparisons = (
        {
            **extreme.labels(),
            "old_value": col(f"old.{name}"),
            "new_value": col(f"new.{name}"),
        }
        for name, extreme in EXTREMES.items()
    )
    joined = new_extremes.alias("new").join(
        old_extremes.alias("old"), "station", "left"
    )
    return explode_variants(joined, ["station"], comparisons).filter(
        ~equal_null("old_value", "new_value")
    )


@job
def refresh_station_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the archive's stored extremes from the update feed and return the changes."""
    return refresh_extremes(
        open_extremes_store(spark, output_dir or make_run_path(spark, "extremes")),
        read_observations(spark, data_dir),
        read_table(spark, data_dir, "observation_updates"),
    )
