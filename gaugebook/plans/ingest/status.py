"""Per-station load status and the completeness gate for reports.

A single missing station can silently invalidate extremes computed across all stations, so
reports only run on a complete load.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from gaugebook.operators.joins import ARCHIVE_BROADCAST_FACTOR, broadcast_limit
from gaugebook.operators.reshape import explode_variants, union_all
from gaugebook.plans.ingest.parsing import (
    NO_TEXT_ERROR,
    is_accepted,
    is_readable,
    parse_downloads,
)
from gaugebook.registry import job
from gaugebook.schemas import DOWNLOADS_SCHEMA, LOAD_STATUS_SCHEMA, required_fields
from gaugebook.sources.tables import read_for_parsing, read_table, repartition_if_small
from gaugebook.storage.stores import TableStore
from gaugebook.workspace import materialize, make_run_path

logger = logging.getLogger(__name__)

_MAX_STATIONS_IN_MESSAGE = 20
_BYTES_PER_ROW = 16
_STATIONS_BY_STAGE_SCHEMA = StructType(
    required_fields(stage=StringType(), station=StringType())
)
GATE_SCHEMAS = {
    "verdicts": StructType(
        required_fields(
            stage=StringType(),
            n_stations=LongType(),
            n_failed=LongType(),
            ok=BooleanType(),
        )
    ),
    "failed": _STATIONS_BY_STAGE_SCHEMA,
    "released": _STATIONS_BY_STAGE_SCHEMA,
}


class IncompleteLoadError(RuntimeError):
    """Raised when catalog stations fail to load. ``failed`` holds all of their status rows."""

    def __init__(self, failed: DataFrame):
        self.failed = failed
        first_failures = failed.orderBy("station").take(_MAX_STATIONS_IN_MESSAGE)
        reasons = ", ".join(f"{row.station} ({row.error})" for row in first_failures)
        super().__init__(
            f"{failed.count()} station(s) did not load, starting with: {reasons}"
        )


def catalog_downloads(
    catalog: DataFrame, *downloads: DataFrame, spread: bool = False
) -> DataFrame:
    """Return exactly one row per catalog station: its first readable download, or its last error.

    A station that was never downloaded has null text and error. Downloads are selected using
    metadata only, then each table is filtered to avoid shuffling the file contents. A station
    appears at most once per table, so there is no key skew.

    With ``spread``, a first download too small to use all cores is repartitioned for parsing,
    after the selection has been made.
    """
    attempts = union_all(
        table.select(
            "station", lit(index).alias("source"), is_readable().alias("ok"), "error"
        )
        for index, table in enumerate(downloads)
    )
    # Catalog rows have a null source, so this aggregation also replaces a join with the catalog.
    stations = materialize(
        attempts.unionByName(catalog.select("station"), allowMissingColumns=True)
        .groupBy("station")
        .agg(
            expr("bool_or(source IS NULL) AS listed"),
            expr("collect_list(if(ok, source, NULL)) AS readable_in"),
            expr("max_by(error, source) AS error"),
        )
        .withColumn("chosen", expr("if(listed, array_min(readable_in), NULL)"))
    )
    if spread:
        downloads = (repartition_if_small(downloads[0]), *downloads[1:])
    failed = stations.filter("listed AND chosen IS NULL").withColumn("text", lit(None))
    parts = [*_filter_downloads_by_station(downloads, stations), failed]
    return union_all(part.select(*DOWNLOADS_SCHEMA.names) for part in parts)


def _filter_downloads_by_station(
    downloads: Sequence[DataFrame], stations: DataFrame
) -> Iterator[DataFrame]:
    """Filter each table with a semi join or an anti join, whichever needs the smaller key set.

    The key set is usually small: nearly all rows of a first download are selected, and either few
    or nearly all of a retry. File contents are shuffled only if the keys are too large to broadcast.
    """
    predicates_by_source = []
    for index in range(len(downloads)):
        is_selected = f"chosen <=> {index}"
        is_excluded = f"array_contains(readable_in, {index}) AND NOT {is_selected}"
        predicates_by_source.append({"semi": is_selected, "anti": is_excluded})

    def estimate_key_bytes(predicate: str) -> Column:
        return expr(
            f"sum(octet_length(station) + {_BYTES_PER_ROW}) FILTER (WHERE {predicate})"
        )

    sizes_by_source = stations.agg(
        *[
            struct(*[estimate_key_bytes(p).alias(how) for how, p in preds.items()])
            for preds in predicates_by_source
        ]
    ).first()
    limit = ARCHIVE_BROADCAST_FACTOR * broadcast_limit(stations.sparkSession)
    for table, preds, sizes in zip(downloads, predicates_by_source, sizes_by_source):
        min_bytes, how = min((sizes[how] or 0, how) for how in preds)
        join_keys = stations.filter(preds[how]).select("station")
        join_hint = "broadcast" if min_bytes <= limit else "shuffle_hash"
        yield table.filter(is_readable()).join(
            join_keys.hint(join_hint), "station", how
        )


def catalog_status(catalog: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each catalog station's load status. Only counts are shuffled, not file contents."""
    load_status = compute_load_status(parse_downloads(downloads))
    joined = catalog.select("station").join(load_status, "station", "left")
    error = when(isnull("ok"), NO_TEXT_ERROR).otherwise(col("error"))
    return joined.withColumn("error", error).fillna(
        {"ok": False, "n_rows": 0, "n_rejected": 0}
    )


def compute_load_status(parsed: DataFrame) -> DataFrame:
    """Compute each station's load status from the output of ``parse_downloads``.

    A station fails only if its download failed. Rejected lines and files without data are allowed.
    """
    return (
        parsed.groupBy("station", "error")
        .agg(
            count_if(is_accepted()).alias("n_rows"), count("reason").alias("n_rejected")
        )
        .withColumn("ok", isnull("error"))
        .select(*LOAD_STATUS_SCHEMA.names)
    )


def require_all_loaded(status: DataFrame) -> None:
    """Log the totals of a load, and raise :class:`IncompleteLoadError` if any station failed."""
    n_loaded, n_stations, n_records, n_rejected = status.agg(
        count_if("ok"), count("*"), F.sum("n_rows"), F.sum("n_rejected")
    ).first()
    logger.info(
        "Loaded %d of %d stations, with %d records",
        n_loaded,
        n_stations,
        n_records or 0,
    )
    if n_rejected:
        logger.warning(
            "%d line(s) were rejected, and are listed in the load's rejects", n_rejected
        )
    if n_loaded < n_stations:
        raise IncompleteLoadError(status.filter("NOT ok"))


def run_gate(
    catalog: DataFrame, stages: Mapping[str, DataFrame], path: str
) -> TableStore:
    """Check load completeness after each download stage, without parsing any files.

    Writes ``verdicts``, with one row per stage, and ``failed``, the stations still missing
    after each stage. ``released`` maps each station to the stage whose file reports should
    read; it is empty unless every catalog station has loaded by the final stage.
    """
    successes = union_all(
        downloads.filter(is_readable()).select("station", lit(index).alias("loaded_at"))
        for index, downloads in enumerate(stages.values())
    )
    first_success = successes.groupBy("station").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    stations = materialize(catalog.join(first_success, "station", "left"))

    loaded_at = coalesce("loaded_at", lit(len(stages)))
    missing_after = {stage: loaded_at > index for index, stage in enumerate(stages)}
    totals = stations.agg(
        count("*").alias("n_stations"),
        array(*map(count_if, missing_after.values())).alias("missing"),
    )
    verdicts = explode_variants(
        totals,
        ["n_stations"],
        (
            {"stage": lit(name), "n_failed": get("missing", i)}
            for i, name in enumerate(stages)
        ),
    ).withColumn("ok", col("n_failed") == 0)
    failed = explode_variants(
        stations,
        ["station"],
        (
            {"stage": lit(name), "missing": is_missing}
            for name, is_missing in missing_after.items()
        ),
    ).filter("missing")
    released = stations.withColumn("stage", get(lit(list(stages)), "loaded_at"))
    if not stations.filter(isnull("loaded_at")).isEmpty():
        logger.warning(
            "The load is held back; the stations that failed are listed in %s", path
        )
        released = released.limit(0)

    store = TableStore(catalog.sparkSession, path, GATE_SCHEMAS)
    store.overwrite({"verdicts": verdicts, "failed": failed, "released": released})
    return store


def get_released_downloads(
    gate_store: TableStore, stages: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the downloads released by :func:`run_gate`: one per catalog station, or none at all."""
    staged = union_all(
        downloads.withColumn("stage", lit(stage)) for stage, downloads in stages.items()
    )
    return staged.join(
        gate_store.read("released"), ["station", "stage"], "left_semi"
    ).drop("stage")


@job
def station_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each catalog station's load status, with accepted and rejected line counts."""
    catalog = read_table(spark, data_dir, "station_catalog")
    return catalog_status(catalog, read_for_parsing(spark, data_dir, "station_files"))


@job
def load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether reports can run after the first download and after the retries."""
    stages = {
        "first": read_table(spark, data_dir, "station_files"),
        "retried": read_table(spark, data_dir, "station_refetches"),
    }
    catalog = read_table(spark, data_dir, "station_catalog")
    return run_gate(catalog, stages, output_dir or make_run_path(spark, "gate")).read(
        "verdicts"
    )
