"""Consolidate all loads and corrections into an archive with one record per station-month.

Source priority, highest first: update feed, station files, delivered lines, old archive. Within a
source, the latest update or line is kept. The old archive has no ordering, so its row with the
most non-null measures is kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, isnotnull, lit, struct
from pyspark.sql.types import BooleanType, LongType, StringType

from gaugebook.functions.months import is_calendar_month
from gaugebook.functions.readings import readings
from gaugebook.operators.joins import split_hot_keys
from gaugebook.operators.reshape import union_all
from gaugebook.plans.ingest.parsing import (
    extract_data_lines,
    extract_delivered_data_lines,
    is_accepted,
    parse_lines,
)
from gaugebook.plans.ingest.status import catalog_downloads
from gaugebook.registry import job
from gaugebook.schemas import (
    MEASURES,
    OBSERVATIONS_SCHEMA,
    RECORD_COLUMNS,
    REJECTED_LINES_SCHEMA,
    STATION_MONTH,
    extend_schema,
)
from gaugebook.sizing import tasks_sized_for
from gaugebook.sources.tables import read_for_parsing, read_observations, read_table
from gaugebook.storage.stores import TableStore
from gaugebook.workspace import make_run_path, materialize_as_parquet

# Ordered from lowest to highest priority.
SOURCES = ("archive", "lines", "file", "update")
CONSOLIDATED_SCHEMAS = {
    "archive": extend_schema(
        OBSERVATIONS_SCHEMA,
        source=StringType(),
        candidates=LongType(),
        disputed=BooleanType(),
    ),
    "set_aside": extend_schema(OBSERVATIONS_SCHEMA, source=StringType()),
    "rejects": extend_schema(REJECTED_LINES_SCHEMA, source=StringType()),
}


def consolidate(
    archive: DataFrame,
    lines: DataFrame,
    downloads: DataFrame,
    updates: DataFrame,
    path: str,
) -> TableStore:
    """Write the consolidated ``archive`` and its quarantine tables, overwriting any previous run.

    Each record includes its ``source`` and number of ``candidates``, and is flagged ``disputed``
    if any two candidates differ. Candidates with an invalid month go to ``set_aside``, and invalid
    lines go to ``rejects``.
    """
    source_lines = {
        "file": extract_data_lines(downloads),
        "lines": extract_delivered_data_lines(lines),
    }
    parsed = materialize_as_parquet(
        parse_lines(
            union_all(
                df.withColumn("source", lit(source))
                for source, df in source_lines.items()
            )
        )
    )
    non_null_count = sum(isnotnull(measure).cast("bigint") for measure in MEASURES)
    with tasks_sized_for(updates):
        distinct_updates = materialize_as_parquet(updates.distinct())
    candidates = union_all(
        [
            _build_candidates(archive, lit("archive"), non_null_count),
            _build_candidates(
                parsed.filter(is_accepted()), col("source"), col("line_no")
            ),
            _build_candidates(
                distinct_updates, lit("update"), col("update_id"), col("issued_at")
            ),
        ]
    )
    store = TableStore(archive.sparkSession, path, CONSOLIDATED_SCHEMAS)
    with tasks_sized_for(archive, parsed, updates):
        store.overwrite(
            {
                "archive": _deduplicate_candidates(
                    candidates.filter(is_calendar_month())
                ),
                "set_aside": candidates.filter(~is_calendar_month()).hint("rebalance"),
                "rejects": parsed.filter(~is_accepted()).hint("rebalance"),
            }
        )
    return store


def _build_candidates(
    records: DataFrame,
    source: Column,
    sort_key: Column,
    issued_at: Column | None = None,
) -> DataFrame:
    return records.withColumns(readings()).select(
        *RECORD_COLUMNS,
        source.alias("source"),
        lit(issued_at).cast("timestamp_ntz").alias("issued_at"),
        sort_key.alias("order"),
    )


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Return the highest-priority candidate for each station-month.

    Most months have a single candidate, which is half the size of a partial aggregate. Regular
    stations are therefore shuffled as raw rows, and only hot keys (station names with many
    candidates) are partially aggregated before the shuffle.
    """
    regular_rows, hot_key_rows = split_hot_keys(candidates, ["station"])
    return union_all(
        map(_select_best_per_month, [regular_rows.repartition("station"), hot_key_rows])
    )


def _select_best_per_month(candidates: DataFrame) -> DataFrame:
    source_priority = array_position(lit(list(SOURCES)), col("source"))
    ranking_key = struct(
        source_priority.alias("trust"), "issued_at", "order", *MEASURES, "source"
    )
    measures = struct(*MEASURES)
    return (
        candidates.groupBy(*STATION_MONTH)
        .agg(
            F.max(ranking_key).alias("winner"),
            count("*").alias("candidates"),
            (F.min(measures) < F.max(measures)).alias("disputed"),
        )
        .select(*STATION_MONTH, "winner.*", "candidates", "disputed")
    )


@job
def consolidate_station_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per station-month, taken from the highest-priority source that has one."""
    table_names = ("station_refetches", "station_files")
    downloads_newest_first = [
        read_for_parsing(spark, data_dir, name) for name in table_names
    ]
    stations = union_all(
        df.select("station") for df in downloads_newest_first
    ).distinct()
    return consolidate(
        read_observations(spark, data_dir),
        read_table(spark, data_dir, "station_lines"),
        catalog_downloads(stations, *downloads_newest_first),
        read_table(spark, data_dir, "observation_updates"),
        output_dir or make_run_path(spark, "consolidated"),
    ).read("archive")
