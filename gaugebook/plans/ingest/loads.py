"""Loading station text into stored tables.

Each load parses and writes its records once and commits them atomically with the quarantined
lines. The two tables stay consistent, and an interrupted load commits neither.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, LongType, StructType

from gaugebook.functions.readings import readings
from gaugebook.operators.reshape import union_all
from gaugebook.plans.ingest.parsing import (
    LINE_FIELDS,
    extract_delivered_data_lines,
    extract_download_records,
    is_accepted,
    parse_downloads,
    parse_lines,
    select_rejects,
    split_downloads,
)
from gaugebook.plans.ingest.status import catalog_downloads, compute_load_status
from gaugebook.registry import job
from gaugebook.schemas import (
    CATALOG_SCHEMA,
    LOAD_STATUS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    REJECTED_LINES_SCHEMA,
    conform_to_schema,
    extend_schema,
    required_fields,
)
from gaugebook.sources.tables import read_for_parsing, read_observations, read_table
from gaugebook.storage.stores import TableSplit, Tables, TableStore
from gaugebook.workspace import make_run_path

LOAD_SCHEMAS = {
    "status": LOAD_STATUS_SCHEMA,
    "records": OBSERVATIONS_SCHEMA,
    "rejects": REJECTED_LINES_SCHEMA,
}
RESUMABLE_LOAD_SCHEMAS = {
    name: extend_schema(schema, load_run=IntegerType())
    for name, schema in LOAD_SCHEMAS.items()
}
LINE_LOAD_SCHEMAS = {
    "records": StructType(
        CATALOG_SCHEMA.fields + required_fields(line_no=LongType()) + LINE_FIELDS
    ),
    "rejects": REJECTED_LINES_SCHEMA,
}


def build_load_tables(downloads: DataFrame, **extra_columns: Column) -> TableSplit:
    """Build ``status``, ``records`` and ``rejects`` so downloads are parsed and written once.

    ``extra_columns`` are added to all three tables.
    """

    def build_side_tables(parsed: DataFrame) -> Tables:
        tables = {"status": compute_load_status(parsed), **_build_reject_tables(parsed)}
        return {
            name: table.withColumns(extra_columns) for name, table in tables.items()
        }

    return TableSplit(
        parse_downloads(downloads).withColumns(extra_columns),
        "records",
        is_accepted(),
        build_side_tables,
    )


def load_downloads(downloads: DataFrame, path: str) -> TableStore:
    """Write the status, records and rejects for ``downloads``, overwriting any previous load."""
    store = TableStore(downloads.sparkSession, path, LOAD_SCHEMAS)
    store.overwrite(build_load_tables(downloads))
    return store


def load_delivered_lines(lines: DataFrame, path: str) -> TableStore:
    """Write the records and rejects parsed from numbered lines, overwriting any previous load."""
    store = TableStore(lines.sparkSession, path, LINE_LOAD_SCHEMAS)
    parsed = parse_lines(extract_delivered_data_lines(lines))
    store.overwrite(TableSplit(parsed, "records", is_accepted(), _build_reject_tables))
    return store


def load_missing_stations(
    catalog: DataFrame, downloads: DataFrame, path: str
) -> TableStore:
    """Incrementally load catalog stations that have no successful load in the status table.

    Each row is tagged with the 1-based ``load_run`` that wrote it, so ``status`` holds the attempt
    history per station. A run with no new ``(station, error)`` outcomes writes nothing.
    """
    store = TableStore(catalog.sparkSession, path, RESUMABLE_LOAD_SCHEMAS)
    history = store.read("status")
    attempts = catalog_downloads(
        catalog.join(history.filter("ok"), "station", "anti"), downloads
    )
    outcomes = split_downloads(attempts).select("station", "error")
    if not outcomes.subtract(history.select("station", "error")).isEmpty():
        store.append(build_load_tables(attempts, load_run=lit(store.next_number() + 1)))
    return store


def union_loads(loads: Mapping[str, DataFrame]) -> DataFrame:
    """Union loads using the observations schema, with each load's name in a ``source`` column.

    Missing measure values are normalized to null. Rows are not merged or deduplicated.
    """
    return union_all(
        conform_to_schema(records, OBSERVATIONS_SCHEMA).select(
            lit(source).alias("source"), "*"
        )
        for source, records in loads.items()
    ).withColumns(readings())


def _build_reject_tables(parsed: DataFrame) -> Tables:
    """Build the rejects table. Rejects are rare, so rebalance to avoid one small file per task."""
    return {"rejects": select_rejects(parsed).hint("rebalance")}


@job
def ingest_station_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load station files into a typed table and quarantine malformed lines."""
    downloads = read_for_parsing(spark, data_dir, "station_files")
    return load_downloads(downloads, output_dir or make_run_path(spark, "load")).read(
        "records"
    )


@job
def ingest_numbered_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load files of any size from unordered numbered lines and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "station_lines")
    return load_delivered_lines(lines, output_dir or make_run_path(spark, "load")).read(
        "records"
    )


@job
def resume_failed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the initial downloads, then backfill only the missing stations from the retries."""
    path = output_dir or make_run_path(spark, "resumed-load")
    catalog = read_table(spark, data_dir, "station_catalog")
    load_missing_stations(
        catalog, read_for_parsing(spark, data_dir, "station_files"), path
    )
    retries = read_table(spark, data_dir, "station_refetches")
    return load_missing_stations(catalog, retries, path).read("records")


@job
def union_station_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union records from the archive, station files and delivered lines, keeping duplicates."""
    lines = extract_delivered_data_lines(read_table(spark, data_dir, "station_lines"))
    return union_loads(
        {
            "observations": read_observations(spark, data_dir),
            "station_files": extract_download_records(
                read_for_parsing(spark, data_dir, "station_files")
            ),
            "station_lines": parse_lines(lines).filter(is_accepted()),
        }
    )
