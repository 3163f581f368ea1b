"""Process refetched station files. Each is a full snapshot in which any line may have changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, sha2
from pyspark.sql.types import BooleanType

from gaugebook.plans.ingest.loads import LOAD_SCHEMAS, build_load_tables
from gaugebook.plans.ingest.parsing import extract_download_records, is_readable
from gaugebook.registry import job
from gaugebook.schemas import RECORD_COLUMNS, extend_schema
from gaugebook.sources.tables import read_for_parsing
from gaugebook.storage.stores import KeyedStore
from gaugebook.workspace import materialize, make_run_path

REFRESHABLE_SCHEMAS = {
    name: extend_schema(schema, refreshed=BooleanType())
    for name, schema in LOAD_SCHEMAS.items()
}


def open_station_store(spark: SparkSession, path: str) -> KeyedStore:
    """Open a store of a load's status, records and rejects, keyed by station for upserts."""
    return KeyedStore(spark, path, REFRESHABLE_SCHEMAS, keys=["station"])


def replace_stations(
    store: KeyedStore, downloads: DataFrame, refreshed: bool = True
) -> None:
    """Replace all stored rows for each station with a readable download, in a single commit.

    An empty file deletes the station's records. A failed download leaves the station unchanged.
    The ``refreshed`` flag is written to the new rows.
    """
    store.upsert(
        build_load_tables(downloads.filter(is_readable()), refreshed=lit(refreshed))
    )


def diff_download_records(
    old_downloads: DataFrame, new_downloads: DataFrame
) -> DataFrame:
    """Return the records whose occurrence counts differ between two downloads of a station.

    Only stations readable in both downloads are compared, and only changed files are parsed. A
    revised month produces two rows: the old record and the new one.
    """

    def compute_checksums(downloads: DataFrame, output_col: str) -> DataFrame:
        return downloads.filter(is_readable()).select(
            "station", sha2("text", 256).alias(output_col)
        )

    changed_stations = materialize(
        compute_checksums(old_downloads, "old")
        .join(compute_checksums(new_downloads, "new"), "station")
        .filter(col("old") != col("new"))
        .select("station")
    )

    def parse_changed_files(downloads: DataFrame, is_new: bool) -> DataFrame:
        changed_downloads = downloads.join(changed_stations, "station", "left_semi")
        return extract_download_records(changed_downloads).withColumn(
            "is_new", lit(is_new)
        )

    return (
        parse_changed_files(old_downloads, is_new=False)
        .unionByName(parse_changed_files(new_downloads, is_new=True))
        .groupBy(*RECORD_COLUMNS)
        .agg(
            count_if(~col("is_new")).alias("copies_before"),
            count_if("is_new").alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )


@job
def refresh_station_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the store from the first download if needed, then upsert refetched stations."""
    store = open_station_store(spark, output_dir or make_run_path(spark, "stations"))
    if not store.commits():
        replace_stations(
            store, read_for_parsing(spark, data_dir, "station_files"), refreshed=False
        )
    replace_stations(store, read_for_parsing(spark, data_dir, "station_refetches"))
    return store.read("records")


@job
def refetch_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a publisher added, removed or revised between two downloads."""
    return diff_download_records(
        read_for_parsing(spark, data_dir, "station_files"),
        read_for_parsing(spark, data_dir, "station_refetches"),
    )
