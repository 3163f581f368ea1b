"""Streaming ingestion of station files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from gaugebook.plans.ingest.loads import LOAD_SCHEMAS, build_load_tables
from gaugebook.plans.ingest.parsing import LINE_FIELDS
from gaugebook.registry import job
from gaugebook.schemas import CATALOG_SCHEMA, required_fields
from gaugebook.sources.tables import read_stream, repartition_if_small
from gaugebook.storage.stores import TableStore
from gaugebook.streaming.stored_stream import StoredStream
from gaugebook.workspace import make_run_path

STREAMED_LOAD_TABLES = LOAD_SCHEMAS | {
    "records": StructType(
        CATALOG_SCHEMA.fields + required_fields(line_no=IntegerType()) + LINE_FIELDS
    )
}


def continuous_load(downloads_df: DataFrame, path: str) -> StoredStream:
    """Append each incoming file's ``records``, ``rejects`` and ``status`` in a single commit."""
    store = TableStore(downloads_df.sparkSession, path, STREAMED_LOAD_TABLES)

    def append_batch(batch_df: DataFrame) -> None:
        store.append(build_load_tables(repartition_if_small(batch_df)))

    return StoredStream(downloads_df, store, append_batch)


@job
def stream_ingest_station_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming station files, quarantining invalid lines and failed downloads."""
    downloads_df = read_stream(spark, data_dir, "station_files")
    stream = continuous_load(
        downloads_df, output_dir or make_run_path(spark, "continuous-load")
    )
    return stream.catch_up().read("records")
