"""Readers for job input tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook import schemas
from gaugebook.storage.filesystem import glob_exists, escape_glob

TABLE_SCHEMAS = {
    "observations": schemas.OBSERVATIONS_SCHEMA,
    "observation_updates": schemas.UPDATES_SCHEMA,
    "station_catalog": schemas.CATALOG_SCHEMA,
    "station_files": schemas.DOWNLOADS_SCHEMA,
    "station_refetches": schemas.DOWNLOADS_SCHEMA,
    "station_lines": schemas.NUMBERED_LINES_SCHEMA,
}

DEFAULT_FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No files are opened until an action runs."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its stored schema against the declared schema."""
    return schemas.conform_to_schema(
        spark.read.parquet(_table_path(data_dir, name)), TABLE_SCHEMAS[name]
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of typed monthly records."""
    return read_table(spark, data_dir, "observations")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to process for its size, repartitioning it if small."""
    return repartition_if_small(read_table(spark, data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition by station only if the scan would leave at least half the cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "station")
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's existing and new files as a stream, using its declared schema."""
    # The file source requires a folder or a glob. Braces make a glob that also matches one file.
    pattern = f"{escape_glob(data_dir.rstrip('/'))}/{{{name}.parquet}}"
    if not glob_exists(spark, pattern):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def _table_path(data_dir: str, name: str) -> str:
    return f"{escape_glob(data_dir.rstrip('/'))}/{name}.parquet"
