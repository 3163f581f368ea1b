"""Readers for the corpus tables, and input column helpers for the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from gaugebook.storage.filesystem import escape_glob

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 6 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return _read(spark, data_dir, "documents", "doc_id")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding, label``."""
    return _read(spark, data_dir, "embeddings", "vec_id")


def sanitize_text(text: Column) -> Column:
    """Cast to string, replacing null with an empty string and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id``, cast to long, and ``text``, cleaned by :func:`sanitize_text`."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text(col("text")).alias("text"),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 6 MB for the rest of the session, unless a size is already configured.

    Spark's default suits narrow rows. With text, the JVM and Python buffers would use over 100 MB
    of off-heap memory per task. Evaluation is lazy, so the setting must stay in place.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)


def prepare_texts_for_arrow(documents: DataFrame) -> DataFrame:
    """Apply :func:`limit_arrow_batch_size` to the session and return :func:`select_id_and_text`."""
    limit_arrow_batch_size(documents.sparkSession)
    return select_id_and_text(documents)


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a document to ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, partition_key: str
) -> DataFrame:
    """Read a table, repartitioning it if the scan would leave at least half the cores idle."""
    df = spark.read.parquet(f"{escape_glob(data_dir.rstrip('/'))}/{table_name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores, partition_key)
        if df.rdd.getNumPartitions() * 2 <= cores
        else df
    )
