"""Four-stage pipeline that turns raw documents into a packing manifest for training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns, and
all accept empty input. Each result is materialized as Parquet before the next stage starts, so
executor loss never recomputes a completed stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gaugebook.llm.language_id import filter_by_language, train_language_classifier
from gaugebook.llm.near_duplicates import drop_near_duplicates
from gaugebook.llm.packing import packing_manifest
from gaugebook.llm.secret_scan import default_scanner, redact_secrets
from gaugebook.llm.tables import read_documents
from gaugebook.workspace import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents in unknown languages.

    Texts that are null or contain no letters are also dropped. Unlabelled documents are classified
    like any other; if there are no labels at all, every text containing a letter is retained.
    """
    return filter_by_language(docs, train_language_classifier(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id.

    Duplicate rows collapse to one. Texts without words and rows with a null id are all retained.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with redaction markers and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(docs, default_scanner())
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
