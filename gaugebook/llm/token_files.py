"""Write a corpus as bit-packed token files, and read it back.

Each task writes one range of document ids to a :mod:`~gaugebook.llm.token_format` file. Every
attempt uses a new file name, and only files listed in the ``manifest`` Parquet table are read.
Spark commits that table, so failed or retried tasks cannot leave the corpus partial or duplicated.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, spark_partition_id, xxhash64

from gaugebook.llm.arrays import to_binary_array, run_slices, iter_text_chunks
from gaugebook.llm.shuffles import broadcast_model
from gaugebook.llm.tables import read_documents, prepare_texts_for_arrow
from gaugebook.llm.token_format import Block, TokenFile, bits_for, write_file
from gaugebook.llm.tokenization import CHUNK_BYTES, DocumentEncoder, vocabulary_path
from gaugebook.storage.filesystem import escape_glob, resolve_uri
from gaugebook.workspace import make_run_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
BLOCK_TOKENS = 1 << 16

_MANIFEST_SCHEMA = "file string, last_doc_id long, n_docs long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    encoder: DocumentEncoder,
    corpus_dir: str,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize all documents and write them to ``corpus_dir`` in ascending ``doc_id`` order.

    A null or empty text is stored as just the end id. Every row is a document: null ids sort first,
    and duplicate ids are ordered by text hash. ``corpus_dir`` must not already contain a corpus,
    and must be accessible to PyArrow on the executors. Writes roughly one file per shuffle
    partition, and splits the rows of a heavily skewed id across several files.
    """
    spark = documents.sparkSession
    broadcast_encoder = broadcast_model(spark, encoder)
    uri = resolve_uri(spark, corpus_dir)
    bit_width = bits_for(encoder.largest_id)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"])
            for rows in run_slices(offsets[:-1] // block_tokens):
                bounds = offsets[rows.start : rows.stop + 1]
                yield Block(
                    chunk["doc_id"][rows],
                    ids[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path)
        file_name = f"tokens-{uuid.uuid4().hex}.bin"
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            summary = write_file(
                file, encode_blocks(chain([first_batch], batches)), bit_width
            )
        yield pa.RecordBatch.from_pylist([{"file": file_name} | summary])

    tiebreakers = {"text_hash": xxhash64("text"), "input_part": spark_partition_id()}
    sorted_df = (
        prepare_texts_for_arrow(documents)
        .withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", "text_hash")
        .drop(*tiebreakers)
    )
    manifest_df = sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    manifest_df.write.parquet(f"{unquote(uri)}/manifest")


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``file, last_doc_id, n_docs, n_tokens, part`` and add ``start``, the global token offset."""
    manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, part int").parquet(
        f"{escape_glob(corpus_dir)}/manifest"
    )
    # An unpartitioned window is safe here because there is only one row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    return manifest_df.withColumn("start", cumulative_tokens - col("n_tokens"))


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``doc_id, start, ids`` for every stored document.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    uri = resolve_uri(spark, corpus_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                token_file = TokenFile(file)
                for block_idx, token_offset in enumerate(
                    token_file.table["token_offset"]
                ):
                    block = token_file.block(block_idx)
                    starts = entry["start"] + token_offset + block.offsets[:-1]
                    ids = to_binary_array(block.ids, block.offsets)
                    yield pa.record_batch(
                        {"doc_id": block.doc_ids, "start": starts, "ids": ids}
                    )

    manifest_df = read_manifest(spark, corpus_dir)
    partitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def read_document(spark: SparkSession, corpus_dir: str, doc_id: int) -> list[int]:
    """Read one document's token ids by random access. Raises ``KeyError`` if it is not found."""
    manifest_df = read_manifest(spark, corpus_dir)
    entry = manifest_df.filter(col("last_doc_id") >= doc_id).orderBy("part").first()
    if entry is None:
        raise KeyError(doc_id)
    filesystem, path = _resolve_filesystem(resolve_uri(spark, corpus_dir))
    with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
        return TokenFile(file).document(doc_id).tolist()


def export_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, length and checksum."""
    corpus_dir = output_dir or make_run_path(spark, "token-files")
    encoder = DocumentEncoder(vocabulary_path(VOCABULARY), END_ID, by_word=True)
    write_token_files(read_documents(spark, data_dir), encoder, corpus_dir)
    return read_token_files(spark, corpus_dir).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, mapping ``s3a://`` to ``s3://``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
