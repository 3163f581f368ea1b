"""Bin-pack documents into training sequences, splitting only those longer than a sequence.

Packing is planned globally over the corpus. Only the length histogram is collected to the driver,
and :mod:`~gaugebook.llm.packing_plan` turns it into slots. Pieces are numbered by length using
range partitioning, which also splits heavily skewed lengths, and assigned to slots in that order.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from gaugebook.llm.arrays import (
    to_binary_array,
    expand_segments,
    sizes_to_offsets,
    iter_text_chunks,
)
from gaugebook.llm.packing_plan import Layout, plan_layouts
from gaugebook.llm.shuffles import broadcast_model, with_positions
from gaugebook.llm.tables import read_documents, prepare_texts_for_arrow
from gaugebook.llm.tokenization import CHUNK_BYTES, DocumentEncoder, vocabulary_path
from gaugebook.workspace import materialize_as_parquet

SEQUENCE_TOKENS = 1024
VOCABULARY = "byte_bpe_50k.json"
END_ID = 2


def split_into_pieces(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Only a document's first piece may be shorter
    than ``capacity``. ``start`` is the piece's token offset in the document, and ``ids`` holds
    little-endian unsigned 32-bit integers. Null or empty text yields one piece containing only the
    end token. Every row is treated as a document, even if its id is null or duplicated.
    """
    broadcast_encoder = broadcast_model(documents.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"])
            n_tokens = np.diff(offsets)
            row_idx, piece_idx = expand_segments(-(-n_tokens // capacity))
            end = (n_tokens[row_idx] - 1) % capacity + 1 + piece_idx * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(ids, sizes_to_offsets(end - start)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return prepare_texts_for_arrow(documents).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``doc_id, piece, length, ...`` row.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    assigned to slots in ``doc_id, piece`` order. Existing ``sequence_id`` and ``offset`` columns
    are replaced; all others are preserved. A length outside 1 to ``capacity`` raises
    ``ValueError``.
    """
    sort_keys = ["length", "doc_id", "piece"]
    # A materialized row id breaks ties, so range partitioning can split heavily duplicated keys.
    row_id = monotonically_increasing_id().alias("serial")
    materialized = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").select(
            *sort_keys, row_id, struct("*").alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )
    broadcast_slots = broadcast_model(
        pieces.sparkSession, _compute_slot_runs(plan_layouts(histogram, capacity))
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_slot(positions: pa.Array) -> pa.Array:
        first_position, first_sequence, offset = broadcast_slots.value
        run_idx = (
            np.searchsorted(first_position, positions.to_numpy(), side="right") - 1
        )
        sequence_ids = (
            first_sequence[run_idx] + positions.to_numpy() - first_position[run_idx]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offset[run_idx]], ["sequence_id", "offset"]
        )

    numbered = with_positions(materialized, [*sort_keys, "serial"])
    return numbered.select("row", lookup_slot("position").alias("slot")).select(
        "row.*", "slot.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, offsets``, with their start offsets."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's placement in 1024-token sequences, with a CRC-32 instead of its ids."""
    encoder = DocumentEncoder(
        vocabulary_path(VOCABULARY, tokenizer_dir), END_ID, by_word=True
    )
    pieces = split_into_pieces(documents, encoder, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, heuristically minimizing their number."""
    return packing_manifest(read_documents(spark, data_dir))


def _compute_slot_runs(
    layouts: list[Layout],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first position, first sequence id and offset of each run of identical slots.

    Runs are sorted by slot length.
    """
    first_sequences = sizes_to_offsets([layout.copies for layout in layouts])
    slot_runs = sorted(
        (length, first_sequence, end - length, layout.copies)
        for layout, first_sequence in zip(layouts, first_sequences)
        for length, end in zip(layout.lengths, accumulate(layout.lengths))
    )
    _, first_sequence, offset, copies = np.array(slot_runs, np.int64).reshape(-1, 4).T
    return sizes_to_offsets(copies)[:-1], first_sequence, offset
