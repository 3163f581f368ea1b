"""SentencePiece encoding and decoding of a corpus, using :mod:`~gaugebook.llm.piece_transducer`.

The model is broadcast and compiled once per Python worker. No shuffle is needed.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from sentencepiece import sentencepiece_model_pb2

from gaugebook.llm.arrays import (
    to_binary_array,
    chunk_slices,
    expand_segments,
    flatten_bytes,
    sizes_to_offsets,
    run_slices,
    iter_text_chunks,
)
from gaugebook.llm.piece_normalizer import SPACE_MARK, Normalizer
from gaugebook.llm.piece_transducer import PieceTransducer
from gaugebook.llm.shuffles import broadcast_model
from gaugebook.llm.tables import read_documents, prepare_texts_for_arrow
from gaugebook.llm.tokenization import (
    CHUNK_BYTES,
    ID_LIST_TYPE,
    CachedWordEncoder,
    vocabulary_path,
    word_starts,
)

MODEL = "piece_bpe_32k.model"

_LATTICE_BYTES = 1 << 20
_DECODED_IDS = 1 << 20


class PieceCodec:
    """Encoder and decoder that matches the ``sentencepiece`` library for the model at ``path``.

    Supports BPE and unigram models with byte fallback and any normalization rules.
    Raises ``ValueError`` if the model uses a feature that would give different ids or text here.
    """

    def __init__(self, path: str | Path):
        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        _check_supported(model)
        piece_types = sentencepiece_model_pb2.ModelProto.SentencePiece
        self._byte_pair = model.trainer_spec.model_type == model.trainer_spec.BPE
        spec = model.normalizer_spec
        self._normalizer = Normalizer(
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        )
        self._unknown_id = model.trainer_spec.unk_id
        self._scores = np.array([entry.score for entry in model.pieces])
        self._pieces: dict[int, str] = {}
        self._byte_ids = np.zeros(256, np.int32)
        surfaces = [b""] * len(model.pieces)
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.NORMAL:
                self._pieces[piece_id] = entry.piece.replace(SPACE_MARK, " ")
                surfaces[piece_id] = self._pieces[piece_id].encode()
            elif entry.type == piece_types.BYTE:
                surfaces[piece_id] = bytes([int(entry.piece.strip("<>"), 16)])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif entry.type == piece_types.UNKNOWN:
                surfaces[piece_id] = model.trainer_spec.unk_surface.encode()
        strip_space = spec.add_dummy_prefix or spec.remove_extra_whitespaces
        # The second half holds each id's start-of-text surface form, without the dummy prefix.
        self._surfaces = surfaces + [
            (
                surface.removeprefix(b" ")
                if strip_space and piece_id in self._pieces
                else surface
            )
            for piece_id, surface in enumerate(surfaces)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = self._normalizer.normalize(texts)
        return self._memo.encode(texts) if self._memo else self._transduce(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._scores)), ids, self._unknown_id)
        has_text, has_text_at_start = (
            pc.binary_length(self._surface_array).to_numpy().reshape(2, -1) > 0
        )
        is_visible = has_text[ids]
        # A model that trims spaces strips one from each piece until the output is non-empty.
        can_start = (
            has_text_at_start[ids] if self._normalizer.trims_spaces else is_visible
        )
        start_candidates = np.append(np.flatnonzero(can_start), len(ids))
        text_starts = start_candidates[np.searchsorted(start_candidates, offsets[:-1])]
        row, position = expand_segments(
            np.minimum(text_starts + 1, offsets[1:]) - offsets[:-1]
        )
        ids[offsets[row] + position] += len(self._scores)
        data, piece_offsets = flatten_bytes(self._surface_array.take(ids))
        # Fallback bytes do not combine into a character across a control id.
        splits = np.union1d(offsets, np.flatnonzero(~is_visible))
        data, split_offsets = flatten_bytes(
            _decode_utf8(to_binary_array(data, piece_offsets[splits]))
        )
        return to_binary_array(
            data, split_offsets[np.searchsorted(splits, offsets)]
        ).view(pa.string())

    def _transduce(self, texts: pa.Array) -> pa.ListArray:
        chunks = [
            self._transducer.transduce(texts[r])
            for r in chunk_slices(texts, _LATTICE_BYTES)
        ]
        return pa.concat_arrays([pa.array([], ID_LIST_TYPE), *chunks])

    @cached_property
    def _transducer(self) -> PieceTransducer:
        return PieceTransducer(
            self._pieces, self._scores, self._byte_ids, self._byte_pair
        )

    @cached_property
    def _memo(self) -> CachedWordEncoder | None:
        """A per-word caching encoder, or ``None`` if any piece crosses a word boundary."""
        piece_bytes = "\0".join(self._pieces.values()).encode()
        spans_words = word_starts(np.frombuffer(piece_bytes, np.uint8)).any()
        return None if spans_words else CachedWordEncoder(self._transduce)

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self._surfaces, pa.large_binary())


def encode_documents(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return ``doc_id, ids, lossless`` for every row, even with a null or duplicate ``doc_id``.

    A null or empty text has no ids. ``lossless`` is true if the ids decode to the original text,
    which holds unless the model's normalizer changes it. Every model treats U+2581 as a space.
    """
    broadcast_codec = broadcast_model(documents.sparkSession, codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids = broadcast_codec.value.encode(chunk["text"])
            lossless = pc.equal(broadcast_codec.value.decode(ids), chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, "lossless": lossless}
            )

    schema = "doc_id long, ids array<int>, lossless boolean"
    return prepare_texts_for_arrow(documents).mapInArrow(encode, schema)


def decode_documents(encoded_df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode every ``doc_id, ids`` row to ``doc_id, text``.

    A null or empty list decodes to empty text. Control ids produce no output, a null or
    out-of-vocabulary id decodes as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    broadcast_codec = broadcast_model(encoded_df.sparkSession, codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = sizes_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )[:-1]
            for rows in run_slices(starts // _DECODED_IDS):
                texts = broadcast_codec.value.decode(batch["ids"][rows])
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(decode, "doc_id long, text string")


def encode_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and report whether it round-trips."""
    encoded_df = encode_documents(
        read_documents(spark, data_dir), PieceCodec(vocabulary_path(MODEL))
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def _check_supported(model: "sentencepiece_model_pb2.ModelProto") -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    unsupported = {
        "is not byte-pair or unigram": trainer.model_type
        not in (trainer.BPE, trainer.UNIGRAM),
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites decoded text": bool(model.denormalizer_spec.precompiled_charsmap),
        "marks spaces unusually": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"Unsupported SentencePiece model: it {' and '.join(reasons)}")


def _decode_utf8(encoded: pa.Array) -> pa.Array:
    """Decode byte strings as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            data.decode(errors="surrogateescape") for data in encoded.to_pylist()
        )
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped]
        )
