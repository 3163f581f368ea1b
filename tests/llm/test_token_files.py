"""Round-trip tests for token files, covering full scans and random access."""

import io
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm.token_files import (
    export_token_files,
    read_document,
    read_manifest,
    read_token_files,
    write_token_files,
)
from gaugebook.llm.token_format import TokenFile, bits_for, pack_bits, unpack_bits
from gaugebook.llm.tokenization import DocumentEncoder
from tests import support
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
)
from tests.llm.plain_tokens import checksum, serialize_token_ids, load_reference_encoder
from tests.support import assert_same_rows


@pytest.fixture
def vocabulary(tokenizer_dir):
    return tokenizer_dir / "word_bpe_49k.json"


def encode_with_offsets(rows, encode):
    id_lists = [encode(text) for _, text in rows]
    offsets = itertools.accumulate(map(len, id_lists), initial=0)
    return [
        (doc_id, offset, ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, id_lists)
    ]


@settings(deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1)), st.integers(0, 9))
def test_bit_packing_round_trips_at_any_width_and_offset(bits, values, offset):
    ids = [value >> (32 - bits) for value in values]
    packed = pack_bits(np.array(ids, np.uint32), bits)
    packed_int = sum(value << (index * bits) for index, value in enumerate(ids))
    assert packed == packed_int.to_bytes(-(-len(ids) * bits // 8), "little")
    assert (
        list(unpack_bits(packed, bits, len(ids[offset:]), offset * bits))
        == ids[offset:]
    )


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert list(map(bits_for, [0, 1, 255, 256, 31_999, 49_407])) == [1, 1, 8, 9, 15, 16]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, vocabulary):
    rng = random.Random(0)
    output_dir = tmp_path / "token [files]"
    *rows, null_id_row = make_edge_case_rows(
        *(generate_text(rng, n) for n in (5, 30_000, 40, 0, 17))
    )
    # An out-of-vocabulary end token ID forces a 17-bit width, so IDs are not byte-aligned.
    encode = load_reference_encoder(vocabulary, 70_000)
    encoder = DocumentEncoder(vocabulary, 70_000)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_files(
            documents(spark, [*rows[::-1], null_id_row]), encoder, str(output_dir), 50
        )
    files = list(output_dir.glob("*.bin"))
    # Simulate a partially written file left by a failed task.
    (output_dir / "tokens-lost.bin").write_bytes(files[0].read_bytes()[:-9])

    expected = encode_with_offsets([null_id_row, *sorted(rows)], encode)
    actual_df = read_token_files(spark, str(output_dir))
    assert len(files) == 2
    assert_same_rows(
        actual_df,
        [
            (doc_id, offset, serialize_token_ids(ids))
            for doc_id, offset, ids in expected
        ],
    )
    for doc_id, text in (rows[4], rows[13]):
        assert read_document(spark, str(output_dir), doc_id) == encode(text)
    with pytest.raises(KeyError):
        read_document(spark, str(output_dir), -5)
    with pytest.raises(ValueError, match="Not a complete"):
        TokenFile(io.BytesIO((output_dir / "tokens-lost.bin").read_bytes()))


def test_rows_with_duplicate_doc_id_are_split_across_files(spark, tmp_path, vocabulary):
    duplicates_df = spark.range(400, numPartitions=8).selectExpr(
        "7L AS doc_id", "'a b' AS text"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_files(duplicates_df, DocumentEncoder(vocabulary, 1), str(tmp_path))

    expected = encode_with_offsets(
        [(7, "a b")] * 400, load_reference_encoder(vocabulary, 1)
    )
    actual_df = read_token_files(spark, str(tmp_path))
    assert_same_rows(
        actual_df,
        [
            (doc_id, offset, serialize_token_ids(ids))
            for doc_id, offset, ids in expected
        ],
    )
    assert_same_rows(
        read_manifest(spark, str(tmp_path)).select("n_docs"), [(200,), (200,)]
    )


def test_empty_corpus_writes_no_token_files(spark, tmp_path, vocabulary):
    write_token_files(
        documents(spark, []), DocumentEncoder(vocabulary, 1), str(tmp_path)
    )
    assert (
        not list(tmp_path.glob("*.bin"))
        and read_token_files(spark, str(tmp_path)).isEmpty()
    )


def test_sample_export_uses_16_bits_per_token(spark, data_root, tmp_path, vocabulary):
    rows = sorted(load_sample_texts(data_root / "sf0.001").items())
    expected = encode_with_offsets(rows, load_reference_encoder(vocabulary, 1))

    actual_df = export_token_files(spark, f"{data_root}/sf0.001", str(tmp_path))

    assert_same_rows(
        actual_df, [(i, offset, len(ids), checksum(ids)) for i, offset, ids in expected]
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.bin"))
    assert stored_bytes == pytest.approx(
        2 * sum(len(ids) for *_, ids in expected), rel=0.02
    )
