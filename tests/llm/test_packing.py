"""Compare packing plans with best-fit decreasing and check that sequences round-trip exactly."""

import bisect
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    pack_pieces,
)
from gaugebook.llm.packing_plan import plan_layouts
from gaugebook.llm.tokenization import DocumentEncoder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
)
from tests.llm.plain_tokens import (
    checksum,
    serialize_token_ids,
    load_reference_encoder,
    pieces_of,
)
from tests.support import assert_same_rows, collect_rows, table


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 9) | st.integers(0, 10**12)))
def test_plan_assigns_each_piece_once_and_has_bounded_size(counts):
    layouts = plan_layouts(counts, 40)
    assigned_counts = Counter()
    for lengths, n_sequences in layouts:
        assert 0 < sum(lengths) <= 40 and n_sequences > 0
        assigned_counts.update(
            {length: count * n_sequences for length, count in Counter(lengths).items()}
        )
    assert assigned_counts == Counter(counts) and len(layouts) <= 4 * 40


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert reference_best_fit(Counter(counts).elements(), 100) == 11
    assert sum(layout.copies for layout in plan_layouts(counts, 100)) == 9


@pytest.mark.parametrize("typical", [20, 150, 400, 900])
def test_sequence_count_is_no_worse_than_best_fit_within_tolerance(typical):
    rng = random.Random(typical)
    lengths = [
        int(typical * rng.lognormvariate(0, 0.8)) % 1024 + 1 for _ in range(20_000)
    ]
    n_sequences = sum(layout.copies for layout in plan_layouts(Counter(lengths), 1024))
    assert n_sequences <= 1.001 * reference_best_fit(lengths, 1024)


def test_edge_case_pieces_are_packed_at_their_offsets(spark, tokenizer_dir):
    rng = random.Random(0)
    path = tokenizer_dir / "byte_bpe_50k.json"
    rows = make_edge_case_rows(
        *(generate_text(rng, n) for n in range(40)),
        *["same"] * 30,
        " a" * 31,
        " a" * 32,
    )
    encode = load_reference_encoder(path, 2)

    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), DocumentEncoder(path, 2), 32), 32
    )

    pieces = collect_rows(packed_df)
    sequences = {
        sequence_id: ids
        for sequence_id, ids, _ in collect_rows(assemble_sequences(packed_df))
    }
    expected = [
        (i, *piece) for i, text in rows for piece in pieces_of(encode(text), 32)
    ]
    assert_same_rows(
        [row[:5] for row in pieces],
        [(*metadata, serialize_token_ids(ids)) for *metadata, ids in expected],
    )
    for *_, ids, sequence_id, offset in pieces:
        assert sequences[sequence_id][4 * offset :].startswith(ids)
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 4 * 32 and sum(sizes) == sum(len(row[4]) for row in pieces)


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = table(
        spark, [(1, 0, 33), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 32)


def test_sample_data_is_packed_completely_and_contiguously(
    spark, data_root, tokenizer_dir
):
    encode = load_reference_encoder(tokenizer_dir / "byte_bpe_50k.json", 2)
    expected = [
        (doc_id, *metadata, checksum(ids))
        for doc_id, text in load_sample_texts(data_root / "sf0.001").items()
        for *metadata, ids in pieces_of(encode(text), 1024)
    ]

    result_pdf = (
        pack_documents(spark, f"{data_root}/sf0.001").toPandas().sort_values("offset")
    )

    assert_same_rows(result_pdf.iloc[:, :5].itertuples(False, None), expected)
    end_offsets = result_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - result_pdf.length == result_pdf.offset
    ).all() and end_offsets.max() == 1024
    assert result_pdf.sequence_id.nunique() <= reference_best_fit(
        result_pdf.length, 1024
    )
