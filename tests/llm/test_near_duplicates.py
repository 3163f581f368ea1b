"""Test statistical properties of sketches and compare near-duplicate groups with brute force."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from gaugebook.llm.arrays import whole_groups
from gaugebook.llm.near_duplicates import (
    Settings,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from gaugebook.llm.shingles import (
    band_width,
    shingle_sets,
    similar_pairs,
    similarity_sketches,
)
from gaugebook.llm.shuffles import (
    BROADCAST_IDS_SETTING,
    DOCUMENTS_PER_FILE,
    make_id_store,
)
from gaugebook.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    reference_connected_components,
    documents,
    make_edge_case_rows,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows, connect_duckdb, settings


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def is_similar(a, b, threshold):
    return bool(a and b) and len(a & b) >= threshold * len(a | b)


def brute_force_groups(rows, threshold):
    shingles_by_id = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    pairs = itertools.combinations(shingles_by_id, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_similar(shingles_by_id[a], shingles_by_id[b], threshold)
    ]
    component_by_id = reference_connected_components(shingles_by_id, edges)
    return [
        (i, len(shingles(text)), component_by_id.get(i), component_by_id.get(i) == i)
        for i, text in rows
    ]


def words(start, count, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, start + count))


@hypothesis_settings(deadline=None)
@given(
    st.lists(edge_case_text_strategy | st.text("aB ", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_set_sizes_and_similar_pairs_are_exact(texts, width):
    expected_sets = [shingles(text, width) for text in texts]
    threshold = Fraction(1, 2)
    actual_sets = shingle_sets(pa.array(texts), width)
    pairs = itertools.combinations(range(len(texts)), 2)
    assert list(actual_sets.sizes) == list(map(len, expected_sets))
    assert list(zip(*similar_pairs(actual_sets, threshold))) == [
        (a, b)
        for a, b in pairs
        if is_similar(expected_sets[a], expected_sets[b], threshold)
    ]


@pytest.mark.parametrize("shared", [2, 40, 2000])
def test_sketches_are_fully_populated_and_estimate_jaccard_similarity(shared):
    size = shared * 3 // 2
    texts = [
        words(start, size, f"p{pair}w")
        for pair in range(60)
        for start in (0, shared // 2)
    ]
    sketches = similarity_sketches(shingle_sets(pa.array(texts), 1), 128)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)

    assert len(np.unique(sketches[::2])) == sketches[::2].size
    assert estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert estimates.std() < 1.2 * (0.25 / 128) ** 0.5


def test_selects_widest_band_within_miss_rate():
    assert [band_width(threshold, 128, 1e-4) for threshold in (0.8, 0.85, 1)] == [
        5,
        6,
        128,
    ]


def test_groups_edge_cases_transitive_matches_and_pairs_near_threshold(spark):
    rows = make_edge_case_rows(
        "WORD",
        "two\twords",
        *[words(0, 104), words(0, 89), words(0, 104, "v"), words(0, 88, "v")],
        *[words(start, 104, "chain") for start in (24, 0, 16, 8)],
        *[words(0, 150_000, "long") + suffix for suffix in ("", " the end")],
    )
    result_df = near_duplicate_groups(documents(spark, rows), Settings(threshold=0.85))
    assert_same_rows(result_df, brute_force_groups(rows, Fraction(85, 100)))


def test_groups_match_brute_force_with_skewed_buckets(spark, as_if_huge):
    shared_prefix = words(0, 100)
    texts = [
        f"{shared_prefix} {words(0, 14, f'own{n // 2}x')} end{n}" for n in range(80)
    ]
    texts += [f"{shared_prefix} {words(0, 15, f'lone{n}x')}" for n in range(60)]
    texts += [words(0, 50, "copy")] * 70 + [
        words(n, 60, "slide") for n in range(0, 90, 3)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    small_slice_settings = Settings(slice_documents=4, max_paired_slices=3)

    with settings(spark, {BROADCAST_IDS_SETTING: 0}):
        result_df = near_duplicate_groups(documents(spark, rows), small_slice_settings)
        assert_same_rows(result_df, brute_force_groups(rows, Fraction(8, 10)))


def test_duplicate_rows_are_verified_once(spark):
    # If these duplicates landed in one tile, the overlap matrix would need 320 GB.
    duplicates_df = spark.range(200_000, numPartitions=2).selectExpr(
        "7L AS doc_id", "'a b c' AS text"
    )
    other_df = documents(spark, [(3, "A b c"), (7, "d e"), (9, "d e"), (11, "f")])
    result_df = near_duplicate_groups(
        duplicates_df.union(other_df.select("doc_id", "text"))
    )
    expected = [(3, 3, 1), (7, 3, 200_001), (9, 3, 1), (11, 11, 1)]
    assert_same_rows(result_df.groupBy("doc_id", "component_id").count(), expected)


def test_tile_memory_is_bounded_for_long_texts_with_few_shingles(spark, monkeypatch):
    def iter_groups_with_size_limit(batches, keys):
        for rows, groups in whole_groups(batches, keys):
            if rows.nbytes > 1 << 20:
                raise MemoryError(f"A task holds {rows.nbytes} bytes of a tile")
            yield rows, groups

    monkeypatch.setattr(
        "gaugebook.llm.near_duplicates.whole_groups", iter_groups_with_size_limit
    )
    df = spark.range(40, numPartitions=2).selectExpr(
        "id AS doc_id", f"concat(repeat('{words(0, 50)} ', 2000), id) AS text"
    )
    expected = [(doc_id, 51, 0, doc_id == 0) for doc_id in range(40)]
    assert_same_rows(near_duplicate_groups(df), expected)


def test_avoids_small_id_files_with_many_shuffle_partitions(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("gaugebook.workspace.shared_folder", lambda _: str(tmp_path))
    rows = [(doc_id, words(0, 8, f"pair{doc_id // 2}x")) for doc_id in range(200)]
    overrides = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        deduplicated_df = drop_near_duplicates(
            documents(spark, rows).select("doc_id", "text")
        )
        assert_same_rows(deduplicated_df, rows[::2])
    assert (
        max(
            len(list(table_dir.glob("*.parquet")))
            for table_dir in tmp_path.glob("scratch-*")
        )
        <= 2
    )


def test_id_file_count_scales_with_document_count(spark):
    ids_df = spark.range(DOCUMENTS_PER_FILE * 5 // 2, numPartitions=8)
    stored_df = make_id_store(ids_df)(ids_df)
    assert (len(stored_df.inputFiles()), stored_df.count()) == (3, ids_df.count())


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (4, None),
        (5, None),
        (None, "a b"),
        (6, "c"),
    ]
    df = documents(spark, rows).select("kept", "text", "doc_id")
    expected = [("clash", text, doc_id) for doc_id, text in rows[2:]]
    assert_same_rows(drop_near_duplicates(df), expected)


def test_sample_data_matches_reference_sql(spark, data_root):
    expected = (
        connect_duckdb(data_root / "sf0.001").sql(NEAR_DUPLICATE_GROUPS).fetchall()
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(group_near_duplicates(spark, f"{data_root}/sf0.001"), expected)
