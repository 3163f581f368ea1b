"""Test Hilbert curve properties and compare nearest-neighbor search with brute force."""

import itertools
import logging
import math

import numpy as np
import pytest

from gaugebook.llm.hilbert import hilbert_keys
from gaugebook.llm.nearest_neighbors import (
    Settings,
    nearest_neighbors,
    search_embeddings,
)
from gaugebook.llm.sql import LARGEST_INNER_PRODUCTS
from tests.llm.corpus import embeddings
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_meet_target_recall_with_clusters_and_duplicates(
    spark, as_if_huge, caplog
):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(60, 24))
    vectors = centers[rng.integers(60, size=3000)] + rng.normal(0, 0.3, (3000, 24))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = embeddings(spark, enumerate(vectors.tolist()))
    settings = Settings(k=10, block_rows=32, trial_queries=100)

    with caplog.at_level(logging.INFO, "gaugebook"):
        result_pdf = nearest_neighbors(
            df, df.where("vec_id % 10 = 0"), settings
        ).toPandas()

    recalls = []
    for query_id, hits in result_pdf.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_ranking = [i for i in np.argsort(-scores, kind="stable") if i != query_id]
        assert list(hits["rank"]) == list(range(1, 11))
        assert list(hits.vec_id) == sorted(set(hits.vec_id), key=exact_ranking.index)
        assert list(hits.score) == pytest.approx(scores[hits.vec_id], rel=1e-12)
        recalls.append(hits.vec_id.isin(exact_ranking[:10]).mean())
    assert len(recalls) == 300 and np.mean(recalls) >= 0.9
    window, _ = caplog.records[-1].args
    assert 2 * window * settings.n_curves < len(vectors) / 2


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [2, 5]),
        (2, [2, -5]),
        (3, [-1, 0]),
        (None, [9, 9]),
    ]
    rows += enumerate(
        [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1], [1, 1, 1]], 10
    )
    df = embeddings(spark, rows)
    result_df = nearest_neighbors(df, df.where("vec_id = 0 OR vec_id >= 10"))
    assert_same_rows(result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert_same_rows(nearest_neighbors(df, df), [])


def test_search_is_exact_when_data_fits_in_one_block(spark, data_root):
    expected = (
        connect_duckdb(data_root / "sf0.001").sql(LARGEST_INNER_PRODUCTS).fetchall()
    )
    assert_same_rows(search_embeddings(spark, f"{data_root}/sf0.001"), expected)
