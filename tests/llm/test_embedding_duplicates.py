"""Test the multi-index and embedding duplicate groups against brute-force results."""

import math

import numpy as np
import pytest

from gaugebook.llm.embedding_duplicates import Settings, embedding_groups
from gaugebook.llm.multi_index import MultiIndex
from gaugebook.llm.vectors import normalize_rows
from tests.llm.corpus import reference_connected_components, embeddings
from tests.support import assert_same_rows


def test_probes_cells_within_margin_in_distance_order():
    rng = np.random.default_rng(0)
    index = MultiIndex(
        (rng.normal(0, 0.3, (6, 3)), rng.normal(0, 0.3, (5, 2))), margin=0.6
    )
    unit_vectors = normalize_rows(rng.normal(size=(50, 5)))

    def compute_boundary_distances(point, codebook):
        nearest = min(codebook, key=lambda centroid: math.dist(centroid, point))
        return [
            ((nearest + c) / 2 - point) @ (c - nearest) / (math.dist(c, nearest) or 1)
            for c in codebook
        ]

    rows, cells = index.visits(unit_vectors)

    for row, vector in enumerate(unit_vectors):
        distances = np.add.outer(
            *map(compute_boundary_distances, (vector[:3], vector[3:]), index.codebooks)
        ).ravel()
        n_within_margin = (distances <= index.margin).sum()
        assert list(cells[rows == row]) == list(np.argsort(distances)[:n_within_margin])


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_for_unseen_pairs_at_threshold(recall):
    rng = np.random.default_rng(1)
    sample, queries, noise = (
        normalize_rows(rng.normal(size=(2000, 64))) for _ in range(3)
    )
    orthogonal = normalize_rows(
        noise - queries * (noise * queries).sum(axis=1, keepdims=True)
    )
    index = MultiIndex.fit(sample, n_codes=24, threshold=0.95, recall=recall)

    rows, cells = index.visits(queries)
    neighbor_cells = index.visits(
        0.95 * queries + math.sqrt(1 - 0.95**2) * orthogonal
    )[1]

    assert (cells == neighbor_cells[rows]).sum() / len(queries) >= recall - 0.2 * (
        1 - recall
    ) - 0.003
    assert len(rows) / len(queries) < 0.15 * 24**2


def test_tight_cluster_is_mostly_central_and_central_pairs_exceed_threshold():
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=32) + rng.normal(0, 0.12, (500, 32))
    unit_vectors = normalize_rows(np.vstack([cluster, rng.normal(size=(1000, 32))]))
    index = MultiIndex.fit(unit_vectors, n_codes=16, threshold=0.95, recall=0.99)

    rows, cells = index.visits(unit_vectors)
    is_central = index.is_central(unit_vectors[rows], cells, 0.95)

    assert is_central[: len(cluster)].mean() > 0.8
    for cell in set(cells[is_central]):
        members = unit_vectors[rows[is_central & (cells == cell)]]
        assert (members @ members.T).min() > 0.95


def test_groups_and_link_counts_match_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(2)
    random_vectors = rng.normal(size=(150, 16))
    arc = [[math.cos(step / 4), math.sin(step / 4), *[0] * 14] for step in range(12)]
    loose_cluster = random_vectors[0] + rng.normal(0, 0.2, (70, 16))
    tight_cluster = random_vectors[3] + rng.normal(0, 0.12, (200, 16))
    duplicates = [
        *[random_vectors[1]] * 110,
        *tight_cluster[:20],
        *random_vectors[1:3] * 7,
    ]
    vectors = np.vstack([random_vectors, arc, loose_cluster, tight_cluster, duplicates])
    vectors = rng.permutation(vectors).astype(np.float32)
    invalid_vectors = [None, [], [0.0] * 16, [0.0] * 16, [1.0] * 3, [1.0] * 3]
    invalid_vectors += [
        [value, *[1.0] * 15] for value in (None, math.nan, math.inf, -math.inf)
    ] * 2
    rows = list(enumerate([*vectors.tolist(), *invalid_vectors]))
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_by_id = reference_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    n_links = [*(adjacency.sum(axis=1) - 1).tolist(), *[0] * len(invalid_vectors)]
    expected = [
        (i, n_links[i], component, component == i)
        for i, component in component_by_id.items()
    ]

    result_df = embedding_groups(
        embeddings(spark, [*rows, rows[5], (None, rows[6][1])]),
        Settings(recall=1.0, cell_rows=8, slice_rows=16),
    )

    assert_same_rows(result_df, [*expected, expected[5], (None, 0, None, True)])


def test_handles_input_without_valid_vectors(spark):
    assert embedding_groups(embeddings(spark, [])).isEmpty()
    assert_same_rows(
        embedding_groups(embeddings(spark, [(7, None)])), [(7, 0, 7, True)]
    )


@pytest.mark.parametrize("sample", [[[1.0]], [[1.0], [-1.0]], [[0.6, 0.8]] * 3])
def test_index_fits_degenerate_samples(sample):
    rows, _ = MultiIndex.fit(np.array(sample), 4, 0.95, 0.99).visits(np.array(sample))
    assert set(rows) == set(range(len(sample)))
