"""Test the generic operators against brute-force reference results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from gaugebook.operators.clipping import SigmaClipper
from gaugebook.operators.components import connected_components
from gaugebook.operators.extremes import Direction, extreme_rows, top_rows
from gaugebook.operators.joins import (
    ROWS_PER_SLICE_SETTING,
    fits_broadcast,
    salted_join,
)
from gaugebook.operators.kmeans import refine_clusters
from gaugebook.operators.least_squares import cross_products, fit_group_regressions
from gaugebook.operators.neighbors import find_nearest_neighbors
from gaugebook.operators.spans import find_month_runs
from gaugebook.operators.versions import build_version_history
from tests.support import assert_same_rows, collect_rows, settings, table

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}
POINTS_SCHEMA = "id int, vector array<double>"


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    keys = ["hot"] * 500 + ["unmatched"] * 200 + [None] * 100 + ["a", "b", "c"]
    skewed_df = table(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = table(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, value int"
    )
    expected = collect_rows(skewed_df.join(lookup_df, "key", how))
    assert_same_rows(salted_join(skewed_df, lookup_df, ["key"], how), expected)


@pytest.mark.parametrize("content", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_salted_join_distributes_hot_key_across_partitions(spark, content):
    df = spark.range(0, 40_000, 1, 64).selectExpr(
        "if(id % 4 = 0, id, 0) key", f"{content} value"
    )
    lookup_df = spark.range(40_000).toDF("key")
    with settings(spark, {ROWS_PER_SLICE_SETTING: 500, **NO_COALESCING}):
        assert (
            largest_partition_share(salted_join(df, lookup_df, ["key"], "inner")) < 0.3
        )


@pytest.mark.parametrize(
    "kilobyte",
    ["repeat('x', 1000)", "array_repeat(1D, 125)", "map(1, array(repeat('x', 1000)))"],
)
def test_fits_broadcast_compares_measured_size_to_threshold(spark, kilobyte):
    one_mb_df = spark.range(1000).selectExpr(f"{kilobyte} AS value")
    for threshold, expected in (("2m", True), ("512KB", False), ("-1", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert fits_broadcast(one_mb_df) == expected


@pytest.mark.parametrize("direction", Direction)
def test_ranking_handles_ties_across_partitions(spark, either_size, direction):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaabc"), rng.choice([None, *range(40)])) for _ in range(300)
    ]
    sign = 1 if direction is Direction.MAX else -1
    non_null = [row for row in rows if row[1] is not None]
    ranked = [
        (k, v, 1 + sum(k == j and sign * w > sign * v for j, w in non_null))
        for k, v in non_null
    ]
    df = table(spark, [*rows, ("d", None)], "key string, value int").repartition(5)

    top_df = top_rows(df, "value", direction, ["key"], places=8)
    assert_same_rows(top_df, [row for row in ranked if row[2] <= 8])
    extremes_df = extreme_rows(df, "value", direction, ["key"])
    assert_same_rows(extremes_df, [row[:2] for row in ranked if row[2] == 1])


def test_find_month_runs_handles_all_month_bitmasks(spark):
    years = [("ash", mask - 2000, mask) for mask in range(4096)]
    months = [
        12 * year + m for _, year, mask in years for m in range(12) if mask >> m & 1
    ]
    runs = [
        list(run)
        for _, run in itertools.groupby(enumerate(months), lambda p: p[1] - p[0])
    ]
    runs_df = find_month_runs(
        table(spark, years, "station string, year int, mask int"), "mask"
    )
    assert_same_rows(runs_df, [("ash", run[0][1], run[-1][1]) for run in runs])


@pytest.mark.parametrize("change_share", [0.0, 0.01, 0.6])
def test_version_history_merges_across_slice_boundaries(spark, change_share):
    rng = random.Random(2)
    updates = [
        (
            rng.choice("abbbbbbbbc"),
            n // 50,
            n,
            1 if rng.random() < change_share else None,
        )
        for n in range(600)
    ]
    expected = []
    for _, key_rows in itertools.groupby(sorted(updates), lambda update: update[0]):
        changes = [
            next(run)
            for _, run in itertools.groupby(key_rows, lambda update: update[3])
        ]
        end_times = [change[1] for change in changes[1:]] + [None]
        expected += [
            (*c, n, end) for n, (c, end) in enumerate(zip(changes, end_times), 1)
        ]

    updates_df = table(
        spark, updates + updates[:1] * 300, "key string, at int, id int, value int"
    )
    with settings(spark, NO_COALESCING):
        assert_same_rows(
            build_version_history(updates_df, ["key"], "at", "id", ["value"]), expected
        )


def test_sigma_clipping_stops_at_max_iterations(spark, either_size):
    values = [float(n % 5) for n in range(60)] + [10.0**power for power in range(3, 15)]
    df = table(
        spark, [("a", v) for v in values] + [("lone", 1.0)], "key string, value double"
    )
    outliers_df = SigmaClipper("value", by=["key"]).removed_rows(df)
    assert_same_rows(
        outliers_df,
        [("a", 10.0 ** (15 - pass_no), pass_no) for pass_no in range(1, 11)],
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, either_size):
    path_nodes = random.Random(3).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path_nodes),
        *[(399, leaf) for leaf in range(200, 399)],
        *[(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)],
    ]
    components_df = connected_components(table(spark, edges, "a int, b int"), "a", "b")
    groups = [range(100), range(200, 400), range(500, 503)]
    assert_same_rows(
        components_df, [(node, group[0]) for group in groups for node in group]
    )


def test_nearest_neighbors_are_exact_with_duplicates_and_outliers(spark, either_size):
    rng = np.random.default_rng(4)
    inliers = rng.normal(size=(500, 4)) * [5, 2, 1, 0]
    vectors = np.vstack(
        [inliers, np.tile(inliers[0], (250, 1)), rng.normal(size=(4, 4)) * 1000]
    )
    points_df = table(spark, enumerate(vectors.tolist()), POINTS_SCHEMA)
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    np.fill_diagonal(distances, np.inf)

    actual = collect_rows(
        find_nearest_neighbors(points_df, dimensions=4, k=5, box_size=40)
    )

    assert (
        len({(point, neighbor) for point, _, neighbor, _ in actual})
        == len(actual)
        == 5 * 754
    )
    for point, rank, neighbor, distance in actual:
        assert distance == pytest.approx(distances[point, neighbor], abs=1e-9)
        assert distance == pytest.approx(np.sort(distances[point])[rank - 1], abs=1e-9)


def test_nearest_neighbors_with_fewer_than_k_points(spark):
    points_df = table(spark, [(1, [0.0]), (2, [3.0])], POINTS_SCHEMA)
    assert_same_rows(
        find_nearest_neighbors(points_df, 1, k=5), [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
    )


@pytest.mark.parametrize("distinct", [2, 4])
def test_kmeans_fills_initially_empty_clusters(spark, distinct):
    points_df = table(
        spark, [(n, [0.1 * (n % distinct) ** 2]) for n in range(40)], POINTS_SCHEMA
    )
    clustered_df = refine_clusters(points_df, start=lit(0), k=4, dimensions=1)
    pairs = set(collect_rows(clustered_df.select(col("id") % distinct, "cluster")))
    assert len(pairs) == distinct and {cluster for _, cluster in pairs} == set(
        range(distinct)
    )


def test_kmeans_warns_when_not_converged(spark, caplog):
    points_df = table(spark, [(n, [float(n)]) for n in range(40)], POINTS_SCHEMA)
    refine_clusters(points_df, col("id") % 2, k=2, dimensions=1, max_iterations=1)
    assert "had not settled" in caplog.text


def test_least_squares_with_shared_slopes_and_constant_column(spark):
    rng = np.random.default_rng(5)
    group = np.arange(200) % 2
    x = rng.normal(size=200)
    y = 3 * x + 10 * group + rng.normal(size=200)
    df = table(
        spark, zip(group, x, [0.1] * 200, y), "g bigint, x double, c double, y double"
    )
    sums_df = (
        df.groupBy("g").agg(cross_products(["x", "c"], "y", lit(True))).orderBy("g")
    )
    intercept_0, intercept_1, slope = np.linalg.lstsq(np.c_[1 - group, group, x], y)[0]

    coefs = fit_group_regressions(
        [row[1] for row in sums_df.collect()], features=2, borrowed_rows=None
    )

    assert coefs == pytest.approx(
        np.array([[intercept_0, slope, 0], [intercept_1, slope, 0]]), abs=1e-9
    )
