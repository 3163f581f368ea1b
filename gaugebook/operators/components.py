"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

Even long chains converge in roughly O(log n) iterations, and no step increases the edge count or
builds a node's adjacency list. Each task also runs union-find on its local edges, like a map-side
combiner, which saves iterations without extra shuffles.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from gaugebook.operators.joins import Join, choose_join_strategy
from gaugebook.operators.reshape import explode_variants
from gaugebook.workspace import materialize_as_parquet

# Serialize this module with task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``node, component`` for every node connected to at least one other node.

    The component id is the smallest node id in the component.
    """
    # Invariant: every edge points from a node to a smaller node, its parent.
    parent_edges = _compress_and_materialize(
        edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
        .distinct()
    )
    join = choose_join_strategy(parent_edges)
    while not _is_star_forest(parent_edges):
        parent_edges = _compress_and_materialize(
            _small_star(_large_star(parent_edges, join), join)
        )
    roots = parent_edges.select(col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _compress_and_materialize(edges: DataFrame) -> DataFrame:
    """Point each node at the smallest node reachable within its batch, then materialize."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = _union_find(
                zip(batch["node"].to_pylist(), batch["parent"].to_pylist())
            )
            yield pa.record_batch([list(parents), list(parents.values())], batch.schema)

    return materialize_as_parquet(edges.mapInArrow(compress_paths, edges.schema))


def _union_find(edges: Iterable[tuple[Any, Any]]) -> dict[Any, Any]:
    """Map each non-root node to the smallest node in its component."""
    parents = {}

    def find_root(node: Any) -> Any:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        if smaller != larger:
            parents[larger] = smaller
    return {node: find_root(node) for node in parents}


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    return join(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    is_smallest = col("parent") == col("smallest")
    return (
        join(edges, _smallest_parents(edges), ["node"], "inner")
        .select(
            when(is_smallest, col("node")).otherwise(col("parent")).alias("node"),
            col("smallest").alias("parent"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a parent appears in exactly one edge."""
    endpoints = explode_variants(
        edges,
        [],
        [
            {"end": col(name), "is_child": lit(name == "node")}
            for name in ("node", "parent")
        ],
    )
    is_unconverged = bool_or("is_child") & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
