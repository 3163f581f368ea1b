"""Connected components of the near-duplicate graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugebook.operators.components import connected_components

LINKS_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 1_000_000


def spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to at most one ``node, parent`` row per id, preserving connectivity."""
    ids, endpoints = np.unique(np.append(left, right), return_inverse=True)
    parents = ids[label_components(len(ids), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"node": ids[ids != parents], "parent": parents[ids != parents]}
    )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def find_components(edges: DataFrame, id_col: str) -> DataFrame:
    """Return ``id_col, component_id`` for each id in a materialized ``node, parent`` edge table.

    Each task first contracts about ``LINKS_PER_TASK`` edges at a time, so the distributed passes
    only have to merge components that span tasks.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer, n_edges = [first_batch], len(first_batch)
            while (
                n_edges < LINKS_PER_TASK and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                n_edges += len(batch)
            rows = pa.concat_batches(buffer)
            yield spanning_forest(rows["node"].to_numpy(), rows["parent"].to_numpy())

    n_partitions = edges.count() // LINKS_PER_TASK + 1
    contracted = edges.coalesce(n_partitions).mapInArrow(contract_edges, LINKS_SCHEMA)
    return connected_components(contracted, "node", "parent").toDF(
        id_col, "component_id"
    )
