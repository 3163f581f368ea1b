"""Validation, bounded sampling and normalization of embedding vectors."""

from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    lit,
    pmod,
    size,
    xxhash64,
)

from gaugebook.workspace import materialize_as_parquet

_SAMPLE_HASH_RANGE = 1 << 40


class Vectors(NamedTuple):
    """A materialized ``vec_id, embedding, ...`` table with unique ids and a fixed dimension."""

    table: DataFrame
    dimension: int

    def sample(self, max_rows: int) -> pa.Table:
        """Return a deterministic sample of up to ``max_rows`` rows, based on a hash of the id."""
        id_hash = pmod(xxhash64("vec_id"), lit(_SAMPLE_HASH_RANGE))
        oversample_fraction = 2 * max_rows / max(1, self.table.count())
        sampled = self.table.filter(id_hash < oversample_fraction * _SAMPLE_HASH_RANGE)
        return sampled.orderBy(id_hash, "vec_id").limit(max_rows).toArrow()


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> Vectors:
    """Keep rows that have a non-null id and a finite, nonzero vector with no null elements.

    Rows are deduplicated by id, keeping the lexicographically largest vector, and then filtered to
    vectors of length ``dimension`` (default: the most common length).
    """
    max_value = array_max("embedding")
    min_value = array_min("embedding")
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    is_finite = (
        (max_value < inf)
        & (min_value > -inf)
        & ~exists("embedding", lambda x: x.isNull())
    )
    valid = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).filter(
        col("vec_id").isNotNull() & is_finite & ((max_value != 0) | (min_value != 0))
    )
    deduplicated = materialize_as_parquet(
        valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )
    if dimension is None:
        length_counts = deduplicated.groupBy(size("embedding").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        dimension = most_common.length if most_common else 1
    return Vectors(deduplicated.filter(size("embedding") == dimension), dimension)


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(embeddings).to_numpy().astype(np.float64).reshape(-1, dimension)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. Rows must be nonzero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
