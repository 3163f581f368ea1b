"""Approximate maximum inner product search using :mod:`~gaugebook.llm.hilbert` curves.

Vectors are augmented with one coordinate that equalizes their norms, so maximizing the inner
product becomes minimizing the distance. Candidates and queries are range-partitioned by their key
on each curve and split into equal-sized blocks, regardless of skew. Each query probes the blocks
within a window around its position; hits from all curves are merged and ranked by exact score.

The window size is calibrated from the data: a bounded sample of queries is searched by brute force,
and the smallest window that reaches the target recall on that sample is used. It is narrow for
clustered vectors, and grows to much of the table for vectors without any structure.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from gaugebook.llm.arrays import (
    expand_segments,
    flatten_values,
    to_list_array,
    run_bounds,
    run_slices,
)
from gaugebook.llm.hilbert import Curves
from gaugebook.llm.shuffles import broadcast_model, with_positions
from gaugebook.llm.tables import read_embeddings
from gaugebook.llm.vectors import (
    Vectors,
    as_matrix,
    normalize_rows,
    filter_valid_vectors,
)
from gaugebook.workspace import materialize_as_parquet

_NEIGHBORS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_HIT_LISTS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_SCORES_PER_BATCH = 1 << 20

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Search parameters, including the number of neighbors and the target recall.

    The curves are fitted to at most ``sample_rows`` vectors, and ``recall`` is measured on at most
    ``trial_queries`` queries.
    """

    k: int = 20
    recall: float = 0.96
    n_curves: int = 8
    block_rows: int = 2048
    sample_rows: int = 10_000
    trial_queries: int = 256


class _Points(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


class _Hits(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> "_Hits":
        """Return the top ``k`` distinct hits for each query, in rank order."""
        hits = self.take(np.lexsort([self.vec_id, -self.score, self.query_id]))
        hits = hits.take(run_bounds(hits.query_id, hits.vec_id)[:-1])
        return hits.take(hits.places() < k)

    def places(self) -> np.ndarray:
        return expand_segments(np.diff(run_bounds(self.query_id)))[1]

    def take(self, rows: np.ndarray) -> "_Hits":
        return _Hits(*(column[rows] for column in self))

    def as_lists(self) -> pa.RecordBatch:
        bounds = run_bounds(self.query_id)
        ids = to_list_array(self.vec_id, bounds)
        scores = to_list_array(self.score, bounds)
        return pa.record_batch(
            {"query_id": self.query_id[bounds[:-1]], "vec_ids": ids, "scores": scores}
        )

    def as_ranking(self) -> pa.RecordBatch:
        ranks = {"query_id": self.query_id, "rank": self.places().astype(np.int32) + 1}
        return pa.record_batch(ranks | {"vec_id": self.vec_id, "score": self.score})


def nearest_neighbors(
    embeddings: DataFrame, queries: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbors as ``query_id, rank, vec_id, score``.

    ``score`` is the exact inner product in double precision, and ties go to the smaller id. A
    query never matches the row with its own id. Both tables are first filtered with
    :func:`~gaugebook.llm.vectors.filter_valid_vectors`; if there are fewer than ``k`` candidates,
    all are returned.
    """
    valid_vectors = filter_valid_vectors(embeddings)
    candidates = _limit_duplicate_vectors(valid_vectors, settings.k)
    valid_queries = filter_valid_vectors(queries, valid_vectors.dimension)
    n_candidates = candidates.table.count()
    n_queries = valid_queries.table.count()
    if not n_candidates or not n_queries:
        return embeddings.sparkSession.createDataFrame([], _NEIGHBORS_SCHEMA)

    positions = _compute_curve_positions(candidates, valid_queries, settings)
    window_size = _estimate_window_size(candidates, valid_queries, positions, settings)
    radius = when(col("is_query"), window_size).otherwise(0)
    first = greatest(col("place") - radius, lit(0))
    last = col("place") + radius
    blocks = sequence(
        floor(first / settings.block_rows),
        floor(least(last, lit(n_candidates - 1)) / settings.block_rows),
    )
    block_assignments = (
        positions.join(
            _union_candidates_and_queries(candidates, valid_queries),
            ["is_query", "vec_id"],
        )
        .select(
            "curve", explode(blocks).alias("block"), "is_query", "vec_id", "embedding"
        )
        .repartition("curve", "block")
        .sortWithinPartitions("curve", "block", "is_query")
    )
    return _merge_top_k(
        _search_blocks(block_assignments, valid_vectors.dimension, settings.k),
        settings.k,
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of each embedding whose id is a multiple of 20."""
    embeddings = read_embeddings(spark, data_dir)
    return nearest_neighbors(embeddings, embeddings.where(col("vec_id") % 20 == 0))


def _limit_duplicate_vectors(vectors: Vectors, k: int) -> Vectors:
    """Keep the ``k + 1`` smallest ids per distinct vector; the rest always lose the tie-break.

    Spark applies this limit in every task before the shuffle, so no task receives all duplicates.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    limited = vectors.table.withColumn("copy", duplicate_rank).where(
        col("copy") <= k + 1
    )
    return Vectors(materialize_as_parquet(limited.drop("copy")), vectors.dimension)


def _union_candidates_and_queries(candidates: Vectors, queries: Vectors) -> DataFrame:
    return candidates.table.withColumn("is_query", lit(False)).unionByName(
        queries.table.withColumn("is_query", lit(True))
    )


def _compute_curve_positions(
    candidates: Vectors, queries: Vectors, settings: Settings
) -> DataFrame:
    """Return ``curve, is_query, vec_id, place``; ``place`` counts prior candidates on the curve."""
    spark = candidates.table.sparkSession
    dimension = candidates.dimension
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    max_norm, n_candidates = candidates.table.agg(F.max(norm), count("*")).first()

    def project_to_sphere(embeddings: pa.Array, is_query: np.ndarray) -> np.ndarray:
        matrix = as_matrix(embeddings, dimension)
        scaled = np.where(is_query[:, None], normalize_rows(matrix), matrix / max_norm)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    sample = candidates.sample(settings.sample_rows)["embedding"]
    points = project_to_sphere(sample, np.zeros(len(sample), bool))
    broadcast_curves = broadcast_model(spark, Curves.fit(points, settings.n_curves))

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = project_to_sphere(
                batch["embedding"], np.asarray(batch["is_query"])
            )
            for curve, keys in enumerate(broadcast_curves.value.keys(points)):
                key_columns = {"curve": np.full(len(batch), curve), "key": keys}
                yield pa.record_batch(
                    key_columns | {c: batch[c] for c in ("vec_id", "is_query")}
                )

    schema = "curve long, key long, vec_id long, is_query boolean"
    keys = materialize_as_parquet(
        _union_candidates_and_queries(candidates, queries).mapInArrow(
            compute_keys, schema
        )
    )
    numbered = with_positions(keys, keys.columns, counted=~col("is_query"))
    curve_position = col("position") - col("curve") * n_candidates
    return numbered.select("curve", "is_query", "vec_id", curve_position.alias("place"))


def _estimate_window_size(
    candidates: Vectors, queries: Vectors, positions: DataFrame, settings: Settings
) -> int:
    """Estimate how many candidates to scan on each side of a query, at least ``k + 1``."""
    dimension, k = candidates.dimension, settings.k
    broadcast_sample = broadcast_model(
        positions.sparkSession,
        _to_points(queries.sample(settings.trial_queries), dimension),
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_top_k(
                broadcast_sample.value, _to_points(batch, dimension), k
            )

    ground_truth = _merge_top_k(
        candidates.table.mapInArrow(search_brute_force, _HIT_LISTS_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return k + 1
    query_ids = ground_truth["query_id"].to_numpy()
    vec_ids = ground_truth["vec_id"].to_numpy()
    lookup_ids = positions.sparkSession.createDataFrame(
        pa.table({"vec_id": np.union1d(query_ids, vec_ids)})
    )
    sample_positions = (
        positions.join(broadcast(lookup_ids), "vec_id").toArrow().to_pandas()
    )
    by_curve = sample_positions.pivot(
        index=["is_query", "vec_id"], columns="curve", values="place"
    )
    deltas = (
        by_curve.xs(True).loc[query_ids].to_numpy()
        - by_curve.xs(False).loc[vec_ids].to_numpy()
    )
    min_distances = np.abs(deltas).min(axis=1)
    window_size = max(
        int(np.quantile(min_distances, settings.recall, method="higher")), k + 1
    )
    _log.info(
        "A window of %d has a recall of %.3f",
        window_size,
        (min_distances <= window_size).mean(),
    )
    return window_size


def _search_blocks(block_assignments: DataFrame, dimension: int, k: int) -> DataFrame:
    """Buffer each block's candidates, which must come first, and search them for its queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_block = [], None
        for batch in batches:
            curve, block, is_query = (
                np.asarray(batch[c]) for c in ("curve", "block", "is_query")
            )
            for rows in run_slices(curve, block, is_query):
                if buffered_block != (
                    current_block := (curve[rows.start], block[rows.start])
                ):
                    buffer, buffered_block = [], current_block
                if is_query[rows.start]:
                    candidates = _to_points(pa.concat_batches(buffer), dimension)
                    yield from _search_top_k(
                        _to_points(batch[rows], dimension), candidates, k
                    )
                else:
                    buffer.append(batch[rows])

    return block_assignments.mapInArrow(search, _HIT_LISTS_SCHEMA)


def _search_top_k(
    queries: _Points, candidates: _Points, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` hits for each query among the given candidates.

    Rounding error in a matrix product varies by position, so the product only selects a shortlist,
    with a tolerance for that error. The shortlist is rescored so equal vectors get equal scores.
    """
    top_n = min(k + 1, len(candidates.ids))
    tolerance = (
        2
        * candidates.matrix.shape[1]
        * np.finfo(float).eps
        * np.abs(candidates.matrix).max()
    )
    batch_size = max(1, _SCORES_PER_BATCH // len(candidates.ids))
    for start in range(0, len(queries.ids), batch_size):
        ids, matrix = (column[start : start + batch_size] for column in queries)
        approx_scores = matrix @ candidates.matrix.T
        threshold = np.partition(approx_scores, -top_n, axis=1)[
            :, -top_n
        ] - tolerance * np.abs(matrix).sum(axis=1)
        query_idx, candidate_idx = np.nonzero(approx_scores >= threshold[:, None])
        scores = (matrix[query_idx] * candidates.matrix[candidate_idx]).sum(axis=1)
        hits = _Hits(ids[query_idx], candidates.ids[candidate_idx], scores)
        yield hits.take(hits.query_id != hits.vec_id).best(k).as_lists()


def _merge_top_k(hit_lists: DataFrame, k: int) -> DataFrame:
    """Merge and rank hits per query, buffering only the last query's top ``k`` between batches."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_hits = _Hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            vec_ids, offsets = flatten_values(batch["vec_ids"])
            query_ids = np.repeat(batch["query_id"].to_numpy(), np.diff(offsets))
            batch_hits = _Hits(query_ids, vec_ids, flatten_values(batch["scores"])[0])
            hits = _Hits(*map(np.append, pending_hits, batch_hits)).best(k)
            pending_hits = hits.take(hits.query_id == query_ids[-1])
            yield hits.take(hits.query_id != query_ids[-1]).as_ranking()
        yield pending_hits.as_ranking()

    by_query = hit_lists.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(merge, _NEIGHBORS_SCHEMA)


def _to_points(rows: pa.RecordBatch | pa.Table, dimension: int) -> _Points:
    return _Points(rows["vec_id"].to_numpy(), as_matrix(rows["embedding"], dimension))
