"""Group near-duplicate embeddings using :mod:`~gaugebook.llm.multi_index`.

Exact duplicates are collapsed to one vector with a count. Each vector then probes nearby cells as a
query (a *visitor*) and is compared exactly with the vectors indexed there (the *residents*). Across
cells, probes only go from lower to higher cell ids, so each edge is found once. Large cells are
split into bounded-size tiles, and each tile emits node degrees and a spanning forest instead of
all matching pairs.

Vectors close to a cell's centroid (*central* vectors) are guaranteed to match each other, so they
are counted instead of compared. This keeps the cost linear for large, dense clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from gaugebook.llm.arrays import whole_groups
from gaugebook.llm.links import find_components, label_components
from gaugebook.llm.multi_index import MultiIndex
from gaugebook.llm.shuffles import broadcast_model
from gaugebook.llm.tables import read_embeddings
from gaugebook.llm.vectors import (
    Vectors,
    as_matrix,
    normalize_rows,
    filter_valid_vectors,
)
from gaugebook.operators.joins import lookup_join
from gaugebook.workspace import materialize_as_parquet

_TILE_KEYS = ("cell", "resident_slice", "visitor_slice")
_RESIDENT, _VISITOR_AT_HOME, _VISITOR = range(3)
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class Settings:
    """Similarity threshold and index sizing for near-duplicate detection.

    The index is fitted on at most ``sample_rows`` vectors to achieve ``recall`` for pairs exactly
    at ``threshold``, and higher recall for more similar pairs. It has about one cell per
    ``cell_rows`` vectors, capped at ``max_codes`` codes per vector half. ``slice_rows`` does not
    affect the result.
    """

    threshold: float = 0.95
    recall: float = 0.999
    sample_rows: int = 50_000
    cell_rows: int = 256
    max_codes: int = 4096
    slice_rows: int = 1024


def embedding_groups(
    embeddings: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Group near duplicates, returning ``vec_id, n_links, component_id, kept`` for every row.

    Two vectors share an edge only if their double-precision cosine similarity meets the threshold.
    ``n_links`` is the vector's degree, ``component_id`` is the smallest id in its connected
    component, and ``kept`` marks the vector with that id. Rows rejected by
    :func:`~gaugebook.llm.vectors.filter_valid_vectors` have no edges and are kept. Rows with the
    same id get the same result.
    """
    valid_vectors = filter_valid_vectors(embeddings)
    distinct_df = materialize_as_parquet(
        valid_vectors.table.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
    )
    links_df = _find_similarity_links(
        Vectors(distinct_df, valid_vectors.dimension), settings
    )
    forest_df = links_df.filter(col("node") != col("parent")).select("node", "parent")
    degrees_df = links_df.groupBy(col("node").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = (
        distinct_df.join(degrees_df, "vec_id", "left")
        .join(find_components(forest_df, "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "vec_id").alias("component_id"),
        )
        .filter("n_links > 0")
    )
    matched_df = lookup_join(
        valid_vectors.table, materialize_as_parquet(components_df), ["embedding"]
    )
    component_id = coalesce("component_id", "vec_id")
    return (
        embeddings.select(col("vec_id").cast("long").alias("vec_id"))
        .join(matched_df, "vec_id", "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return embedding_groups(read_embeddings(spark, data_dir))


def _find_similarity_links(vectors: Vectors, settings: Settings) -> DataFrame:
    """Return a spanning forest and partial degree counts as ``node, parent, n_links``."""
    n_vectors = vectors.table.count()
    dimension = vectors.dimension
    schema = "node long, parent long, n_links long"
    if not n_vectors:
        return vectors.table.sparkSession.createDataFrame([], schema)
    sample = normalize_rows(
        as_matrix(vectors.sample(settings.sample_rows)["embedding"], dimension)
    )
    n_codes = min(isqrt(n_vectors // settings.cell_rows) + 1, settings.max_codes)
    index = MultiIndex.fit(sample, n_codes, settings.threshold, settings.recall)

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in whole_groups(batches, _TILE_KEYS):
            results = [
                _verify_tile(batch[tile], dimension, settings.threshold)
                for tile in tiles
            ]
            yield pa.concat_batches(results)

    assignments_df = materialize_as_parquet(
        _assign_cells(vectors, index, settings.threshold)
    )
    tiles_df = _build_tiles(assignments_df, settings.slice_rows).join(
        vectors.table, "vec_id"
    )
    verified_df = (
        tiles_df.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(verify_tiles, schema)
    )
    return materialize_as_parquet(
        verified_df.unionByName(_central_links(assignments_df.filter("central")))
    )


def _assign_cells(vectors: Vectors, index: MultiIndex, threshold: float) -> DataFrame:
    """Assign vectors to cells, returning ``vec_id, copies, cell, central, role``.

    A vector appears twice in its own cell: as a resident and as a visitor.
    """
    broadcast_index = broadcast_model(vectors.table.sparkSession, index)
    dimension = vectors.dimension

    def assign_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        unit_vectors = normalize_rows(as_matrix(chunk["embedding"], dimension))
        row_idx, cell_ids = broadcast_index.value.visits(unit_vectors)
        splits = np.array_split(
            np.arange(len(row_idx)), len(row_idx) // _BATCH_ROWS + 1
        )
        is_central = [
            broadcast_index.value.is_central(
                unit_vectors[row_idx[s]], cell_ids[s], threshold
            )
            for s in splits
        ]
        columns = {name: chunk[name].take(row_idx) for name in ("vec_id", "copies")}
        probes = pa.record_batch(
            columns | {"cell": cell_ids, "central": np.concatenate(is_central)}
        )
        is_own_cell = cell_ids == cell_ids[row_idx]
        is_higher_cell = cell_ids > cell_ids[row_idx]
        role_masks = {
            _RESIDENT: is_own_cell,
            _VISITOR_AT_HOME: is_own_cell,
            _VISITOR: is_higher_cell,
        }
        for role, mask in role_masks.items():
            yield probes.filter(mask).append_column("role", pa.repeat(role, mask.sum()))

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from assign_chunk(batch[start : start + _BATCH_ROWS])

    schema = "vec_id long, copies long, cell long, central boolean, role long"
    return vectors.table.mapInArrow(assign_partition, schema)


def _central_links(central_df: DataFrame) -> DataFrame:
    """Link each cell's central residents and visitors using counts, without comparing pairs."""
    role, copies = col("role"), col("copies")
    cell_stats_df = (
        central_df.groupBy("cell")
        .agg(
            F.min(when(role == _RESIDENT, col("vec_id"))).alias("parent"),
            F.sum(when(role == _RESIDENT, copies)).alias("residents"),
            F.sum(when(role != _RESIDENT, copies)).alias("visitors"),
        )
        .dropna()
    )
    n_links = when(role == _RESIDENT, col("visitors") - copies).otherwise(
        col("residents")
    )
    members_df = lookup_join(
        central_df.filter(role != _VISITOR_AT_HOME),
        materialize_as_parquet(cell_stats_df),
        ["cell"],
    )
    return members_df.select(
        col("vec_id").alias("node"), "parent", n_links.alias("n_links")
    )


def _build_tiles(assignments_df: DataFrame, slice_rows: int) -> DataFrame:
    """Hash each cell's residents and visitors into slices and build their cross product.

    Central rows occupy the last slices on each side, and two central slices are never paired.
    """
    is_resident = col("role") == _RESIDENT
    is_central = col("central")
    sides = {"resident": is_resident, "visitor": ~is_resident}
    slice_count_exprs = [
        ceil(count_if(on_side & in_region) / slice_rows).alias(f"{region}_{side}s")
        for side, on_side in sides.items()
        for region, in_region in {"outer": ~is_central, "central": is_central}.items()
    ]
    slice_counts_df = assignments_df.groupBy("cell").agg(*slice_count_exprs)
    tiles_df = lookup_join(
        assignments_df,
        materialize_as_parquet(
            slice_counts_df.filter("outer_visitors > 1 OR central_visitors > 0")
        ),
        ["cell"],
        "left",
    )
    salt = xxhash64("cell", "vec_id")
    for side, on_side in sides.items():
        n_outer = greatest(f"outer_{side}s", lit(1))
        n_central = zeroifnull(f"central_{side}s")
        slice_id = when(is_central, n_outer + pmod(salt, n_central)).otherwise(
            pmod(salt, n_outer)
        )
        paired_slice_ids = sequence(
            lit(0), when(is_central, n_outer).otherwise(n_outer + n_central) - 1
        )
        slice_ids = when(on_side, array(slice_id)).otherwise(paired_slice_ids)
        tiles_df = tiles_df.withColumn(f"{side}_slice", explode(slice_ids))
    return tiles_df.select("vec_id", "role", *_TILE_KEYS)


def _verify_tile(
    tile: pa.RecordBatch, dimension: int, threshold: float
) -> pa.RecordBatch:
    ids, role, copies = (tile[name].to_numpy() for name in ("vec_id", "role", "copies"))
    unit_vectors = normalize_rows(as_matrix(tile["embedding"], dimension))
    queries = np.flatnonzero(role != _RESIDENT)
    candidates = np.flatnonzero(role == _RESIDENT)
    is_match = unit_vectors[queries] @ unit_vectors[candidates].T >= threshold
    is_match &= (role[queries, None] == _VISITOR) | (
        ids[queries, None] < ids[candidates]
    )
    query_idx, candidate_idx = np.nonzero(is_match)
    n_links = np.zeros(len(tile), np.int64)
    n_links[queries], n_links[candidates] = (
        is_match @ copies[candidates],
        copies[queries] @ is_match,
    )
    parents = ids[
        label_components(len(tile), queries[query_idx], candidates[candidate_idx])
    ]
    return pa.record_batch({"node": ids, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )
