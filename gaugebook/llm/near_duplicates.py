"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

Documents whose sketches match on a band share a bucket. Buckets with the same minimum document id,
the pivot, are merged into one neighborhood, so a text is shuffled once per pivot rather than once
per band. Neighborhoods are split into slices of bounded size, and each tile of one or two slices is
verified on full shingle sets. A tile emits a spanning forest instead of every similar pair.

Oversized neighborhoods skip the pairwise comparison of slices. Each slice is first verified with
the pivot, which connects a large group of duplicates in linear time. A second pass compares only
the documents that could still connect two different components, so no connection is missed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gaugebook.llm.arrays import (
    flatten_values,
    to_list_array,
    matrix_to_list_array,
    iter_text_chunks,
    whole_groups,
)
from gaugebook.llm.links import (
    LINKS_SCHEMA,
    find_components,
    label_components,
    spanning_forest,
)
from gaugebook.llm.shingles import (
    CHUNK_BYTES,
    ShingleSets,
    band_keys,
    band_width,
    shingle_sets,
    similar_pairs,
    similarity_sketches,
)
from gaugebook.llm.shuffles import Store, make_id_store, join_ids
from gaugebook.llm.tables import read_documents, prepare_texts_for_arrow
from gaugebook.operators.joins import lookup_join
from gaugebook.workspace import materialize_as_parquet

_TILE_KEYS = ("pivot", "low_slice", "high_slice")


@dataclass(frozen=True)
class Settings:
    """Similarity and partitioning settings for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair exactly at ``threshold`` shares no band; that
    probability drops sharply above the threshold. The last three settings never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    miss_rate: float = 1e-4
    slice_documents: int = 768
    slice_shingles: int = 500_000
    max_paired_slices: int = 8


def near_duplicate_groups(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row.

    Documents are connected if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Texts that are null or have no words never match. Rows with a null id never match
    either, and are kept with a null component. Rows with the same id count as one document.
    """
    texts = prepare_texts_for_arrow(documents)
    sketches = materialize_as_parquet(_compute_sketches(texts, settings))
    store = make_id_store(sketches)
    texts = _deduplicate_rows(texts, sketches, store)
    members = _assign_slices(
        store(_find_neighborhoods(sketches, store)), ["pivot"], settings, store
    )
    is_oversized = col("slices") > settings.max_paired_slices
    oversized = members.filter(is_oversized)
    tiles = _build_pair_tiles(members.filter(~is_oversized), col("slices"))
    edges = store(
        _verify_tiles(texts, tiles.unionByName(_build_pivot_tiles(oversized)), settings)
    )
    components = find_components(edges, "doc_id")
    if not oversized.isEmpty():
        tiles = _build_cross_component_tiles(
            texts, oversized, components, settings, store
        )
        components = find_components(
            edges.unionByName(store(_verify_tiles(texts, tiles, settings))), "doc_id"
        )

    component_id = coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`near_duplicate_groups`, preserving all columns.

    If several rows share an id, an arbitrary one is kept.
    """
    groups = near_duplicate_groups(documents, settings)
    store = make_id_store(groups)
    duplicates = store(
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(col("doc_id").isNotNull() & (~col("kept") | (col("count") > 1)))
    )
    deduplicated = join_ids(documents, duplicates.select("doc_id"), "left_anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            join_ids(documents, repeated_ids, "left_semi").dropDuplicates(["doc_id"])
        )
    return deduplicated.to(documents.schema)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), Settings(threshold=0.85)
    )


def _compute_sketches(texts: DataFrame, settings: Settings) -> DataFrame:
    width = band_width(settings.threshold, settings.sketch_size, settings.miss_rate)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            sets = shingle_sets(chunk["text"], settings.shingle_words)
            bands = band_keys(similarity_sketches(sets, settings.sketch_size), width)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.sizes,
                    "bands": matrix_to_list_array(bands),
                }
            )

    return texts.mapInArrow(
        sketch_partition, "doc_id long, n_shingles long, bands array<long>"
    )


def _deduplicate_rows(texts: DataFrame, sketches: DataFrame, store: Store) -> DataFrame:
    """Drop exact duplicate rows with a non-null id.

    Slices are sized by id count, so a heavily duplicated row would inflate every tile it is in.
    Only the texts of repeated ids are shuffled, after map-side deduplication.
    """
    counts = sketches.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    repeated_ids = store(counts.filter("count > 1").select("doc_id"))
    if repeated_ids.isEmpty():
        return texts
    deduplicated = materialize_as_parquet(
        join_ids(texts, repeated_ids, "left_semi").distinct()
    )
    return join_ids(texts, repeated_ids, "left_anti").unionByName(deduplicated)


def _find_neighborhoods(sketches: DataFrame, store: Store) -> DataFrame:
    """Return ``pivot, doc_id, n_shingles`` for documents that share an LSH bucket with another."""
    banded = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    ).select("doc_id", "n_shingles", explode("bands").alias("band"))
    pivots = store(
        banded.groupBy("band")
        .agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
        .filter(col("pivot") < col("last"))
        .drop("last")
    )
    return lookup_join(banded, pivots, ["band"]).drop("band").distinct()


def _assign_slices(
    members: DataFrame, group_cols: Sequence[str], settings: Settings, store: Store
) -> DataFrame:
    """Add each group's slice count (``slices``) and each member's hash-assigned ``slice``."""
    n_slices = greatest(
        ceil(count("*") / settings.slice_documents),
        ceil(F.sum("n_shingles") / settings.slice_shingles),
    )
    large_groups = store(
        members.groupBy(*group_cols).agg(n_slices.alias("slices")).filter("slices > 1")
    )
    return (
        lookup_join(members, large_groups, group_cols, "left")
        .fillna({"slices": 1})
        .withColumn("slice", pmod(xxhash64("pivot", "doc_id"), col("slices")))
    )


def _build_pair_tiles(members: DataFrame, n_leading: Column) -> DataFrame:
    """Build a tile for each pair of slices that includes one of the first ``n_leading`` slices.

    A neighborhood with a single slice gets one tile.
    """
    this_slice = col("slice")
    other_slice = col("other")
    n_paired_slices = when(this_slice < n_leading, col("slices")).otherwise(n_leading)
    return (
        members.withColumn("other", explode(sequence(lit(0), n_paired_slices - 1)))
        .filter((other_slice != this_slice) | (col("slices") == 1))
        .select(
            "doc_id",
            "pivot",
            least(this_slice, other_slice),
            greatest(this_slice, other_slice),
        )
        .toDF("doc_id", *_TILE_KEYS)
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per slice, replicating the pivot to every tile."""
    all_slices = sequence(lit(0), col("slices") - 1)
    slices = when(col("doc_id") == col("pivot"), all_slices).otherwise(array("slice"))
    return (
        members.withColumn("slice", explode(slices))
        .select("doc_id", "pivot", "slice", "slice")
        .toDF("doc_id", *_TILE_KEYS)
    )


def _build_cross_component_tiles(
    texts: DataFrame,
    oversized: DataFrame,
    components: DataFrame,
    settings: Settings,
    store: Store,
) -> DataFrame:
    """Build tiles covering every pair in an oversized neighborhood that could merge two components.

    Slices of a neighborhood's largest component are paired with slices of the remaining members
    (``is_stray``), but not with each other.
    """
    labelled = oversized.join(components, "doc_id", "left").select(
        "pivot",
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component"),
    )
    mixed = _filter_mixed_neighborhoods(labelled, store)
    candidates = mixed.join(
        _filter_cross_component_candidates(texts, mixed, settings, store),
        "doc_id",
        "left_semi",
    )
    mixed_candidates = _filter_mixed_neighborhoods(candidates.drop("is_stray"), store)
    members = store(
        _assign_slices(mixed_candidates, ["pivot", "is_stray"], settings, store)
    )
    outside_largest = col("is_stray")
    slice_counts = members.groupBy("pivot").agg(
        F.max(when(outside_largest, col("slices"))).alias("stray_slices"),
        F.max(when(~outside_largest, col("slices"))).alias("main_slices"),
    )
    renumbered = lookup_join(members, store(slice_counts), ["pivot"]).withColumns(
        {
            "slice": col("slice")
            + when(outside_largest, 0).otherwise(col("stray_slices")),
            "slices": col("stray_slices") + col("main_slices"),
        }
    )
    return _build_pair_tiles(renumbered, col("stray_slices"))


def _filter_mixed_neighborhoods(members: DataFrame, store: Store) -> DataFrame:
    """Keep members of neighborhoods that contain more than one component.

    ``is_stray`` flags the members outside their neighborhood's largest component.
    """
    members = store(members)
    largest_components = (
        members.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "component")).alias("largest"), count("*").alias("n")
        )
        .filter("n > 1")
        .select("pivot", col("largest.component").alias("main"))
    )
    joined = lookup_join(members, store(largest_components), ["pivot"])
    return joined.withColumn("is_stray", col("component") != col("main")).drop("main")


def _filter_cross_component_candidates(
    texts: DataFrame, members: DataFrame, settings: Settings, store: Store
) -> DataFrame:
    """Return ids of members sharing enough shingles with other components to meet the threshold.

    This prunes, in linear time, documents that collide in a bucket only due to a shared passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            sets = shingle_sets(chunk["text"], settings.shingle_words)
            doc_metadata = chunk.drop_columns("text").append_column(
                "size", pa.array(sets.sizes)
            )
            rows = doc_metadata.take(np.repeat(np.arange(len(chunk)), sets.sizes))
            yield rows.append_column("shingle", pa.array(sets.shingles.view(np.int64)))

    labels = store(members.select("doc_id", "component").distinct())
    shingles = materialize_as_parquet(
        join_ids(texts, labels, "inner").mapInArrow(
            explode_shingles, "doc_id long, component long, size long, shingle long"
        )
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("widespread"))
        .filter("widespread")
        .select("shingle")
    )
    return (
        lookup_join(
            shingles, materialize_as_parquet(shared_shingles), ["shingle"], "left_semi"
        )
        .groupBy("doc_id", "size")
        .count()
        .filter(col("count") >= floor(col("size") * settings.threshold))
        .select("doc_id")
    )


def _verify_tiles(texts: DataFrame, tiles: DataFrame, settings: Settings) -> DataFrame:
    """Return edges connecting all similar documents within each tile.

    Slicing bounds a tile's distinct shingles, but not the length of its texts. Each text is
    therefore dropped right after shingling, and only the sets are buffered until a tile is complete.
    """
    threshold = Fraction(settings.threshold).limit_denominator()

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            sets = shingle_sets(chunk["text"], settings.shingle_words)
            yield chunk.drop_columns("text").append_column(
                "shingles", to_list_array(*sets)
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile_rows in whole_groups(shingle_batches(batches), _TILE_KEYS):
            sets = ShingleSets(*flatten_values(rows["shingles"]))
            roots = np.arange(len(rows))
            for tile in tile_rows:
                pairs = similar_pairs(sets.of(tile), threshold)
                roots[tile] = tile.start + label_components(
                    tile.stop - tile.start, *pairs
                )
            ids = rows["doc_id"].to_numpy()
            yield spanning_forest(ids, ids[roots])

    tiled_texts = join_ids(texts, materialize_as_parquet(tiles), "inner")
    partitioned = tiled_texts.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return partitioned.mapInArrow(find_edges, LINKS_SCHEMA)
