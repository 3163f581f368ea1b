"""Distributed k-nearest-neighbor search without a cross join.

Points are recursively partitioned into cells of bounded size, as in a k-d tree. Each point first
searches its home cell, which gives an upper bound on its search radius, and then searches only the
other cells within that radius. Tree levels are stored as DataFrames and traversed with joins, so
neither the tree nor the traversal is limited by the memory of one machine.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_list,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from gaugebook.functions.vectors import dot, elementwise, squared_distance, sum_over
from gaugebook.operators.joins import (
    SALT,
    Join,
    choose_join_strategy,
    lookup_join,
    salt_hot_keys,
)
from gaugebook.operators.reshape import union_all, with_columns_evaluated_once
from gaugebook.workspace import materialize, materialize_as_parquet

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOX_SIZE = 4096

# Split points in standard deviations from a cell's mean: the quartiles of a normal distribution.
_CUT_SIGMAS = (-0.674, 0.0, 0.674)
_MAX_LEVELS = 64
_QUERIES_PER_STEP = 128
_ROUNDING = 1e-12


def find_nearest_neighbors(
    points: DataFrame,
    dimensions: int,
    k: int,
    slack: float = 1.0,
    box_size: int = BOX_SIZE,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbors as ``id, position, neighbor, distance``.

    ``points`` must have a unique ``id`` and a ``vector``. Distances are Euclidean and always exact.
    With a ``slack`` of 1 the search is exact, and ties are broken by the smaller id. A larger slack
    makes it approximate by pruning cells that could reduce a neighbor's distance by at most that
    factor, which avoids most cell searches and rarely changes the result.
    """
    # Duplicate vectors share one search for k + 1 points, as the result may include the query point.
    # Duplicates beyond the first k + 1 could only tie with those, so they are dropped as candidates.
    wanted = k + 1
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = points.withColumn("copy", duplicate_rank).filter(col("copy") <= wanted)
    indexed_points, levels = _partition_into_cells(
        candidates, dimensions, max(box_size, 2 * wanted)
    )

    queries = indexed_points.filter(col("copy") == 1).select("box", "vector", "reach")
    home_results = materialize(_search_cells(queries, indexed_points, ["box"], wanted))
    found = home_results.select("vector", "found")
    if levels:
        probes = _find_candidate_cells(home_results, levels, dimensions, wanted, slack)
        probe_results = _search_cells(
            *salt_hot_keys(probes, indexed_points, ["box"]), ["box", SALT], wanted
        )
        found = _closest(found.unionByName(_prune_candidates(probe_results)), wanted)

    neighbors = F.filter("found", lambda candidate: candidate["neighbor"] != col("id"))
    return (
        lookup_join(points, found, ["vector"])
        .select(
            "id",
            posexplode(F.slice(sort_array(neighbors), 1, k)).alias("index", "other"),
        )
        .select(
            "id",
            (col("index") + 1).alias("position"),
            "other.neighbor",
            "other.distance",
        )
    )


def _partition_into_cells(
    points: DataFrame, dimensions: int, box_size: int
) -> tuple[DataFrame, list[tuple[DataFrame, Join]]]:
    """Assign each point a cell id (``box``) and a search radius (``reach``).

    The radius is guaranteed to contain enough neighbors. Also returns, for each tree level, the
    cells that were split and the join strategy to use for them.
    """
    indexed_points = materialize_as_parquet(
        points.withColumns({"box": _root_cell_id(), "reach": lit(np.inf)})
    )
    center = elementwise("avg(vector[{i}])", dimensions).alias("center")
    sigmas = elementwise("stddev_pop(vector[{i}])", dimensions).alias("sigmas")
    axis_mean = get("center", "axis")
    axis_sigma = get("sigmas", "axis")
    # By Markov's inequality, at least half of a cell lies within twice its mean squared distance.
    mean_squared_distance = squared_distance(col("vector"), col("center")) + col(
        "variance"
    )
    search_radius = least("reach", sqrt(2 * mean_squared_distance))
    child_index = size(
        F.filter("cuts", lambda split_point: split_point < get("vector", "axis"))
    )

    levels = []
    if indexed_points.count() <= box_size:
        return indexed_points, levels
    while True:
        oversized_cells = materialize(
            indexed_points.groupBy("box")
            .agg(F.count("*").alias("points"), center, sigmas)
            .filter(col("points") > box_size)
            .withColumn(
                "axis", (array_position("sigmas", array_max("sigmas")) - 1).cast("int")
            )
            .withColumn(
                "cuts", array(*[axis_mean + axis_sigma * z for z in _CUT_SIGMAS])
            )
            .withColumn("variance", dot(col("sigmas"), col("sigmas")))
        )
        if oversized_cells.isEmpty():
            return indexed_points, levels
        if len(levels) == _MAX_LEVELS:
            raise RuntimeError(
                f"{_MAX_LEVELS} cuts left a box with more than {box_size} points"
            )
        join = choose_join_strategy(oversized_cells)
        levels.append((oversized_cells.select("box", "axis", "cuts"), join))
        indexed_points = materialize_as_parquet(
            join(indexed_points, oversized_cells, ["box"], "left")
            .withColumns({"box": _child_cell_id(child_index), "reach": search_radius})
            .select(*indexed_points.columns)
        )


def _find_candidate_cells(
    home_results: DataFrame,
    levels: Sequence[tuple[DataFrame, Join]],
    dimensions: int,
    wanted: int,
    slack: float,
) -> DataFrame:
    """Return ``box, vector`` for each non-home cell that could contain a closer neighbor of a vector.

    ``to_beat`` is the distance to the farthest neighbor found in the home cell, or null if fewer
    than ``wanted`` were found.
    """
    kth_distance = get(sort_array("found"), wanted - 1)["distance"]
    frontier = with_columns_evaluated_once(home_results, to_beat=kth_distance).select(
        "vector",
        "to_beat",
        col("box").alias("home"),
        least("reach", col("to_beat") / slack).alias("reach"),
        _root_cell_id().alias("box"),
        col("vector").alias("nearest_spot"),
    )
    lower_bound = get("cuts", col("part") - 1)
    upper_bound = get("cuts", "part")
    clamped = least(greatest(get("nearest_spot", "axis"), lower_bound), upper_bound)
    projected_point = elementwise(
        "if(axis = {i}, clamped, get(nearest_spot, {i}))", dimensions
    )
    child_indices = when(isnotnull("cuts"), sequence(lit(0), lit(len(_CUT_SIGMAS))))
    cell_distance = sqrt(
        sum_over("pow(get(vector, {i}) - get(spot, {i}), 2)", dimensions)
    )

    columns, leaf_probes = frontier.columns, []
    for split_cells, join in levels:
        children = join(frontier, split_cells, ["box"], "left").withColumn(
            "part", explode_outer(child_indices)
        )
        cells_in_radius = materialize(
            with_columns_evaluated_once(
                with_columns_evaluated_once(children, clamped=clamped),
                spot=projected_point,
            )
            .filter(cell_distance <= col("reach"))
            .withColumns(
                {"box": _child_cell_id(col("part")), "nearest_spot": col("spot")}
            )
            .select(*columns, isnotnull("cuts").alias("was_cut"))
        )
        leaf_probes.append(cells_in_radius.filter(~col("was_cut")).select(*columns))
        frontier = cells_in_radius.filter("was_cut").select(*columns)
    return (
        union_all([*leaf_probes, frontier])
        .filter(col("box") != col("home"))
        .select("box", "vector", "to_beat")
    )


def _prune_candidates(probe_results: DataFrame) -> DataFrame:
    """Return ``vector, found`` without the candidates farther than all home-cell neighbors.

    This removes the vast majority of candidates.
    """
    max_distance = col("to_beat")
    candidates = F.filter(
        "found",
        lambda point: isnull(max_distance) | (point["distance"] <= max_distance),
    )
    return probe_results.select("vector", candidates.alias("found"))


def _root_cell_id() -> Column:
    return lit(0).cast("bigint")


def _child_cell_id(child_index: Column) -> Column:
    """Return the id of a child cell, or the current id if the cell was not split."""
    return when(isnull("cuts"), col("box")).otherwise(xxhash64("box", child_index))


def _closest(found: DataFrame, wanted: int) -> DataFrame:
    """Return each vector's ``wanted`` nearest candidates across all searched cells."""
    distance_rank = row_number().over(Window.partitionBy("vector").orderBy("point"))
    return materialize(
        found.select("vector", explode("found").alias("point"))
        .withColumn("place", distance_rank)
        .filter(col("place") <= wanted)
        .groupBy("vector")
        .agg(collect_list("point").alias("found"))
    )


def _search_cells(
    queries: DataFrame, indexed_points: DataFrame, by: Sequence[str], wanted: int
) -> DataFrame:
    """Add a ``found`` column with the ``wanted`` nearest points in each query's cell."""
    id_type = indexed_points.schema["id"].dataType.simpleString()
    found_ddl = f"found array<struct<distance: double, neighbor: {id_type}>>"
    # Both sides share lineage, so alias the columns to avoid ambiguous references.
    cell_points = indexed_points.select(
        *[col(name).alias(name) for name in (*by, "id", "vector")]
    )
    return (
        queries.groupBy(*by)
        .cogroup(cell_points.groupBy(*by))
        .applyInArrow(
            lambda query_group, point_group: _search_cell(
                query_group, point_group, wanted
            ),
            f"{queries.schema.toNullable().toDDL()}, {found_ddl}",
        )
    )


def _search_cell(queries: pa.Table, points: pa.Table, wanted: int) -> pa.Table:
    count = min(wanted, points.num_rows)
    points = points.sort_by("id")
    indices = np.empty(0, dtype=np.int64)
    distances = np.empty(0)
    if queries.num_rows and count:
        indices, distances = _find_nearest_rows(
            _vectors_to_matrix(queries), _vectors_to_matrix(points), count
        )
    neighbors = pa.StructArray.from_arrays(
        [
            pa.array(distances.ravel()),
            points["id"].combine_chunks().take(indices.ravel()),
        ],
        ["distance", "neighbor"],
    )
    offsets = np.arange(queries.num_rows + 1) * count
    return queries.append_column("found", pa.ListArray.from_arrays(offsets, neighbors))


def _find_nearest_rows(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and distances of the ``count`` nearest ``points`` for each query.

    Matrix multiplication is fast but prone to floating-point cancellation, so it is only used to
    select candidates, with a tolerance for that error. Their distances are then computed directly,
    and ties are broken by the lower row index.
    """
    center = np.median(points, axis=0)
    centered = points - center
    half_squared_norms = (centered**2).sum(axis=1) / 2
    indices, distances = [], []
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        batch = queries[start : start + _QUERIES_PER_STEP]
        distance_proxy = half_squared_norms - (batch - center) @ centered.T
        threshold = np.partition(distance_proxy, count - 1)[:, count - 1]
        threshold += _ROUNDING * (
            np.abs(threshold) + ((batch - center) ** 2).sum(axis=1)
        )
        query_idx, point_idx = np.nonzero(~(distance_proxy > threshold[:, None]))
        distance = np.linalg.norm(batch[query_idx] - points[point_idx], axis=1)
        query_offsets = np.searchsorted(query_idx, np.arange(len(batch)))
        nearest = np.lexsort([distance, query_idx])[
            query_offsets[:, None] + np.arange(count)
        ]
        indices.append(point_idx[nearest])
        distances.append(distance[nearest])
    return np.concatenate(indices), np.concatenate(distances)


def _vectors_to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
