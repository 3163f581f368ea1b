"""Select the rows with the maximum or minimum value per group, including all ties.

A window rank would send all of a group's tied rows to one task, and ties are common (e.g. months
with no rain). Instead, the extremes are aggregated first, which shuffles one row per group, and
then joined back to the input: with a broadcast join if they fit, otherwise with a shuffle join
that splits hot groups. All steps run in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
)

from gaugebook.operators.joins import (
    ARCHIVE_BROADCAST_FACTOR,
    broadcast_join,
    broadcast_limit,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from gaugebook.operators.reshape import explode_variants
from gaugebook.workspace import materialize

# If a table exceeds this multiple of the broadcast limit, its per-group extremes are probably
# too large to broadcast.
_SIZE_PER_SUMMARY = 100


class Direction(Enum):
    """Whether an extreme is a maximum or a minimum."""

    MAX = "max"
    MIN = "min"

    def extreme(self, value: str | Column) -> Column:
        """Return the max or min aggregate of ``value``."""
        return F.max(value) if self is Direction.MAX else F.min(value)

    def holder(self, label: str | Column, value: str | Column) -> Column:
        """Return an aggregate for the ``label`` at the extreme ``value``; ties are arbitrary."""
        return max_by(label, value) if self is Direction.MAX else min_by(label, value)

    def best_first(self, value_col: str) -> Column:
        """Return a sort expression that puts the most extreme value first."""
        return desc(value_col) if self is Direction.MAX else asc_nulls_last(value_col)

    def beats(self, value: Column, other: Column) -> Column:
        """Check whether ``value`` is strictly more extreme than ``other``."""
        return value > other if self is Direction.MAX else value < other


@dataclass(frozen=True)
class Extreme:
    """The maximum or minimum of a measure."""

    measure: str
    direction: Direction

    @property
    def name(self) -> str:
        """The aggregate's column name, such as ``max_rain``."""
        return f"{self.direction.value}_{self.measure}"

    def aggregate(self) -> Column:
        """Return the aggregate expression, aliased to ``name``."""
        return self.direction.extreme(self.measure).alias(self.name)

    def labels(self) -> dict[str, Column]:
        """Return the literal ``measure`` and ``direction`` columns that identify this extreme."""
        return {"measure": lit(self.measure), "direction": lit(self.direction.value)}


def max_and_min_extremes(*measures: str) -> list[Extreme]:
    """Return a max and a min :class:`Extreme` for each measure."""
    return [
        Extreme(measure, direction) for measure in measures for direction in Direction
    ]


def extreme_rows(
    df: DataFrame, value_col: str, direction: Direction, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the extreme ``value_col`` per group, or overall if ``by`` is empty.

    Null values never match. Duplicate rows are preserved.
    """
    if not by:
        return _global_extreme_rows(df, value_col, direction)
    if _may_have_few_groups(df):
        extremes = materialize(
            df.groupBy(*by).agg(direction.extreme(value_col).alias(value_col))
        )
        if fits_broadcast(extremes, ARCHIVE_BROADCAST_FACTOR):
            return broadcast_join(df, extremes, [*by, value_col], "left_semi").select(
                *df.columns
            )

    # Single scan. A group's candidates within a partition all tie, so all or none of them are kept.
    candidates = _top_rows_per_partition(df, value_col, direction, by, places=1)
    local_keys = [*by, "_partition"]
    local_extremes = candidates.groupBy(*local_keys).agg(
        direction.extreme(value_col).alias(value_col)
    )
    group_extremes = extremes_of_small_groups(local_extremes, value_col, direction, by)
    return candidates.join(
        group_extremes.hint("merge"), local_keys, "left_semi"
    ).select(*df.columns)


def extremes_of_small_groups(
    df: DataFrame, value_col: str, direction: Direction, by: Sequence[str]
) -> DataFrame:
    """Compute :func:`extreme_rows` in one pass. Requires bounded group sizes and non-null values.

    For example, use it for per-station data already aggregated by year or month.
    """
    rank = F.rank().over(
        Window.partitionBy(*by).orderBy(direction.best_first(value_col))
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_rows(
    df: DataFrame, value_col: str, direction: Direction, by: Sequence[str], places: int
) -> DataFrame:
    """Return the rows ranked in the top ``places`` of each group, with a ``rank`` column.

    Tied rows share a rank and are all included. Ranks are computed from value counts, so any
    number of tied rows takes up only one row in the window.
    """
    candidates = _top_rows_per_partition(df, value_col, direction, by, places)
    window = Window.partitionBy(*by).orderBy(direction.best_first(value_col))
    ranks = (
        candidates.groupBy(*by, value_col)
        .agg(count("*").alias("tied"))
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= places)
        .withColumn("rank", F.sum("tied").over(window) - col("tied") + 1)
        .filter(col("rank") <= places)
        .select(*by, value_col, col("rank").cast("int"))
    )
    return lookup_join(candidates, materialize(ranks), [*by, value_col]).select(
        *df.columns, "rank"
    )


def labelled_extremes(
    df: DataFrame,
    extremes: Sequence[Extreme],
    by: Sequence[str],
    keep_missing: bool = False,
) -> DataFrame:
    """Return the rows matching any of their group's ``extremes``, using two passes in total.

    The measure columns are unpivoted into ``measure``, ``direction`` and ``value``, so a row
    appears once per extreme it matches. With ``keep_missing``, a group in which a measure is
    entirely null returns all its rows with a null value.
    """
    summary = materialize(
        df.groupBy(*by).agg(*[extreme.aggregate() for extreme in extremes])
    )
    return match_extreme_rows(df, summary, extremes, by, keep_missing)


def match_extreme_rows(
    df: DataFrame,
    summary: DataFrame,
    extremes: Sequence[Extreme],
    by: Sequence[str],
    keep_missing: bool = False,
) -> DataFrame:
    """Compute :func:`labelled_extremes` from a materialized ``summary`` of per-group extremes."""
    summary = summary.select(*by, *[extreme.name for extreme in extremes])
    if fits_broadcast(summary, ARCHIVE_BROADCAST_FACTOR):
        joined = broadcast_join(df, summary, by, "inner")
    else:
        joined = salted_join(df, summary, by, "inner", method="shuffle_hash")

    equality_op = "<=>" if keep_missing else "="
    conditions = [
        f"{extreme.measure} {equality_op} {extreme.name}" for extreme in extremes
    ]
    variants = (
        {**extreme.labels(), "value": col(extreme.measure), "_holds": expr(condition)}
        for extreme, condition in zip(extremes, conditions)
    )
    other_cols = [
        name
        for name in df.columns
        if all(name != extreme.measure for extreme in extremes)
    ]
    matched = joined.filter(" OR ".join(conditions))
    return (
        explode_variants(matched, other_cols, variants).filter("_holds").drop("_holds")
    )


def _global_extreme_rows(
    df: DataFrame, value_col: str, direction: Direction
) -> DataFrame:
    """Filter to the global extreme with a scalar subquery, avoiding a join and enabling pushdown.

    Parquet, unlike Spark, orders -0.0 below 0.0. When the extreme is zero, the bound's sign is
    chosen so that both values pass the filter.
    """
    is_max = direction is Direction.MAX
    extreme = direction.extreme(value_col)
    signed_zero = lit(-0.0 if is_max else 0.0).cast(df.schema[value_col].dataType)
    bound = df.agg(when(extreme == 0, signed_zero).otherwise(extreme)).scalar()
    return df.filter(col(value_col) >= bound if is_max else col(value_col) <= bound)


def _may_have_few_groups(df: DataFrame) -> bool:
    """Estimate from optimizer statistics whether the per-group extremes can be broadcast.

    This heuristic only determines which strategy is tried first.
    """
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        <= _SIZE_PER_SUMMARY
        * ARCHIVE_BROADCAST_FACTOR
        * broadcast_limit(df.sparkSession)
    )


def _top_rows_per_partition(
    df: DataFrame, value_col: str, direction: Direction, by: Sequence[str], places: int
) -> DataFrame:
    """Return the top-ranked rows of each group within each input ``_partition``.

    Only these rows can rank at the top of the whole group. Spark applies the rank limit before the
    shuffle, so few rows are shuffled and hot groups stay split by input partition.
    """
    local_window = Window.partitionBy(*by, "_partition").orderBy(
        direction.best_first(value_col)
    )
    return materialize(
        df.filter(col(value_col).isNotNull())
        .withColumn("_partition", spark_partition_id())
        .withColumn("_rank", F.rank().over(local_window))
        .filter(col("_rank") <= places)
        .drop("_rank")
    )
