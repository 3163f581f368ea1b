"""Sigma clipping: iterative removal of outliers by their distance from the group mean."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    first,
    isnull,
    lit,
    sqrt,
    stddev,
    try_divide,
    when,
)

from gaugebook.operators.joins import (
    Join,
    choose_join_strategy,
    lookup_join,
    rows_per_slice,
)
from gaugebook.workspace import materialize, materialize_as_parquet

# Keeps floating-point error from clipping a value that lies exactly on the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SigmaClipper:
    """Iteratively removes outliers in the ``value`` column within each ``by`` group.

    Each pass removes all rows more than ``sigmas`` sample standard deviations from the mean of
    their group's remaining rows. A group has converged once a pass would remove nothing.
    """

    value: str
    by: Sequence[str]
    sigmas: float = 3.0
    max_passes: int = 10

    def removed_rows(self, df: DataFrame) -> DataFrame:
        """Return the outlier rows, with the pass that removed each one as ``removed_in``.

        An initial aggregation filters out groups with no outliers, which is most of them.
        Regular groups then run all passes after a single shuffle. Hot groups, which are too large
        for one task, are reduced to value counts and never shuffled to a single partition.
        """
        stats = [aggregate.alias(name) for name, aggregate in self._stats().items()]
        unmarked = df.withColumn("removed_in", lit(None).cast("int"))
        groups = materialize(
            unmarked.groupBy(*self.by)
            .agg(count("*").alias("_rows"), *stats)
            .filter(self._is_unsettled())
            .select(
                *self.by,
                (col("_rows") > rows_per_slice(df.sparkSession)).alias("crowded"),
            )
        )
        join = choose_join_strategy(groups)
        hot_groups = groups.filter("crowded")

        regular_rows = join(
            unmarked, groups.filter("NOT crowded"), self.by, "left_semi"
        )
        outliers = self._clip_in_windows(regular_rows)
        if not hot_groups.isEmpty():
            outlier_values = self._clip_by_aggregation(
                join(unmarked, hot_groups, self.by, "left_semi"), join
            )
            outliers = outliers.unionByName(
                lookup_join(df, outlier_values, [*self.by, self.value])
            )
        return outliers.select(*unmarked.columns)

    def _clip_in_windows(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.by)
        stats = {
            name: aggregate.over(window) for name, aggregate in self._stats().items()
        }
        for pass_number in range(1, self.max_passes + 1):
            df = self._apply_pass(df.withColumns(stats), pass_number)
        return df.filter("removed_in IS NOT NULL")

    def _clip_by_aggregation(self, df: DataFrame, join: Join) -> DataFrame:
        """Return each group's distinct outlier values with their ``removed_in`` pass."""
        value_counts = materialize_as_parquet(
            df.groupBy(*self.by, self.value, "removed_in").count()
        )
        value = col(self.value)
        weight = when(isnull("removed_in"), col("count"))
        mean = try_divide(F.sum(value * weight), F.sum(weight))
        sum_of_squares = F.sum((value - col("_mean")) ** 2 * weight)
        sigma = sqrt(try_divide(sum_of_squares, F.sum(weight) - 1))
        stats = self._stats() | {"_mean": first("_mean"), "_sigma": sigma}

        for pass_number in range(1, self.max_passes + 1):
            means = value_counts.groupBy(*self.by).agg(mean.alias("_mean"))
            group_stats = (
                join(value_counts, means, self.by, "inner")
                .groupBy(*self.by)
                .agg(*[aggregate.alias(name) for name, aggregate in stats.items()])
            )
            value_counts = materialize_as_parquet(
                self._apply_pass(
                    join(value_counts, group_stats, self.by, "inner"), pass_number
                )
            )
            if value_counts.filter("removed_in IS NULL").isEmpty():
                break
        return value_counts.filter("removed_in IS NOT NULL").drop("count")

    def _stats(self) -> dict[str, Column]:
        remaining = when(isnull("removed_in"), col(self.value))
        aggregates = {
            "_mean": avg,
            "_sigma": stddev,
            "_lowest": F.min,
            "_highest": F.max,
        }
        return {name: aggregate(remaining) for name, aggregate in aggregates.items()}

    def _apply_pass(self, df: DataFrame, pass_number: int) -> DataFrame:
        """Mark outliers with ``pass_number`` and drop the unmarked rows of converged groups."""
        removed_in_sql = f"CASE WHEN {self._is_far(self.value)} THEN {pass_number} END"
        return (
            df.filter(f"removed_in IS NOT NULL OR {self._is_unsettled()}")
            .withColumn("removed_in", expr(f"coalesce(removed_in, {removed_in_sql})"))
            .drop("_mean", "_sigma", "_lowest", "_highest")
        )

    def _is_unsettled(self) -> str:
        return f"({self._is_far('_lowest')} OR {self._is_far('_highest')})"

    def _is_far(self, column: str) -> str:
        return f"abs({column} - _mean) > {self.sigmas}D * _sigma + {_TOLERANCE}D"
