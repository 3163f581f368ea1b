"""Skew-resistant version history (SCD Type 2) for keyed updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    equal_null,
    isnull,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from gaugebook.operators.joins import lookup_join
from gaugebook.workspace import materialize


def build_version_history(
    updates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the updates that change a key's ``value_cols``, adding ``version`` and ``valid_to``.

    Updates are ordered by ``time_col``, then ``tiebreak_col``. ``version`` starts at 1.
    ``valid_to`` is the time of the next version, or null for the latest.

    A window partitioned only by key would sort a hot key in a single task. Instead, the updates are
    range-partitioned evenly and versioned within each partition. The few keys that cross a
    partition boundary are then corrected using one summary row per key and partition.
    """
    local_window = Window.partitionBy(*keys, "_slice").orderBy(time_col, tiebreak_col)
    local_versions = materialize(
        updates.repartitionByRange(*keys, time_col, tiebreak_col, spark_partition_id())
        .withColumns({"_slice": spark_partition_id(), "_values": struct(*value_cols)})
        .withColumn(
            "_repeats", equal_null("_values", lag("_values").over(local_window))
        )
        .filter(~col("_repeats"))
        .select(
            *updates.columns,
            "_slice",
            row_number().over(local_window).alias("version"),
            lead(time_col).over(local_window).alias("valid_to"),
        )
    )
    boundary_corrections = materialize(
        _compute_boundary_corrections(local_versions, keys, time_col, value_cols)
    )
    return (
        lookup_join(local_versions, boundary_corrections, [*keys, "_slice"], "left")
        .fillna(0, ["_dropped", "_earlier_versions"])
        .filter(col("version") > col("_dropped"))
        .select(
            *updates.columns,
            (col("version") - col("_dropped") + col("_earlier_versions")).alias(
                "version"
            ),
            coalesce("valid_to", "_next_time").alias("valid_to"),
        )
    )


def _compute_boundary_corrections(
    local_versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute per-partition corrections for keys that start a partition and so may span several.

    ``_dropped`` is 1 if the key's first version duplicates its last in the previous partition.
    ``_earlier_versions`` counts its versions in earlier partitions, and ``_next_time`` is the start
    time of its next version in a later partition.
    """
    is_first = col("version") == 1
    is_last = isnull("valid_to")
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.orderBy(desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_with_duplicate = equal_null("opening", lag("closing").over(ordered_window))
    first_change_time = when(col("_dropped") == 1, col("second")).otherwise(
        col("first")
    )
    boundary_keys = local_versions.groupBy("_slice").agg(
        F.min(struct(*keys)).alias("key")
    )
    return (
        lookup_join(
            local_versions,
            materialize(boundary_keys.select("key.*")),
            keys,
            "left_semi",
        )
        .filter(is_first | is_last)
        .groupBy(*keys, "_slice")
        .agg(
            F.max(when(is_first, struct(*value_cols))).alias("opening"),
            F.max(when(is_last, struct(*value_cols))).alias("closing"),
            F.max("version").alias("versions"),
            F.min(time_col).alias("first"),
            F.min("valid_to").alias("second"),
        )
        .withColumn("_dropped", starts_with_duplicate.cast("int"))
        .select(
            *keys,
            "_slice",
            "_dropped",
            F.sum(col("versions") - col("_dropped"))
            .over(preceding_window)
            .cast("int")
            .alias("_earlier_versions"),
            F.min(first_change_time).over(following_window).alias("_next_time"),
        )
    )
