"""Skew-aware joins between a large table and a lookup table with a few rows per key.

One station can account for a large fraction of all rows, which a plain join would send to a single
task. The lookup side grows with the number of stations, so it cannot always be broadcast either.
Its size is measured first: it is broadcast if it fits, and otherwise the hot keys are salted.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gaugebook.workspace import materialize

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]

SALT = "_salt"
ROWS_PER_SLICE_SETTING = "spark.gaugebook.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 200_000

# The session's broadcast threshold allows for inaccurate estimates. A measured table may exceed it
# by this factor (100 MB by default) when that avoids shuffling the whole archive.
ARCHIVE_BROADCAST_FACTOR = 10

# Cap the number of salted keys to bound the size of the broadcast hot-key list. Any other key
# accounts for less than 1/10,000 of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 100_000

_SAMPLED_ROWS_PER_SLICE = 50
_WORD_BYTES = 8


def rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, using a broadcast join if it fits and a salted join otherwise.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The size check scans ``lookup``
    an extra time, so it should be a stored or materialized table.
    """
    return choose_join_strategy(lookup)(rows, lookup, on, how)


def with_group_stats(
    rows: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row, as a skew-safe alternative to a window."""
    return lookup_join(rows, materialize(rows.groupBy(*by).agg(*aggregates)), by)


def choose_join_strategy(largest_lookup: DataFrame) -> Join:
    """Choose a join for any lookup no larger than the given one, so loops only measure once."""
    return broadcast_join if fits_broadcast(largest_lookup) else salted_join


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def fits_broadcast(df: DataFrame, factor: int = 1) -> bool:
    """Check if the measured size of ``df`` is within ``factor`` times the broadcast threshold."""
    limit = factor * broadcast_limit(df.sparkSession)
    if limit < 0:
        return False
    row_size_sql = " + ".join(
        _size_in_bytes(field.name, field.dataType) for field in df.schema
    )
    ((size,),) = df.selectExpr(f"sum({_WORD_BYTES} + {row_size_sql})").collect()
    return (size or 0) <= limit


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Broadcast ``lookup`` to join without shuffling ``rows``. Callers must check that it fits."""
    return rows.join(broadcast(lookup), list(on), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    method: str = "merge",
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread their rows across tasks.

    Use ``method="shuffle_hash"`` to avoid sorting ``rows`` when ``lookup`` is much smaller.
    """
    salted_rows, replicated_lookup = salt_hot_keys(rows, lookup, on)
    return salted_rows.join(replicated_lookup.hint(method), [*on, SALT], how).drop(SALT)


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column that splits hot keys into slices, and replicate lookup rows per slice.

    The salt is a hash of the row's content and input partition id, so even exact duplicates are
    spread out, and a retried task assigns every row the same salt as before.
    """
    hot_keys = broadcast(materialize(_estimate_hot_keys(rows, on)))
    n_slices = coalesce("_slices", lit(1))
    salted_rows = (
        rows.withColumn("_spread", xxhash64("*", spark_partition_id()))
        .join(hot_keys, list(on), "left")
        .withColumn(SALT, pmod("_spread", n_slices))
        .drop("_spread", "_slices")
    )
    replicated_lookup = (
        lookup.join(hot_keys, list(on), "left")
        .withColumn(SALT, explode(sequence(lit(0), n_slices - 1)))
        .drop("_slices")
    )
    return salted_rows, replicated_lookup


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key fits in a single task and those with a hot key."""
    hot_keys = materialize(_estimate_hot_keys(rows, keys))
    return broadcast_join(rows, hot_keys, keys, "anti"), broadcast_join(
        rows, hot_keys, keys, "semi"
    )


def _estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate from a sample which keys need more than one slice.

    The estimate only affects how work is distributed, never the results.
    """
    slice_rows = rows_per_slice(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / slice_rows)
    n_slices = least(ceil(count("*") / (fraction * slice_rows)), lit(MAX_SLICES))
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(n_slices.alias("_slices"))
        .filter(col("_slices") > 1)
        .orderBy(desc("_slices"))
        .limit(MAX_HOT_KEYS)
    )


def _size_in_bytes(expr: str, data_type: DataType) -> str:
    """Build SQL for the in-memory size of ``expr``: one word plus any variable-length payload."""
    if isinstance(data_type, StructType):
        payload_size = " + ".join(
            _size_in_bytes(f"{expr}.{f.name}", f.dataType) for f in data_type
        )
    elif isinstance(data_type, ArrayType):
        item_size = _size_in_bytes("item", data_type.elementType)
        summed_size = f"aggregate({expr}, 0, (total, item) -> total + {item_size})"
        payload_size = (
            f"array_size({expr}) * {item_size}" if item_size.isdigit() else summed_size
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        payload_size = _size_in_bytes(f"map_entries({expr})", ArrayType(entry_type))
    elif isinstance(data_type, StringType | BinaryType):
        payload_size = f"octet_length({expr})"
    else:
        return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({payload_size}, 0)"


def _parse_bytes(setting: str) -> int:
    """Parse a Spark size string, such as ``10m``, ``64MB`` or ``-1``, into a byte count."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
