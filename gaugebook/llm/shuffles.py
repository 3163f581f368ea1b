"""Broadcast, join and aggregation helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from gaugebook.llm.arrays import matrix_to_list_array, sizes_to_offsets
from gaugebook.workspace import materialize_as_parquet

Store = Callable[[DataFrame], DataFrame]

BROADCAST_IDS_SETTING = "spark.gaugebook.maxBroadcastIds"
DEFAULT_BROADCAST_IDS = 4_000_000
DOCUMENTS_PER_FILE = 100_000

_VALUES_PER_ROW = 32


class _PickleByValue:
    """Pickles an object with its class definitions, which a plain broadcast pickles by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def join_ids(documents: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` to a materialized table of integer columns, avoiding a shuffle if possible.

    ``ids_df`` is counted, and broadcast if it holds at most ``spark.gaugebook.maxBroadcastIds``
    values. Otherwise a shuffle hash join is used, which avoids sorting the texts.
    """
    limit = int(
        ids_df.sparkSession.conf.get(BROADCAST_IDS_SETTING, str(DEFAULT_BROADCAST_IDS))
    )
    can_broadcast = ids_df.count() * len(ids_df.columns) <= limit
    return documents.join(
        ids_df.hint("broadcast" if can_broadcast else "shuffle_hash"), "doc_id", how
    )


def make_id_store(documents: DataFrame) -> Store:
    """Return a function that materializes narrow per-document tables. Counts ``documents`` once.

    The file count scales with the documents rather than the upstream tasks. Each task would write
    only a few kilobytes, and without its native library Hadoop spawns processes for every file.
    """
    n_files = documents.count() // DOCUMENTS_PER_FILE + 1
    return lambda ids_df: materialize_as_parquet(ids_df.repartition(n_files))


def with_positions(
    df: DataFrame, order_by: Sequence[str], counted: Column | None = None
) -> DataFrame:
    """Add ``position``: the number of preceding rows, or ``counted`` rows, sorted by ``order_by``.

    Avoids a global window. Rows are range-partitioned, numbered per partition and materialized, so
    the numbering survives executor loss. Sampling the range boundaries costs an extra scan of ``df``.
    """
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn("_step", (lit(1) if counted is None else counted).cast("long"))
    )

    def add_local_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            positions = running_total + sizes_to_offsets(batch["_step"].to_numpy())
            running_total = positions[-1]
            yield batch.append_column("position", pa.array(positions[:-1]))

    schema = StructType([*partitioned_df.schema, StructField("position", LongType())])
    numbered_df = materialize_as_parquet(
        partitioned_df.mapInArrow(add_local_positions, schema)
    )
    sizes = (
        numbered_df.groupBy("_range")
        .agg(F.sum("_step").alias("size"))
        .toArrow()
        .sort_by("_range")
    )
    partition_offsets_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_range": sizes["_range"],
                "_start": sizes_to_offsets(sizes["size"].to_numpy())[:-1],
            }
        )
    )
    return numbered_df.join(broadcast(partition_offsets_df), "_range").select(
        *df.columns, (col("_start") + col("position")).alias("position")
    )


def sum_over_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``summarize`` to each partition and sum the resulting vectors of length ``size``.

    The vectors are summed block by block in a shuffle, so the driver collects only the total,
    regardless of the partition count. Empty partitions are skipped.
    """
    n_blocks = -(-size // _VALUES_PER_ROW)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            blocks = np.zeros((n_blocks, _VALUES_PER_ROW))
            blocks.ravel()[:size] = summarize(chain([first_batch], batches))
            nonzero = np.flatnonzero(blocks.any(axis=1))
            yield pa.record_batch(
                {"stretch": nonzero, "values": matrix_to_list_array(blocks[nonzero])}
            )

    sum_exprs = [F.sum(col("values")[i]) for i in range(_VALUES_PER_ROW)]
    sums = (
        df.mapInArrow(emit_blocks, "stretch long, values array<double>")
        .groupBy("stretch")
        .agg(array(*sum_exprs).alias("values"))
        .toArrow()
    )
    total = np.zeros((n_blocks, _VALUES_PER_ROW))
    values = sums["values"].combine_chunks().flatten().to_numpy()
    total[sums["stretch"].to_numpy()] = values.reshape(-1, _VALUES_PER_ROW)
    return total.ravel()[:size]


def mix_parameters(
    df: DataFrame,
    params: np.ndarray,
    train: Callable[[np.ndarray, Iterator[pa.RecordBatch]], int],
) -> np.ndarray:
    """Run one round of iterative parameter mixing (McDonald, Hall and Mann, 2010).

    In each partition, ``train`` updates a copy of ``params`` in place and returns the number of
    examples it saw. The result is the mean of the copies, weighted by example count.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(params)

    def compute_weighted_delta(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        state = broadcast_params.value.copy()
        n_examples = train(state, batches)
        return np.append(state - broadcast_params.value, 1.0) * n_examples

    total = sum_over_partitions(df, compute_weighted_delta, params.size + 1)
    broadcast_params.unpersist()
    return params + (total[:-1] / max(total[-1], 1)).reshape(params.shape).astype(
        params.dtype
    )
