"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_COALESCE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("short_lived", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    In local mode it defaults to a temporary directory. On a cluster that directory would differ
    on every node, so it must be configured explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gaugebook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to shared storage and return the checkpointed DataFrame.

    This truncates lineage in iterative jobs and lets several consumers reuse an expensive result.
    The checkpoint survives executor loss. Within :func:`short_lived_results`, the table is cached
    instead.
    """
    if (stack := _cleanup_stack.get()) is not None:
        return _truncate_plan(stack.enter_context(cached(table)))
    shared_folder(table.sparkSession)
    return table.checkpoint()


def materialize_as_parquet(table: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write ``table`` to Parquet and read it back.

    Parquet is smaller, supports column pruning and gives the optimizer accurate size statistics. A
    checkpoint keeps the old size estimate, which repeated self-joins would square each iteration.
    """
    spark = table.sparkSession
    path = make_run_path(spark, "scratch")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` for the duration of a ``with`` block. Lost partitions are recomputed.

    Unlike a checkpoint, a cache preserves partitioning and sort order information.
    """
    with default_settings(table.sparkSession, {_COALESCE_CACHE_SETTING: "true"}):
        table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Make :func:`materialize` cache results until the block exits, instead of checkpointing.

    This suits a streaming micro-batch: its lineage is short, so lost partitions are cheap to
    recompute, whereas checkpoint files for every batch would accumulate indefinitely.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _truncate_plan(table: DataFrame) -> DataFrame:
    """Return a DataFrame with the same rows and RDD lineage but a single-node logical plan.

    A cached DataFrame keeps its full plan, which every downstream query and cache would repeat.
    """
    spark, jdf = table.sparkSession, table._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
