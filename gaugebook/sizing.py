"""Scale partition counts with row counts so that task size stays bounded as the archive grows.

Spark partitions a scan by size on disk and uses a fixed number of shuffle partitions. A record
takes about five bytes in Parquet but over a hundred in a sort or hash table, so both produce
oversized partitions for high-cardinality operations. Scan parallelism is limited by the number of
row groups in the input files.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_CONF = "spark.gaugebook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@contextmanager
def tasks_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle partition counts to fit the row count of ``tables``.

    Applies to actions run inside the block. Each table is counted, so it should be materialized.
    """
    conf = tables[0].sparkSession.conf
    overrides = _get_partition_overrides(*tables)
    original_values = {key: conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def session_sized_for(*tables: DataFrame) -> SparkSession:
    """Return a session configured as in :func:`tasks_sized_for`, for lazily evaluated results.

    Reuses the tables' session if it has enough partitions. Otherwise creates a new session with
    the same configuration but higher partition counts, which does not share temporary views.
    """
    spark = tables[0].sparkSession
    overrides = _get_partition_overrides(*tables)
    if not overrides:
        return spark
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def _get_partition_overrides(*tables: DataFrame) -> dict[str, str]:
    """Return config overrides for any session partition counts that are too low for ``tables``."""
    spark = tables[0].sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    num_partitions = math.ceil(sum(table.count() for table in tables) / rows_per_task)
    current_conf = {
        _SCAN_PARTITIONS_CONF: spark.conf.get(_SCAN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism,
        _SHUFFLE_PARTITIONS_CONF: spark.conf.get(_SHUFFLE_PARTITIONS_CONF),
    }
    return {
        key: str(num_partitions)
        for key, value in current_conf.items()
        if int(value) < num_partitions
    }
