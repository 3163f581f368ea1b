"""File listing and marker helpers that use the session's Hadoop file systems and credentials."""

import re
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``."""
    return len(_glob_status(spark, pattern)) > 0


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute, percent-encoded URI, as Spark would."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It appears atomically, even on object stores."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def _glob_status(spark: SparkSession, pattern: str) -> Any:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or []


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
