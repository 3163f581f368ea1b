"""Download station files on the executors."""

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugebook.workspace import materialize_as_parquet

# Serialize this module with the task closure so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATION_PLACEHOLDER = "{station}"

_URL_SCHEMES = ("http", "https", "ftp", "file")
_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    IsADirectoryError,
    PermissionError,
    ValueError,
)
_FILES_PER_BATCH = 256


@dataclass(frozen=True)
class StationSite:
    """A source of station files, with its timeout, retry and concurrency settings.

    ``template`` is a URI with a ``{station}`` placeholder for the station name. Web, ``file:``,
    HDFS and object store URIs are supported.
    """

    template: str
    timeout_seconds: float = 30.0
    attempts: int = 3
    first_pause_seconds: float = 0.5
    connections_per_task: int = 4

    def __post_init__(self) -> None:
        if STATION_PLACEHOLDER not in self.template:
            raise ValueError(f"The address template must contain {STATION_PLACEHOLDER}")
        if self.attempts < 1:
            raise ValueError("At least one attempt is needed")

    def address(self, station: str) -> str:
        """Return the URI of a station's file."""
        return self.template.replace(
            STATION_PLACEHOLDER, urllib.parse.quote(station, safe="")
        )

    def download(self, station: str) -> tuple[str | None, str | None]:
        """Download a station's file and return ``(text, None)``, or ``(None, error)`` on failure.

        Transient failures are retried with exponential backoff. Invalid UTF-8 bytes are decoded as
        replacement characters, so a bad byte in a preamble does not fail the station.
        """
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                return (
                    self._read(self.address(station)).decode("utf-8", "replace"),
                    None,
                )
            except (OSError, ValueError, http.client.HTTPException) as exc:
                error = f"{type(exc).__name__}: {exc}"
                if not _is_retryable(exc):
                    break
        return None, error

    def _read(self, uri: str) -> bytes:
        if urllib.parse.urlsplit(uri).scheme in _URL_SCHEMES:
            with urllib.request.urlopen(uri, timeout=self.timeout_seconds) as response:
                return response.read()
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        with filesystem.open_input_stream(path) as stream:
            return stream.read()


def _is_retryable(error: BaseException | str) -> bool:
    if isinstance(error, urllib.error.HTTPError):
        return error.code in _RETRYABLE_STATUS_CODES
    if isinstance(error, urllib.error.URLError):
        return _is_retryable(error.reason)
    return isinstance(error, BaseException) and not isinstance(
        error, _NON_RETRYABLE_ERRORS
    )


def fetch_downloads(
    catalog: DataFrame, site: StationSite, num_tasks: int | None = None
) -> DataFrame:
    """Download the file for each catalog station and return ``station, fetched, text, error``.

    A failure is recorded in the station's row and does not fail the job. Downloads are eagerly
    materialized once, so all downstream queries see the same file contents. Concurrent requests
    are limited to ``num_tasks * site.connections_per_task``.
    """

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(site.connections_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                    stations = batch["station"].slice(offset, _FILES_PER_BATCH)
                    texts, errors = zip(*pool.map(site.download, stations.to_pylist()))
                    yield pa.record_batch(
                        [
                            stations,
                            pa.array(texts, stations.type),
                            pa.array(errors, stations.type),
                        ],
                        names=["station", "text", "error"],
                    )

    num_tasks = num_tasks or catalog.sparkSession.sparkContext.defaultParallelism
    downloads = (
        catalog.select("station")
        .repartition(num_tasks, "station")
        .mapInArrow(download_partition, "station string, text string, error string")
    )
    fetched = col("error").isNull().alias("fetched")
    return materialize_as_parquet(downloads).select("station", fetched, "text", "error")
