"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugebook.storage.stores import TableStore
from gaugebook.workspace import default_settings, short_lived_results

# Keep state on disk in RocksDB and checkpoint only each micro-batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StoredStream:
    """A stream that writes each micro-batch to ``store`` as a single commit.

    ``commit`` must make exactly one commit per batch. Batch IDs then match commit numbers, which
    is how a batch replayed after a restart is detected. The stream's checkpoint is stored inside
    the store's folder to keep the two together.
    """

    rows: DataFrame
    store: TableStore
    commit: Callable[[DataFrame], object]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger`` to ``DataStreamWriter.trigger``.

        Late updates are never dropped, so there is no watermark to evict state. Unless the session
        is configured otherwise, state is kept on disk in RocksDB rather than on the heap.
        """
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with default_settings(self.rows.sparkSession, _STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self) -> TableStore:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self.store

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        expected_id = self.store.next_number()
        if batch_id == expected_id:
            with short_lived_results():
                self.commit(batch_df)
        elif batch_id == expected_id - 1:
            # This replayed batch is already committed, but must run for Spark to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint is at batch {batch_id} but {self.store.path} is at {expected_id}"
            )
