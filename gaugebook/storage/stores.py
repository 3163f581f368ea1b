"""Groups of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place leaves it unusable if the job fails midway, and retrying
an append duplicates rows. Each commit is therefore written to its own folder and becomes visible
only once a marker file is created next to its tables::

    <path>/commit-00000000/<token>/{table=records/, table=status/, _COMMITTED_SINCE_0}
    <path>/commit-00000001/<token>/{table=records/, table=status/, _COMMITTED_SINCE_1}

A commit supersedes all earlier commits from the number in its marker onward: none for a delta,
all of them for a full snapshot. Files are never deleted, so writes do not affect active readers.
A store supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, substring_index, when
from pyspark.sql.types import StructType

from gaugebook.operators.joins import choose_join_strategy
from gaugebook.operators.reshape import create_empty_table
from gaugebook.schemas import conform_to_schema, enforce_schema
from gaugebook.storage import filesystem
from gaugebook.workspace import default_settings, materialize

Tables = Mapping[str, DataFrame]

_COMMIT_MARKER_PREFIX = "_COMMITTED_SINCE_"
_MAX_CONCURRENT_WRITES = 8
# Keeping both output files of a split open lets a task skip the sort before a partitioned write.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a store while a commit is being written."""


@dataclass(frozen=True)
class Commit:
    """A completed write: a folder with Parquet data for each table in the store."""

    number: int
    since: int
    folder: str

    @classmethod
    def of_marker(cls, marker_path: str) -> "Commit":
        folder, _, since = marker_path.rpartition(f"/{_COMMIT_MARKER_PREFIX}")
        return cls(
            int(folder.split("/")[-2].removeprefix("commit-")), int(since), folder
        )


@dataclass(frozen=True)
class TableSplit:
    """Tables derived from an expensive DataFrame, ``rows``, that is computed and written once.

    Rows matching ``condition`` form the table ``name``. ``others`` derives the remaining tables
    from all the written rows.
    """

    rows: DataFrame
    name: str
    condition: Column
    others: Callable[[DataFrame], Tables]


class TableStore:
    """Named tables under one path that are appended to or overwritten atomically as a group."""

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = dict(schemas)
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first.

        The full history is listed only once. Later calls resume from the last known commit number.
        """
        if not self._known:
            self._discover("*")
        else:
            number = self._known[-1].number
            while self._discover(f"{number:08d}"):
                number += 1
        return list(self._known)

    def next_number(self) -> int:
        """Return the next commit number."""
        commits = self.commits()
        return commits[-1].number + 1 if commits else 0

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of one table. Later commits do not affect the result."""
        return self._current_rows([name], self.commits())[name]

    def read_all(self) -> dict[str, DataFrame]:
        """Read the current snapshot of every table, all as of the same commit."""
        return self._current_rows(list(self.schemas), self.commits())

    def append(self, tables: Tables | TableSplit) -> Commit:
        """Append rows to every table."""
        number = self.next_number()
        return self._commit(tables, number, since=number, expected_next=number)

    def overwrite(self, tables: Tables | TableSplit) -> Commit:
        """Replace the content of every table."""
        number = self.next_number()
        return self._commit(tables, number, since=0, expected_next=number)

    def compact(self) -> None:
        """Compact the store into one commit, reusing the last number so a stream can resume."""
        self._fold(self.commits())

    def unused_folders(self) -> list[str]:
        """List superseded and abandoned commits that a retention job may delete between writes."""
        active_folders = {commit.folder for commit in self.commits()}
        folders = filesystem.glob(
            self.spark, f"{filesystem.escape_glob(self.path)}/commit-*/*"
        )
        return [folder for folder in folders if folder not in active_folders]

    def _discover(self, number_glob: str) -> bool:
        pattern = f"{filesystem.escape_glob(self.path)}/commit-{number_glob}/*/{_COMMIT_MARKER_PREFIX}*"
        found = set(map(Commit.of_marker, filesystem.glob(self.spark, pattern)))
        active_commits = []
        for commit in sorted(
            {*found, *self._known}, key=lambda c: (c.number, -c.since, c.folder)
        ):
            while active_commits and active_commits[-1].number >= commit.since:
                active_commits.pop()
            active_commits.append(commit)
        self._known = active_commits
        return bool(found)

    def _current_rows(
        self, names: Sequence[str], commits: Sequence[Commit]
    ) -> dict[str, DataFrame]:
        return {name: self._read(name, commits) for name in names}

    def _read(self, name: str, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_empty_table(self.spark, self.schemas[name])
        paths = [
            f"{filesystem.escape_glob(commit.folder)}/table={name}"
            for commit in commits
        ]
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def _fold(self, commits: Sequence[Commit]) -> None:
        if len(commits) > 1:
            tables = self._current_rows(list(self.schemas), commits)
            number = commits[-1].number
            self._commit(
                tables, number, since=commits[0].since, expected_next=number + 1
            )

    def _commit(
        self, tables: Tables | TableSplit, number: int, since: int, expected_next: int
    ) -> Commit:
        folder = f"{self.path}/commit-{number:08d}/{uuid.uuid4().hex[:12]}"
        names = list(self.schemas)
        if isinstance(tables, TableSplit):
            names.remove(tables.name)
            tables = self._write_split(tables, folder)
        validated = {
            name: enforce_schema(tables[name], self.schemas[name]) for name in names
        }

        def write_table(name: str) -> None:
            validated[name].write.parquet(f"{folder}/table={name}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_table), name)
                for name in validated
            ]
        for future in futures:
            future.result()
        if self.next_number() != expected_next:
            raise ConcurrentWriteError(
                f"Another writer committed to {self.path} in the meantime"
            )
        filesystem.create_marker(self.spark, f"{folder}/{_COMMIT_MARKER_PREFIX}{since}")
        return Commit(number, since, folder)

    def _write_split(self, split: TableSplit, folder: str) -> Tables:
        conform_to_schema(split.rows, self.schemas[split.name])
        partition_col = when(split.condition, split.name).otherwise("remainder")
        with default_settings(split.rows.sparkSession, _UNSORTED_WRITE_SETTINGS):
            split.rows.withColumn("table", partition_col).write.partitionBy(
                "table"
            ).parquet(folder)
        written_df = self.spark.read.schema(split.rows.schema).parquet(
            filesystem.escape_glob(folder)
        )
        filesystem.create_folder(self.spark, f"{folder}/table={split.name}")
        return split.others(written_df.drop("table"))


class KeyedStore(TableStore):
    """A merge-on-read store in which a commit replaces all earlier rows for the keys it contains.

    The first table in ``schemas`` determines a commit's keys, so a commit can delete a key's rows
    from the other tables. An upsert writes only a delta, and replaced rows are filtered out on
    read. Once there are more than ``max_changes`` deltas, the latest are compacted into one.
    An older commit is included only if it is not much larger, which limits write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, StructType],
        keys: Sequence[str],
        max_changes: int = 8,
    ):
        super().__init__(spark, path, schemas)
        self.keys = list(keys)
        self.max_changes = max_changes

    def upsert(self, tables: Tables | TableSplit) -> Commit:
        """Upsert ``tables``, replacing the rows of existing keys and inserting new keys."""
        commit = self.append(tables)
        commits = self.commits()
        if len(commits) > self.max_changes + 1:
            sizes = [filesystem.get_total_bytes(self.spark, c.folder) for c in commits]
            start_index = len(commits) - 2
            while start_index and sizes[start_index - 1] <= 2 * sum(
                sizes[start_index:]
            ):
                start_index -= 1
            self._fold(commits[start_index:])
        return commit

    def read_keys(self, lookup_df: DataFrame) -> dict[str, DataFrame]:
        """Read the current rows for the keys in ``lookup_df``, filtering before the merge."""
        keys_df = materialize(lookup_df.select(*self.keys).distinct())
        join = choose_join_strategy(keys_df)
        tables = self._current_rows(
            list(self.schemas),
            self.commits(),
            lambda df: join(df, keys_df, self.keys, "semi"),
        )
        # Without a rebalance, the filtered result would keep one partition per file in the store.
        return {name: df.hint("rebalance") for name, df in tables.items()}

    def _current_rows(
        self,
        names: Sequence[str],
        commits: Sequence[Commit],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> dict[str, DataFrame]:
        """Return each key's rows from the latest commit that contains the key."""
        if len(commits) < 2:
            return {name: filter_rows(self._read(name, commits)) for name in names}

        # All deltas are read in one scan. Each file is three levels below its commit-N folder.
        commit_name = substring_index(
            substring_index("_metadata.file_path", "/", -4), "/", 1
        )

        def read_deltas(name: str) -> DataFrame:
            return self._read(name, commits[1:]).withColumn("change", commit_name)

        def read_base_and_deltas(name: str) -> DataFrame:
            return read_deltas(name).unionByName(self._read(name, commits[:1]), True)

        changed_keys_df = materialize(
            filter_rows(read_deltas(next(iter(self.schemas))))
            .groupBy(*self.keys)
            .agg(F.max("change").alias("newest_change"))
        )
        join = choose_join_strategy(changed_keys_df)
        return {
            name: join(
                filter_rows(read_base_and_deltas(name)),
                changed_keys_df,
                self.keys,
                "left",
            )
            .filter(equal_null("change", "newest_change"))
            .select(*self.schemas[name].names)
            for name in names
        }


def publish_tables(tables: Tables, path: str) -> TableStore:
    """Write ``tables`` with their own schemas to a store at ``path``, overwriting its content."""
    spark = next(iter(tables.values())).sparkSession
    store = TableStore(spark, path, {name: df.schema for name, df in tables.items()})
    store.overwrite(tables)
    return store
