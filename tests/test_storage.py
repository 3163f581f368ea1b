"""Test that store writes are atomic and that scratch space is always on shared storage."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import IntegerType, StringType, StructType

from gaugebook.schemas import SchemaMismatchError, required_fields
from gaugebook.storage import filesystem
from gaugebook.storage.stores import ConcurrentWriteError, KeyedStore, TableStore
from gaugebook.workspace import CHECKPOINT_SETTING, default_settings, shared_folder
from tests.support import assert_same_rows, table

KEY_VALUE_SCHEMA = StructType(required_fields(key=StringType(), value=IntegerType()))
SCHEMAS = {"heads": KEY_VALUE_SCHEMA, "details": KEY_VALUE_SCHEMA}


def make_tables(spark, heads, details=()):
    return {
        "heads": table(spark, heads, KEY_VALUE_SCHEMA),
        "details": table(spark, details, KEY_VALUE_SCHEMA),
    }


def test_append_adds_and_overwrite_replaces(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/odd [name]-1 {{x}}", SCHEMAS)
    assert_same_rows(store.read("heads"), [])

    first_commit = store.append(make_tables(spark, [("a", 1)]))
    second_commit = store.append(make_tables(spark, [("a", 2)]))
    snapshot_df = store.read("heads")
    store.overwrite(make_tables(spark, [("b", 3)]))

    assert_same_rows(store.read("heads"), [("b", 3)])
    assert_same_rows(snapshot_df, [("a", 1), ("a", 2)])
    unused = [folder.rpartition("/")[2] for folder in store.unused_folders()]
    assert unused == [
        commit.folder.rpartition("/")[2] for commit in (first_commit, second_commit)
    ]


def test_failed_write_leaves_committed_data_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), SCHEMAS)
    store.overwrite(make_tables(spark, [("a", 1)]))

    with pytest.raises(PySparkException, match="key must not be null"):
        store.overwrite(make_tables(spark, [("b", 2)], [(None, 2)]))

    assert_same_rows(store.read("heads"), [("a", 1)])
    assert store.next_number() == 1 and len(store.unused_folders()) == 1


def test_concurrent_write_conflict_aborts_commit(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path), SCHEMAS)
    monkeypatch.setattr(store, "next_number", Mock(side_effect=[0, 1]))
    with pytest.raises(ConcurrentWriteError):
        store.append(make_tables(spark, [("a", 1)]))
    assert store.commits() == []


def test_append_raises_on_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), SCHEMAS)
    with pytest.raises(SchemaMismatchError):
        store.append(make_tables(spark, []) | {"details": spark.range(1)})


@pytest.mark.parametrize("max_changes", [1, 16])
def test_upsert_replaces_matching_keys_in_all_tables(
    spark, tmp_path, either_size, max_changes
):
    store = KeyedStore(spark, str(tmp_path), SCHEMAS, ["key"], max_changes)
    store.upsert(
        make_tables(
            spark, [("a", 0), ("b", 0), ("c", 0)], [("a", 0), ("b", 0), ("c", 0)] * 2
        )
    )
    store.upsert(make_tables(spark, [("a", 1), ("d", 1)], [("a", 1), ("d", 1)]))
    store.upsert(make_tables(spark, [("b", 2)]))
    store.upsert(make_tables(spark, [("a", 3)], [("a", 3)] * 2))

    assert_same_rows(store.read("heads"), [("a", 3), ("b", 2), ("c", 0), ("d", 1)])
    assert_same_rows(store.read("details"), [("a", 3), ("c", 0)] * 2 + [("d", 1)])
    assert len(store.commits()) <= max_changes + 1 and store.next_number() == 4


def test_compaction_preserves_data_in_single_commit(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), SCHEMAS, ["key"])
    store.upsert(make_tables(spark, [("a", 0), ("b", 0)]))
    store.upsert(make_tables(spark, [("a", 1)]))

    store.compact()

    for reader in (store, KeyedStore(spark, str(tmp_path), SCHEMAS, ["key"])):
        assert [(commit.since, commit.number) for commit in reader.commits()] == [
            (0, 1)
        ]
        assert_same_rows(reader.read("heads"), [("a", 1), ("b", 0)])


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), SCHEMAS, ["key"], max_changes=1)
    base_df = spark.range(50_000).selectExpr("string(id) AS key", "int(id) AS value")
    store.upsert({"heads": base_df, "details": base_df})
    for key in "123":
        store.upsert(make_tables(spark, [(key, -1)]))

    assert [(commit.since, commit.number) for commit in store.commits()] == [
        (0, 0),
        (1, 3),
    ]
    tables = store.read_keys(table(spark, [("1",), ("3",), ("4",)], "key string"))
    assert_same_rows(tables["heads"], [("1", -1), ("3", -1), ("4", 4)])
    assert_same_rows(tables["details"], [("4", 4)])


def test_full_commit_history_is_listed_only_once(spark, tmp_path, monkeypatch):
    store, other_writer = (TableStore(spark, str(tmp_path), {}) for _ in range(2))
    for _ in range(5):
        other_writer.append({})
    assert store.next_number() == 5
    other_writer.append({})
    monkeypatch.setattr(filesystem, "glob", Mock(wraps=filesystem.glob))

    assert store.next_number() == 6
    listed_commits = [
        call.args[1].split("/")[-3] for call in filesystem.glob.call_args_list
    ]
    assert listed_commits == ["commit-00000004", "commit-00000005", "commit-00000006"]


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def make_mock_session(master, conf):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_mock_session(master, {}))
