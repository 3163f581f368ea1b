"""Test that streams are up to date after each micro-batch despite out-of-order data or restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gaugebook.registry import get_all_jobs
from gaugebook.schemas import UPDATES_SCHEMA
from gaugebook.sources.tables import TABLE_SCHEMAS, read_stream
from gaugebook.storage import filesystem
from gaugebook.streaming import sql
from gaugebook.streaming.feed_tables import live_coverage
from gaugebook.streaming.files import continuous_load
from gaugebook.streaming.records import live_extremes
from gaugebook.streaming.silences import stream_station_silences
from gaugebook.workspace import shared_folder
from tests import awkward_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_record,
    make_station_text,
    write_table,
)

STREAM_JOBS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}
START = datetime(2024, 1, 1)


def write_input_batch(data_dir, name, rows):
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(exist_ok=True)
    part_no = len(list(folder.iterdir()))
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"part-{part_no}.parquet"
    )


def make_update(station, day):
    return (day, START + timedelta(days=day), *make_record(station, 2024, 1))


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, name
):
    rng = random.Random(7)
    write_table(tmp_path, "observations", awkward_tables.observations(rng))
    updates, (downloads, _) = awkward_tables.updates(
        rng
    ), awkward_tables.generate_downloads(rng)
    create_marker = filesystem.create_marker

    def stop_before_commit(*_):
        raise InterruptedError

    def stop_after_commit(*args):
        create_marker(*args)
        raise InterruptedError

    def run_stream():
        return STREAM_JOBS[name](spark, str(tmp_path), f"{tmp_path}/store")

    for batch_id, inject_failure in enumerate(
        [None, stop_after_commit, stop_before_commit]
    ):
        write_input_batch(tmp_path, "observation_updates", updates[batch_id::3])
        write_input_batch(tmp_path, "station_files", downloads[batch_id::3])
        if inject_failure:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(filesystem, "create_marker", inject_failure)
                run_stream()
        assert_matches_sql(run_stream(), tmp_path, getattr(sql, name.upper()))


def test_late_update_corrects_reporting_gap(spark, tmp_path):
    def get_gaps_after(*updates):
        write_input_batch(tmp_path, "observation_updates", updates)
        rows = stream_station_silences(
            spark, str(tmp_path), f"{tmp_path}/store"
        ).collect()
        return {
            (s, (start - START).days, end and (end - START).days)
            for s, start, end in rows
        }

    assert get_gaps_after(make_update("ash", 0), make_update("birch", 45)) == set()
    assert get_gaps_after(make_update("birch", 46)) == {("ash", 0, None)}
    assert get_gaps_after(make_update("ash", 80)) == {("ash", 0, 80)}
    assert get_gaps_after(make_update("ash", 20)) == {("ash", 20, 80)}
    assert get_gaps_after(make_update("ash", 35)) == set()


def test_continuous_load_writes_rejects_and_status_per_file(spark, tmp_path):
    # The malformed line and the download error are synthetic test data.
    write_input_batch(
        tmp_path,
        "station_files",
        [("ash", make_station_text("2000 1 5 1 3 40", "oops"), None)],
    )
    write_input_batch(tmp_path, "station_files", [("birch", None, "timed out")])
    files_df = read_stream(spark, str(tmp_path), "station_files", files_per_batch=1)

    store = continuous_load(files_df, f"{tmp_path}/store").catch_up()

    assert len(store.commits()) == 2
    assert_same_rows(
        store.read("rejects"), [("ash", 4, "oops", None, "too_few_fields", "oops")]
    )
    assert_same_rows(
        store.read("status"),
        [("ash", True, 1, 1, None), ("birch", False, 0, 0, "timed out")],
    )


def test_stream_raises_on_store_checkpoint_mismatch(spark, tmp_path):
    write_input_batch(tmp_path, "observation_updates", [make_update("ash", 0)])
    updates_df = spark.readStream.schema(UPDATES_SCHEMA).parquet(
        f"{tmp_path}/observation_updates.parquet"
    )
    stream = live_coverage(updates_df, f"{tmp_path}/store")
    for _ in range(2):
        stream.store.append(stream.store.read_all())

    with pytest.raises(StreamingQueryException, match="checkpoint is at batch 0"):
        stream.catch_up()


def test_read_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table observation_updates"):
        read_stream(spark, str(tmp_path), "observation_updates")


def test_totals_stay_correct_across_batches_and_compaction(spark, tmp_path):
    updates = awkward_tables.updates(random.Random(9))
    for batch_id in range(4):
        write_input_batch(tmp_path, "observation_updates", updates[batch_id::4])
    stream = live_coverage(
        read_stream(spark, str(tmp_path), "observation_updates", files_per_batch=1),
        f"{tmp_path}/store",
    )
    stream.store.max_changes = 1

    store = stream.catch_up()

    assert len(store.commits()) <= 2 and store.next_number() == 4
    assert_matches_sql(store.read("coverage"), tmp_path, sql.STREAM_STATION_COVERAGE)


def test_batches_do_not_leak_scratch_files_or_cached_data(spark, tmp_path):
    updates = awkward_tables.updates(random.Random(9))
    for batch_id in range(3):
        write_input_batch(tmp_path, "observation_updates", updates[batch_id::3])
    updates_df = read_stream(
        spark, str(tmp_path), "observation_updates", files_per_batch=1
    )
    scratch_glob = f"{shared_folder(spark)}/*"
    paths_before = filesystem.glob(spark, scratch_glob)

    store = live_extremes(updates_df, f"{tmp_path}/store").catch_up()

    assert (
        store.next_number() == 3
        and filesystem.glob(spark, scratch_glob) == paths_before
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
