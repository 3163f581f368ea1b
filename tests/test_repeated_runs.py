"""Test that jobs that write tables handle interruptions, reruns and out-of-order input.

The download errors are synthetic test data.
"""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from gaugebook.plans.ingest.loads import load_downloads, load_missing_stations
from gaugebook.plans.ingest.status import get_released_downloads, run_gate
from gaugebook.plans.quality.validation import validate
from gaugebook.plans.upkeep import corrections, refetches, station_records
from gaugebook.schemas import (
    CATALOG_SCHEMA,
    DOWNLOADS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    UPDATES_SCHEMA,
)
from gaugebook.sources.tables import read_observations, read_table
from gaugebook.storage import filesystem
from gaugebook.workspace import shared_folder
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_record,
    collect_rows,
    make_station_text,
    table,
    write_table,
)


def make_text_for_years(*years):
    return make_station_text(
        *(f"{year} 1 5.0 1.0 3 40.0" for year in years), "not a record"
    )


@pytest.fixture
def catalog(spark):
    return table(spark, [("ash",), ("birch",), ("cedar",), ("empty",)], CATALOG_SCHEMA)


@pytest.fixture
def first(spark):
    rows = [
        ("ash", make_text_for_years(1, 2), None),
        ("birch", make_text_for_years(3), "cut off"),
        ("empty", "", None),
    ]
    return table(spark, rows, DOWNLOADS_SCHEMA)


@pytest.fixture
def later(spark):
    rows = [
        ("ash", "", None),
        ("birch", make_text_for_years(4), None),
        ("empty", make_text_for_years(5), None),
    ]
    return table(spark, [*rows, ("cedar", None, "timed out")], DOWNLOADS_SCHEMA)


def stop_before_commit(*_):
    raise InterruptedError


def test_load_downloads_is_idempotent(first, tmp_path):
    expected = {
        k: collect_rows(v)
        for k, v in load_downloads(first, str(tmp_path)).read_all().items()
    }
    for name, df in load_downloads(first, str(tmp_path)).read_all().items():
        assert expected[name]
        assert_same_rows(df, expected[name])


def test_resumed_load_adds_each_station_once(
    catalog, first, later, tmp_path, monkeypatch
):
    load_missing_stations(catalog, first, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", stop_before_commit)
        load_missing_stations(catalog, later, str(tmp_path))
    commits = load_missing_stations(catalog, later, str(tmp_path)).commits()

    store = load_missing_stations(catalog, later, str(tmp_path))

    assert store.commits() == commits
    assert_same_rows(
        store.read("records").select("station", "year", "load_run"),
        [("ash", 1, 1), ("ash", 2, 1), ("birch", 4, 2)],
    )
    assert_same_rows(
        store.read("status").filter("NOT ok").select("station", "load_run"),
        [("birch", 1), ("cedar", 1), ("cedar", 2)],
    )


def test_gate_releases_only_complete_loads(catalog, first, later, tmp_path):
    stages = {"first": first, "retried": later}

    blocked = run_gate(catalog, stages, str(tmp_path)).read_all()
    assert_same_rows(
        blocked["verdicts"], [("first", 4, 2, False), ("retried", 4, 1, False)]
    )
    assert_same_rows(
        blocked["failed"],
        [("first", "birch"), ("first", "cedar"), ("retried", "cedar")],
    )
    assert_same_rows(blocked["released"], [])

    gate_store = run_gate(catalog.filter("station != 'cedar'"), stages, str(tmp_path))
    released_df = gate_store.read("released")
    assert_same_rows(
        released_df, [("first", "ash"), ("first", "empty"), ("retried", "birch")]
    )
    assert_same_rows(
        get_released_downloads(gate_store, stages),
        [
            ("ash", make_text_for_years(1, 2), None),
            ("empty", "", None),
            ("birch", make_text_for_years(4), None),
        ],
    )


def test_refetched_stations_are_replaced_atomically(
    spark, first, later, tmp_path, monkeypatch
):
    store = refetches.open_station_store(spark, str(tmp_path))
    refetches.replace_stations(store, first, refreshed=False)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", stop_before_commit)
        refetches.replace_stations(store, later)
    assert_same_rows(
        store.read("records").select("station", "year"), [("ash", 1), ("ash", 2)]
    )

    for _ in range(2):
        refetches.replace_stations(store, later)
        tables = store.read_all()
        assert_same_rows(
            tables["records"].select("station", "year"), [("birch", 4), ("empty", 5)]
        )
        assert_same_rows(tables["rejects"].select("station"), [("birch",), ("empty",)])


def test_stale_update_does_not_overwrite_newer_record(spark, tmp_path):
    def make_update_df(update_id, day, rain):
        row = (
            update_id,
            datetime(2024, 1, day),
            *make_record("ash", 2000, 1, rain=rain),
        )
        return table(spark, [row], UPDATES_SCHEMA)

    store = corrections.open_observation_store(spark, str(tmp_path))
    archive = [
        make_record("ash", 2000, 1, rain=1.0),
        make_record("ash", 2000, 2, rain=2.0),
    ] * 2
    corrections.overwrite_observations(
        store, table(spark, archive, OBSERVATIONS_SCHEMA)
    )
    for batch_df in (
        make_update_df(7, 20, -99999.0),
        make_update_df(8, 10, 3.0),
        make_update_df(7, 20, -99999.0),
    ):
        corrections.merge_updates(store, batch_df)

    assert len(store.commits()) == 2
    assert_same_rows(
        store.read("observations").select("month", "rain", "update_id"),
        [(1, None, 7), (2, 2.0, None), (2, 2.0, None)],
    )


def test_incremental_extremes_refresh_matches_full_recomputation(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    archive_df = read_observations(spark, data_dir)
    updates_df = read_table(spark, data_dir, "observation_updates")
    observation_store = corrections.open_observation_store(
        spark, f"{tmp_path}/observations"
    )
    corrections.overwrite_observations(observation_store, archive_df)
    extremes_store = station_records.open_extremes_store(spark, f"{tmp_path}/extremes")
    cols = ["station", *station_records.EXTREMES]

    for batch_df in map(updates_df.where, ["update_id % 2 = 0", "update_id % 2 != 0"]):
        station_records.refresh_extremes(extremes_store, archive_df, batch_df)
        corrections.merge_updates(observation_store, batch_df)
        expected_df = station_records.compute_station_extremes(
            observation_store.read("observations")
        )
        assert_same_rows(
            extremes_store.read("extremes").select(cols),
            collect_rows(expected_df.select(cols)),
        )


def test_refresh_preserves_retractions_and_change_history(spark, tmp_path, monkeypatch):
    archive = [
        make_record("ash", 2000, month, rain=rain)
        for month, rain in enumerate([100, 50, 10], 1)
    ]
    write_table(tmp_path, "observations", archive)
    create_marker = filesystem.create_marker

    def stop_after_commit(*args):
        create_marker(*args)
        raise InterruptedError

    def apply_correction(month, rain):
        update = (
            month,
            datetime(2024, 1, month),
            *make_record("ash", 2000, month, rain=rain),
        )
        write_table(tmp_path, "observation_updates", [update])
        return station_records.refresh_station_records(
            spark, str(tmp_path), f"{tmp_path}/store"
        )

    assert_same_rows(apply_correction(1, 20), [("ash", "rain", "max", 100.0, 50.0)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", stop_after_commit)
        apply_correction(2, 30)

    assert_same_rows(apply_correction(2, 30), [("ash", "rain", "max", 50.0, 30.0)])
    history_df = station_records.open_extremes_store(spark, f"{tmp_path}/store").read(
        "changes"
    )
    assert_same_rows(history_df.select("refresh", "new_value"), [(1, 50.0), (2, 30.0)])


def test_load_writes_each_record_once(spark, first, tmp_path):
    scratch_glob = f"{shared_folder(spark)}/*"
    paths_before = filesystem.glob(spark, scratch_glob)
    load_downloads(first, str(tmp_path))

    arrow_tables = map(pq.read_table, tmp_path.rglob("*.parquet"))
    years = [
        tbl["year"].drop_null() for tbl in arrow_tables if "year" in tbl.column_names
    ]
    assert (
        sum(map(len, years)) == 2
        and filesystem.glob(spark, scratch_glob) == paths_before
    )


def test_every_row_is_either_clean_or_quarantined(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    observations_df = read_observations(spark, str(tmp_path))
    clean_df, quarantine_df = (
        validate(observations_df, f"{tmp_path}/checked").read_all().values()
    )

    assert not clean_df.isEmpty() and quarantine_df.filter("size(rules) = 0").isEmpty()
    assert_same_rows(
        clean_df.unionByName(quarantine_df.drop("rules")), collect_rows(observations_df)
    )
