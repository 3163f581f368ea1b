"""Test the thirteen reports on four synthetic station files small enough to verify by hand."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from gaugebook.operators.extremes import Direction
from gaugebook.plans.ingest.loads import LOAD_SCHEMAS
from gaugebook.plans.ingest.status import IncompleteLoadError
from gaugebook.plans.reports.rain_and_sun import find_extreme_months
from gaugebook.plans.reports.runs import (
    REPORT_SCHEMAS,
    load_and_report,
    publish_reports,
)
from gaugebook.plans.reports.temperature import find_extreme_years
from gaugebook.registry import get_all_jobs
from gaugebook.schemas import (
    CATALOG_SCHEMA,
    DOWNLOADS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    SchemaMismatchError,
)
from gaugebook.storage.stores import TableStore
from tests.support import (
    assert_same_rows,
    make_record,
    collect_rows,
    settings,
    make_station_text,
    table,
)

FILES = {
    "alpha": make_station_text(
        "   2000   4   12.0     4.0       2    80.0   150.0",
        "   2000   5   16.0     8.0       0    10.0   200.0#",
        "   2001   5   18.0*    6.0*      0   120.5   200.0",
        "   2002   5   14.0     5.0       1     ---    90.0  Provisional",
    ),
    "bravo": make_station_text(
        "   1998  12    ---     ---     ---     ---     ---",
        "   1999   5   15.0     ---       0   120.5",
        "   2000   5   13.0     7.0       0     0.0     ---",
        "   2000   6   17.0     9.0       0    30.0$    ---",
        "Site Closed",
        "   2001   1    5.0    -1.5      12    60.0     ---",
    ),
    "charlie": make_station_text(
        *["   2010   5   20.0    10.0       0    40.0    20.0"] * 2
    ),
    "delta": "Delta\n   2010   5   20.0    10.0       0   999.0   999.0\n",
}
WETTEST = [("alpha", 2001, 5, 120.5), ("bravo", 1999, 5, 120.5)]
SUNNIEST = [("alpha", 2000, 5, 200.0), ("alpha", 2001, 5, 200.0)]
CHARLIE_RAIN = [("charlie", 2010, 5, 40.0)] * 2
CHARLIE_SUN = [("charlie", 2010, 5, 20.0)] * 2
SINGLE_MAY_ROWS = [("bravo", 2000, 10.0), ("charlie", 2010, 15.0)]
EXPECTED_RESULTS = {
    "station_measure_counts": [("alpha", 4), ("bravo", 4), ("charlie", 2)],
    "longest_running_stations": [("alpha", 4), ("bravo", 4)],
    "station_online_since": [
        ("alpha", 2000, 4),
        ("bravo", 1998, 4),
        ("charlie", 2010, 2),
    ],
    "may_warmest_years": [
        ("alpha", 2000, 12.0),
        ("alpha", 2001, 12.0),
        *SINGLE_MAY_ROWS,
    ],
    "may_coldest_years": [("alpha", 2002, 9.5), *SINGLE_MAY_ROWS],
    "max_rain_overall": WETTEST,
    "min_rain_overall": [("bravo", 2000, 5, 0.0)],
    "max_rain_per_station": WETTEST + CHARLIE_RAIN,
    "min_rain_per_station": [
        ("alpha", 2000, 5, 10.0),
        ("bravo", 2000, 5, 0.0),
        *CHARLIE_RAIN,
    ],
    "max_sun_overall": SUNNIEST,
    "min_sun_overall": CHARLIE_SUN,
    "max_sun_per_station": SUNNIEST + CHARLIE_SUN,
    "min_sun_per_station": [("alpha", 2002, 5, 90.0), *CHARLIE_SUN],
}


def run(spark, stations, path):
    catalog_df = table(spark, [(name,) for name in stations], CATALOG_SCHEMA)
    downloads_df = table(
        spark, [(name, text, None) for name, text in FILES.items()], DOWNLOADS_SCHEMA
    )
    return load_and_report(catalog_df, downloads_df, path=str(path))


def test_load_and_report_end_to_end(spark, tmp_path):
    reports = run(spark, FILES, tmp_path).read_all()

    assert list(reports) == list(EXPECTED_RESULTS)
    for name, expected in EXPECTED_RESULTS.items():
        assert_same_rows(reports[name], expected)
    rejects_df = TableStore(spark, f"{tmp_path}/load", LOAD_SCHEMAS).read("rejects")
    assert_same_rows(rejects_df.drop("line"), [("bravo", 6, "2000", "6", "bad_number")])


def test_missing_station_blocks_all_reports(spark, tmp_path):
    with pytest.raises(IncompleteLoadError, match="1 station.*echo"):
        run(spark, [*FILES, "echo"], tmp_path)

    assert TableStore(spark, f"{tmp_path}/reports", REPORT_SCHEMAS).commits() == []
    status_df = TableStore(spark, f"{tmp_path}/load", LOAD_SCHEMAS).read("status")
    assert_same_rows(
        status_df.select("station", "ok"), [(s, s != "echo") for s in [*FILES, "echo"]]
    )


def test_rerun_overwrites_reports(spark, tmp_path):
    for station in ("old", "new"):
        observations_df = table(
            spark, [make_record(station, 2000, 1)], OBSERVATIONS_SCHEMA
        )
        store = publish_reports(observations_df, str(tmp_path))
    assert_same_rows(store.read("station_measure_counts"), [("new", 1)])


def test_reports_raise_on_schema_mismatch(spark, tmp_path):
    observations_df = table(spark, [make_record("ash", 2000, 1)], OBSERVATIONS_SCHEMA)
    mismatched_df = observations_df.drop("sun").withColumn(
        "year", col("year").cast("string")
    )
    mismatched_df.write.parquet(f"{tmp_path}/observations.parquet")
    with pytest.raises(
        SchemaMismatchError, match="year must be int but is string; sun .* absent"
    ):
        get_all_jobs()["archive_report_run"](spark, str(tmp_path))


def test_midpoints_tie_only_if_exactly_equal(spark):
    rows = [
        make_record("ash", 2000, 5, 0.2, 0.1),
        make_record("ash", 2001, 5, 0.3, 0.0),
    ]
    warmest_df = find_extreme_years(
        table(spark, rows, OBSERVATIONS_SCHEMA), Direction.MAX
    )
    assert_same_rows(warmest_df.select("year"), [(2000,)])


@pytest.mark.parametrize("direction", Direction)
def test_signed_zeros_tie_when_stored_in_separate_files(spark, tmp_path, direction):
    for station, zero in (("plus", 0.0), ("minus", -0.0)):
        df = table(
            spark, [make_record(station, 2000, 1, rain=zero)] * 50, OBSERVATIONS_SCHEMA
        )
        df.coalesce(1).write.mode("append").parquet(str(tmp_path))
    assert (
        find_extreme_months(
            spark.read.parquet(str(tmp_path)), "rain", direction
        ).count()
        == 100
    )


@pytest.mark.parametrize(
    "name",
    [
        "station_online_since",
        "may_warmest_years",
        "may_coldest_years",
        "max_sun_per_station",
        "min_sun_per_station",
    ],
)
def test_sorted_reports_use_code_point_order(spark, data_root, name):
    stations = [
        row[0]
        for row in collect_rows(get_all_jobs()[name](spark, str(data_root / "sf0.01")))
    ]
    assert len(stations) > 100 and stations == sorted(stations)


def test_sorted_reports_preserve_order_across_part_files(spark, data_root, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        get_all_jobs()["archive_report_run"](
            spark, str(data_root / "sf0.01"), str(tmp_path)
        )
    part_files = sorted(tmp_path.glob("commit-*/*/table=min_sun_per_station/part-*"))
    stations = [
        name
        for path in part_files
        for name in pq.read_table(path)["station"].to_pylist()
    ]
    assert len(part_files) > 1 and stations == sorted(stations)
