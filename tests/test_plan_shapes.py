"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from gaugebook.plans.ingest.status import catalog_downloads, catalog_status
from gaugebook.registry import get_all_jobs
from gaugebook.sources.tables import read_table
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    executed_plans,
    get_physical_plan,
    collect_rows,
    settings,
)

SHUFFLE_FREE_JOBS = [
    "may_midpoint_temps",
    "missing_to_null",
    "observations_with_station_count",
    "max_rain_per_station",
    "station_data_lines",
    "valid_readings",
    "yearly_extreme_months",
]
PRE_AGGREGATED_JOBS = [
    "annual_station_summary",
    "calendar_month_temp_records",
    "conflicting_station_months",
    "frostiest_winters",
    "longest_dry_spells",
    "may_record_years_tally",
    "monthly_normals",
    "network_size_by_year",
    "network_temp_anomaly",
    "record_breaking_months",
    "rolling_year_rain",
    "station_completeness",
    "station_fact_sheet",
]


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_physical_plan(
        get_all_jobs()[name](spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize("name", SHUFFLE_FREE_JOBS)
def test_plan_has_no_shuffle_python_udf_or_cross_join(plan_of, name):
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize("name", PRE_AGGREGATED_JOBS)
def test_plan_scans_once_and_pre_aggregates_before_shuffle(plan_of, name):
    plan = plan_of(name)
    first_shuffle_child = plan.rpartition("Exchange")[2].splitlines()[1]
    assert "HashAggregate" in first_shuffle_child and plan.count("FileScan") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("may_midpoint_temps")
    assert "EqualTo(month,5)" in plan
    assert (
        "struct<station:string,year:int,month:int,max_temp:double,min_temp:double>"
        in plan
    )


def test_lines_are_split_and_tokenized_once(plan_of):
    plan = plan_of("rejected_lines")
    assert plan.count("regexp_extract_all") == plan.count("regexp_replace") == 1


def test_previews_apply_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*40, Partial", plan_of("report_previews"))


def test_only_hot_keys_are_broadcast_when_summary_is_too_large(plan_of, as_if_huge):
    plan = plan_of("observations_with_station_count")
    assert re.search(r"SortMergeJoin \[station#\d+, _salt", plan)
    broadcast_scans = re.findall(r"BroadcastExchange.*?Scan ([^\n]*)", plan, re.DOTALL)
    assert broadcast_scans and all("_slices" in scan for scan in broadcast_scans)


@pytest.mark.parametrize("name", ["archive_report_run", "station_maxima_keep_missing"])
def test_large_archive_reports_avoid_python_udfs_and_preserve_ties(
    spark, data_root, name
):
    job = get_all_jobs()[name]
    data_dir = str(data_root / "sf0.001")
    with settings(spark, LARGE_DATA_SETTINGS), executed_plans(spark) as plans:
        rows = collect_rows(job(spark, data_dir))
    assert plans and not any(
        re.search(r"EvalPython|InPandas|InArrow", plan) for plan in plans
    )
    assert_same_rows(job(spark, data_dir), rows)


def test_single_extreme_query_scans_large_archive_once(spark, data_root, as_if_huge):
    with executed_plans(spark) as plans:
        collect_rows(
            get_all_jobs()["max_rain_per_station"](spark, str(data_root / "sf0.001"))
        )
    assert len(plans) == 2 and "".join(plans).count("ReadSchema") == 1


@pytest.mark.parametrize("match", [catalog_downloads, catalog_status])
def test_catalog_join_does_not_shuffle_text_columns(spark, data_root, match):
    data_dir = str(data_root / "sf0.001")
    tables = [
        read_table(spark, data_dir, name)
        for name in ("station_catalog", "station_files")
    ]
    with executed_plans(spark) as plans:
        collect_rows(match(*tables))
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    assert exchange_inputs and not any(
        re.search(r"\b(text|lines?)#", cols) for cols in exchange_inputs
    )
