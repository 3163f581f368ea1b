"""Tests that every job with an exact result matches its independent reference SQL query."""

import importlib
import importlib.util
import itertools
import math
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugebook.registry import get_all_jobs
from gaugebook.sources.tables import TABLE_SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    collect_rows,
    write_table,
)

JOBS = get_all_jobs()
DST_SETTINGS = {"spark.sql.session.timeZone": "Europe/London"}

# Maps each scenario to its dataset name and Spark session settings.
SCENARIOS = {
    "sample": ("sample", {}),
    "awkward": ("awkward", DST_SETTINGS),
    "awkward_as_if_huge": ("awkward", DST_SETTINGS | LARGE_DATA_SETTINGS),
    "empty": ("empty", {}),
}


def get_reference_sql(job_name: str) -> str | None:
    module_name = JOBS[job_name].__module__.rpartition(".")[0] + ".sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]
APPROXIMATE_JOBS = [name for name in JOBS if name not in EXACT_JOBS]


@pytest.fixture(scope="module")
def data_dirs(request, tmp_path_factory):
    """Return each scenario's data directory, omitting the sample if TEST_DATA_DIR is unset."""
    dirs = {name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")}
    write_edge_case_tables(dirs["awkward"])
    for name in TABLE_SCHEMAS:
        write_table(dirs["empty"], name, [])
    if "TEST_DATA_DIR" in os.environ:
        dirs["sample"] = request.getfixturevalue("data_root") / "sf0.01"
    return {
        name: dirs[dataset]
        for name, (dataset, _) in SCENARIOS.items()
        if dataset in dirs
    }


@pytest.fixture(scope="module")
def result_of(request, spark, data_dirs):
    """Run the selected cases in a thread pool, since one small job leaves most cores idle."""

    def run_job(scenario, name):
        session = spark.newSession()
        for key, value in SCENARIOS[scenario][1].items():
            session.conf.set(key, value)
        return JOBS[name](session, str(data_dirs[scenario])).toArrow()

    def get_result(scenario, name):
        if scenario not in data_dirs:
            pytest.skip("set TEST_DATA_DIR to compare on the sample as well")
        return futures[scenario, name].result()

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    runnable = [case for case in selected if case["scenario"] in data_dirs]
    pool = ThreadPoolExecutor(4)
    futures = {
        (case["scenario"], case["name"]): pool.submit(run_job, **case)
        for case in runnable
    }
    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario", SCENARIOS)
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(result_of, data_dirs, name, scenario):
    result = result_of(scenario, name)
    assert_matches_sql(result, data_dirs[scenario], get_reference_sql(name))
    assert result.num_rows or scenario == "empty", "the tables do not exercise this job"


@pytest.mark.parametrize("scenario", ["empty"])
@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_empty_input_produces_no_estimates(result_of, name, scenario):
    assert result_of(scenario, name).num_rows == 0


@pytest.mark.parametrize("scenario", ["awkward_as_if_huge"])
@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_estimates_are_finite(result_of, name, scenario):
    values = itertools.chain.from_iterable(collect_rows(result_of(scenario, name)))
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
