"""Job tests with hand-calculated expected results, independent of the SQL statements."""

from datetime import datetime

import pytest

from gaugebook.registry import get_all_jobs
from gaugebook.sources.tables import TABLE_SCHEMAS
from tests.support import (
    UNITS_LINE,
    assert_same_rows,
    make_record,
    collect_rows,
    make_station_text,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, observations=(), **tables):
        for table in TABLE_SCHEMAS:
            write_table(
                tmp_path,
                table,
                (tables | {"observations": observations}).get(table, []),
            )
        return get_all_jobs()[job_name](spark, str(tmp_path))

    return run_job


def monthly(measure, values, station="ash", year=2000):
    """Build one record per value for consecutive months, starting in January of `year`."""
    return [
        make_record(station, year + index // 12, index % 12 + 1, **{measure: value})
        for index, value in enumerate(values)
    ]


def make_may_record(station, year, mean_temp):
    return make_record(station, year, 5, mean_temp + 2, mean_temp - 2)


def test_record_breaking_months_require_strictly_higher_value(run):
    rain = [5, 5, 4, 7, *[None] * 8, 6, 9]
    expected = [("ash", "rain", 2000, 4, 7.0, 5.0), ("ash", "rain", 2001, 2, 9.0, 7.0)]
    assert_same_rows(run("record_breaking_months", monthly("rain", rain)), expected)


def test_frostiest_winters_require_previous_december(run):
    frost = [30, 28, *[0] * 9, 4, 5, 6, *[0] * 9, 1, 2, 3]
    assert_same_rows(
        run("frostiest_winters", monthly("air_frost", frost)), [("ash", 2001, 15)]
    )


def test_dry_spell_spans_year_boundary_but_not_missing_month(run):
    rain = [1, 1, None, 1, 1, 30, 50, 50, 50, 50, 29.9, 0, 10, 30]
    expected = [("ash", 2000, 11, 2001, 1, 3)]
    assert_same_rows(run("longest_dry_spells", monthly("rain", rain)), expected)


def test_return_levels_match_tabulated_gumbel_factors(run):
    # The annual maxima have mean 100 and standard deviation 10.
    rain = [
        value
        for annual_max in [90, 110] * 5 + [100]
        for value in [annual_max, *[1] * 11]
    ]
    result_df = run("rain_return_levels", monthly("rain", rain))
    levels = dict(collect_rows(result_df["return_period", "level"]))
    assert levels == pytest.approx({10: 113.05, 50: 125.92, 100: 131.37}, abs=0.01)


def test_normals_weight_base_period_years_equally(run):
    year_rain_pairs = [(1990, 500), (1991, 10), (1991, 30), (2020, 60), (2021, 500)]
    result_df = run(
        "monthly_normals",
        [make_record("ash", year, 7, rain=rain) for year, rain in year_rain_pairs],
    )
    assert_same_rows(result_df, [("ash", 7, "rain", 2, 40.0)])


def test_network_anomaly_averages_station_anomalies(run):
    rows = [
        make_may_record(s, year, t)
        for s, t in [("ash", 10), ("elm", 20)]
        for year in range(1991, 2001)
    ]
    rows += [
        make_may_record("ash", 2022, 11),
        make_may_record("elm", 2022, 23),
        make_may_record("new", 2022, 0),
    ]
    result_df = run("network_temp_anomaly", rows)
    assert_same_rows(
        result_df.filter("year >= 2000"), [(2000, 5, 2, 0.0), (2022, 5, 2, 2.0)]
    )


def test_annual_and_rolling_totals_require_twelve_months(run):
    rows = monthly("rain", range(1, 15))
    annual_df = run("annual_station_summary", rows).select(
        "year", "months", "total_rain", "total_sun"
    )
    assert_same_rows(annual_df, [(2000, 12, 78.0, None), (2001, 2, None, None)])
    expected_rolling = [
        ("ash", 2000, 12, 78.0),
        ("ash", 2001, 1, 90.0),
        ("ash", 2001, 2, 102.0),
    ]
    assert_same_rows(run("rolling_year_rain", rows), expected_rolling)


def test_december_is_assigned_to_winter_of_following_year(run):
    result_df = run("seasonal_station_summary", monthly("rain", range(1, 15)))
    expected = [
        (2000, "MAM", 12.0),
        (2000, "JJA", 21.0),
        (2000, "SON", 30.0),
        (2001, "DJF", 39.0),
    ]
    assert_same_rows(result_df.select("year", "season", "total_rain"), expected)


def test_rain_index_matches_gamma_distribution(run):
    # Mean 1200 and standard deviation 240 give shape 25, so total / 24 is chi-squared with 50
    # degrees of freedom. The tabulated CDF values at 40, 50 and 60 are 0.157, 0.527 and 0.843.
    rain = [monthly_rain for monthly_rain in [80, 120] * 10 + [100] for _ in range(12)]
    result_df = run("standardized_rain_index", monthly("rain", rain)).filter(
        "month = 12"
    )
    index_by_total = dict(collect_rows(result_df["rain_12m", "rain_index"]))
    assert index_by_total == pytest.approx(
        {960: -1.008, 1200: 0.067, 1440: 1.006}, abs=0.003
    )


def test_trend_is_in_degrees_per_decade(run):
    rows = [make_may_record("ash", 2000 + i, 10 + i / 4) for i in range(10)] + [
        make_may_record("elm", 2000, 9)
    ]
    assert_same_rows(run("may_temp_trend", rows), [("ash", 10, 11.125, 2.5)])


def test_adding_warm_station_does_not_bias_network_series(run):
    rows = [
        make_may_record("ash", 2000, 10),
        make_may_record("ash", 2001, 11),
        make_may_record("elm", 2001, 21),
    ]
    first, second = run("network_may_series", rows).orderBy("year").collect()
    assert (first.raw_mean, second.raw_mean) == (10, 16)
    # The five-degree bias shrinks by a factor of four in each of the nine subsequent iterations.
    assert second.level - first.level == pytest.approx(1 + 5 * 0.25**9)


def test_copied_station_years_require_enough_distinct_values(run):
    varied_rain = range(12)
    mostly_zero_rain = [0] * 11 + [3]
    rows = [
        row
        for s in ("ash", "elm")
        for row in monthly("rain", [*varied_rain, *mostly_zero_rain], s)
    ]
    result_df = run(
        "copied_station_years", rows + monthly("rain", varied_rain, "oak", year=2001)
    )
    assert_same_rows(result_df, [("ash", 2000, "ash"), ("elm", 2000, "ash")])


def test_stuck_sensor_run_ranks_above_low_resolution_gauge_runs(run):
    stuck_rows = monthly(
        "rain", [*range(1, 21), 50, 50, 50, 50, *range(21, 38)], "stuck"
    )
    coarse_rows = monthly(
        "rain", [10, 10, 10, 10, 20, 20, 10, 10, 20, 20, 20], "coarse"
    )
    result_df = run("stuck_value_runs", stuck_rows + coarse_rows).orderBy(
        "expected_by_chance"
    )
    assert collect_rows(
        result_df["station", "value", "months", "expected_by_chance"]
    ) == [
        ("stuck", 50, 4, pytest.approx(40 * (1 / 39) ** 3)),
        ("coarse", 10, 4, pytest.approx(10 * (5 / 9) ** 3)),
        ("coarse", 20, 3, pytest.approx(10 * (6 / 10) ** 2)),
    ]


def test_archive_overlap_counts_new_matching_and_conflicting_months(run):
    text = make_station_text(*(f"2000 {month} --- --- --- 7" for month in range(1, 7)))
    archive_rows = monthly("rain", [7, 7, 8])
    result_df = run(
        "load_archive_overlap", archive_rows, station_files=[("ash", text, None)]
    )
    assert_same_rows(result_df, [("ash", 3, 2, 1)])


def test_flag_counts_include_only_loaded_values(run):
    text = make_station_text(
        "2000 1 5* --- --- 7#*", "2000 2 6 ---* --- 8#", "2000 3 oops* 1 1 1*"
    )
    expected = [("ash", "max_temp", 2, 1, 0), ("ash", "rain", 2, 1, 2)]
    assert_same_rows(
        run("flagged_value_counts", station_files=[("ash", text, None)]), expected
    )


def test_closed_station_audit_counts_records_after_first_closure_note(run):
    lines = [
        "1990 1 1 1 1 1",
        " SITE closed ",
        "1995 1 1 1 1 1",
        "Site Closed",
        "1996 1",
    ]
    text = make_station_text(*lines)
    files = [
        ("ash", text, None),
        ("elm", "Site Closed\n" + make_station_text("1990 1 1 1 1 1"), None),
    ]
    assert_same_rows(
        run("closed_station_audit", station_files=files), [("ash", 4, 1990, 1)]
    )


def test_consolidation_selects_highest_priority_source_per_month(run):
    lines = [
        UNITS_LINE,
        "2000 3 --- --- --- 30",
        "2000 3 --- --- --- 3",
        "2000 2 --- --- --- 99",
    ]
    result_df = run(
        "consolidate_station_archive",
        [*monthly("rain", [1, 2, 3, 9, 5]), make_record("ash", 2000, 4, rain=4, sun=1)]
        + [
            make_record("ash", 2000, 5, max_temp=-99999, rain=5),
            make_record("ash", 2000, 13),
        ],
        observation_updates=[(7, datetime(2024, 1, 1), *make_record("ash", 2000, 1))]
        * 2,
        station_files=[("ash", make_station_text("2000 6 --- --- --- 6"), None)],
        station_refetches=[("ash", make_station_text("2000 2 --- --- --- 20"), None)],
        station_lines=[("ash", *numbered_line) for numbered_line in enumerate(lines, 1)]
        * 2,
    )
    assert_same_rows(
        result_df.select("month", "rain", "source", "candidates", "disputed"),
        [
            (1, None, "update", 2, True),
            (2, 20.0, "file", 3, True),
            (3, 3.0, "lines", 3, True),
            (4, 4.0, "archive", 2, True),
            (5, 5.0, "archive", 2, False),
        ],
    )


def test_bulletin_ranks_against_corrected_history(run):
    history = [make_record("ash", 2000 + i, 1, rain=10 * i) for i in range(10)]
    update_values = [(1, 2009, 0), (2, 2024, 5), (3, 2024, 80)]
    updates = [
        (n, datetime(2024, 2, n), *make_record("ash", y, 1, rain=rain))
        for n, y, rain in update_values
    ]
    assert_same_rows(
        run("monthly_climate_bulletin", history, observation_updates=updates),
        [
            ("ash", 2009, 1, "rain", 0.0, 36.0, -36.0, 9, 9, 1),
            ("ash", 2024, 1, "rain", 80.0, 36.0, 44.0, 10, 1, 10),
        ],
    )
