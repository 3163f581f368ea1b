"""Scalability tests for per-task workload and shuffle volume as the archive grows."""

import math
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import explode, input_file_name, spark_partition_id

from gaugebook.operators import neighbors
from gaugebook.operators.joins import ROWS_PER_SLICE_SETTING
from gaugebook.operators.year_grid import build_temp_grid
from gaugebook.plans.models import homogenization, partners
from gaugebook.registry import get_all_jobs
from gaugebook.schemas import OBSERVATIONS_SCHEMA
from gaugebook.sizing import ROWS_PER_TASK_CONF
from gaugebook.sources.tables import TABLE_SCHEMAS
from tests.support import (
    assert_same_rows,
    executed_plans,
    make_record,
    settings,
    table,
    write_table,
)

SMALL_TASK_SETTINGS = {
    ROWS_PER_TASK_CONF: 100,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def write_tables(data_dir, **rows_by_table):
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def make_rainfall_records(num_stations):
    """Return 120 synthetic records per station, with rainfall rising by year from 0 to 9 mm."""
    return [
        make_record(f"s{station}", 2000 + year_index, month, rain=float(year_index))
        for station in range(num_stations)
        for year_index in range(10)
        for month in range(1, 13)
    ]


def test_bulletin_aggregates_packed_years_with_scaled_shuffle_partitions(
    spark, tmp_path, either_size
):
    update = (1, datetime(2024, 4, 1), *make_record("s3", 2024, 3, rain=7.5))
    data_dir = write_tables(
        tmp_path, observations=make_rainfall_records(10), observation_updates=[update]
    )
    original_conf = spark.conf.getAll

    with settings(spark, SMALL_TASK_SETTINGS), executed_plans(spark) as plans:
        actual_df = get_all_jobs()["monthly_climate_bulletin"](spark, data_dir)

    assert_same_rows(actual_df, [("s3", 2024, 3, "rain", 7.5, 4.5, 3.0, 10, 3, 9)])
    assert not re.search(r"Keys \[\d+\]: .*measure#", "".join(plans))
    assert set(re.findall(r"hashpartitioning\(.*?, (\d+)\)", "".join(plans))) == {"13"}
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("stations", [20, 60])
@pytest.mark.parametrize(
    "name", ["distinct_observations", "conflicting_station_months"]
)
def test_partition_size_stays_bounded_as_archive_grows(spark, tmp_path, name, stations):
    data_dir = write_tables(tmp_path, observations=make_rainfall_records(stations) * 2)
    with settings(spark, SMALL_TASK_SETTINGS):
        original_conf = spark.conf.getAll
        actual_df = get_all_jobs()[name](spark, data_dir)
        partition_sizes = [
            row["count"]
            for row in actual_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert spark.conf.getAll == original_conf
    assert sum(partition_sizes) == stations * 120 and max(partition_sizes) <= 100


def test_only_hot_key_is_consolidated_from_partial_aggregates(spark, tmp_path):
    regular_rows = make_rainfall_records(5)
    hot_key_rows = [
        make_record("pooled", 2000, n % 12 + 1, rain=float(n // 12))
        for n in range(2400)
    ]
    data_dir = write_tables(tmp_path, observations=regular_rows + hot_key_rows)

    with settings(spark, {**SMALL_TASK_SETTINGS, ROWS_PER_SLICE_SETTING: 600}):
        actual_df = get_all_jobs()["consolidate_station_archive"](spark, data_dir)

    max_rain_rows = [
        (*make_record("pooled", 2000, m, rain=199.0), "archive", 200, True)
        for m in range(1, 13)
    ]
    assert_same_rows(
        actual_df, [(*row, "archive", 1, False) for row in regular_rows] + max_rain_rows
    )
    file_counts_df = (
        actual_df.select("station", input_file_name())
        .distinct()
        .groupBy("station")
        .count()
    )
    assert_same_rows(
        file_counts_df.filter("count > 1").select("station"), [("pooled",)]
    )


def test_later_passes_join_only_series_affected_by_break(spark, monkeypatch):
    rows = [
        make_record(
            f"{region}{n}", year, month, temp + n / 10 + shift, temp + n / 10 + shift
        )
        for region, temp in (("cold", 0), ("warm", 30))
        for n in range(8)
        for year in range(2000, 2010)
        for month in range(1, 13)
        for shift in [2 * (region == "cold" and n == 0 and year >= 2005)]
    ]
    join_input_sizes = []

    def spy_partner_join(target_df, pairs_df, partner_df, join):
        join_input_sizes.append(
            (
                target_df.count(),
                partner_df.count(),
                [len(part) for part in partner_df.first().series],
            )
        )
        return partners.with_partner_series(target_df, pairs_df, partner_df, join)

    monkeypatch.setattr(homogenization, "with_partner_series", spy_partner_join)
    breaks_df = homogenization.find_breaks(
        build_temp_grid(table(spark, rows, OBSERVATIONS_SCHEMA))
    )

    assert_same_rows(
        homogenization.explode_breaks(breaks_df).drop("score"),
        [("cold0", 2005, 1, 2.0)],
    )
    assert join_input_sizes == [(16, 16, [10, 120]), (7, 8, [10, 120])]


def test_knn_prunes_candidates_before_ranking_and_keeps_ties(spark, monkeypatch):
    vectors = [[float(n // 12), float(n % 12)] for n in range(144)]
    candidate_counts = []
    original_closest = neighbors._closest

    def spy_closest(candidates_df, k):
        candidate_counts.append(candidates_df.select(explode("found")).count())
        return original_closest(candidates_df, k)

    def find_exact_neighbors(n):
        distances = sorted(
            (math.dist(vectors[n], vector), neighbor)
            for neighbor, vector in enumerate(vectors)
        )
        return [
            (n, rank, neighbor, distance)
            for rank, (distance, neighbor) in enumerate(distances[1:4], 1)
        ]

    monkeypatch.setattr(neighbors, "_closest", spy_closest)
    points_df = table(spark, enumerate(vectors), "id int, vector array<double>")
    actual_df = neighbors.find_nearest_neighbors(
        points_df, dimensions=2, k=3, box_size=16
    )

    assert_same_rows(
        actual_df, [row for n in range(len(vectors)) for row in find_exact_neighbors(n)]
    )
    assert candidate_counts[0] <= 7 * len(vectors)
