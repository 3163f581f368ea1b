"""Tests comparing approximate jobs and models with exact results and held-out values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median

from gaugebook.functions.readings import midpoint_temp
from gaugebook.functions.sql import CALENDAR_RECORDS
from gaugebook.operators.year_grid import build_temp_grid
from gaugebook.plans.climate import sketches
from gaugebook.plans.models import (
    climate_types,
    forecast,
    gap_filling,
    homogenization,
    sunshine,
)
from gaugebook.plans.models.partners import build_anomaly_series, find_partner_pairs
from gaugebook.plans.models.similar_stations import (
    approx_similar_stations,
    find_similar_stations,
)
from gaugebook.schemas import OBSERVATIONS_SCHEMA, STATION_MONTH
from gaugebook.sources.tables import read_observations
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_record,
    collect_rows,
    table,
    write_table,
)


@pytest.fixture(scope="module", params=["awkward", "sf0.001", "sf0.01", "sf0.1"])
def data_dir(request, tmp_path_factory):
    if request.param != "awkward":
        return request.getfixturevalue("data_root") / request.param
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return edge_case_dir


@pytest.fixture(scope="module")
def records(data_dir):
    return connect_duckdb(data_dir).sql(f"SELECT * FROM {CALENDAR_RECORDS}").df()


def pivot_by_month(records, column):
    return records.pivot_table(column, "station", "month").dropna()


def read_stored_table(store_dir, name):
    (path,) = store_dir.glob(f"commit-*/*/table={name}")
    return pd.read_parquet(path)


def test_approx_percentiles_are_observed_values_within_rank_error(
    spark, data_dir, records
):
    actual = sketches.approx_measure_quantiles(spark, str(data_dir)).toPandas()
    assert len(actual) == 12 * 4 * 5
    for (month, measure), rows in actual.groupby(["month", "measure"]):
        values = records.loc[records.month == month, measure].dropna().to_numpy()
        assert rows.sort_values("percentile").value.is_monotonic_increasing
        for row in rows.itertuples():
            assert row.readings == len(values) and row.value in values
            assert (values < row.value).sum() <= (row.percentile / 100 + 0.001) * len(
                values
            ) + 1
            assert (values <= row.value).sum() >= (row.percentile / 100 - 0.001) * len(
                values
            ) - 1


def test_all_null_measure_has_no_percentiles(spark):
    actual_df = sketches.compute_monthly_percentiles(
        table(spark, [make_record("a", 1, 1, rain=2.0)], OBSERVATIONS_SCHEMA)
    )
    assert_same_rows(actual_df, [(1, "rain", p, 1, 2.0) for p in sketches.PERCENTILES])


def test_approx_decade_counts_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT floor(year / 10)::BIGINT * 10, count(*), count(DISTINCT station),
               count(DISTINCT (station, year, month))
        FROM observations GROUP BY 1 ORDER BY 1""")
    estimates = sorted(
        collect_rows(sketches.approx_station_counts(spark, str(data_dir)))
    )
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_similar_stations_have_high_recall_against_exact_knn(spark, data_dir, records):
    profiles = pivot_by_month(records, "midpoint")
    actual = approx_similar_stations(spark, str(data_dir)).toPandas()

    assert set(actual.station) == set(profiles.index)
    hits = 0
    for station, rows in actual.sort_values("position").groupby("station"):
        exact_distances = np.sqrt(
            ((profiles - profiles.loc[station]) ** 2).sum(axis=1)
        ).drop(station)
        assert list(rows.position) == [1, 2, 3, 4, 5] and rows.neighbor.is_unique
        assert rows.distance.is_monotonic_increasing
        assert list(rows.distance) == pytest.approx(
            list(exact_distances[rows.neighbor]), abs=1e-7
        )
        hits += (rows.distance <= exact_distances.nsmallest(5).max() + 1e-7).sum()
    assert hits >= 0.97 * len(actual)


def test_climate_clusters_converge_and_are_no_worse_than_temp_bands(
    spark, data_dir, records, tmp_path
):
    raw = pd.concat(
        [pivot_by_month(records, "midpoint"), pivot_by_month(records, "rain")],
        axis=1,
        join="inner",
    )
    features = ((raw - raw.mean()) / raw.std(ddof=0)).to_numpy()
    actual = climate_types.station_climate_clusters(
        spark, str(data_dir), str(tmp_path)
    ).toPandas()
    clusters = actual.set_index("station").cluster[raw.index].to_numpy()
    temp_bands = (
        np.argsort(np.argsort(raw.iloc[:, :12].sum(axis=1).to_numpy())) * 6 // len(raw)
    )

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(6)]
        )
        return ((features[:, None] - centroids[None]) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[np.arange(len(raw)), labels].sum()

    assert len(actual) == len(raw) and set(clusters) == set(range(6))
    assert (
        compute_squared_distances(clusters).argmin(axis=1) == clusters
    ).mean() >= 0.98
    assert compute_inertia(clusters) <= compute_inertia(temp_bands) + 1e-9
    for profile in read_stored_table(tmp_path, "profiles").itertuples():
        members = raw[clusters == profile.cluster]
        assert profile.stations == len(members)
        assert [*profile.temp, *profile.rain] == pytest.approx(list(members.mean()))


def test_sunshine_model_is_no_worse_than_linear_baseline(
    spark, data_dir, records, tmp_path
):
    valid = records.dropna(subset=["max_temp", "min_temp", "rain"])
    is_training = valid.sun.notna() & (valid.year % 5 != 0)
    features = np.c_[
        np.eye(12)[valid.month - 1], valid[["max_temp", "min_temp", "rain"]]
    ]
    baseline_preds = (
        features @ np.linalg.lstsq(features[is_training], valid.sun[is_training])[0]
    )
    baseline_mae = (baseline_preds - valid.sun)[~is_training].abs().mean()

    predictions = sunshine.estimate_missing_sunshine(
        spark, str(data_dir), str(tmp_path)
    ).toPandas()

    model_mae = (predictions.estimate - predictions.sun).abs().mean()
    assert (
        len(predictions) == (~is_training).sum()
        and predictions.estimate.between(0, 744).all()
    )
    assert model_mae <= 1.05 * baseline_mae
    metrics = read_stored_table(tmp_path, "errors").iloc[0]
    assert list(metrics) == pytest.approx(
        [predictions.sun.count(), model_mae, baseline_mae]
    )


def test_forecast_is_no_worse_than_mean_baseline(spark, data_dir, records):
    temps = (
        records[records.year < 3000]
        .groupby(["station", "year", "month"])
        .midpoint.mean()
    )
    temps = temps.dropna().reset_index()
    is_held_out = temps.year > temps.year.max() - 5
    means = (
        temps[~is_held_out]
        .groupby(["station", "month"])
        .midpoint.mean()
        .rename("baseline")
    )
    expected = temps[is_held_out].join(means, ["station", "month"], "inner")

    forecasts_df = forecast.temp_forecasts(
        read_observations(spark, str(data_dir)).where("year < 3000")
    )

    assert_same_rows(
        forecasts_df.drop("forecast", "model"),
        expected.itertuples(index=False, name=None),
    )
    (model_mae,) = forecasts_df.agg(avg(F.abs(col("forecast") - col("temp")))).first()
    assert model_mae <= 1.05 * (expected.baseline - expected.midpoint).abs().mean()


@pytest.mark.parametrize(
    ("last_year", "expected", "model"),
    [(2019, 15.9, "warming"), (9999, 12.9, "baseline")],
)
def test_warming_trend_is_extrapolated_only_if_backtest_passes(
    spark, tmp_path, last_year, expected, model
):
    years = [*range(1960, 2019), last_year]
    rows = [
        make_record(
            f"s{station}", year, month, 10 + year_index / 10, 10 + year_index / 10
        )
        for station, month in np.ndindex(100, 13)
        for year_index, year in enumerate(years)
    ]
    write_table(tmp_path, "observations", rows)
    forecasts_df = forecast.forecast_monthly_temps(
        spark, str(tmp_path), f"{tmp_path}/store"
    )
    latest = forecasts_df.where(f"year = {last_year}").first()
    assert latest.forecast == pytest.approx(expected, abs=0.3)
    assert list(read_stored_table(tmp_path / "store", "errors").model) == [model]


def test_held_out_values_do_not_leak_into_training(spark, data_root):
    observations_df = read_observations(spark, str(data_root / "sf0.001"))

    def perturb(measure, condition):
        expr = f"if({condition} AND {measure} > -99999, {measure} + 50, {measure})"
        return observations_df.withColumn(measure, F.expr(expr))

    for model, perturbed_df, label_col in (
        (sunshine.sunshine_estimates, perturb("sun", "year % 5 = 0"), "sun"),
        (forecast.temp_forecasts, perturb("max_temp", "year >= 2019"), "temp"),
    ):
        assert_same_rows(
            model(perturbed_df).drop(label_col),
            collect_rows(model(observations_df).drop(label_col)),
        )


def test_sunshine_estimates_are_empty_without_training_rows(spark):
    rows = [
        make_record("a", 2000, 1, 5.0, 1.0, 0, 9.0, 50.0),
        make_record("a", 2001, 1, 5.0, 1.0, 0, 9.0),
    ]
    assert sunshine.sunshine_estimates(
        table(spark, rows, OBSERVATIONS_SCHEMA)
    ).isEmpty()


def test_imputation_beats_median_baseline_on_held_out_months(spark, data_root):
    observations_df = read_observations(spark, str(data_root / "sf0.01"))
    is_held_out = F.expr("pmod(xxhash64(station, year, month), 25) = 0")
    temps_df = observations_df.groupBy(*STATION_MONTH).agg(
        avg(midpoint_temp()).alias("temp")
    )
    medians_df = (
        temps_df.where(~is_held_out)
        .groupBy("station", "month")
        .agg(median("temp").alias("usual"))
    )
    held_out = (
        temps_df.where(is_held_out)
        .join(medians_df, ["station", "month"])
        .toPandas()
        .dropna()
    )

    imputed = (
        gap_filling.impute_temp_gaps(observations_df.where(~is_held_out))
        .toPandas()
        .merge(held_out)
    )

    imputed = imputed.dropna(subset="estimate")
    assert len(imputed) > 0.85 * len(held_out)
    mae = imputed[["estimate", "usual"]].sub(imputed.temp, axis=0).abs().mean()
    assert mae.estimate < 0.85 * mae.usual


def test_every_gap_has_estimate_or_skip_reason(spark):
    def make_temp(station, year, month):
        return station + month + year % 3

    held_out = {(2003, month) for month in range(1, 13)} | {(2005, 6)}
    rows = [
        make_record(
            f"s{station}", year, month, *[float(make_temp(station, year, month))] * 2
        )
        for station in range(5)
        for year in range(2000, 2010)
        for month in range(1, 13)
        if (year, month) != (2007, 2)
        and not (station == 0 and (year, month) in held_out)
    ]
    # Inject a data entry error in a warm year so that the median is unaffected.
    rows.append(make_record("s1", 2006, 4, 193.0, 193.0))
    rows += [
        make_record("brief", *period, 5.0, 1.0)
        for period in [(2000, 1), (2000, 3), (2_000_000, 1)]
    ]

    gaps_df = gap_filling.impute_temp_gaps(table(spark, rows, OBSERVATIONS_SCHEMA))

    expected = [
        *[
            ("s0", *period, 1, float(make_temp(0, *period)), 4, None, None)
            for period in held_out
        ],
        *[
            (f"s{station}", 2007, 2, 1, None, 0, None, "few_partners")
            for station in range(5)
        ],
        ("s1", 2006, 4, 1, 7.0, 4, 100.0, None),
        ("brief", 2000, 2, 1, None, 0, None, "short_series"),
        ("brief", 2000, 4, 1_998_000 * 12 - 3, None, 0, None, "long_gap"),
    ]
    for actual_row, expected_row in zip(
        sorted(collect_rows(gaps_df)), sorted(expected), strict=True
    ):
        assert actual_row == pytest.approx(expected_row, abs=0.01)


def test_partner_pairs_are_independent_of_box_size(spark, data_root):
    series = build_anomaly_series(
        build_temp_grid(read_observations(spark, str(data_root / "sf0.01")))
    )
    assert_same_rows(
        find_partner_pairs(series, box_size=32),
        collect_rows(find_partner_pairs(series)),
    )


def test_similar_stations_maintain_recall_with_small_box_size(spark, data_root):
    observations_df = read_observations(spark, str(data_root / "sf0.1"))
    exact = find_similar_stations(observations_df, slack=1).toPandas()
    approx = find_similar_stations(observations_df, box_size=64).toPandas()
    assert len(approx) == len(exact)
    assert len(approx.merge(exact, on=["station", "neighbor"])) >= 0.95 * len(exact)


def test_homogenization_detects_injected_breaks_and_preserves_shared_warming(
    spark, either_size, caplog
):
    rng = np.random.default_rng(6)
    months = np.arange(1960 * 12, 2020 * 12)
    injected_breaks = [
        ("s0", 1980, 7, 1.5),
        ("s1", 1975, 1, -2.0),
        ("s1", 2000, 11, 1.4),
        ("s2", 1980, 3, -1.6),
    ]
    shared_warming = 2.0 * (months >= 1990 * 12)
    shared_signal = (
        rng.normal(size=len(months)) + shared_warming + 8 * np.sin(months % 12 / 2)
    )
    rows = [
        make_record("brief", 2000, 1, 5.0, 1.0),
        make_record("s3", 1970, 6, 900.0, 1.0),
    ]
    ground_truth = {}
    for station in (f"s{n}" for n in range(14)):
        ground_truth[station] = (
            shared_signal + rng.normal(10, 1) + rng.normal(0, 0.4, len(months))
        )
        temps = ground_truth[station].copy()
        for break_station, year, month, shift in injected_breaks:
            temps[months < year * 12 + month - 1] -= shift * (break_station == station)
        rows += [
            make_record(station, m // 12, m % 12 + 1, t + 3, t - 3)
            for m, t in zip(months, temps)
        ]
    observations_df = table(spark, rows, OBSERVATIONS_SCHEMA)

    breaks_df = homogenization.explode_breaks(
        homogenization.find_breaks(build_temp_grid(observations_df))
    )
    for actual, (station, year, month, shift) in zip(
        sorted(breaks_df.collect()), injected_breaks, strict=True
    ):
        assert actual.station == station and actual.shift == pytest.approx(
            shift, abs=0.25
        )
        assert actual.year * 12 + actual.month == pytest.approx(
            year * 12 + month, abs=1
        )
    assert "new jumps" not in caplog.text
    homogenization.find_breaks(build_temp_grid(observations_df), max_passes=1)
    assert "new jumps" in caplog.text

    adjusted = (
        homogenization.homogenize_temps(observations_df)
        .orderBy("year", "month")
        .toPandas()
    )
    assert len(adjusted) == 14 * 720 + 1
    assert list(adjusted.tested) == list(adjusted.station != "brief")
    assert np.allclose(adjusted.homogenized_temp, adjusted.temp + adjusted.adjustment)
    for station, series in adjusted.groupby("station"):
        if station in ("s0", "s1", "s2"):
            assert np.abs(series.homogenized_temp - ground_truth[station]).mean() < 0.1
        else:
            assert (series.adjustment == 0).all()
