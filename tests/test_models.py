"""Tests for queries with no SQL equivalent, validated against brute-force implementations or held-out data."""

import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metrogauge import DataError
from metrogauge.analytics import breaks, profiles
from metrogauge.analytics import queries as analytics
from metrogauge.metrics import queries as metrics
from metrogauge.models import (
    bootstrap,
    classifier,
    clusters,
    elasticity,
    forecast,
    gap_fill,
    queries,
    withheld,
)
from metrogauge.sql_text import load_sql
from tests.builders import make_df, monthly_series, table, wage_row
from tests.support import assert_same_rows, connect_duckdb, get_dataset_path, rows_of


@pytest.fixture(params=["realistic", "odd"])
def data_dir(request, odd_dataset):
    return odd_dataset if request.param == "odd" else get_dataset_path("sf0.01")


# Reference SQL for the rows each model must return, excluding the estimated columns.
GIVEN_COLUMNS = {
    queries.permit_forecast: f"""
        SELECT code, month, max(total_permits) FILTER (WHERE year = 2024) AS actual_permits,
               max(total_permits) FILTER (WHERE year = 2023) AS last_year_permits
        FROM ({load_sql("monthly_permits")}) GROUP BY code, month
        QUALIFY sum(count(total_permits) FILTER (WHERE year < 2024)) OVER (PARTITION BY code) >= 24""",
    queries.pressure_classifier: f"""
        SELECT code, year, lag(zoning_pressure) OVER (PARTITION BY code ORDER BY year) AS previous_pressure,
               zoning_pressure > 1 AS is_tight
        FROM ({load_sql("annual_metrics")})
        QUALIFY year > 2022 AND zoning_pressure > 0 AND previous_pressure > 0
            AND isfinite(zoning_pressure + previous_pressure)""",
    queries.metro_clusters: f"""
        SELECT code, arg_max(structural_gap, year) AS final_gap
        FROM ({load_sql("cumulative_metrics")})
        WHERE year > 2015 AND cumul_wage_index > 0 AND cumul_permit_index > 0
          AND isfinite(cumul_wage_index + cumul_permit_index)
        GROUP BY code HAVING count(*) = 9""",
    queries.gap_bootstrap_interval: f"""
        SELECT code, structural_gap
        FROM ({load_sql("cumulative_metrics")}) g JOIN ({load_sql("monthly_permits")}) m USING (code)
        WHERE g.year = 2024 AND structural_gap > 0 AND isfinite(structural_gap)
          AND m.year IN (2015, 2024) AND m.total_permits > 0
        GROUP BY ALL HAVING count(*) = 24""",
}


@pytest.mark.parametrize("query", GIVEN_COLUMNS)
def test_model_returns_expected_rows_with_finite_estimates(spark, data_dir, query):
    result_df = query(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(GIVEN_COLUMNS[query])
    assert_same_rows(rows_of(result_df, *expected.columns), expected.fetchall())
    assert all(
        0 <= value < np.inf
        for row in rows_of(result_df.drop(*expected.columns))
        for value in row
    )


def pivot_to_matrix(df: pd.DataFrame, period_col: str, value_col: str) -> np.ndarray:
    return (
        df.pivot(index="code", columns=["year", period_col], values=value_col)
        .sort_index(axis=1)
        .to_numpy(float)
    )


def fit_row_and_column_factors(totals: np.ndarray) -> np.ndarray:
    observed = totals >= 0
    units = np.where(observed, totals, 0)
    month_factors = np.ones(totals.shape[1])
    for _ in range(5000):
        metro_factors = units.sum(axis=1) / np.maximum(observed @ month_factors, 1e-300)
        month_factors = units.sum(axis=0) / np.maximum(metro_factors @ observed, 1e-300)
    return np.where(
        np.outer(observed.any(axis=1), observed.any(axis=0)),
        np.outer(metro_factors, month_factors),
        np.nan,
    )


def assert_gaps_filled(monthly_permits_df):
    totals = pivot_to_matrix(monthly_permits_df.toPandas(), "month", "total_permits")
    result_df = gap_fill.fill_gaps(monthly_permits_df)
    fitted = fit_row_and_column_factors(totals)
    assert result_df.where("isnan(fitted_permits)").isEmpty()
    result_df = result_df.toPandas()
    np.testing.assert_array_equal(
        pivot_to_matrix(result_df, "month", "observed"), totals >= 0
    )
    np.testing.assert_allclose(
        pivot_to_matrix(result_df, "month", "fitted_permits"), fitted, rtol=1e-8
    )
    np.testing.assert_allclose(
        pivot_to_matrix(result_df, "month", "filled_permits"),
        np.where(totals >= 0, totals, fitted),
    )


def test_gap_fill_matches_iterative_proportional_fitting(spark, data_dir):
    assert_gaps_filled(metrics.monthly_permits(spark, data_dir))


def test_unconverged_gap_fill_raises_only_if_solution_exists(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(gap_fill, "_MAX_STEPS", 2)
    with pytest.raises(DataError, match="has a solution"):
        gap_fill.fill_gaps(
            monthly_series(
                spark, {1: [900, 3, None], 2: [None, 1, 70], 3: [5, None, 2]}
            )
        )
    gap_fill.fill_gaps(monthly_series(spark, {1: [5, 0], 2: [None, 7]}))
    assert "too sparse" in caplog.text


def test_peer_metros_recall_is_at_least_90_percent(spark):
    with connect_duckdb(get_dataset_path("sf0.1")) as connection:
        exact_peers = connection.sql(load_sql("peer_metros")).fetchall()
    top5_thresholds = {
        code: similarity for code, rank, _, similarity in exact_peers if rank == 5
    }
    peers = queries.peer_metros(spark, get_dataset_path("sf0.1")).collect()
    assert sorted(row[:2] for row in peers) == sorted(row[:2] for row in exact_peers)
    assert (
        np.mean([row.similarity >= top5_thresholds[row.code] - 1e-9 for row in peers])
        >= 0.9
    )


def test_gap_fill_handles_zero_unobserved_and_weakly_connected_series(spark):
    series = {
        1: [900, 3, None, None, 0, None],
        2: [None, 1, 70, None, 0, None],
        3: [None, None, 2, 5000, None, -4],
        4: [0, 0, None, 0, 0, None],
        5: [None] * 6,
        6: [None, None, None, None, 0, None],
        7: [40, 50, 60, 70, 0, None],
    }
    assert_gaps_filled(monthly_series(spark, series))


def test_elasticity_matches_dummy_variable_regression(spark, data_dir):
    quarterly_df = metrics.quarterly_pressure(spark, data_dir).toPandas()
    wages = pivot_to_matrix(quarterly_df, "quarter", "real_wages")
    permits = pivot_to_matrix(quarterly_df, "quarter", "total_permits")
    expected = []
    for lag in range(5):
        x, y = wages[:, : 44 - lag], permits[:, lag:]
        metro_idx, quarter_idx = np.nonzero((x > 0) & (y > 0))
        design = np.column_stack(
            [
                np.log(x[metro_idx, quarter_idx]),
                np.eye(len(x))[metro_idx],
                np.eye(44)[quarter_idx],
            ]
        )
        coefficients = np.linalg.lstsq(design, np.log(y[metro_idx, quarter_idx]))[0]
        residuals = np.log(y[metro_idx, quarter_idx]) - design @ coefficients
        expected.append(
            (
                lag,
                len(metro_idx),
                len(set(metro_idx)),
                coefficients[0],
                np.sqrt(np.mean(residuals**2)),
            )
        )
    assert_same_rows(
        queries.panel_supply_elasticity(spark, data_dir).collect(), expected, 1e-7
    )


@pytest.mark.parametrize(
    "wages", ["1e9 * (code + 1) * (quarter + 3)", "1e9 * (code + 1)", "0"]
)
def test_elasticity_is_null_when_fixed_effects_explain_wages(spark, wages):
    quarterly_df = spark.range(21).selectExpr(
        "id DIV 3 AS code", "2020 AS year", "id % 3 + 1 AS quarter", "id * id AS n"
    )
    result_df = elasticity.estimate_supply_elasticity(
        quarterly_df.selectExpr("*", f"{wages} AS real_wages", "n AS total_permits")
    )
    assert rows_of(result_df, "elasticity", "residual_rms") == [(None, None)] * 5


def test_trend_matches_stacked_least_squares(spark, data_dir):
    wages = pivot_to_matrix(
        metrics.quarterly_pressure(spark, data_dir).toPandas(), "quarter", "real_wages"
    )
    wages = wages[(wages > 0).sum(axis=1) >= 8]
    trends = []
    for series in wages:
        design = np.vstack(
            [np.eye(44)[series > 0], 40 * np.diff(np.eye(44), 2, axis=0)]
        )
        trends.append(
            np.exp(
                np.linalg.lstsq(
                    design, np.r_[np.log(series[series > 0]), np.zeros(42)]
                )[0]
            )
        )
    result_df = queries.wage_trend_cycle(spark, data_dir).toPandas()
    np.testing.assert_array_equal(
        pivot_to_matrix(result_df, "quarter", "real_wages"), wages
    )
    np.testing.assert_allclose(
        pivot_to_matrix(result_df, "quarter", "trend_wages"), trends, rtol=1e-8
    )
    np.testing.assert_allclose(
        pivot_to_matrix(result_df, "quarter", "cycle_ratio"),
        np.where(wages > 0, wages / trends, np.nan),
    )


def test_bootstrap_bounds_approximate_exact_percentiles(spark):
    rng = np.random.default_rng(2)
    series = {code: rng.integers(1, 6 * code + 2, 24) for code in range(1, 21)}
    series |= {
        21: [1] * 11 + [90] + [5] * 12,
        22: [3] * 24,
        23: [0] + [3] * 23,
        24: [None] + [3] * 23,
    }
    gaps_df = make_df(
        spark,
        "code bigint, year bigint, structural_gap double",
        [(code, 2015, 2.0) for code in series],
    )

    def compute_resampling_distribution(monthly_counts):
        pmf = np.ones(1)
        for _ in monthly_counts:
            pmf = np.convolve(pmf, np.bincount(monthly_counts) / len(monthly_counts))
        return np.flatnonzero(pmf) / sum(monthly_counts), pmf[pmf > 0]

    intervals = bootstrap.bootstrap_gap_intervals(
        gaps_df, monthly_series(spark, series), 2014, 2015
    ).collect()
    assert sorted(row.code for row in intervals) == list(range(1, 23))
    for row in intervals:
        (base, base_pmf), (current, current_pmf) = compute_resampling_distribution(
            series[row.code][:12]
        ), compute_resampling_distribution(series[row.code][12:])
        outcomes = 2 * np.divide.outer(base, current)
        joint_pmf = np.outer(base_pmf, current_pmf)
        for bound, min_prob, max_prob in (
            (row.gap_low, 0.03, 0.07),
            (row.gap_high, 0.93, 0.97),
        ):
            assert joint_pmf[outcomes <= bound + 1e-9].sum() >= min_prob
            assert joint_pmf[outcomes < bound - 1e-9].sum() <= max_prob


def test_forecast_outperforms_seasonal_naive_baseline(spark):
    sqrt_df = np.sqrt(
        queries.permit_forecast(spark, get_dataset_path("sf0.1")).toPandas().dropna()
    )
    errors = (
        sqrt_df[["forecast_permits", "last_year_permits"]]
        .sub(sqrt_df["actual_permits"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_permits"] < 0.8 * errors["last_year_permits"]


def test_forecast_ignores_target_year_and_handles_edge_cases(spark):
    history = [50, 60, 80, 9000, 100, 90, None, 70, 60, 50, 40, -5] * 3
    series = {
        1: history + [1] * 12,
        2: history + [None] * 12,
        3: [0] * 48,
        4: [None] * 13 + [5] * 35,
        5: [-3] * 48,
    }
    result_df = forecast.forecast_permits(
        monthly_series(spark, series), 2017
    ).toPandas()
    forecasts_df = result_df.pivot(
        index="code", columns="month", values="forecast_permits"
    )
    assert list(forecasts_df.index) == [1, 2, 3, 5]
    assert forecasts_df.loc[1].tolist() == forecasts_df.loc[2].tolist()
    assert forecasts_df.loc[1].between(5, 200).all()
    assert (forecasts_df.loc[[3, 5]] == 0).all(axis=None)


def test_classifier_auc_exceeds_threshold(spark):
    predictions_df = queries.pressure_classifier(
        spark, get_dataset_path("sf0.1")
    ).toPandas()
    positives, negatives = (
        predictions_df["probability"][predictions_df["is_tight"] == label].to_numpy()
        for label in (True, False)
    )
    assert set(predictions_df["year"]) == {2023, 2024}
    assert predictions_df["probability"].between(0, 1).all()
    assert np.greater.outer(positives, negatives).mean() > 0.62


def test_classifier_has_no_leakage_from_target_year(spark, data_dir):
    mart_df = metrics.annual_metrics(spark, data_dir).where("year <= 2023")
    perturbed_df = mart_df.withColumns(
        {
            name: F.expr(f"{name} * IF(year = 2023, 3, 1)")
            for name in mart_df.columns[3:]
        }
    )
    expected_df, actual_df = (
        classifier.predict_tightness_probabilities(df, 2022)
        for df in (mart_df, perturbed_df)
    )
    assert (
        rows_of(expected_df, "code", "probability")
        == rows_of(actual_df, "code", "probability")
        != []
    )


def test_classifier_predicts_50_percent_without_training_data(spark, odd_dataset):
    predictions_df = classifier.predict_tightness_probabilities(
        metrics.annual_metrics(spark, odd_dataset), 2000
    )
    assert set(rows_of(predictions_df, "probability")) == {(0.5,)}


def test_clustering_converges_near_best_inertia_of_random_restarts(spark):
    paths_df = clusters.build_growth_paths(
        metrics.cumulative_metrics(spark, get_dataset_path("sf0.01")), range(2016, 2025)
    )
    result_df = (
        clusters.cluster_paths(paths_df)
        .join(paths_df.select("code", "path"), "code")
        .toPandas()
    )
    points = np.stack(result_df["path"].tolist())
    labels = result_df["cluster_no"].to_numpy()

    def compute_centroid_distances(assignment):
        centroids = np.stack(
            [
                points[assignment == cluster].mean(axis=0)
                for cluster in np.unique(assignment)
            ]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    best_inertia = np.inf
    rng = np.random.default_rng(0)
    for _ in range(500):
        distances = np.linalg.norm(
            points[:, None] - rng.choice(points, 4, replace=False), axis=2
        )
        for _ in range(15):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        best_inertia = min(best_inertia, (distances.min(axis=1) ** 2).sum())
    assert (points.shape[1], set(labels)) == (18, {0, 1, 2, 3})
    np.testing.assert_allclose(
        result_df["distance"],
        compute_centroid_distances(labels).min(axis=1),
        atol=1e-12,
    )
    assert (result_df["distance"] ** 2).sum() <= 1.15 * best_inertia


@pytest.mark.parametrize("count", [0, 1, 5])
def test_clustering_handles_fewer_distinct_paths_than_clusters(spark, count):
    paths_df = spark.range(count).selectExpr(
        "id AS code", "1D AS final_gap", "array(double(id % 2), 0D) AS path"
    )
    assert rows_of(clusters.cluster_paths(paths_df)) == [
        (code, 1, code % 2, 0) for code in range(count)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_suppressed_wage_median_error_is_below_five_percent(spark, scale):
    estimates_df = queries.suppressed_wage_estimates(
        spark, get_dataset_path(scale)
    ).toPandas()
    assert (
        estimates_df["estimated_wages"] / estimates_df["actual_wages"] - 1
    ).abs().median() < 0.05


def test_all_suppressed_and_holdout_rows_are_estimated(spark, data_dir):
    expected_sql = f"""SELECT cbsa_code, year, quarter, agglvl_code, own_code, industry_code,
                        coalesce(disclosure_code = 'N', false) AS withheld,
                        if(withheld, NULL, total_qtrly_wages) AS actual
                 FROM ({load_sql("first_series_rows")})
                 WHERE agglvl_code IN (44, 48) AND (withheld OR year = 2024 AND actual > 0)"""
    rows = queries.suppressed_wage_estimates(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(data_dir).sql(expected_sql).fetchall(),
    )
    assert all(0 <= row.estimated_wages < np.inf for row in rows)


def test_estimates_scale_with_establishments_and_ignore_holdout_wages(spark):
    def make_row(code, year, wages, estabs, disclosure=None):
        return wage_row(
            code,
            year,
            1,
            wages,
            level=48,
            industry="111110",
            disclosure=disclosure,
            estabs=estabs,
        )

    rows = [
        make_row(1, 2022, 1000, 10),
        make_row(1, 2023, 0, 20, "N"),
        make_row(1, 2024, 77777, 30),
        make_row(1, 2025, 0, None, "N"),
    ]
    estimates_df = withheld.estimate_withheld(
        table(spark, "wage_rows", [*rows, make_row(2, 2023, 0, 5, "N")]), 2024
    )
    expected = [
        (1, 2023, 2000.0),
        (1, 2024, 3000.0),
        (1, 2025, 3000.0),
        (2, 2023, 500.0),
    ]
    assert_same_rows(
        rows_of(estimates_df, "cbsa_code", "year", "estimated_wages"), expected
    )


def test_break_detection_finds_level_shifts_and_ignores_seasonality_trends_spikes_and_gaps(
    spark,
):
    rng = np.random.default_rng(4)
    month_idx = np.arange(132)

    def make_noisy_series(level):
        return list(
            level
            * (1 + 0.4 * np.sin(month_idx * np.pi / 6))
            * rng.lognormal(0, 0.08, 132)
        )

    series = {
        1: make_noisy_series(np.where(month_idx < 62, 100, 220)),
        2: make_noisy_series(
            np.select([month_idx < 36, month_idx < 90], [400, 150], 450)
        ),
        3: make_noisy_series(200),
        4: make_noisy_series(50 * 1.02**month_idx),
        5: make_noisy_series(np.where(month_idx % 40 == 7, 3000, 200)),
        6: make_noisy_series(200)[:48] + [None] * 24 + make_noisy_series(200)[72:],
        7: make_noisy_series(np.where(month_idx // 12 == 5, 0, 200)),
        8: [0] * 132,
        9: [None] * 132,
    }
    detected = rows_of(breaks.detect_regime_breaks(monthly_series(spark, series)))
    assert [row[:4] for row in detected] == [
        (1, 2019, 3, "up"),
        (2, 2017, 1, "down"),
        (2, 2021, 7, "up"),
    ]
    np.testing.assert_allclose(
        [row[4:6] for row in detected], [(100, 220), (400, 150), (150, 450)], rtol=0.12
    )


def test_detects_level_shifts_injected_into_realistic_series(spark):
    monthly_df = metrics.monthly_permits(spark, get_dataset_path("sf0.01"))
    shifted_df = monthly_df.withColumn(
        "total_permits",
        F.expr("total_permits DIV IF(year >= 2017 + code DIV 10 % 6, 3, 1)"),
    )
    matched_df = breaks.detect_regime_breaks(shifted_df).where(
        "abs((year - 2017 - code DIV 10 % 6) * 12 + month - 1) <= 3"
    )
    assert matched_df.count() >= 48
    assert breaks.detect_regime_breaks(monthly_df).count() <= 12


def test_approx_pay_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    wages_by_group = defaultdict(list)
    disclosed_sql = """SELECT data_year, agglvl_code, own_code, avg_wkly_wage FROM wage_rows
                   WHERE agglvl_code + own_code IS NOT NULL AND avg_wkly_wage > 0
                     AND disclosure_code IS DISTINCT FROM 'N'"""
    for *key, wage in connect_duckdb(data_dir).sql(disclosed_sql).fetchall():
        wages_by_group[tuple(key)].append(wage)
    rows = analytics.approx_pay_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.row_count for row in rows} == {
        key: len(wages) for key, wages in wages_by_group.items()
    }
    for row, percent in itertools.product(rows, (10, 50, 90, 99)):
        ranks = (
            np.flatnonzero(np.sort(wages_by_group[row[:3]]) == row[f"p{percent}"]) + 1
        )
        assert (
            np.abs(ranks - percent / 100 * row.row_count).min()
            <= 0.003 * row.row_count + 1
        )


def test_approx_series_counts_are_within_three_percent(spark, data_dir):
    expected_sql = """SELECT agglvl_code, coalesce(data_year::VARCHAR, 'all'), count(*), count(DISTINCT cbsa_code),
                      count(DISTINCT industry_code), count(DISTINCT (cbsa_code, own_code, industry_code))
               FROM wage_rows WHERE agglvl_code + own_code IS NOT NULL AND industry_code IS NOT NULL
               GROUP BY agglvl_code, ROLLUP (data_year)"""
    rows = rows_of(analytics.approx_series_counts(spark, data_dir))
    expected = sorted(connect_duckdb(data_dir).sql(expected_sql).fetchall())
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in rows], [row[3:] for row in expected], rtol=0.03
    )


def test_high_cardinality_series_counts_ignore_order_and_duplicates(spark):
    def estimate_counts(copies, stride):
        codes_df = spark.range(60_000 * copies, numPartitions=copies).selectExpr(
            f"id * {stride} % 60000 AS cbsa_code"
        )
        wages_df = codes_df.selectExpr(
            "*",
            "2020 AS year",
            "48 AS agglvl_code",
            "5 AS own_code",
            "'' AS industry_code",
        )
        return rows_of(
            profiles.estimate_series_counts(wages_df),
            "metro_count",
            "industry_count",
            "series_count",
        )

    assert estimate_counts(1, 1) == estimate_counts(3, 7)
    np.testing.assert_allclose(
        estimate_counts(1, 1), [(60_000, 1, 60_000)] * 2, rtol=0.03
    )
