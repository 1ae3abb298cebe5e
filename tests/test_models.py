"""Model tests based on brute-force references, optimality conditions and held-out data."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from perplake.feeds import FUNDING
from perplake.functions.times import DAY_MS
from perplake.plans.features.duckdb_sql import FEATURE_MATRIX
from perplake.plans.features.matrix import (
    FEATURES,
    POSITIONING_FEATURES,
    RATIO_FEATURES,
)
from perplake.plans.features.serving import MATRIX_SCHEMA
from perplake.plans.market.duckdb_sql import HOURLY_RETURNS, all_positive_sql
from perplake.plans.models import duckdb_sql, forecasts, queries, structure
from perplake.plans.models.anomalies import rank_anomalies
from perplake.plans.models.queries import TRAINING_CUTOFF_MS
from perplake.sources.data_folder import DataFolder
from tests.builders import make_df, hour
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted_rows,
)

POINTS_SCHEMA = "symbol string, ts bigint, point array<double>"


def returns_by_symbol(data_dir, min_rows):
    returns = connect(data_dir).sql(
        f"""SELECT *, avg(log_return) OVER (PARTITION BY ts) AS market
            FROM ({HOURLY_RETURNS}) ORDER BY ts"""
    )
    return {
        symbol: pdf
        for symbol, pdf in returns.df().groupby("symbol")
        if len(pdf) >= min_rows
    }


def evaluate_garch(returns, omega, alpha, beta):
    variance, cost = np.mean(returns**2), 0.0
    for log_return in returns:
        cost += math.log(variance) + log_return**2 / variance
        variance = omega + alpha * log_return**2 + beta * variance
    return cost / len(returns), math.sqrt(variance)


def test_garch_fit_matches_reference_recursion_and_beats_grid_search(spark, data_dir):
    expected = returns_by_symbol(data_dir, 100)
    fits = queries.garch_volatility(spark, data_dir).collect()
    assert {fit.symbol: fit.n for fit in fits} == {
        symbol: len(pdf) for symbol, pdf in expected.items()
    }
    for fit in fits:
        returns = expected[fit.symbol].log_return.to_numpy()
        assert fit.omega > 0 and fit.alpha + fit.beta < 1
        reference = evaluate_garch(returns, fit.omega, fit.alpha, fit.beta)
        assert (fit.cost, fit.next_vol) == pytest.approx(reference, rel=1e-9)
        for alpha, beta in itertools.product(
            (0.02, 0.05, 0.1, 0.2), (0.5, 0.7, 0.85, 0.92)
        ):
            if alpha + beta < 1:
                omega = np.mean(returns**2) * (1 - alpha - beta)
                assert fit.cost <= evaluate_garch(returns, omega, alpha, beta)[0] + 1e-9


def test_market_betas_minimize_huber_loss(spark, data_dir):
    def huber_loss(residual):
        abs_residual = np.abs(residual)
        return np.where(
            abs_residual <= 0.01, abs_residual**2 / 2, 0.01 * (abs_residual - 0.005)
        ).mean()

    expected = returns_by_symbol(data_dir, 48)
    fits = queries.robust_market_beta(spark, data_dir).collect()
    assert {fit.symbol: fit.n for fit in fits} == {
        symbol: len(pdf) for symbol, pdf in expected.items()
    }
    for fit in fits:
        x = expected[fit.symbol].market.to_numpy()
        y = expected[fit.symbol].log_return.to_numpy()
        residual = y
        for _ in range(200):
            coefficients = np.polyfit(
                x, y, 1, w=np.maximum(np.abs(residual), 0.01) ** -0.5
            )
            residual = y - np.polyval(coefficients, x)
        assert fit.loss == pytest.approx(
            huber_loss(y - fit.alpha - fit.beta * x), rel=1e-10, abs=0
        )
        assert fit.loss == pytest.approx(huber_loss(residual), rel=1e-10, abs=0)


def test_components_are_orthonormal_eigenvectors_of_correlation_matrix(spark, data_dir):
    features_pdf = connect(data_dir).sql(FEATURE_MATRIX).df()[sorted(RATIO_FEATURES)]
    features_pdf = features_pdf[np.isfinite(features_pdf).all(axis=1)]
    components_pdf = queries.feature_components(spark, data_dir).toPandas()
    eigenvectors = components_pdf.pivot(
        index="feature", columns="component", values="loading"
    ).to_numpy()
    eigenvalues = components_pdf.groupby("component").eigenvalue.first()
    assert (
        set(components_pdf.n) == {len(features_pdf)}
        and eigenvalues.is_monotonic_decreasing
    )
    assert np.allclose(
        features_pdf.corr() @ eigenvectors,
        eigenvectors * eigenvalues.to_numpy(),
        atol=1e-9,
    )
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(6), atol=1e-9)


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 2.0)], [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)] * 9]
)
def test_pca_returns_no_components_when_a_feature_is_constant(spark, rows):
    assert structure.compute_principal_components(
        make_df(spark, "a double, b double", rows), "ab"
    ).isEmpty()


def test_regime_clustering_converges_and_saves_centroids(spark, data_dir, tmp_path):
    ratios_pdf = connect(data_dir).sql(FEATURE_MATRIX).df().set_index(["symbol", "ts"])
    ratios_pdf = ratios_pdf[list(POSITIONING_FEATURES)]
    points_pdf = np.log(
        ratios_pdf[(np.isfinite(ratios_pdf) & (ratios_pdf > 0)).all(axis=1)]
    ).sort_index()
    model_path = f"{tmp_path}/centres"
    regimes_pdf = queries.positioning_regimes(
        spark, data_dir, model_path=model_path
    ).toPandas()
    regimes_pdf = regimes_pdf.set_index(["symbol", "ts"]).sort_index()

    assert regimes_pdf.index.equals(points_pdf.index) and set(regimes_pdf.regime) == {
        0,
        1,
        2,
        3,
    }
    centroids = points_pdf.groupby(regimes_pdf.regime).mean().to_numpy()
    distances = np.linalg.norm(points_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        regimes_pdf.distance,
        distances[np.arange(len(regimes_pdf)), regimes_pdf.regime],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == regimes_pdf.regime).mean() >= 0.99
    centroids_df = make_df(
        spark,
        POINTS_SCHEMA,
        [("A", n, list(centroid)) for n, centroid in enumerate(centroids)],
    )
    assert [
        row.regime
        for row in structure.assign_regimes(centroids_df, model_path).collect()
    ] == [0, 1, 2, 3]


@pytest.mark.parametrize("different", [0, 1, 3, 4])
def test_few_distinct_points_each_get_their_own_regime(spark, tmp_path, different):
    values = [0.1] * 500 * bool(different) + [0.1 + n * 1e-4 for n in range(different)]
    points_df = make_df(
        spark, POINTS_SCHEMA, [("A", n, [value, 0.3]) for n, value in enumerate(values)]
    )
    assignments = structure.fit_regimes(points_df, f"{tmp_path}/centres").collect()
    assert {row.regime for row in assignments} == set(range(different))


def test_direction_classifier_beats_base_rate(spark, sample_dir):
    scored_pdf = queries.direction_classifier(spark, sample_dir).toPandas().dropna()
    baseline_brier_score = scored_pdf.outcome.var(ddof=0)
    assert (
        len(scored_pdf) >= 500
        and ((scored_pdf.p_up - scored_pdf.outcome) ** 2).mean() < baseline_brier_score
    )


@pytest.mark.parametrize(
    "query, actual, naive",
    [
        (queries.range_forecast, "next_range", "current_range"),
        (queries.funding_forecast, "actual_rate", "previous_rate"),
    ],
)
def test_forecasts_beat_last_value_baseline(spark, sample_dir, query, actual, naive):
    scored_pdf = query(spark, sample_dir).toPandas().dropna()
    mae = scored_pdf[["forecast", naive]].sub(scored_pdf[actual], axis=0).abs().mean()
    assert len(scored_pdf) >= 100 and mae["forecast"] < 0.95 * mae[naive]


def test_funding_forecast_tracks_symbol_with_persistently_high_rate(
    spark, sample_dir, tmp_path
):
    matrix_df = spark.createDataFrame(
        connect(sample_dir).sql(FEATURE_MATRIX).to_arrow_table()
    )
    shifted_rate = expr("fundingrate + if(symbol = '007', 0.0075, 0)")
    funding_df = (
        DataFolder(spark, sample_dir)
        .table(FUNDING)
        .withColumn("fundingrate", shifted_rate)
    )
    samples_df = forecasts.funding_cases(matrix_df, funding_df)
    model = forecasts.FUNDING_RATE_FORECASTER.train(
        samples_df, TRAINING_CUTOFF_MS, f"{tmp_path}/model"
    )
    holdout_df = samples_df.where(col("ts") >= TRAINING_CUTOFF_MS)
    scored_pdf = forecasts.FUNDING_RATE_FORECASTER.score(model, holdout_df).toPandas()
    mae = (
        scored_pdf[["forecast", "previous_rate"]]
        .sub(scored_pdf.actual_rate, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast < mae.previous_rate
    assert scored_pdf[scored_pdf.symbol == "007"].forecast.mean() == pytest.approx(
        0.0075, abs=0.001
    )


def test_range_forecast_supports_range_larger_than_price(spark, tmp_path):
    wide_candle = {"symbol": "A", "high": 4.0, "low": 1.0, "close": 1.0}
    samples_df = forecasts.build_range_samples(
        make_df(spark, MATRIX_SCHEMA, [wide_candle | {"ts": hour(0)}])
    )
    model = forecasts.RANGE_FORECASTER.train(samples_df, hour(0), f"{tmp_path}/model")
    assert forecasts.RANGE_FORECASTER.score(
        model, samples_df
    ).first().forecast == pytest.approx(3.0)


@pytest.mark.parametrize(
    "query, cases, prediction",
    [
        (queries.direction_classifier, duckdb_sql.DIRECTION_SAMPLES, "p_up"),
        (queries.range_forecast, duckdb_sql.RANGE_SAMPLES, "forecast"),
        (queries.funding_forecast, duckdb_sql.FUNDING_SAMPLES, "forecast"),
    ],
    ids=["direction", "range", "funding"],
)
def test_every_sample_has_finite_prediction(spark, odd_dir, query, cases, prediction):
    scored_df = query(spark, odd_dir)
    assert assert_matches_sql(scored_df.drop(prediction), cases, odd_dir) > 0
    assert np.isfinite(scored_df.toPandas()[prediction]).all()


@pytest.mark.parametrize(
    "forecaster, build",
    [
        (
            forecasts.DIRECTION_FORECASTER,
            lambda matrix_df, _funding_df: forecasts.build_direction_samples(matrix_df),
        ),
        (
            forecasts.RANGE_FORECASTER,
            lambda matrix_df, _funding_df: forecasts.build_range_samples(matrix_df),
        ),
        (forecasts.FUNDING_RATE_FORECASTER, forecasts.funding_cases),
    ],
    ids=["direction", "range", "funding"],
)
def test_saved_model_has_no_lookahead_bias(spark, odd_dir, tmp_path, forecaster, build):
    matrix_df = spark.createDataFrame(
        connect(odd_dir).sql(FEATURE_MATRIX).to_arrow_table()
    )
    funding_df = DataFolder(spark, odd_dir).table(FUNDING)
    scoring_cutoff_ms = TRAINING_CUTOFF_MS + DAY_MS

    def build_samples_before(end_ms):
        return build(
            matrix_df.where(col("ts") < end_ms),
            funding_df.where(col(FUNDING.time) < end_ms),
        )

    def collect_predictions(model, end_ms):
        scored_df = forecaster.score(
            model, build_samples_before(end_ms).where(col("ts") < scoring_cutoff_ms)
        )
        return collect_sorted_rows(
            scored_df.select("symbol", "ts", scored_df.columns[-1])
        )

    full_data_model = forecaster.train(
        build_samples_before(2**62), TRAINING_CUTOFF_MS, f"{tmp_path}/all"
    )
    forecaster.train(
        build_samples_before(TRAINING_CUTOFF_MS), TRAINING_CUTOFF_MS, f"{tmp_path}/past"
    )
    past_only_model = forecaster.load(f"{tmp_path}/past")
    assert_same_rows(
        collect_predictions(past_only_model, scoring_cutoff_ms),
        collect_predictions(full_data_model, 2**62),
        1e-6,
    )


def test_injected_anomalies_rank_first_and_are_classified(spark):
    rng = np.random.default_rng(8)
    rows = []
    for hour_index in range(400):
        noisy_features = {
            name: 100 * math.exp(rng.normal(0, 0.01)) for name in FEATURES
        }
        noisy_features |= {
            "high": 105 + rng.random(),
            "low": 95.0,
            "num_trades": int(rng.poisson(900)),
        }
        rows.append(noisy_features | {"symbol": "A", "ts": hour(hour_index)})
    rows[100] |= {"close": 130.0, "high": 131.0, "sumopeninterest": 97.0}
    rows[150] |= {"close": 75.0, "low": 74.0, "sumopeninterest": 97.0}
    rows[200] |= {"basis_rate": 150.0}
    rows[250] |= {"close": None}
    rows += [row | {"symbol": "NEW"} for row in rows[245:255]]

    ranked_df = rank_anomalies(make_df(spark, MATRIX_SCHEMA, rows))
    *anomalies, new_listing = ranked_df.orderBy("symbol", "rank").collect()
    assert (*new_listing[:2], new_listing.kind) == ("NEW", hour(250), "feed_fault")
    assert {(row.symbol, row.ts, row.kind) for row in anomalies} == {
        ("A", hour(100), "short_squeeze"),
        ("A", hour(150), "long_squeeze"),
        ("A", hour(200), "feed_fault"),
        ("A", hour(250), "feed_fault"),
    }
    assert [row.rank for row in anomalies] == [1, 2, 3, 4]
    assert [row.score for row in anomalies] == sorted(
        (row.score for row in anomalies), reverse=True
    )


def test_every_hour_with_invalid_price_is_flagged_as_feed_fault(spark, odd_dir):
    anomalies_pdf = (
        queries.anomalous_hours(spark, odd_dir).toPandas().sort_values("rank")
    )
    invalid_hours = connect(odd_dir).sql(
        f"SELECT symbol, ts FROM ({FEATURE_MATRIX}) WHERE ({all_positive_sql('close')}) IS NOT TRUE"
    )
    faults_pdf = anomalies_pdf[anomalies_pdf.kind == "feed_fault"]
    assert (
        set()
        < set(invalid_hours.fetchall())
        <= set(zip(faults_pdf.symbol, faults_pdf.ts, strict=True))
    )
    assert np.isfinite(anomalies_pdf.score).all()
    assert (
        anomalies_pdf["rank"] == anomalies_pdf.groupby("symbol").cumcount() + 1
    ).all()
