"""Model queries over a data folder. ``model_path`` defaults to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perplake.feeds import FUNDING, INDEX_KLINES, KLINES
from perplake.folders import materialize, scratch_path
from perplake.functions.times import epoch_ms
from perplake.plans.features.matrix import (
    POSITIONING_FEATURES,
    RATIO_FEATURES,
    hourly_matrix,
)
from perplake.plans.features.serving import MATRIX_SCHEMA
from perplake.plans.market.carry import compute_hourly_basis
from perplake.plans.market.prices import compute_hourly_returns
from perplake.plans.models import anomalies, forecasts, per_symbol, structure
from perplake.plans.models.walk_forward import WALK_FORWARD_FEATURES, run_walk_forward
from perplake.sources.data_folder import DataFolder

TRAINING_CUTOFF_MS = epoch_ms("2024-03-01")


def robust_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta with a regression that is robust to price spikes."""
    return per_symbol.fit_market_betas(
        compute_hourly_returns(DataFolder(spark, data_dir).table(KLINES))
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast next-hour volatility."""
    return per_symbol.fit_garch(
        compute_hourly_returns(DataFolder(spark, data_dir).table(KLINES))
    )


def basis_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean-reversion half-life of each symbol's basis."""
    folder = DataFolder(spark, data_dir)
    hourly_basis = compute_hourly_basis(
        folder.table(KLINES), folder.table(INDEX_KLINES)
    )
    return per_symbol.fit_basis_reversion(hourly_basis)


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the six ratio features."""
    tables = DataFolder(spark, data_dir).tables()
    return structure.compute_principal_components(hourly_matrix(tables, RATIO_FEATURES))


def positioning_regimes(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Cluster symbol-hours into four regimes by global and top-trader positioning."""
    matrix = hourly_matrix(DataFolder(spark, data_dir).tables(), POSITIONING_FEATURES)
    points = materialize(structure.build_positioning_points(matrix))
    return structure.fit_regimes(points, model_path or scratch_path(spark, "centres"))


def walk_forward_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily out-of-sample performance of a linear next-hour return model."""
    return run_walk_forward(
        hourly_matrix(DataFolder(spark, data_dir).tables(), WALK_FORWARD_FEATURES)
    )


def anomalous_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's anomalous hours, such as squeezes or feed errors."""
    return anomalies.rank_anomalies(hourly_matrix(DataFolder(spark, data_dir).tables()))


def volatile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank squeezes and feed errors in a precomputed matrix of thinly traded contracts."""
    matrix = DataFolder(spark, data_dir).read("volatile_matrix", MATRIX_SCHEMA)
    return anomalies.rank_anomalies(matrix)


def direction_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff_ms: int = TRAINING_CUTOFF_MS,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that the next hour closes higher, for each hour from the cutoff on."""
    matrix = hourly_matrix(
        DataFolder(spark, data_dir).tables(), forecasts.DIRECTION_FEATURES
    )
    return _backtest(
        forecasts.DIRECTION_FORECASTER,
        forecasts.build_direction_samples(matrix),
        cutoff_ms,
        model_path,
    )


def range_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff_ms: int = TRAINING_CUTOFF_MS,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast the next hour's high-low range, for each hour from the cutoff on."""
    matrix = hourly_matrix(
        DataFolder(spark, data_dir).tables(), forecasts.RANGE_FEATURES
    )
    return _backtest(
        forecasts.RANGE_FORECASTER,
        forecasts.build_range_samples(matrix),
        cutoff_ms,
        model_path,
    )


def funding_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff_ms: int = TRAINING_CUTOFF_MS,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast the funding rate of each settlement from the cutoff on, using the preceding hours."""
    tables = DataFolder(spark, data_dir).tables()
    matrix = hourly_matrix(tables, forecasts.FUNDING_FEATURES)
    samples = forecasts.funding_cases(matrix, tables[FUNDING])
    return _backtest(forecasts.FUNDING_RATE_FORECASTER, samples, cutoff_ms, model_path)


def _backtest(
    forecaster: forecasts.Forecaster,
    samples: DataFrame,
    cutoff_ms: int,
    model_path: str | None,
) -> DataFrame:
    samples = materialize(samples)
    model_path = model_path or scratch_path(samples.sparkSession, "model")
    model = forecaster.train(samples, cutoff_ms, model_path)
    return forecaster.score(model, samples.filter(col("ts") >= cutoff_ms))
