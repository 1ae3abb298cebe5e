"""Entry points that run the market analytics queries against a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from perplake.feeds import FUNDING, INDEX_KLINES, KLINES
from perplake.plans.features.matrix import FEATURES, RATIO_FEATURES, hourly_matrix
from perplake.plans.market import (
    carry,
    comovement,
    distributions,
    positioning,
    prices,
    tape,
)
from perplake.sources.data_folder import DataFolder


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly log returns with their realised volatility over the trailing day and week."""
    return prices.compute_realised_volatility(DataFolder(spark, data_dir).table(KLINES))


def ewma_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fast and slow exponential moving averages for each candle series."""
    return prices.compute_ewma(DataFolder(spark, data_dir).table(KLINES))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum drawdown and its recovery time for each candle series."""
    return prices.compute_max_drawdowns(DataFolder(spark, data_dir).table(KLINES))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return prices.rank_top_movers(DataFolder(spark, data_dir).table(KLINES))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all symbol pairs with highly correlated hourly returns."""
    returns = prices.compute_hourly_returns(DataFolder(spark, data_dir).table(KLINES))
    return comovement.correlated_symbols(returns)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    return comovement.cluster_correlated_symbols(
        prices.compute_hourly_returns(DataFolder(spark, data_dir).table(KLINES))
    )


def daily_funding_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and cumulative funding paid by a long position in each symbol."""
    return carry.compute_daily_carry(DataFolder(spark, data_dir).table(FUNDING))


def funding_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns after each settlement, grouped by funding rate quintile."""
    folder = DataFolder(spark, data_dir)
    return carry.returns_by_funding_quintile(
        folder.table(FUNDING), folder.table(KLINES)
    )


def basis_dislocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a symbol's basis is an outlier by rolling z-score."""
    folder = DataFolder(spark, data_dir)
    return carry.detect_dislocations(
        carry.compute_hourly_basis(folder.table(KLINES), folder.table(INDEX_KLINES))
    )


def open_interest_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hours by price and open interest direction, and aggregate per symbol and day."""
    return positioning.compute_daily_buildup(
        _load_matrix(spark, data_dir, positioning.BUILDUP_FEATURES)
    )


def positioning_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes with opposing global and top-trader long/short bias."""
    matrix = _load_matrix(spark, data_dir, positioning.DIVERGENCE_FEATURES)
    return positioning.find_divergence_episodes(matrix)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly market-wide aggregates."""
    return positioning.compute_hourly_overview(
        _load_matrix(spark, data_dir, positioning.OVERVIEW_FEATURES)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each feature, per symbol and overall."""
    return distributions.profile_features(_load_matrix(spark, data_dir, FEATURES))


def feature_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ratio feature with forward returns at three horizons."""
    return distributions.compute_return_correlations(
        _load_matrix(spark, data_dir, ["close", *RATIO_FEATURES])
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles for each ratio feature."""
    return distributions.compute_daily_quantiles(
        _load_matrix(spark, data_dir, RATIO_FEATURES)
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate trade size quantiles per symbol."""
    return tape.estimate_trade_size_quantiles(DataFolder(spark, data_dir).trades())


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's most active symbols by approximate row count in the trade feed."""
    return tape.find_most_active_symbols(DataFolder(spark, data_dir).trades())


def _load_matrix(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    return hourly_matrix(DataFolder(spark, data_dir).tables(), features)
