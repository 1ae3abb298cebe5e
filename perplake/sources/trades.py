"""Schema and cleaning for raw trades, which may be redelivered as exact duplicates."""

from pyspark.sql import DataFrame

from perplake.functions.numbers import is_positive

TRADE_SCHEMA = (
    "trade_id bigint, symbol string, trade_time bigint, price double, qty double, "
    "is_buyer_maker boolean, received_at bigint"
)


def clean_trades(trades_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated trades with a valid price and quantity, including any ``extra_cols``.

    Duplicates are exact, so ``distinct`` on the selected columns is equivalent to deduplicating
    by key, and runs as a hash aggregation with a map-side combine.
    """
    valid_df = trades_df.filter(is_positive("price", "qty"))
    return valid_df.select("trade_id", "symbol", "price", "qty", *extra_cols).distinct()
