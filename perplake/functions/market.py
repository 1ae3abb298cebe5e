"""Market formulas. Null operands and zero denominators return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import col, log, try_divide, when

from perplake.functions.columns import ColumnOrName, as_column
from perplake.functions.numbers import is_positive, round_scaled

TAKER_RATIO_DECIMALS = 4
BASIS_DECIMALS = 6


def taker_ratio(
    buy_volume: ColumnOrName = "taker_buy_base", volume: ColumnOrName = "volume"
) -> Column:
    """Return the rounded ratio of taker buy volume to taker sell volume."""
    buy_volume = as_column(buy_volume)
    return round_scaled(
        try_divide(buy_volume, as_column(volume) - buy_volume), TAKER_RATIO_DECIMALS
    )


def basis(
    close: ColumnOrName = "close", index_close: ColumnOrName = "index_close"
) -> Column:
    """Return the traded price's premium over the index, as a fraction of the index price."""
    index_close = as_column(index_close)
    return try_divide(as_column(close) - index_close, index_close)


def basis_rate(
    close: ColumnOrName = "close", index_close: ColumnOrName = "index_close"
) -> Column:
    """Return the basis rounded to the precision used for serving."""
    return round_scaled(basis(close, index_close), BASIS_DECIMALS)


def log_return(start_price: ColumnOrName, end_price: ColumnOrName) -> Column:
    """Compute the log return; null unless both prices are finite and positive."""
    return when(
        is_positive(start_price, end_price),
        log(as_column(end_price) / as_column(start_price)),
    )


def relative_range() -> Column:
    """Return a candle's high-low range as a fraction of its close; null for an invalid candle."""
    price_range = col("high") - col("low")
    return when(
        is_positive("high", "low", "close") & (price_range >= 0),
        price_range / col("close"),
    )
