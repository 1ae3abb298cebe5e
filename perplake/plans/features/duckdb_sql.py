"""DuckDB SQL equivalents of the feature jobs."""

from perplake.sources.duckdb_sql import (
    CANDLE_ROWS,
    PERIOD_WIDTHS,
    SNAPSHOT_ROWS,
    STORED_ROWS,
    records_after_cursor_sql,
    upsert_records_sql,
)

TAKER_RATIO = (
    "round(taker_buy_base / nullif(volume - taker_buy_base, 0) * 1e4) / 1e4 + 0.0"
)
BASIS_RATE = "round((close - index_close) / nullif(index_close, 0) * 1e6) / 1e6 + 0.0"

HOURLY_SETTLEMENTS = """
    SELECT symbol, fundingtime // 3600000 * 3600000 AS ts, fundingtime, fundingrate, markprice
    FROM funding_rate
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fundingtime) = 1
"""


def build_matrix_sql(rows_sql: str, periods: str, extra_columns: str = "") -> str:
    """Build the feature matrix query for the given periods from a union of all seven feeds."""
    return f"""
    WITH hourly AS MATERIALIZED (
        SELECT *, time_ms // 3600000 * 3600000 AS ts FROM ({rows_sql})
        WHERE period IN ({periods}) OR endpoint = 'fundingRate'
        QUALIFY row_number() OVER (PARTITION BY endpoint, symbol, period, ts ORDER BY time_ms) = 1
    )
    SELECT symbol, period, ts, open, high, low, close, volume, num_trades,
           {TAKER_RATIO} AS taker_ls_ratio, {BASIS_RATE} AS basis_rate, interest AS sumopeninterest,
           global_ls_acc_ratio, top_ls_acc_ratio, top_ls_pos_ratio,
           arg_max(rate, ts) OVER (PARTITION BY symbol, period ORDER BY ts) AS funding_rate {extra_columns}
    FROM (SELECT * FROM hourly WHERE endpoint = 'klines')
    JOIN (SELECT symbol, period, ts, close AS index_close
          FROM hourly WHERE endpoint = 'indexPriceKlines') USING (symbol, period, ts)
    JOIN (SELECT symbol, period, ts, sumopeninterest AS interest
          FROM hourly WHERE endpoint = 'openInterestHist') USING (symbol, period, ts)
    JOIN (SELECT symbol, period, ts, longshortratio AS global_ls_acc_ratio
          FROM hourly WHERE endpoint = 'globalLongShortAccountRatio') USING (symbol, period, ts)
    JOIN (SELECT symbol, period, ts, longshortratio AS top_ls_acc_ratio
          FROM hourly WHERE endpoint = 'topLongShortAccountRatio') USING (symbol, period, ts)
    JOIN (SELECT symbol, period, ts, longshortratio AS top_ls_pos_ratio
          FROM hourly WHERE endpoint = 'topLongShortPositionRatio') USING (symbol, period, ts)
    LEFT JOIN (SELECT symbol, ts, fundingrate AS rate
               FROM hourly WHERE endpoint = 'fundingRate') USING (symbol, ts)"""


def build_hourly_matrix_sql(rows_sql: str) -> str:
    return f"""SELECT * EXCLUDE (period) FROM ({build_matrix_sql(rows_sql, "'1h'")})"""


FEATURE_MATRIX = build_hourly_matrix_sql(STORED_ROWS)

FEATURE_MATRIX_COARSE_PERIODS = build_matrix_sql(STORED_ROWS, "'4h', '1d'")

_ROWS_WITH_HOURLY_CANDLES = f"""
    SELECT endpoint, symbol, period, open_time // 3600000 * 3600000 AS time_ms,
           first(open ORDER BY open_time) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY open_time) AS close, sum(volume) AS volume,
           sum(num_trades)::BIGINT AS num_trades, sum(taker_buy_base) AS taker_buy_base,
           count(*) AS bar_count
    FROM ({CANDLE_ROWS}) GROUP BY ALL
    UNION ALL BY NAME SELECT * FROM ({STORED_ROWS}) WHERE endpoint NOT LIKE '%lines'
"""

FEATURE_MATRIX_FINE_PERIODS = build_matrix_sql(
    _ROWS_WITH_HOURLY_CANDLES, "'5m', '15m'", ", bar_count"
)

# Keep this CTE materialized: DuckDB 2.0 returns incorrect as-of join matches if the inputs are inlined.
_NON_NULL_SETTLEMENTS_CTE = (
    f"f AS MATERIALIZED (FROM ({HOURLY_SETTLEMENTS}) WHERE fundingrate NOT NULL)"
)

FEATURE_MATRIX_ASOF = f"""
    WITH m AS MATERIALIZED ({FEATURE_MATRIX}), {_NON_NULL_SETTLEMENTS_CTE}
    SELECT m.* EXCLUDE (funding_rate), f.fundingrate AS funding_rate, f.ts AS funding_ts
    FROM m ASOF LEFT JOIN f ON m.symbol = f.symbol AND m.ts >= f.ts
"""

FEATURE_MATRIX_VIEW = f"""
    SELECT * FROM ({FEATURE_MATRIX}) WHERE ts >= 1709262000000 AND ts < 1709424000000
"""

FEATURE_MATRIX_REFRESH = f"""
    WITH earlier AS MATERIALIZED ({FEATURE_MATRIX}),
    later AS ({build_hourly_matrix_sql(upsert_records_sql(records_after_cursor_sql(86400000)))})
    SELECT changed.*, CASE WHEN earlier.ts IS NULL THEN 'insert' ELSE 'update' END AS change
    FROM (FROM later EXCEPT FROM earlier) changed
    LEFT JOIN earlier ON changed.symbol = earlier.symbol AND changed.ts = earlier.ts
"""

LATEST_FEATURES = f"""
    SELECT *, (max(ts) OVER () - ts) // 3600000 AS hours_behind FROM ({FEATURE_MATRIX})
    QUALIFY ts = max(ts) OVER (PARTITION BY symbol)
"""

BASIS_AND_TAKER_HISTORY = f"""
    SELECT symbol, period, open_time, close, index_close,
           {BASIS_RATE} AS basis_rate, {TAKER_RATIO} AS taker_ls_ratio
    FROM klines
    LEFT JOIN (SELECT symbol, period, open_time, close AS index_close FROM index_price_klines)
        USING (symbol, period, open_time)
"""

FUNDING_ASOF = f"""
    WITH {_NON_NULL_SETTLEMENTS_CTE}
    SELECT k.symbol, period, open_time, f.ts AS funding_ts, fundingrate AS funding_rate, markprice,
           open_time - f.ts AS age_ms
    FROM klines k ASOF LEFT JOIN f ON k.symbol = f.symbol AND k.open_time >= f.ts
"""


def _snapshot_asof_join_sql(table: str, column: str, alias: str) -> str:
    return f"""
    ASOF LEFT JOIN (
        SELECT symbol, "timestamp" // 3600000 * 3600000 AS ts,
               first({column} ORDER BY "timestamp") AS reading
        FROM {table} WHERE period = '1h' GROUP BY ALL HAVING reading IS NOT NULL
    ) {alias} ON k.symbol = {alias}.symbol AND k.ts >= {alias}.ts"""


FORWARD_FILL_SNAPSHOTS = f"""
    SELECT k.symbol, k.ts, o.reading AS sumopeninterest, g.reading AS global_ls_acc_ratio,
           a.reading AS top_ls_acc_ratio, p.reading AS top_ls_pos_ratio,
           (k.ts - least(o.ts, g.ts, a.ts, p.ts)) // 3600000 AS max_age_hours
    FROM (SELECT DISTINCT symbol, open_time // 3600000 * 3600000 AS ts
          FROM klines WHERE period = '1h') k
    {_snapshot_asof_join_sql("open_interest", "sumopeninterest", "o")}
    {_snapshot_asof_join_sql("global_ls_account_ratio", "longshortratio", "g")}
    {_snapshot_asof_join_sql("top_ls_account_ratio", "longshortratio", "a")}
    {_snapshot_asof_join_sql("top_ls_position_ratio", "longshortratio", "p")}
"""

PRICED_TRADES = """
    SELECT DISTINCT ON (trade_id) * FROM trades
    WHERE isfinite(price) AND price > 0 AND isfinite(qty) AND qty > 0
"""

PERIOD_BARS = f"""
    SELECT symbol, period, trade_time // width * width AS open_time,
           first(price ORDER BY trade_time, trade_id) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY trade_time, trade_id) AS close,
           sum(qty) AS volume, trade_time // width * width + width - 1 AS close_time,
           sum(price * qty) AS quote_volume, count(*) AS num_trades,
           coalesce(sum(qty) FILTER (NOT is_buyer_maker), 0) AS taker_buy_base,
           coalesce(sum(price * qty) FILTER (NOT is_buyer_maker), 0) AS taker_buy_quote
    FROM ({PRICED_TRADES}), {PERIOD_WIDTHS}
    GROUP BY ALL
"""

WIDER_PERIODS = f"""
    SELECT a.period AS source_period, a.width AS source_width, b.period, b.width
    FROM (FROM {PERIOD_WIDTHS}) a JOIN (FROM {PERIOD_WIDTHS}) b ON a.width < b.width
"""

RESAMPLE_BARS = f"""
    SELECT endpoint, symbol, source_period, period, t // width * width AS open_time,
           first(open ORDER BY t) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY t) AS close, sum(volume) AS volume,
           t // width * width + width - 1 AS close_time, sum(quote_volume) AS quote_volume,
           sum(num_trades)::BIGINT AS num_trades, sum(taker_buy_base) AS taker_buy_base,
           sum(taker_buy_quote) AS taker_buy_quote, count(*) AS bar_count,
           count(*) = max(width // source_width) AS complete
    FROM (SELECT * RENAME (period AS source_period, open_time AS t) FROM ({CANDLE_ROWS}))
    JOIN ({WIDER_PERIODS}) USING (source_period)
    GROUP BY ALL
"""

RESAMPLE_SNAPSHOTS = f"""
    SELECT endpoint, symbol, source_period, period, t // width * width AS "timestamp",
           t AS source_time, sumopeninterest, sumopeninterestvalue, cmccirculatingsupply,
           longaccount, longshortratio, shortaccount
    FROM (SELECT * RENAME (period AS source_period, "timestamp" AS t) FROM ({SNAPSHOT_ROWS}))
    JOIN ({WIDER_PERIODS}) USING (source_period)
    QUALIFY t = min(t) OVER (PARTITION BY endpoint, symbol, source_period, period, t // width)
"""

FEATURE_MATRIX_RANGE = FEATURE_MATRIX_VIEW
