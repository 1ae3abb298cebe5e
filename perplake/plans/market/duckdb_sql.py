"""DuckDB SQL equivalents of the market analytics queries."""

from perplake.plans.features.duckdb_sql import FEATURE_MATRIX, HOURLY_SETTLEMENTS

_RATIOS = "taker_ls_ratio basis_rate global_ls_acc_ratio top_ls_acc_ratio top_ls_pos_ratio funding_rate"


def all_positive_sql(*columns: str) -> str:
    return " AND ".join(f"isfinite({column}) AND {column} > 0" for column in columns)


def _unpivot_features_sql(features: str) -> str:
    structs = ", ".join(
        f"{{feature: '{name}', value: if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)}}"
        for name in features.split()
    )
    return f"SELECT symbol, ts, close, unnest([{structs}], recursive := true) FROM ({FEATURE_MATRIX})"


RATIO_VALUES = _unpivot_features_sql(_RATIOS)

HOURLY_RETURNS = f"""
    SELECT b.symbol, b.open_time AS ts, ln(b.close / a.close) AS log_return
    FROM klines a JOIN klines b ON a.symbol = b.symbol AND b.open_time = a.open_time + 3600000
    WHERE a.period = '1h' AND b.period = '1h' AND {all_positive_sql("a.close", "b.close")}
"""

HOURLY_BASIS = f"""
    SELECT symbol, open_time AS ts, (k.close - i.close) / i.close AS basis
    FROM klines k JOIN index_price_klines i USING (symbol, period, open_time)
    WHERE period = '1h' AND {all_positive_sql("k.close", "i.close")}
"""

ROLLING_VOLATILITY = f"""
    SELECT *, count(*) OVER d AS n_24h, sqrt(avg(log_return * log_return) OVER d) AS vol_24h,
           count(*) OVER w AS n_7d, sqrt(avg(log_return * log_return) OVER w) AS vol_7d
    FROM ({HOURLY_RETURNS})
    WINDOW d AS (PARTITION BY symbol ORDER BY ts RANGE 86399999 PRECEDING),
           w AS (PARTITION BY symbol ORDER BY ts RANGE 604799999 PRECEDING)
"""

EWMA_TREND = f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT symbol, period, open_time,
               row_number() OVER (PARTITION BY symbol, period ORDER BY open_time) AS bar_no, close
        FROM klines WHERE {all_positive_sql("close")}
    ),
    smoothed AS (
        SELECT *, close AS ema_fast, close AS ema_slow FROM bars WHERE bar_no = 1
        UNION ALL
        SELECT b.*, 2 / 13 * b.close + 11 / 13 * ema_fast, 2 / 27 * b.close + 25 / 27 * ema_slow
        FROM smoothed s
        JOIN bars b ON b.symbol = s.symbol AND b.period = s.period AND b.bar_no = s.bar_no + 1
    )
    SELECT * FROM smoothed
"""

MAX_DRAWDOWN = f"""
    WITH bars AS MATERIALIZED (
        SELECT symbol, period, open_time, close,
               count(*) OVER (PARTITION BY symbol, period) AS bars,
               max(close) OVER (PARTITION BY symbol, period ORDER BY open_time) AS peak,
               1 - close / peak AS depth
        FROM klines WHERE {all_positive_sql("close")}
    ),
    worst AS (
        SELECT * FROM bars
        QUALIFY row_number() OVER (PARTITION BY symbol, period ORDER BY depth DESC, open_time) = 1
    )
    SELECT symbol, period, w.bars, w.depth AS max_drawdown,
           min(b.open_time) FILTER (w.depth > 0 AND b.close = w.peak) AS peak_time,
           min(w.open_time) FILTER (w.depth > 0) AS trough_time,
           min(b.open_time) FILTER (w.depth > 0 AND b.open_time > w.open_time AND b.close >= w.peak)
               AS recovery_time
    FROM worst w JOIN bars b USING (symbol, period) GROUP BY ALL
"""

DAILY_TOP_MOVERS = f"""
    SELECT day, if(day_return > 0, 'gainer', 'loser') AS side,
           (row_number() OVER (PARTITION BY day, side
                               ORDER BY abs(day_return) DESC, symbol))::INTEGER AS rank,
           symbol, day_return, bars, quote_volume
    FROM (
        SELECT symbol, epoch_ms(open_time)::DATE AS day, count(*) AS bars,
               arg_max(close, open_time) / arg_min(open, open_time) - 1 AS day_return,
               sum(quote_volume) AS quote_volume
        FROM klines WHERE period = '1h' AND {all_positive_sql("open", "close")} GROUP BY ALL
    )
    WHERE day_return <> 0 QUALIFY rank <= 10
"""

CORRELATED_PAIRS = f"""
    WITH returns AS MATERIALIZED ({HOURLY_RETURNS})
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
           corr(a.log_return, b.log_return) AS correlation
    FROM returns a JOIN returns b ON a.ts = b.ts AND a.symbol < b.symbol
    GROUP BY ALL HAVING shared_hours >= 100 AND isfinite(correlation) AND correlation >= 0.6
"""

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({CORRELATED_PAIRS}),
    links AS (
        SELECT symbol_a AS a, symbol_b AS b FROM pairs
        UNION ALL SELECT symbol_b, symbol_a FROM pairs
    ),
    reach AS (
        SELECT DISTINCT symbol, symbol AS other FROM ({HOURLY_RETURNS})
        UNION SELECT symbol, b FROM reach JOIN links ON other = a
    )
    SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
"""

DAILY_FUNDING_CARRY = f"""
    SELECT symbol, day, settlements, round(paid, 10) AS carry,
           round(sum(paid) OVER (PARTITION BY symbol ORDER BY day), 10) AS cumulative_carry,
           carry * 365 AS annualised
    FROM (
        SELECT symbol, epoch_ms(ts)::DATE AS day, count(*) AS settlements, sum(fundingrate) AS paid
        FROM ({HOURLY_SETTLEMENTS}) WHERE isfinite(fundingrate) GROUP BY ALL
    )
"""

FUNDING_QUINTILE_RETURNS = f"""
    SELECT ts, quintile, count(*) AS symbols, min(fundingrate) AS min_rate,
           max(fundingrate) AS max_rate, avg(later_return) AS mean_return
    FROM (
        SELECT ts, fundingrate, b.open / a.open - 1 AS later_return,
               (5 * (row_number() OVER (PARTITION BY ts ORDER BY fundingrate, f.symbol) - 1)
                // count(*) OVER (PARTITION BY ts) + 1)::INTEGER AS quintile
        FROM ({HOURLY_SETTLEMENTS}) f
        JOIN klines a ON a.symbol = f.symbol AND a.period = '1h' AND a.open_time = ts
        JOIN klines b ON b.symbol = f.symbol AND b.period = '1h' AND b.open_time = ts + 28800000
        WHERE ts % 28800000 = 0 AND isfinite(fundingrate) AND {all_positive_sql("a.open", "b.open")}
    ) GROUP BY ALL
"""

BASIS_DISLOCATIONS = f"""
    SELECT *, (basis - avg(basis) OVER w) / stddev_samp(basis) OVER w AS z_score,
           count(*) OVER w AS history_count
    FROM ({HOURLY_BASIS})
    WINDOW w AS (PARTITION BY symbol ORDER BY ts RANGE BETWEEN 259200000 PRECEDING AND 1 PRECEDING)
    QUALIFY history_count >= 24 AND min(basis) OVER w < max(basis) OVER w AND abs(z_score) >= 3
"""

OPEN_INTEREST_BUILDUP = f"""
    WITH m AS MATERIALIZED (FROM ({FEATURE_MATRIX}) WHERE {all_positive_sql("close", "sumopeninterest")})
    SELECT b.symbol, epoch_ms(b.ts)::DATE AS day,
           CASE WHEN b.close = a.close OR b.sumopeninterest = a.sumopeninterest THEN 'flat'
                WHEN b.sumopeninterest > a.sumopeninterest
                THEN if(b.close > a.close, 'long_buildup', 'short_buildup')
                ELSE if(b.close > a.close, 'short_covering', 'long_unwinding') END AS kind,
           count(*) AS hours,
           sum(abs(b.sumopeninterest - a.sumopeninterest) * b.close) AS notional_moved
    FROM m a JOIN m b ON a.symbol = b.symbol AND b.ts = a.ts + 3600000 GROUP BY ALL
"""

POSITIONING_DIVERGENCE = f"""
    WITH sided AS (
        SELECT symbol, ts, close, global_ls_acc_ratio AS crowd, top_ls_pos_ratio AS top,
               CASE WHEN crowd > 1 AND top < 1 THEN 'crowd_long'
                    WHEN crowd < 1 AND top > 1 THEN 'crowd_short' END AS side
        FROM ({FEATURE_MATRIX}) WHERE isfinite(crowd) AND isfinite(top) AND side IS NOT NULL
    )
    SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, side, count(*) AS hours,
           first(close ORDER BY ts) AS start_close, last(close ORDER BY ts) AS end_close,
           max(abs(crowd - top)) AS widest_gap
    FROM (
        SELECT *, ts // 3600000 - row_number() OVER (PARTITION BY symbol, side ORDER BY ts) AS run
        FROM sided
    )
    GROUP BY symbol, side, run
"""

MARKET_OVERVIEW = f"""
    SELECT ts, count(*) AS symbols,
           count(*) FILTER (isfinite(open) AND isfinite(close) AND close > open) AS advancers,
           count(*) FILTER (isfinite(open) AND isfinite(close) AND close < open) AS decliners,
           sum(notional) AS open_notional, max(notional) / sum(notional) AS top_share,
           sum(notional * funding_rate) FILTER (isfinite(funding_rate))
               / sum(notional) FILTER (isfinite(funding_rate)) AS weighted_funding,
           median(basis_rate) FILTER (isfinite(basis_rate)) AS median_basis
    FROM (
        SELECT *, if({all_positive_sql("sumopeninterest", "close")}, sumopeninterest * close, NULL)
                      AS notional
        FROM ({FEATURE_MATRIX})
    ) GROUP BY ts
"""

FEATURE_PROFILE = f"""
    SELECT symbol, feature, count(*) AS row_count, count(*) - count(value) AS missing,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           stddev_samp(value) AS stddev_value
    FROM ({_unpivot_features_sql("open high low close volume num_trades sumopeninterest " + _RATIOS)})
    GROUP BY GROUPING SETS ((symbol, feature), (feature))
"""

FEATURE_RETURN_CORRELATION = f"""
    WITH cells AS MATERIALIZED ({RATIO_VALUES}), m AS MATERIALIZED ({FEATURE_MATRIX})
    SELECT symbol, feature, horizon_hours, count(*) AS observations,
           if(count(*) >= 3 AND min(value) < max(value) AND min(later) < max(later),
              corr(value, later), NULL) AS correlation
    FROM (
        SELECT a.symbol, feature, horizon_hours, value, ln(b.close / a.close) AS later
        FROM (SELECT *, unnest([1, 8, 24]) AS horizon_hours FROM cells) a
        JOIN m b ON a.symbol = b.symbol AND b.ts = a.ts + horizon_hours * 3600000
        WHERE value IS NOT NULL AND {all_positive_sql("a.close", "b.close")}
    )
    GROUP BY GROUPING SETS ((symbol, feature, horizon_hours), (feature, horizon_hours))
"""
