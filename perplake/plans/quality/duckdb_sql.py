"""DuckDB SQL reference queries for the data quality audits."""

from perplake.plans.features.duckdb_sql import HOURLY_SETTLEMENTS, WIDER_PERIODS
from perplake.sources.duckdb_sql import (
    CANDLE_ENDPOINTS,
    CANDLE_ROWS,
    ENDPOINT_LIST,
    FINISHED_RECORDS,
    LANDED_PAGES,
    PAGED_ENDPOINTS,
    VALID_FETCH_PAGES,
    PERIOD_WIDTHS,
    SNAPSHOT_ROWS,
    STORED_ROWS,
    as_bigint,
    as_double,
    latest_records_sql,
    decode_records_sql,
    same_series,
)

SERIES_GAPS = f"""
    SELECT endpoint, symbol, period,
           lag(bucket) OVER (PARTITION BY endpoint, symbol, period ORDER BY bucket) + width
               AS gap_start,
           bucket - width AS gap_end, (bucket - gap_start) // width AS missing,
           endpoint IN {CANDLE_ENDPOINTS} OR gap_start >= 1706918400000 AS recoverable
    FROM (
        SELECT DISTINCT endpoint, symbol, period, width, time_ms // width * width AS bucket
        FROM ({STORED_ROWS}) JOIN {PERIOD_WIDTHS} USING (period)
    )
    QUALIFY missing > 0
"""

RETENTION_RISK = f"""
    SELECT endpoint, symbol, period, last_bucket, len(starts) AS pending,
           len([it FOR it IN starts IF it < 1709776800000 - 2592000000]) AS expired,
           ceil((pending - expired) / 500)::BIGINT AS runs_needed,
           last_bucket + width + 2592000000 AS deadline
    FROM (
        SELECT *, generate_series(last_bucket + width, 1709776800000, width) AS starts
        FROM (
            SELECT endpoint, symbol, period, width, max("timestamp" // width * width) AS last_bucket
            FROM ({SNAPSHOT_ROWS}) JOIN {PERIOD_WIDTHS} USING (period) GROUP BY ALL
        )
    )
"""

CURSOR_AUDIT = f"""
    SELECT coalesce(r.endpoint, c.endpoint) AS endpoint, coalesce(r.symbol, c.symbol) AS symbol,
           coalesce(r.period, c.period) AS period,
           CASE WHEN last_starttime IS NULL THEN 'no_cursor'
                WHEN max(time_ms) IS NULL THEN 'no_data'
                WHEN last_starttime = max(time_ms) THEN 'in_step'
                WHEN last_starttime < max(time_ms) THEN 'behind' ELSE 'ahead' END AS state,
           last_starttime, max(time_ms) AS last_time, count(time_ms) AS row_count,
           count(time_ms) FILTER (coalesce(time_ms > last_starttime, true)) AS rows_after_cursor
    FROM ({STORED_ROWS}) r FULL JOIN series_cursors c ON {same_series("r", "c")}
    GROUP BY 1, 2, 3, last_starttime
"""

FUNDING_SCHEDULE_AUDIT = f"""
    WITH steps AS (
        SELECT symbol, ts, lag(ts) OVER w AS previous_ts,
               greatest(fundingtime - ts, lag(fundingtime - ts) OVER w) AS drift,
               ts - previous_ts IS DISTINCT FROM previous_ts - lag(ts, 2) OVER w AS is_new
        FROM ({HOURLY_SETTLEMENTS}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)
        QUALIFY previous_ts IS NOT NULL
    )
    SELECT symbol, min(previous_ts) AS start_ts, max(ts) AS end_ts,
           max(ts - previous_ts) // 3600000 AS interval_hours, count(*) AS intervals,
           max(drift) AS max_drift_ms
    FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY symbol ORDER BY ts) AS stretch FROM steps)
    GROUP BY symbol, stretch
"""

PERIOD_CONSISTENCY = f"""
    SELECT c.symbol, c.period, c.open_time, f.period AS fine_period,
           coalesce(c.open = first(f.open ORDER BY f.open_time) AND c.high = max(f.high)
                    AND c.low = min(f.low) AND c.close = last(f.close ORDER BY f.open_time), false)
               AS prices_match,
           sum(f.volume) AS fine_volume,
           coalesce(abs(sum(f.volume) - c.volume) <= 1e-6 * abs(c.volume), false) AS volume_matches,
           coalesce(sum(f.num_trades) = c.num_trades, false) AS trades_match
    FROM klines f
    JOIN ({WIDER_PERIODS}) p ON p.source_period = f.period AND f.open_time % source_width = 0
    JOIN klines c ON c.symbol = f.symbol AND c.period = p.period
        AND c.open_time = f.open_time // width * width
    GROUP BY c.symbol, c.period, c.open_time, f.period, c.open, c.high, c.low, c.close, c.volume,
             c.num_trades
    HAVING count(*) = max(width // source_width)
"""

MATRIX_COVERAGE = f"""
    WITH hours AS (
        SELECT symbol, time_ms // 3600000 * 3600000 AS ts, list(DISTINCT endpoint) AS feeds,
               count(DISTINCT endpoint) FILTER (endpoint <> 'fundingRate') = 6 AS whole,
               bool_or(endpoint = 'klines') AS traded
        FROM ({STORED_ROWS}) WHERE period = '1h' OR endpoint = 'fundingRate' GROUP BY ALL
    )
    SELECT symbol, count(*) FILTER (traded) AS kline_hours,
           count(*) FILTER (traded AND 'indexPriceKlines' NOT IN feeds) AS no_index,
           count(*) FILTER (traded AND 'openInterestHist' NOT IN feeds) AS no_open_interest,
           count(*) FILTER (traded AND 'globalLongShortAccountRatio' NOT IN feeds)
               AS no_global_ratio,
           count(*) FILTER (traded AND 'topLongShortAccountRatio' NOT IN feeds)
               AS no_top_account_ratio,
           count(*) FILTER (traded AND 'topLongShortPositionRatio' NOT IN feeds)
               AS no_top_position_ratio,
           count(*) FILTER (whole) AS matrix_hours, first_ts, last_ts,
           count(*) FILTER ('fundingRate' IN feeds AND NOT whole
                            AND ts BETWEEN first_ts AND last_ts)
               AS lost_settlements
    FROM (
        SELECT *, min(ts) FILTER (whole) OVER (PARTITION BY symbol) AS first_ts,
               max(ts) FILTER (whole) OVER (PARTITION BY symbol) AS last_ts
        FROM hours
    )
    GROUP BY symbol, first_ts, last_ts HAVING kline_hours > 0
"""


def _nullify_non_finite(source_sql: str, columns: str) -> str:
    replacements = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in columns.split()
    )
    return f"SELECT * REPLACE ({replacements}) FROM ({source_sql}) LEFT JOIN {PERIOD_WIDTHS} USING (period)"


_FINITE_CANDLES = _nullify_non_finite(
    CANDLE_ROWS,
    "open high low close volume quote_volume taker_buy_base taker_buy_quote",
)
_FINITE_SNAPSHOTS = _nullify_non_finite(
    SNAPSHOT_ROWS,
    "sumopeninterest sumopeninterestvalue longaccount longshortratio shortaccount",
)

CANDLE_VALIDATION = f"""
    SELECT * FROM (
        SELECT endpoint, symbol, period, open_time, unnest([
            if(list_count([open, high, low, close, close_time, volume, quote_volume, num_trades,
                           taker_buy_base, taker_buy_quote]) < if(endpoint = 'klines', 10, 5),
               'missing_value', NULL),
            if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'price_not_positive', NULL),
            if(high < open OR high < low OR high < close OR low > open OR low > close,
               'bad_range', NULL),
            if(width IS NULL, 'unknown_period', NULL),
            if(open_time % width <> 0 OR close_time <> open_time + width - 1, 'bad_time', NULL),
            if(least(num_trades, volume, quote_volume, taker_buy_base, taker_buy_quote) < 0,
               'negative_amount', NULL),
            if(taker_buy_base > volume OR taker_buy_quote > quote_volume,
               'taker_exceeds_volume', NULL)
        ]) AS rule
        FROM ({_FINITE_CANDLES})
    ) WHERE rule IS NOT NULL
"""

SNAPSHOT_VALIDATION = f"""
    SELECT * FROM (
        SELECT endpoint, symbol, period, "timestamp", unnest([
            if(list_count([sumopeninterest, sumopeninterestvalue, longaccount, longshortratio,
                           shortaccount]) < if(endpoint = 'openInterestHist', 2, 3),
               'missing_value', NULL),
            if(width IS NULL, 'unknown_period', NULL),
            if("timestamp" % width <> 0, 'off_grid', NULL),
            if(earlier // width = "timestamp" // width, 'extra_reading', NULL),
            if(sumopeninterest <= 0 OR sumopeninterestvalue <= 0, 'not_positive', NULL),
            if(least(longaccount, shortaccount) < 0 OR greatest(longaccount, shortaccount) > 1,
               'share_range', NULL),
            if(abs(longaccount + shortaccount - 1) > 0.00025, 'share_sum', NULL),
            if(abs(longshortratio * shortaccount - longaccount) > 0.00025, 'ratio_mismatch', NULL)
        ]) AS rule
        FROM (
            SELECT *, lag("timestamp") OVER (
                PARTITION BY endpoint, symbol, period ORDER BY "timestamp") AS earlier
            FROM ({_FINITE_SNAPSHOTS})
        )
    ) WHERE rule IS NOT NULL
"""

PAGE_CHAIN_AUDIT = f"""
    WITH good AS MATERIALIZED (FROM ({VALID_FETCH_PAGES}) WHERE endpoint IN {PAGED_ENDPOINTS}),
    chained AS (
        SELECT *, row_number() OVER w AS place, lag(last_time) OVER w + 1 AS expected_start
        FROM good
        LEFT JOIN (SELECT page_id, max(time_ms) AS last_time FROM ({decode_records_sql("FROM good")})
                   GROUP BY ALL) USING (page_id)
        WINDOW w AS (PARTITION BY run_id, endpoint, symbol, period ORDER BY page_no, page_id)
    )
    SELECT run_id, endpoint, symbol, period, count(*) AS page_count,
           sum(len(items))::BIGINT AS record_count, bool_and(page_no = place) AS numbered,
           bool_and(place = 1 OR coalesce(start_time = expected_start, false)) AS linked,
           arg_max(len(items), place) < if(endpoint = 'fundingRate', 1000, 1500) AS finished,
           numbered AND linked AND finished AS intact
    FROM chained GROUP BY run_id, endpoint, symbol, period
"""

_KLINE_COMPARISONS = ", ".join(
    f"{{field: '{name}', stored_value: k.{name}::DOUBLE, new_value: r.{name}::DOUBLE}}"
    for name in (
        "open high low close volume close_time quote_volume num_trades taker_buy_base "
        "taker_buy_quote"
    ).split()
)

KLINE_REVISIONS = f"""
    SELECT * FROM (
        SELECT k.symbol, k.period, open_time, unnest([{_KLINE_COMPARISONS}], recursive := true),
               page_id
        FROM klines k JOIN ({latest_records_sql(FINISHED_RECORDS)}) r
            ON endpoint = 'klines' AND r.symbol = k.symbol AND r.period = k.period
            AND time_ms = open_time
    ) WHERE stored_value IS DISTINCT FROM new_value
"""

COERCE_NUMERIC = f"""
    WITH records AS (
        SELECT *, count(*) OVER (PARTITION BY run_id, endpoint, symbol, period) AS total
        FROM (SELECT run_id, endpoint, symbol, period, unnest(items) AS record
              FROM ({VALID_FETCH_PAGES}))
        WHERE json_type(record) = 'OBJECT'
    ),
    counts AS (
        SELECT run_id, endpoint, symbol, period, field, total,
               count({as_double("text")}) AS numbers, count({as_bigint("text")}) AS integers,
               count(nullif(text, '')) AS present
        FROM (SELECT *, json_extract_string(record, '$."' || field || '"') AS text
              FROM (SELECT *, unnest(json_keys(record)) AS field FROM records))
        GROUP BY ALL
    )
    SELECT run_id, endpoint, symbol, period, field,
           CASE WHEN present > numbers THEN 'string' WHEN integers = total THEN 'bigint'
                ELSE 'double' END AS inferred_type,
           numbers, total - present AS absent, present - numbers AS bad
    FROM counts
"""

# Exact counts that the replay volume query approximates.
EXACT_REPLAY_VOLUME = f"""
    SELECT endpoint, day, count(*) AS delivered,
           count(DISTINCT (symbol, period, time_ms)) AS distinct_records
    FROM (SELECT *, epoch_ms(fetched_at)::DATE AS day FROM ({decode_records_sql(LANDED_PAGES)}))
    WHERE endpoint IN {ENDPOINT_LIST} AND time_ms IS NOT NULL
    GROUP BY GROUPING SETS ((endpoint, day), (endpoint))
"""
