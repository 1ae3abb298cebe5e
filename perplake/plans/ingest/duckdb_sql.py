"""DuckDB SQL equivalents of the ingestion jobs."""

from perplake.plans.features.duckdb_sql import build_hourly_matrix_sql
from perplake.plans.quality.duckdb_sql import SERIES_GAPS
from perplake.sources.duckdb_sql import (
    CANDLE_ENDPOINTS,
    ENDPOINT_LIST,
    FINISHED_RECORDS,
    IS_STORABLE,
    MAIN_VALUE,
    PAGED_ENDPOINTS,
    PAGES,
    VALID_FETCH_PAGES,
    PERIOD_WIDTHS,
    STORED_ROWS,
    as_bigint,
    as_double,
    latest_records_sql,
    records_after_cursor_sql,
    decode_records_sql,
    same_series,
    upsert_records_sql,
)

COLLECTOR_SYMBOLS = r"""
    SELECT DISTINCT collector_id, coalesce(period, '1h') AS period,
           regexp_replace(entry, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
               AS symbol
    FROM (SELECT *, unnest(string_split(symbols, ',')) AS entry FROM collector_configs)
    WHERE symbol <> ''
"""

_CONFIGURED_SERIES = f"""
    SELECT DISTINCT endpoint, symbol, CASE WHEN endpoint <> 'fundingRate' THEN period END AS period
    FROM (SELECT *, unnest({ENDPOINT_LIST}) AS endpoint FROM ({COLLECTOR_SYMBOLS}))
"""

SERIES_REQUESTS = f"""
    SELECT s.*, CASE WHEN last_starttime IS NULL THEN 'backfill' ELSE 'increment' END AS mode,
           coalesce(last_starttime + 1,
                    CASE WHEN s.endpoint IN {PAGED_ENDPOINTS} THEN 1567641600000 END) AS start_time,
           CASE WHEN s.endpoint IN {CANDLE_ENDPOINTS} THEN 1500
                WHEN s.endpoint = 'fundingRate' THEN 1000 ELSE 500 END AS page_size,
           CASE WHEN s.endpoint NOT IN {PAGED_ENDPOINTS} THEN 1 END AS max_pages
    FROM ({_CONFIGURED_SERIES}) s LEFT JOIN series_cursors c ON {same_series("s", "c")}
"""

FAILED_FETCH_GATE = f"""
    SELECT run_id, endpoint, symbol, period,
           CASE WHEN refused THEN 'fetch_failed' WHEN bad_pages > 0 THEN 'error'
                WHEN records = 0 THEN 'empty' ELSE 'ok' END AS verdict,
           page_count, bad_pages, if(bad_pages > 0, 0, records) AS records_passed,
           if(bad_pages > 0, records, 0) AS records_withheld
    FROM (
        SELECT run_id, endpoint, symbol, period, count(*) AS page_count,
               count(*) - count(items) AS bad_pages,
               coalesce(sum(len(items)), 0)::BIGINT AS records,
               bool_or(status <> 200 AND shape = 'OBJECT') AS refused
        FROM ({PAGES}) GROUP BY ALL
    )
"""

BAD_PAGE_REPORT = f"""
    SELECT run_id, endpoint, symbol, period, page_id, page_no, status,
           coalesce(status <> 200 AND shape = 'OBJECT', false) AS refused,
           coalesce(nullif(explanation, ''), nullif(error, ''), 'no message') AS message
    FROM ({PAGES}) WHERE items IS NULL
"""

RECORD_DISPOSITIONS = f"""
    SELECT page_id, position, endpoint, symbol, period, time_ms,
           coalesce(obstacle, if(row_number() OVER (
               PARTITION BY endpoint, symbol, period, time_ms, obstacle
               ORDER BY fetched_at DESC, page_id DESC, position DESC
           ) = 1, 'loaded', 'superseded')) AS disposition
    FROM (
        SELECT r.*,
               CASE WHEN time_ms IS NULL THEN 'no_time' WHEN NOT finished THEN 'unfinished'
                    WHEN coalesce(time_ms <= last_starttime,
                                  r.endpoint IN {PAGED_ENDPOINTS} AND time_ms < 1567641600000)
                    THEN 'before_start' END AS obstacle
        FROM ({decode_records_sql(VALID_FETCH_PAGES)}) r
        LEFT JOIN series_cursors c ON {same_series("r", "c")}
        WHERE r.endpoint IN {ENDPOINT_LIST}
    )
"""

_ROWS_AFTER_LOAD = upsert_records_sql(records_after_cursor_sql())

LOAD_KLINES = f"""
    SELECT symbol, period, time_ms AS open_time, open, high, low, close, volume, close_time,
           quote_volume, num_trades, taker_buy_base, taker_buy_quote
    FROM ({_ROWS_AFTER_LOAD}) WHERE endpoint = 'klines'
"""

LOAD_INDEX_KLINES = f"""
    SELECT symbol, period, time_ms AS open_time, open, high, low, close, close_time
    FROM ({_ROWS_AFTER_LOAD}) WHERE endpoint = 'indexPriceKlines'
"""

LOAD_FUNDING = f"""
    SELECT symbol, time_ms AS fundingtime, fundingrate, markprice
    FROM ({_ROWS_AFTER_LOAD}) WHERE endpoint = 'fundingRate'
"""

LOAD_OPEN_INTEREST = f"""
    SELECT symbol, period, time_ms AS "timestamp", sumopeninterest, sumopeninterestvalue,
           cmccirculatingsupply
    FROM ({_ROWS_AFTER_LOAD}) WHERE endpoint = 'openInterestHist'
"""

LOAD_LS_RATIOS = f"""
    SELECT endpoint, symbol, period, time_ms AS "timestamp", longaccount, longshortratio,
           shortaccount
    FROM ({_ROWS_AFTER_LOAD}) WHERE endpoint LIKE '%Ratio'
"""

_SINCE_LAUNCH = f"""
    SELECT * FROM ({FINISHED_RECORDS})
    WHERE endpoint NOT IN {PAGED_ENDPOINTS} OR time_ms >= 1567641600000
"""

COLD_START_BACKFILL = f"""
    SELECT endpoint, symbol, period, time_ms, {MAIN_VALUE} AS main_value,
           max(time_ms) OVER (PARTITION BY endpoint, symbol, period) AS last_starttime
    FROM ({latest_records_sql(_SINCE_LAUNCH)})
"""

LATE_DATA_REPLAY = f"""
    SELECT a.endpoint, a.symbol, a.period, a.time_ms, {MAIN_VALUE} AS main_value,
           CASE WHEN page_id IS NULL THEN 'kept' WHEN b.time_ms IS NULL THEN 'inserted'
                ELSE 'replaced' END AS action
    FROM ({upsert_records_sql(records_after_cursor_sql(86400000))}) a
    LEFT JOIN (SELECT endpoint, symbol, period, time_ms FROM ({STORED_ROWS})) b
        ON {same_series("a", "b")} AND a.time_ms = b.time_ms
"""

CURSOR_ADVANCE = f"""
    WITH moved AS (
        SELECT symbol, period, endpoint, max(time_ms) AS last_starttime,
               1709776800123 AS update_time, '2024-03-07T02:00:00.123000+00:00' AS update_time_utc
        FROM ({records_after_cursor_sql()}) GROUP BY symbol, period, endpoint
    )
    SELECT * FROM moved
    UNION ALL BY NAME SELECT c.* FROM series_cursors c ANTI JOIN moved m ON {same_series("c", "m")}
"""

RESUME_AFTER_CRASH = f"""
    SELECT s.*, last_starttime
    FROM (
        SELECT endpoint, symbol, period, count(*) AS total_rows,
               count(DISTINCT time_ms) AS distinct_times, max(time_ms) AS last_time,
               last({MAIN_VALUE} ORDER BY time_ms) AS last_value
        FROM ({_ROWS_AFTER_LOAD}) GROUP BY ALL
    ) s LEFT JOIN ({CURSOR_ADVANCE}) c ON {same_series("s", "c")}
"""

COLLECTED_RECORDS = f"""
    SELECT r.* FROM ({records_after_cursor_sql()}) r
    SEMI JOIN ({_CONFIGURED_SERIES}) s ON {same_series("r", "s")}
"""

COLLECT_AND_SERVE = build_hourly_matrix_sql(upsert_records_sql(COLLECTED_RECORDS))

# The run summary without its ``error`` column, whose messages cannot be reproduced in SQL.
RUN_OUTCOMES = f"""
    SELECT s.*, CASE WHEN n.rows > 0 THEN 'ok' ELSE coalesce(verdict, 'no_new_data') END AS status,
           coalesce(n.rows, 0) AS new_rows, coalesce(t.rows, 0) AS total_rows,
           coalesce(n.reach, c.last_starttime) AS last_starttime,
           coalesce(f.fetches, 0) AS failed_fetches
    FROM ({_CONFIGURED_SERIES}) s
    LEFT JOIN (
        SELECT endpoint, symbol, period, count(DISTINCT time_ms) AS rows, max(time_ms) AS reach
        FROM ({COLLECTED_RECORDS}) GROUP BY ALL
    ) n ON {same_series("s", "n")}
    LEFT JOIN (
        SELECT endpoint, symbol, period, count(*) AS rows
        FROM ({upsert_records_sql(COLLECTED_RECORDS)}) GROUP BY ALL
    ) t ON {same_series("s", "t")}
    LEFT JOIN (
        SELECT endpoint, symbol, period, count(*) AS fetches, arg_max(verdict, run_id) AS verdict
        FROM ({FAILED_FETCH_GATE}) WHERE bad_pages > 0 GROUP BY ALL
    ) f ON {same_series("s", "f")}
    LEFT JOIN series_cursors c ON {same_series("s", "c")}
"""

SCHEDULED_RUN_HISTORY = f"""
    WITH offered AS MATERIALIZED ({records_after_cursor_sql()}),
    stored AS MATERIALIZED (SELECT endpoint, symbol, period, time_ms FROM ({STORED_ROWS})),
    fetches AS (
        SELECT f.*, greatest(
            (SELECT max(last_starttime) FROM series_cursors c WHERE {same_series("c", "f")}),
            (SELECT max(time_ms) FROM offered o
             WHERE {same_series("o", "f")} AND o.run_id < f.run_id)
        ) AS cursor_before,
        (SELECT count(*) FROM stored s WHERE {same_series("s", "f")}) AS rows_before
        FROM ({FAILED_FETCH_GATE}) f WHERE {IS_STORABLE}
    ),
    loads AS (
        SELECT f.*, count(DISTINCT o.time_ms) AS new_rows, max(o.time_ms) AS reach,
               count(DISTINCT s.time_ms) AS replaced
        FROM fetches f
        LEFT JOIN offered o ON {same_series("o", "f")} AND o.run_id = f.run_id
            AND coalesce(o.time_ms > cursor_before, true)
        LEFT JOIN stored s ON {same_series("s", "o")} AND s.time_ms = o.time_ms
        GROUP BY ALL
    )
    SELECT run_id, endpoint, symbol, period,
           if(cursor_before IS NULL, 'backfill', 'increment') AS mode,
           CASE WHEN bad_pages > 0 THEN verdict WHEN new_rows > 0 THEN 'ok'
                ELSE 'no_new_data' END AS status,
           new_rows,
           (rows_before + sum(new_rows - replaced) OVER (
               PARTITION BY endpoint, symbol, period ORDER BY run_id))::BIGINT AS total_rows,
           coalesce(reach, cursor_before) AS last_starttime
    FROM loads
"""

CUSTOM_FEED_LOAD = f"""
    WITH records AS (
        SELECT *, {as_bigint("json_extract_string(record, '$.bucketTime')")} AS time_ms
        FROM (
            SELECT * EXCLUDE (items), unnest(items) AS record,
                   generate_subscripts(items, 1) AS position
            FROM (
                SELECT *, min(fetched_at) OVER (PARTITION BY run_id, symbol, period)
                              < 1709683200000 AS in_first_run
                FROM ({VALID_FETCH_PAGES}) WHERE endpoint = 'liquidationTotals'
            )
        )
        WHERE time_ms IS NOT NULL
        QUALIFY in_first_run OR coalesce(
            time_ms > max(time_ms) FILTER (in_first_run) OVER (PARTITION BY symbol, period), true)
    )
    SELECT symbol, period, time_ms AS buckettime,
           {as_double("json_extract_string(record, '$.longQty')")} AS longqty,
           {as_double("json_extract_string(record, '$.shortQty')")} AS shortqty,
           {as_bigint("json_extract_string(record, '$.orderCount')")} AS ordercount
    FROM ({latest_records_sql("FROM records")})
"""

GAP_REFETCH_REQUESTS = f"""
    WITH gaps AS MATERIALIZED (
        SELECT *, width * if(endpoint IN {CANDLE_ENDPOINTS}, 1500, 500) AS span
        FROM ({SERIES_GAPS}) JOIN {PERIOD_WIDTHS} USING (period) WHERE recoverable
    ),
    requests AS MATERIALIZED (
        SELECT endpoint, symbol, period, width, start_time,
               least(start_time + span, gap_end + width) - 1 AS end_time,
               row_number() OVER () AS page_id, 0 AS run_id, 1709510400000 AS fetched_at
        FROM (SELECT *, unnest(generate_series(gap_start, gap_end, span)) AS start_time FROM gaps)
    ),
    replies AS MATERIALIZED (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
        FROM (
            SELECT q.*, concat('[', string_agg(record, ',' ORDER BY time_ms), ']') AS body
            FROM requests q LEFT JOIN exchange_records e
                ON {same_series("q", "e")} AND time_ms BETWEEN start_time AND end_time
            GROUP BY ALL
        )
    ),
    in_range AS MATERIALIZED (
        SELECT r.*, width FROM ({decode_records_sql("FROM replies")}) r JOIN requests USING (page_id)
        WHERE finished AND time_ms BETWEEN start_time AND end_time
    ),
    gains AS MATERIALIZED (
        SELECT page_id, count(*) AS gained, count(DISTINCT time_ms // width) AS filled,
               last({MAIN_VALUE} ORDER BY time_ms) AS last_value
        FROM ({latest_records_sql("FROM in_range")}) GROUP BY page_id
    )
    SELECT q.endpoint, q.symbol, q.period, start_time, end_time,
           (end_time + 1 - start_time) // width AS buckets,
           CASE WHEN items IS NULL THEN 'error' WHEN gained > 0 THEN 'ok' ELSE 'no_new_data' END
               AS status,
           coalesce(gained, 0) AS new_rows, buckets - coalesce(filled, 0) AS still_missing,
           last_value,
           s.rows + sum(new_rows) OVER (PARTITION BY q.endpoint, q.symbol, q.period)::BIGINT
               AS total_rows,
           last_starttime
    FROM replies q LEFT JOIN gains USING (page_id)
    JOIN (
        SELECT endpoint, symbol, period, count(*) AS rows FROM ({STORED_ROWS}) GROUP BY ALL
    ) s ON {same_series("q", "s")}
    LEFT JOIN series_cursors c ON {same_series("q", "c")}
"""
