"""DuckDB SQL equivalents of the lake jobs."""

from perplake.plans.ingest.duckdb_sql import COLLECTOR_SYMBOLS
from perplake.sources.duckdb_sql import (
    ENDPOINT_LIST,
    MAIN_VALUE,
    SNAPSHOT_ROWS,
    STORED_ROWS,
    TABLE_NAME,
    same_series,
)

PARTITIONED_SINK = f"""
    SELECT endpoint, symbol, period, count(*) AS row_count, min(time_ms) AS first_time,
           max(time_ms) AS last_time, last({MAIN_VALUE} ORDER BY time_ms) AS last_value,
           sum(CASE endpoint WHEN 'klines' THEN 10 WHEN 'indexPriceKlines' THEN 5
                             WHEN 'fundingRate' THEN 2 ELSE 3 END
               - list_count([open, high, low, close, volume, close_time, quote_volume, num_trades,
                             taker_buy_base, taker_buy_quote, fundingrate, markprice,
                             sumopeninterest, sumopeninterestvalue, cmccirculatingsupply,
                             longaccount, longshortratio, shortaccount]))::BIGINT AS null_cells
    FROM ({STORED_ROWS}) GROUP BY endpoint, symbol, period
"""

COMPACT_STORE = f"""
    SELECT s.* EXCLUDE (files_before, files_after), last_starttime, files_before, files_after
    FROM (
        SELECT endpoint, symbol, period, count(*) AS row_count, min(time_ms) AS first_time,
               max(time_ms) AS last_time, last({MAIN_VALUE} ORDER BY time_ms) AS last_value,
               count(DISTINCT (year, greatest(time_ms, 1709251199999) // 86400000)) AS files_before,
               count(DISTINCT year) AS files_after
        FROM (SELECT *, year(epoch_ms(time_ms)) AS year FROM ({STORED_ROWS}))
        GROUP BY endpoint, symbol, period
    ) s LEFT JOIN series_cursors c ON {same_series("s", "c")}
"""

EXTERNAL_TABLES = f"""
    SELECT {TABLE_NAME} AS table_name,
           symbol, strftime(epoch_ms(time_ms), '%Y-%m') AS month, count(*) AS row_count,
           count({MAIN_VALUE}) AS value_count, min({MAIN_VALUE}) AS min_value,
           max({MAIN_VALUE}) AS max_value
    FROM ({STORED_ROWS}) GROUP BY ALL
"""

SYMBOL_SCAN = f"""
    SELECT symbol, period, * EXCLUDE (symbol, period) FROM klines
    WHERE symbol IN (SELECT symbol FROM ({COLLECTOR_SYMBOLS}) WHERE period = '1h')
"""

SERIES_LIMIT = f"""
    SELECT endpoint, symbol, period, "timestamp",
           (row_number() OVER (PARTITION BY endpoint, symbol, period
                               ORDER BY "timestamp" DESC))::INTEGER AS recency,
           coalesce(sumopeninterest, longshortratio) AS main_value
    FROM ({SNAPSHOT_ROWS}) QUALIFY recency <= 500
"""

SERIES_LIMIT_FROM_START = f"""
    SELECT endpoint, symbol, period, "timestamp",
           (row_number() OVER (PARTITION BY endpoint, symbol, period
                               ORDER BY "timestamp"))::INTEGER AS position,
           coalesce(sumopeninterest, longshortratio) AS main_value
    FROM ({SNAPSHOT_ROWS}) WHERE "timestamp" >= 1706918400000 QUALIFY position <= 500
"""

IMPORT_CURSORS = rf"""
    SELECT object_key, parts.endpoint AS endpoint, parts.symbol AS symbol,
           nullif(parts.period, 'None') AS period,
           coalesce(json_type(doc, '$.last_startTime') IN ('BIGINT', 'UBIGINT'), false) AS readable,
           CASE WHEN readable THEN (doc ->> 'last_startTime')::BIGINT END AS last_starttime,
           CASE WHEN readable THEN try_cast(doc ->> 'update_time' AS BIGINT) END AS update_time,
           CASE WHEN readable THEN doc ->> 'update_time_UTC' END AS update_time_utc
    FROM (
        SELECT object_key,
               CASE WHEN json_valid(try(decode(content))) THEN try(decode(content)) END AS doc,
               regexp_extract(object_key, '^market-lake/_watermark/(.*)-(\w+)-period=(.*)\.json$',
                              ['symbol', 'endpoint', 'period']) AS parts
        FROM lake_objects
    )
    WHERE parts.endpoint IN {ENDPOINT_LIST}
"""
