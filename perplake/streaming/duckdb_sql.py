"""DuckDB SQL reference queries for the final results of the streaming jobs."""

from perplake.plans.features.duckdb_sql import (
    BASIS_RATE,
    PERIOD_BARS,
    build_hourly_matrix_sql,
)
from perplake.plans.ingest.duckdb_sql import COLLECTED_RECORDS
from perplake.sources.duckdb_sql import (
    FINISHED_RECORDS,
    MAIN_VALUE,
    PAGES,
    STORED_ROWS,
    TABLE_NAME,
    latest_records_sql,
    decode_records_sql,
    same_series,
    upsert_records_sql,
)

STREAM_INGEST = f"""
    SELECT endpoint, symbol, period, time_ms, {MAIN_VALUE} AS main_value, page_id
    FROM ({upsert_records_sql(FINISHED_RECORDS)})
"""

STREAM_FEATURE_MATRIX = build_hourly_matrix_sql(upsert_records_sql(FINISHED_RECORDS))

_IS_EARLY_RECORD = f"""EXISTS (
    FROM api_pages p
    WHERE p.run_id = r.run_id AND {same_series("p", "r")} AND p.fetched_at < 1709683200000
)"""


def _published_table_stats_sql(stage: int) -> str:
    return f"""
    SELECT {stage} AS stage, table_name, symbol, count(*) AS row_count, count(value) AS value_count,
           min(time_ms) AS first_time, max(time_ms) AS last_time
    FROM (
        SELECT {TABLE_NAME} AS table_name, symbol, time_ms, {MAIN_VALUE} AS value FROM stage{stage}
        UNION ALL
        SELECT unnest(['feature_matrix', 'feature_matrix_stored']), symbol, ts, funding_rate
        FROM ({build_hourly_matrix_sql(f"FROM stage{stage}")})
    ) GROUP BY ALL"""


TABLES_WITHOUT_UPKEEP = f"""
    WITH collected AS MATERIALIZED (FROM ({COLLECTED_RECORDS}) r WHERE {_IS_EARLY_RECORD}),
    streamed AS MATERIALIZED (FROM ({FINISHED_RECORDS}) r WHERE NOT {_IS_EARLY_RECORD}),
    stage1 AS MATERIALIZED (FROM ({STORED_ROWS}) WHERE time_ms < 1704067200000),
    stage2 AS MATERIALIZED ({STORED_ROWS}),
    stage3 AS MATERIALIZED ({upsert_records_sql("FROM collected")}),
    stage4 AS MATERIALIZED ({upsert_records_sql("FROM collected UNION ALL FROM streamed")})
    {" UNION ALL ".join(map(_published_table_stats_sql, range(1, 5)))}
"""

STREAM_SERIES_HEALTH = f"""
    SELECT endpoint, symbol, period, count(*) AS page_count, count(*) - count(items) AS bad_pages,
           count(*) FILTER (status = 429) AS rate_limited,
           max(fetched_at) FILTER (items IS NOT NULL) AS last_good_at,
           count(*) - coalesce(max(place) FILTER (items IS NOT NULL), 0) AS failure_streak,
           last(status ORDER BY place) AS last_status
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY endpoint, symbol, period ORDER BY fetched_at, page_id) AS place
        FROM ({PAGES})
    )
    GROUP BY endpoint, symbol, period
"""

STREAM_BASIS = f"""
    WITH candles AS MATERIALIZED (
        {latest_records_sql(f"FROM ({decode_records_sql(PAGES)}) WHERE finished AND time_ms IS NOT NULL")}
    )
    SELECT symbol, period, time_ms AS open_time, close, index_close, {BASIS_RATE} AS basis_rate
    FROM (FROM candles WHERE endpoint = 'klines')
    JOIN (SELECT symbol, period, time_ms, close AS index_close
          FROM candles WHERE endpoint = 'indexPriceKlines') USING (symbol, period, time_ms)
"""

STREAM_TRADE_BARS = (
    f"SELECT * EXCLUDE (period) FROM ({PERIOD_BARS}) WHERE period = '5m'"
)

STREAM_TAKER_RATIO = """
    SELECT symbol, (trade_time // 900000 - back) * 900000 AS window_start,
           coalesce(sum(qty) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
           coalesce(sum(qty) FILTER (is_buyer_maker), 0) AS sell_volume, count(*) AS num_trades,
           buy_volume / nullif(sell_volume, 0) AS taker_ls_ratio
    FROM (SELECT DISTINCT ON (trade_id) * FROM trades), range(4) AS steps(back)
    WHERE isfinite(qty) AND qty > 0 AND is_buyer_maker IS NOT NULL
    GROUP BY 1, 2
"""
