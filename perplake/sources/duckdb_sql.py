"""DuckDB SQL fragments over a data folder's tables, shared by the other ``duckdb_sql`` modules.

They reimplement the logic in plain SQL and import nothing from the library, so that tests can
compare each result against an independent reference implementation.
"""

PERIOD_WIDTHS = """
    (VALUES ('5m', 300000::BIGINT), ('15m', 900000), ('1h', 3600000), ('4h', 14400000),
            ('1d', 86400000)) AS widths(period, width)
"""

CANDLE_ROWS = """
    SELECT 'klines' AS endpoint, * FROM klines
    UNION ALL BY NAME SELECT 'indexPriceKlines' AS endpoint, * FROM index_price_klines
"""

SNAPSHOT_ROWS = """
    SELECT 'openInterestHist' AS endpoint, * FROM open_interest
    UNION ALL BY NAME
    SELECT 'globalLongShortAccountRatio' AS endpoint, * FROM global_ls_account_ratio
    UNION ALL BY NAME SELECT 'topLongShortAccountRatio' AS endpoint, * FROM top_ls_account_ratio
    UNION ALL BY NAME SELECT 'topLongShortPositionRatio' AS endpoint, * FROM top_ls_position_ratio
"""

MAIN_VALUE = "coalesce(close, fundingrate, sumopeninterest, longshortratio)"

TABLE_NAME = """
    CASE endpoint WHEN 'klines' THEN 'klines' WHEN 'indexPriceKlines' THEN 'index_price_klines'
         WHEN 'fundingRate' THEN 'funding_rate' WHEN 'openInterestHist' THEN 'open_interest'
         WHEN 'globalLongShortAccountRatio' THEN 'global_ls_account_ratio'
         WHEN 'topLongShortAccountRatio' THEN 'top_ls_account_ratio'
         ELSE 'top_ls_position_ratio' END
"""

STORED_ROWS = f"""
    SELECT * RENAME (open_time AS time_ms) FROM ({CANDLE_ROWS})
    UNION ALL BY NAME SELECT * RENAME ("timestamp" AS time_ms) FROM ({SNAPSHOT_ROWS})
    UNION ALL BY NAME
    SELECT 'fundingRate' AS endpoint, * RENAME (fundingtime AS time_ms) FROM funding_rate
"""

CANDLE_ENDPOINTS = "('klines', 'indexPriceKlines')"
PAGED_ENDPOINTS = "('klines', 'indexPriceKlines', 'fundingRate')"
ENDPOINT_LIST = """[
    'klines', 'indexPriceKlines', 'fundingRate', 'openInterestHist', 'globalLongShortAccountRatio',
    'topLongShortAccountRatio', 'topLongShortPositionRatio'
]"""
IS_STORABLE = (
    f"endpoint IN {ENDPOINT_LIST} AND (period IS NULL) = (endpoint = 'fundingRate')"
)


def same_series(left: str, right: str) -> str:
    return (
        f"{left}.endpoint = {right}.endpoint AND {left}.symbol = {right}.symbol "
        f"AND {left}.period IS NOT DISTINCT FROM {right}.period"
    )


def as_double(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def as_bigint(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


def _json_array_element(index: int, endpoints: str = CANDLE_ENDPOINTS) -> str:
    return f"(CASE WHEN endpoint IN {endpoints} THEN json_extract_string(record, '$[{index}]') END)"


def _json_object_field(name: str, endpoint_pattern: str) -> str:
    value = f"json_extract_string(record, '$.{name}')"
    return f"(CASE WHEN endpoint LIKE '{endpoint_pattern}' THEN {value} END)"


# All landed pages; ``items`` is null for invalid pages.
LANDED_PAGES = """
    SELECT * EXCLUDE (body, doc), json_type(doc) AS shape,
           json_extract_string(doc, '$.msg') AS explanation,
           CASE WHEN status = 200 AND json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END
               AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_pages)
"""

PAGES = f"SELECT DISTINCT ON (page_id) * FROM ({LANDED_PAGES})"

VALID_FETCH_PAGES = f"""
    SELECT * FROM ({PAGES})
    QUALIFY bool_and(items IS NOT NULL) OVER (PARTITION BY run_id, endpoint, symbol, period)
"""


def decode_records_sql(pages_sql: str) -> str:
    """Build a query that decodes pages into records with the columns of all seven tables."""
    raw_time_sql = f"""coalesce({_json_array_element(0)}, {_json_object_field("fundingTime", "fundingRate")},
        {_json_object_field("timestamp", "openInterestHist")}, {_json_object_field("timestamp", "%Ratio")})"""
    return f"""
    SELECT page_id, run_id, endpoint, symbol, period, fetched_at, position,
           {as_bigint(raw_time_sql)} AS time_ms,
           {as_double(_json_array_element(1))} AS open, {as_double(_json_array_element(2))} AS high,
           {as_double(_json_array_element(3))} AS low, {as_double(_json_array_element(4))} AS close,
           {as_double(_json_array_element(5, "('klines')"))} AS volume,
           {as_bigint(_json_array_element(6))} AS close_time,
           {as_double(_json_array_element(7, "('klines')"))} AS quote_volume,
           {as_bigint(_json_array_element(8, "('klines')"))} AS num_trades,
           {as_double(_json_array_element(9, "('klines')"))} AS taker_buy_base,
           {as_double(_json_array_element(10, "('klines')"))} AS taker_buy_quote,
           {as_double(_json_object_field("fundingRate", "fundingRate"))} AS fundingrate,
           {as_double(_json_object_field("markPrice", "fundingRate"))} AS markprice,
           {as_double(_json_object_field("sumOpenInterest", "openInterestHist"))} AS sumopeninterest,
           {as_double(_json_object_field("sumOpenInterestValue", "openInterestHist"))} AS sumopeninterestvalue,
           {as_double(_json_object_field("CMCCirculatingSupply", "openInterestHist"))} AS cmccirculatingsupply,
           {as_double(_json_object_field("longAccount", "%Ratio"))} AS longaccount,
           {as_double(_json_object_field("longShortRatio", "%Ratio"))} AS longshortratio,
           {as_double(_json_object_field("shortAccount", "%Ratio"))} AS shortaccount,
           endpoint NOT IN {CANDLE_ENDPOINTS} OR coalesce(close_time <= fetched_at, false)
               AS finished
    FROM (
        SELECT * EXCLUDE (items), unnest(items) AS record,
               (generate_subscripts(items, 1) - 1)::INTEGER AS position
        FROM ({pages_sql})
    )"""


def latest_records_sql(records_sql: str) -> str:
    return f"""
    SELECT * FROM ({records_sql})
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, symbol, period, time_ms
        ORDER BY fetched_at DESC NULLS LAST, page_id DESC, position DESC
    ) = 1"""


def upsert_records_sql(records_sql: str) -> str:
    """Build a query for the stored rows after an upsert; ``page_id`` is null for untouched rows."""
    return latest_records_sql(
        f"SELECT * FROM ({records_sql}) UNION ALL BY NAME FROM ({STORED_ROWS})"
    )


FINISHED_RECORDS = f"""
    SELECT * FROM ({decode_records_sql(VALID_FETCH_PAGES)})
    WHERE {IS_STORABLE} AND finished AND time_ms IS NOT NULL
"""


def records_after_cursor_sql(lookback_ms: int = 0) -> str:
    return f"""
    SELECT r.* FROM ({FINISHED_RECORDS}) r
    LEFT JOIN series_cursors c ON {same_series("r", "c")}
    WHERE coalesce(
        time_ms > last_starttime - {lookback_ms},
        r.endpoint NOT IN {PAGED_ENDPOINTS} OR time_ms >= 1567641600000
    )"""
