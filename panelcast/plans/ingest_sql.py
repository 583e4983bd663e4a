"""DuckDB SQL for flattening landed responses and building panels from them."""

from panelcast.columns import CANDLE_VALUE_COLUMNS, DOLLAR_COLUMNS, TRADE_VALUE_COLUMNS
from panelcast.plans.panels_sql import build_daily_panel_sql, build_exact_time_panel_sql

_IS_OBJECT = (
    "CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"
)


def parse_number_sql(expr: str) -> str:
    """Build an expression that parses a string as a finite decimal number, yielding null if it is invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def valid_pages_sql(table: str) -> str:
    """Build a subquery for HTTP 200 pages whose payload is a JSON object, exposed as ``body``."""
    return (
        f"(SELECT *, if({_IS_OBJECT}, payload, NULL)::JSON AS body FROM {table} "
        f"WHERE http_status = 200 AND {_IS_OBJECT})"
    )


def _unnest_json_array_sql(relation: str, json_col: str, field: str, alias: str) -> str:
    items = f"json_extract({json_col}, '$.{field}[*]')"
    return (
        f"(SELECT COLUMNS(lambda c: c NOT IN ('payload', '{json_col}')), unnest({items}) AS {alias}, "
        f"(generate_subscripts({items}, 1) - 1)::INT AS {alias}_no FROM {relation})"
    )


def _parse_numeric_columns_sql(raw_exprs: dict[str, str]) -> str:
    values = ", ".join(
        f"{parse_number_sql(expr)} AS {name}" for name, expr in raw_exprs.items()
    )
    has_parse_error = " OR ".join(
        f"({expr} IS NOT NULL AND {name} IS NULL)" for name, expr in raw_exprs.items()
    )
    return f"{values}, ticker IS NULL OR ts IS NULL OR {has_parse_error} AS is_rejected"


def _parse_candles_sql(relation: str, market_no: str) -> str:
    price_exprs = {name: f"(candle ->> '$.price.{name}')" for name in DOLLAR_COLUMNS}
    return f"""
SELECT page_id, {market_no} AS market_no, candle_no, ticker,
       to_timestamp((candle ->> 'end_period_ts')::BIGINT) AS ts,
       {_parse_numeric_columns_sql({**price_exprs, "volume": "coalesce(candle ->> 'volume', '0')"})}
FROM {relation} WHERE json_type(candle, '$.price') = 'OBJECT'
"""


_MARKETS = _unnest_json_array_sql(
    valid_pages_sql("candle_pages"), "body", "markets", "market"
)
_MARKETS_WITH_TICKER = (
    f"(SELECT *, market ->> 'market_ticker' AS ticker FROM {_MARKETS})"
)
_BATCHED_CANDLES = _parse_candles_sql(
    _unnest_json_array_sql(_MARKETS_WITH_TICKER, "market", "candlesticks", "candle"),
    "market_no",
)
_SINGLE_TICKER_CANDLES = _parse_candles_sql(
    _unnest_json_array_sql(
        valid_pages_sql("ticker_pages"), "body", "candlesticks", "candle"
    ),
    "0",
)
_TRADES = rf"""
SELECT page_id, trade_no, (trade ->> 'trade_id')::BIGINT AS trade_id, ticker,
       CASE WHEN regexp_full_match(trade ->> 'created_time',
                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(trade ->> 'created_time' AS TIMESTAMPTZ) END AS ts,
       trade ->> 'taker_side' AS taker_side,
       {_parse_numeric_columns_sql({name: f"(trade ->> '{name}')" for name in TRADE_VALUE_COLUMNS})}
FROM {_unnest_json_array_sql(valid_pages_sql("trade_pages"), "body", "trades", "trade")}
"""


def _candle_versions_sql(candles_sql: str) -> str:
    return f"(SELECT *, [page_id, market_no, candle_no] AS candle_id FROM ({candles_sql}) WHERE NOT is_rejected)"


LANDED_CANDLES = _candle_versions_sql(_BATCHED_CANDLES)

LIST_SERIES_TICKERS_SQL = f"""
SELECT series_ticker, row_number() OVER (PARTITION BY series_ticker ORDER BY page_id, market_no) AS listing_no,
       page_id, market ->> 'ticker' AS ticker,
       row_number() OVER (PARTITION BY series_ticker, ticker ORDER BY page_id, market_no) = 1 AS is_first
FROM {_unnest_json_array_sql(valid_pages_sql("market_pages"), "body", "markets", "market")}
WHERE ticker IS NOT NULL
"""

FLATTEN_CANDLE_PAGES_SQL = f"""
SELECT * EXCLUDE (is_rejected), mean_dollars * 100 AS price FROM ({_BATCHED_CANDLES}) WHERE NOT is_rejected
"""

FLATTEN_TRADE_PAGES_SQL = (
    f"SELECT * EXCLUDE (is_rejected) FROM ({_TRADES}) WHERE NOT is_rejected"
)

FLATTEN_TICKER_PAGES_SQL = f"""
WITH latest AS (
    FROM {_candle_versions_sql(_SINGLE_TICKER_CANDLES)}
    QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY candle_id DESC) = 1),
filled AS (
    SELECT ticker, ts, volume,
           {", ".join(f"last_value({n} IGNORE NULLS) OVER w AS {n}" for n in DOLLAR_COLUMNS)},
           {" OR ".join(f"(latest.{n} IS NULL AND count(latest.{n}) OVER w > 0)" for n in DOLLAR_COLUMNS)}
               AS was_filled
    FROM latest WINDOW w AS (PARTITION BY ticker ORDER BY ts))
SELECT split_part(ticker, '-', 1) AS series_ticker, ticker, ts, {", ".join(CANDLE_VALUE_COLUMNS)},
       mean_dollars * 100 AS price, was_filled
FROM filled
"""


def _invalid_pages_sql(
    table: str, subject_col: str, records_sql: str | None = None
) -> str:
    rejected_count = f"(SELECT count(*) FROM ({records_sql}) r WHERE is_rejected AND r.page_id = p.page_id)"
    return f"""
SELECT '{table}' AS source_table, page_id, {subject_col} AS subject, http_status,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status != 200 THEN 'http_error' WHEN NOT {_IS_OBJECT} THEN 'malformed_payload'
            WHEN n > 0 THEN 'bad_records' END AS reason,
       if(reason = 'bad_records', n, NULL)::BIGINT AS n_rejected
FROM (SELECT *, {rejected_count if records_sql else 0} AS n FROM {table} p) WHERE reason IS NOT NULL
"""


PAGE_QUARANTINE_SQL = " UNION ALL ".join(
    [
        _invalid_pages_sql("market_pages", "series_ticker"),
        _invalid_pages_sql("candle_pages", "series_ticker", _BATCHED_CANDLES),
        _invalid_pages_sql("ticker_pages", "ticker", _SINGLE_TICKER_CANDLES),
        _invalid_pages_sql("trade_pages", "ticker", _TRADES),
    ]
)

SERIES_PANEL_FROM_PAGES_SQL = f"""
SELECT l.series_ticker, p.* EXCLUDE (series_ticker)
FROM ({LIST_SERIES_TICKERS_SQL}) l
JOIN ({build_daily_panel_sql(LANDED_CANDLES, f"({FLATTEN_TRADE_PAGES_SQL})")}) p ON p.ticker = l.ticker
WHERE is_first
"""

TICKER_PANEL_FROM_PAGES_SQL = build_exact_time_panel_sql(
    _candle_versions_sql(_SINGLE_TICKER_CANDLES), f"({FLATTEN_TRADE_PAGES_SQL})"
)
