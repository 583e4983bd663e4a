"""DuckDB SQL for the expected table contents after each maintenance job."""

from panelcast.columns import CANDLE_VALUE_COLUMNS, TRADE_VALUE_COLUMNS
from panelcast.plans.features_sql import build_feature_matrix_sql
from panelcast.plans.ingest_sql import FLATTEN_TRADE_PAGES_SQL, LANDED_CANDLES
from panelcast.plans.panels_sql import (
    DAILY_PANEL_SQL,
    build_latest_candles_sql,
    build_daily_panel_sql,
)

_IN_FIRST_LOAD = "received_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'"
_CANDLE_COLUMNS = "ticker, bar_date, ts, " + ", ".join(
    f"if(isnan({n}), NULL, {n}) AS {n}" for n in CANDLE_VALUE_COLUMNS
)
_TRADE_COLUMNS = "trade_id, ticker, ts, taker_side, " + ", ".join(
    f"if(isnan({n}), NULL, {n}) AS {n}" for n in TRADE_VALUE_COLUMNS
)

CANDLE_UPSERT_SQL = f"""
WITH kept AS ({build_latest_candles_sql("candles")}), landed AS ({build_latest_candles_sql(LANDED_CANDLES)})
SELECT {_CANDLE_COLUMNS}, 'kept' AS outcome FROM kept ANTI JOIN landed USING (ticker, bar_date)
UNION ALL SELECT {_CANDLE_COLUMNS}, 'replaced' FROM landed SEMI JOIN kept USING (ticker, bar_date)
UNION ALL SELECT {_CANDLE_COLUMNS}, 'inserted' FROM landed ANTI JOIN kept USING (ticker, bar_date)
"""

TRADE_MERGE_SQL = f"""
SELECT DISTINCT {_TRADE_COLUMNS}, 'stored' AS origin FROM trades
UNION ALL
SELECT {_TRADE_COLUMNS}, 'landed' FROM ({FLATTEN_TRADE_PAGES_SQL}) ANTI JOIN trades USING (trade_id)
WHERE trade_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY page_id, trade_no) = 1
"""

DAILY_PANEL_REFRESH_SQL = f"""
WITH arrivals AS (
    SELECT ticker, ts::DATE AS bar_date, bool_or(is_candle AND {_IN_FIRST_LOAD}) AS had_candle,
           bool_and({_IN_FIRST_LOAD}) AS is_untouched
    FROM (SELECT ticker, ts, received_at, true AS is_candle FROM candles
          UNION ALL SELECT ticker, ts, received_at, false FROM trades)
    GROUP BY 1, 2)
SELECT ticker, bar_date, price, volume, vol_yes, vol_no, vol_total,
       CASE WHEN NOT had_candle THEN 'inserted' WHEN is_untouched THEN 'kept' ELSE 'updated' END AS outcome
FROM ({DAILY_PANEL_SQL}) JOIN arrivals USING (ticker, bar_date)
"""

_FIRST_LOAD_PANEL = build_daily_panel_sql(
    f"(FROM candles WHERE {_IN_FIRST_LOAD})", f"(FROM trades WHERE {_IN_FIRST_LOAD})"
)

FEATURE_TABLE_REFRESH_SQL = f"""
SELECT later.* EXCLUDE (series_ticker), earlier.ticker IS NULL AS is_new
FROM ({build_feature_matrix_sql(DAILY_PANEL_SQL, 0)}) later
LEFT JOIN ({build_feature_matrix_sql(_FIRST_LOAD_PANEL, 0)}) earlier
    ON earlier.ticker = later.ticker AND earlier.bar_date = later.bar_date
"""
