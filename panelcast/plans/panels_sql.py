"""DuckDB SQL for volumes, bars and panels. Assumes the session time zone is UTC."""

from panelcast.columns import CANDLE_VALUE_COLUMNS

HISTORY_WINDOW_SCAN_SQL = """
SELECT candle_id, split_part(ticker, '-', 1) AS series_ticker, ticker, ts, ts::DATE AS bar_date,
       if(isnan(mean_dollars), NULL, mean_dollars) * 100 AS price,
       coalesce(if(isnan(volume), NULL, volume), 0) AS volume
FROM candles
WHERE ts BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

TRADE_NOTIONAL_SQL = """
SELECT trade_id, ticker, ts::DATE AS bar_date, taker_side,
       if(isnan(paid), NULL, paid) AS notional
FROM (SELECT *, count_fp * if(taker_side = 'yes', yes_price_dollars, no_price_dollars) AS paid FROM trades)
"""


def build_side_volume_sql(trades: str) -> str:
    """Build a query that aggregates the ``trades`` relation into daily volume by taker side."""
    return f"""
SELECT ticker, ts::DATE AS bar_date, count(*) AS n_trades,
       coalesce(sum(on_yes) FILTER (taker_side = 'yes' AND NOT isnan(on_yes)), 0) AS vol_yes,
       coalesce(sum(on_no) FILTER (taker_side = 'no' AND NOT isnan(on_no)), 0) AS vol_no,
       vol_yes + vol_no AS vol_total
FROM (SELECT *, count_fp * yes_price_dollars AS on_yes, count_fp * no_price_dollars AS on_no FROM {trades})
WHERE taker_side IS NOT NULL GROUP BY 1, 2
"""


def build_hourly_bars_sql(trades: str) -> str:
    """Build a query that aggregates the ``trades`` relation into hourly OHLCV bars."""
    return f"""
SELECT ticker, date_trunc('hour', ts) AS bar_start,
       first(yes_price_dollars ORDER BY ts, trade_id) AS open_dollars,
       max(yes_price_dollars) AS high_dollars, min(yes_price_dollars) AS low_dollars,
       last(yes_price_dollars ORDER BY ts, trade_id) AS close_dollars,
       sum(count_fp * yes_price_dollars) / sum(count_fp) AS mean_dollars,
       sum(count_fp) AS volume, count(*) AS n_trades
FROM (SELECT DISTINCT * FROM {trades})
WHERE if(isnan(count_fp), NULL, count_fp) > 0 AND if(isnan(yes_price_dollars), NULL, yes_price_dollars) > 0
GROUP BY 1, 2
"""


def build_latest_candles_sql(candles: str) -> str:
    """Build a query for the latest candle (highest ``candle_id``) per ticker and day."""
    return f"""
SELECT *, ts::DATE AS bar_date FROM {candles}
QUALIFY row_number() OVER (PARTITION BY ticker, ts::DATE ORDER BY candle_id DESC) = 1
"""


_PANEL_VALUES = f"""
{", ".join(f"coalesce(if(isnan(c.{name}), NULL, c.{name}), 0) AS {name}" for name in CANDLE_VALUE_COLUMNS)},
coalesce(if(isnan(c.mean_dollars), NULL, c.mean_dollars), 0) * 100 AS price,
coalesce(v.vol_yes, 0) AS vol_yes, coalesce(v.vol_no, 0) AS vol_no, coalesce(v.vol_total, 0) AS vol_total
"""


def build_daily_panel_sql(candles: str, trades: str) -> str:
    """Build the daily panel query from the ``candles`` and ``trades`` relations."""
    return f"""
SELECT split_part(ticker, '-', 1) AS series_ticker, ticker, bar_date, {_PANEL_VALUES}
FROM ({build_latest_candles_sql(candles)}) c LEFT JOIN ({build_side_volume_sql(trades)}) v USING (ticker, bar_date)
"""


def build_exact_time_panel_sql(candles: str, trades: str) -> str:
    """Build a query for the forward-filled panel, keyed by ticker and candle timestamp."""
    fill_exprs = ", ".join(
        f"last_value(if(isnan({n}), NULL, {n}) IGNORE NULLS) OVER w AS {n}"
        for n in CANDLE_VALUE_COLUMNS
    )
    return f"""
SELECT c.ticker, c.ts, {_PANEL_VALUES}
FROM (SELECT ticker, ts, {fill_exprs}
      FROM (FROM {candles} QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY candle_id DESC) = 1)
      WINDOW w AS (PARTITION BY ticker ORDER BY ts)) c
LEFT JOIN ({build_side_volume_sql(trades)}) v ON v.ticker = c.ticker AND v.bar_date::TIMESTAMPTZ = c.ts
"""


DAILY_SIDE_VOLUME_SQL = (
    f"SELECT * EXCLUDE (n_trades) FROM ({build_side_volume_sql('trades')})"
)
HOURLY_TRADE_BARS_SQL = build_hourly_bars_sql("trades")
DAILY_PANEL_SQL = build_daily_panel_sql("candles", "trades")
EXACT_TIME_PANEL_SQL = build_exact_time_panel_sql("candles", "trades")
