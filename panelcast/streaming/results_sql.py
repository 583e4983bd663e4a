"""DuckDB SQL for the expected contents of the streaming output tables after all input is processed."""

from panelcast.plans.features_sql import build_features_sql
from panelcast.plans.ingest_sql import FLATTEN_TRADE_PAGES_SQL
from panelcast.plans.panels_sql import (
    DAILY_PANEL_SQL,
    build_hourly_bars_sql,
    build_latest_candles_sql,
    build_side_volume_sql,
)
from panelcast.plans.reports_sql import SETTLED_FORECASTS
from panelcast.plans.serving_sql import OBSERVATION_PREDICTIONS

STREAM_TRADE_PAGE_INGEST_SQL = f"""
SELECT DISTINCT * EXCLUDE (page_id, trade_no) FROM ({FLATTEN_TRADE_PAGES_SQL}) WHERE trade_id IS NOT NULL
"""

STREAM_DAILY_SIDE_VOLUME_SQL = build_side_volume_sql(
    "(SELECT DISTINCT * FROM trades WHERE taker_side IN ('yes', 'no'))"
)

STREAM_HOURLY_BARS_SQL = build_hourly_bars_sql(
    "(FROM trades WHERE received_at <= date_trunc('hour', ts) + INTERVAL 2 HOURS)"
)

STREAM_DAILY_PANEL_SQL = f"""
SELECT ticker, bar_date, candle_id, price, p.volume, vol_yes, vol_no, vol_total
FROM ({DAILY_PANEL_SQL}) p JOIN ({build_latest_candles_sql("candles")}) USING (ticker, bar_date)
"""

_WITH_NEXT_SESSION = f"""
FROM ({DAILY_PANEL_SQL})
UNION ALL BY NAME
SELECT ticker, max(ts)::DATE AS last_date, last_date + 1 AS bar_date, count(DISTINCT ts::DATE) AS n_days
FROM candles GROUP BY 1
"""

STREAM_LATEST_FEATURES_SQL = f"""
SELECT ticker, last_date, n_days, ret_1, ret_mean_5, ret_std_5, ret_mean_10, ret_std_10,
       dist_50, dist_min_20, dist_max_20
FROM ({build_features_sql(_WITH_NEXT_SESSION)}) WHERE is_last
"""

STREAM_SCORE_OBSERVATIONS_SQL = f"SELECT * EXCLUDE (model_name) FROM ({OBSERVATION_PREDICTIONS}) WHERE model_id IS NOT NULL"

STREAM_FORECAST_SETTLEMENT_SQL = f"""
SELECT series_ticker, forecaster, bar_date, count(*) FILTER (NOT is_last) AS n_settled,
       count(*) FILTER (is_last) AS n_open, count(*) FILTER (NOT is_last AND pnl > 0) AS n_wins,
       avg(pnl) FILTER (NOT is_last) AS daily_pnl
FROM ({SETTLED_FORECASTS}) GROUP BY 1, 2, 3
"""
