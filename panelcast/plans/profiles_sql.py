"""DuckDB SQL for the data profiling jobs that compute exact statistics."""

from panelcast.plans.features_sql import (
    FEATURE_MATRIX_SQL,
    FEATURES,
    TICKER_FEATURE_MATRIX_SQL,
)
from panelcast.plans.ingest_sql import parse_number_sql
from panelcast.plans.panels_sql import DAILY_PANEL_SQL

SUBMITTED_VALUES = f"""
SELECT observation_id, feature, text, {parse_number_sql("text")} AS x
FROM (SELECT DISTINCT * FROM observations) UNPIVOT INCLUDE NULLS (text FOR feature IN ({FEATURES}))
"""

DATASET_SUMMARY_SQL = f"""
SELECT p.series_ticker, count(*) AS n_rows, count(DISTINCT p.ticker) AS n_tickers,
       count(DISTINCT p.bar_date) AS n_dates, min(p.bar_date) AS dataset_start, max(p.bar_date) AS dataset_end,
       count(m.ticker) AS n_feature_rows, count(DISTINCT m.ticker) AS n_kept_tickers,
       count(DISTINCT m.bar_date) AS n_feature_dates
FROM ({DAILY_PANEL_SQL}) p LEFT JOIN ({FEATURE_MATRIX_SQL}) m ON m.ticker = p.ticker AND m.bar_date = p.bar_date
GROUP BY 1
"""

LIQUID_TICKER_SCREEN_SQL = f"""
WITH classed AS (
    SELECT series_ticker, ticker,
           CASE WHEN row_number() OVER w <= 20 THEN 'warm_up'
                WHEN bool_or(price = 0) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) THEN 'price'
                WHEN bool_or(vol_total = 0) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) THEN 'volume'
                ELSE 'complete' END AS kind
    FROM ({DAILY_PANEL_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY bar_date))
SELECT series_ticker, ticker, count(*) AS n_rows, count(*) FILTER (kind = 'warm_up') AS n_warm_up,
       count(*) FILTER (kind = 'price') AS n_price_gap, count(*) FILTER (kind = 'volume') AS n_volume_gap,
       count(*) FILTER (kind = 'complete') AS n_complete, n_complete >= 30 AS is_kept
FROM classed GROUP BY 1, 2
"""

FEATURE_PROFILE_SQL = f"""
SELECT split_part(ticker, '-', 1) AS series_ticker, feature, count(x) AS n_present,
       count(*) - count(x) AS n_missing, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       median(x) AS median_value
FROM ({TICKER_FEATURE_MATRIX_SQL}) UNPIVOT INCLUDE NULLS (x FOR feature IN ({FEATURES}))
GROUP BY 1, 2
"""

SERVING_FEATURE_DRIFT_SQL = f"""
WITH trained AS (
    SELECT feature, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS low, max(x) AS high
    FROM ({FEATURE_MATRIX_SQL}) UNPIVOT (x FOR feature IN ({FEATURES})) GROUP BY 1)
SELECT feature, count(*) - count(text) AS n_omitted, count(text) - count(x) AS n_unreadable,
       count(x) AS n_readable, count(*) FILTER (x < low - 1e-9 OR x > high + 1e-9) AS n_out_of_range,
       avg(x) AS served_mean, any_value(mean) AS train_mean, any_value(std) AS train_std,
       (served_mean - train_mean) / (train_std + 1e-9) AS mean_shift
FROM ({SUBMITTED_VALUES}) LEFT JOIN trained USING (feature) GROUP BY 1
"""
