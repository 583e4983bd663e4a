"""DuckDB SQL for the preflight checks and refit schedules of series runs."""

from panelcast.plans.features_sql import build_features_sql
from panelcast.plans.panels_sql import build_daily_panel_sql


def _run_window_rows_sql(table: str) -> str:
    """Build a subquery for the rows in each run's window, using the run id as the series prefix to isolate runs."""
    return f"""(
SELECT t.* REPLACE (replace(run_id::VARCHAR, '-', 'n') || '-' || t.ticker AS ticker)
FROM {table} t JOIN requests r ON split_part(t.ticker, '-', 1) = r.series_ticker
WHERE is_valid AND epoch_us(as_of) - epoch_us(ts) BETWEEN 0 AND window_days * 86400e6)
"""


_VALIDATED_RUNS = f"""
WITH requests AS (
    SELECT * EXCLUDE (ticker),
           least(window_days, n_lags, n_trials, refit_freq) >= 1 AND min_train >= 0
               AND val_ratio > 0 AND val_ratio < 1 AS is_valid
    FROM run_requests WHERE ticker IS NULL),
complete AS (
    SELECT run_id, ticker, bar_date, min_train
    FROM ({build_features_sql(build_daily_panel_sql(_run_window_rows_sql("candles"), _run_window_rows_sql("trades")))}) f
    JOIN requests ON replace(run_id::VARCHAR, '-', 'n') = f.series_ticker
    QUALIFY ret_mean_10 + vol_mean_10 + dist_min_20 IS NOT NULL AND n_lags = count(ret + v)
        OVER (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN n_lags PRECEDING AND 1 PRECEDING)),
liquid AS (FROM complete QUALIFY count(*) OVER (PARTITION BY ticker) >= min_train),
calendar AS (
    SELECT run_id, bar_date, count(*) AS n_test, row_number() OVER w - 1 AS date_no,
           sum(count(*)) OVER w - count(*) AS n_before
    FROM liquid GROUP BY 1, 2 WINDOW w AS (PARTITION BY run_id ORDER BY bar_date)),
counted AS (
    SELECT run_id, count(ticker) AS n_rows, count(DISTINCT ticker) AS n_tickers,
           count(DISTINCT bar_date) AS n_dates, list(DISTINCT bar_date ORDER BY bar_date) AS dates
    FROM requests LEFT JOIN liquid USING (run_id) WHERE is_valid GROUP BY 1),
checked AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'bad_request'
                   WHEN replace(run_id::VARCHAR, '-', 'n') NOT IN (
                       SELECT split_part(ticker, '-', 1) FROM {_run_window_rows_sql("candles")}) THEN 'no_candles'
                   WHEN n_rows = 0 THEN 'no_liquid_tickers'
                   WHEN n_dates - 10 < min_train
                       OR run_id NOT IN (SELECT run_id FROM calendar WHERE n_before >= 20) THEN 'too_few_dates'
                   ELSE 'ok' END AS status
    FROM requests LEFT JOIN counted USING (run_id))
"""

RUN_PREFLIGHT_SQL = f"""
{_VALIDATED_RUNS}
SELECT run_id, series_ticker, status, n_rows, n_tickers, n_dates,
       CASE WHEN status = 'ok' THEN dates[floor(n_dates * (1 - val_ratio))::INT + 1] END AS val_split_date
FROM checked
"""

REFIT_SCHEDULE_SQL = f"""
{_VALIDATED_RUNS},
tested AS (
    SELECT *, (date_no - min_train) % refit_freq = 0
                  OR date_no = min(date_no) OVER (PARTITION BY run_id) AS is_refit
    FROM calendar JOIN checked USING (run_id) WHERE status = 'ok' AND date_no >= min_train AND n_before >= 20)
SELECT t.run_id, t.bar_date, t.date_no::INT AS date_no, t.is_refit, f.bar_date AS fit_date,
       f.n_before::BIGINT AS n_train, t.n_test
FROM tested t ASOF JOIN (FROM tested WHERE is_refit) f ON f.run_id = t.run_id AND t.bar_date >= f.bar_date
"""
