"""DuckDB reference queries for the momentum and OLS backtests. Each OLS model is fitted from scratch."""

from panelcast.plans.features_sql import (
    FEATURE_MATRIX_SQL,
    POSITIONAL_SPLIT_SQL,
    TICKER_FEATURE_MATRIX_SQL,
)
from panelcast.plans.reports_sql import (
    N_NONZERO_RETURNS,
    R_SQUARED,
    SIGN_ACCURACY,
    SIGNAL_AND_PNL_COLUMNS,
    build_report_sql,
)

_LINEAR_FIT_AGGREGATES = """
count(*) AS n_train, if(var_pop(e.x) < 1e-12, 0, regr_slope(e.y_true, e.x)) AS slope,
avg(e.y_true) - slope * avg(e.x) AS intercept
"""

_LINEAR_FIT_CTES = f"""
WITH examples AS (
    SELECT series_ticker, ticker, bar_date, ret_mean_5 AS x, ret_mean_10, target AS y_true,
           dense_rank() OVER (PARTITION BY series_ticker ORDER BY bar_date) - 61 AS test_no
    FROM ({FEATURE_MATRIX_SQL})),
fitted AS (
    SELECT d.series_ticker, d.bar_date AS fit_date, d.test_no AS fit_no, {_LINEAR_FIT_AGGREGATES}
    FROM (SELECT DISTINCT series_ticker, bar_date, test_no FROM examples WHERE test_no >= 0) d
    JOIN examples e ON e.series_ticker = d.series_ticker AND e.bar_date < d.bar_date
    GROUP BY 1, 2, 3)
"""

WALK_FORWARD_MOMENTUM_SQL = f"""
{_LINEAR_FIT_CTES}
SELECT series_ticker, ticker, bar_date, {SIGNAL_AND_PNL_COLUMNS}
FROM (SELECT *, if(abs(x - ret_mean_10) < 1e-12, 0, x - ret_mean_10) AS y_hat FROM examples WHERE test_no >= 0)
"""

WALK_FORWARD_LINEAR_SQL = f"""
{_LINEAR_FIT_CTES}
SELECT series_ticker, ticker, bar_date, n_train, {SIGNAL_AND_PNL_COLUMNS}
FROM (SELECT *, intercept + slope * x AS y_hat
      FROM examples JOIN fitted USING (series_ticker) WHERE fit_date = bar_date)
"""

BACKTEST_RESUME_SQL = f"""
SELECT * EXCLUDE (n_train), if(bar_date <= DATE '2025-11-30', 1, 2) AS attempt
FROM ({WALK_FORWARD_LINEAR_SQL})
"""

TICKER_WALK_FORWARD_LINEAR_SQL = f"""
WITH examples AS (
    SELECT ticker, ts, coalesce(ret_mean_5, 0) AS x, target AS y_true FROM ({TICKER_FEATURE_MATRIX_SQL})),
fitted AS (
    SELECT t.ticker, t.ts, t.x, t.y_true, {_LINEAR_FIT_AGGREGATES}
    FROM examples t JOIN examples e ON e.ticker = t.ticker AND e.ts < t.ts GROUP BY 1, 2, 3, 4)
SELECT ticker, ts, n_train, {SIGNAL_AND_PNL_COLUMNS}
FROM (SELECT *, intercept + slope * x AS raw, if(abs(raw) < 1e-12, 0, raw) AS y_hat FROM fitted)
WHERE n_train >= 60
"""


def _scores(comparison: str) -> str:
    return f"""
SELECT series_ticker, fit_date, {N_NONZERO_RETURNS} AS n, {R_SQUARED} AS r2, {SIGN_ACCURACY} AS accuracy
FROM (SELECT *, intercept + slope * x AS y_hat
      FROM examples JOIN fitted USING (series_ticker) WHERE bar_date {comparison} fit_date)
GROUP BY 1, 2
"""


REFIT_METRICS_SQL = f"""
{_LINEAR_FIT_CTES}
SELECT series_ticker, fit_date AS bar_date, a.n AS n_train, b.n AS n_test, a.r2 AS r2_train,
       a.accuracy AS acc_train, b.r2 AS r2_test, b.accuracy AS acc_test
FROM ({_scores("<")}) a JOIN ({_scores("=")}) b USING (series_ticker, fit_date)
"""

_LINEAR_AND_MOMENTUM_RESULTS = f"""
SELECT * EXCLUDE (n_train), 'linear' AS model FROM ({WALK_FORWARD_LINEAR_SQL})
UNION ALL SELECT *, 'momentum' FROM ({WALK_FORWARD_MOMENTUM_SQL})
"""

LINEAR_BACKTEST_REPORT_SQL = f"""
WITH refits AS (
    SELECT series_ticker, avg(r2_train) AS r2, avg(acc_train) AS accuracy,
           min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM ({REFIT_METRICS_SQL}) GROUP BY 1),
marks AS (SELECT DISTINCT series_ticker, val_split_date AS mark FROM ({POSITIONAL_SPLIT_SQL}))
SELECT r.*, if(model = 'linear', r2, NULL) AS mean_r2_train, if(model = 'linear', accuracy, NULL) AS mean_acc_train,
       if(mark BETWEEN first_date AND last_date, mark, NULL) AS val_split_date
FROM ({build_report_sql(_LINEAR_AND_MOMENTUM_RESULTS, "series_ticker, model")}) r
JOIN refits USING (series_ticker) JOIN marks USING (series_ticker)
"""

REFIT_FREQUENCY_SWEEP_SQL = f"""
{_LINEAR_FIT_CTES},
predicted AS (
    SELECT *, intercept + slope * x AS y_hat,
           count(*) OVER (PARTITION BY series_ticker, refit_freq, bar_date) AS n_on_date
    FROM (SELECT *, unnest([1, 5, 20, 60]) AS refit_freq FROM examples WHERE test_no >= 0)
    JOIN fitted USING (series_ticker) WHERE fit_no = test_no - test_no % refit_freq)
SELECT series_ticker, refit_freq, count(DISTINCT fit_no) AS n_fits, count(*) AS n_rows,
       avg((y_hat - y_true) ** 2) AS mse, avg(abs(y_hat - y_true)) AS mae,
       sum(sign(y_hat) * y_true / n_on_date) AS total_pnl
FROM predicted GROUP BY 1, 2
"""
