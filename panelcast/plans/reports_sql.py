"""DuckDB SQL for forecast settlement and performance reports."""

from panelcast.plans.features_sql import PADDED_RETURNS_AND_TARGET_SQL

SIGNAL_AND_PNL_COLUMNS = (
    "y_true, y_hat, sign(y_hat)::DOUBLE AS signal, sign(y_hat) * y_true AS pnl"
)

N_NONZERO_RETURNS = "count(*) FILTER (y_true != 0)"
_RESIDUAL_SUM_OF_SQUARES = "sum((y_hat - y_true) ** 2) FILTER (y_true != 0)"
_TOTAL_SUM_OF_SQUARES = f"(var_pop(y_true) FILTER (y_true != 0) * {N_NONZERO_RETURNS})"
R_SQUARED = f"""
CASE WHEN {N_NONZERO_RETURNS} < 2 THEN NULL WHEN {_TOTAL_SUM_OF_SQUARES} < 1e-15 THEN ({_RESIDUAL_SUM_OF_SQUARES} < 1e-15)::DOUBLE
     ELSE 1 - {_RESIDUAL_SUM_OF_SQUARES} / {_TOTAL_SUM_OF_SQUARES} END
"""
SIGN_ACCURACY = f"CASE WHEN {N_NONZERO_RETURNS} > 1 THEN avg((sign(y_hat) = sign(y_true))::DOUBLE) FILTER (y_true != 0) END"


def build_pnl_curve_sql(results_sql: str, keys: str) -> str:
    """Build a query for the daily and cumulative PnL of ``results_sql``, grouped by ``keys``."""
    window = f"OVER (PARTITION BY {keys} ORDER BY bar_date)"
    return f"""
SELECT *, max(cum_pnl) {window} AS peak_pnl, cum_pnl - peak_pnl AS drawdown
FROM (SELECT *, sum(daily_pnl) {window} AS cum_pnl
      FROM (SELECT {keys}, bar_date, count(*) AS n_tickers, avg(pnl) AS daily_pnl FROM ({results_sql}) GROUP BY ALL))
"""


def build_report_sql(results_sql: str, keys: str, win_above: float = 1e-12) -> str:
    """Build a query for the performance metrics of ``results_sql``, grouped by ``keys``."""
    return f"""
WITH reported AS ({results_sql}),
by_day AS (
    SELECT {keys}, count(*) AS n_days, sum(daily_pnl) AS total_pnl, avg(daily_pnl) AS mean_daily_pnl,
           mean_daily_pnl / (stddev_samp(daily_pnl) + 1e-9) * sqrt(252) AS sharpe_ratio,
           min(drawdown) AS max_drawdown, avg((daily_pnl > {win_above})::DOUBLE) AS win_rate
    FROM ({build_pnl_curve_sql("FROM reported", keys)}) GROUP BY {keys}),
by_row AS (
    SELECT {keys}, count(DISTINCT ticker) AS n_tickers, {R_SQUARED} AS r2, {SIGN_ACCURACY} AS accuracy
    FROM reported GROUP BY {keys})
SELECT {keys}, n_tickers, by_day.* EXCLUDE ({keys}), r2 AS global_r2_test, accuracy AS global_acc_test
FROM by_day JOIN by_row USING ({keys})
"""


SETTLED_FORECASTS = f"""
SELECT split_part(ticker, '-', 1) AS series_ticker, forecaster, ticker, bar_date, {SIGNAL_AND_PNL_COLUMNS}, is_last
FROM (SELECT *, if(isnan(expected_return), NULL, expected_return) AS y_hat FROM forecasts
      QUALIFY row_number() OVER (PARTITION BY forecaster, ticker, bar_date ORDER BY forecast_id DESC) = 1)
JOIN (SELECT *, target AS y_true FROM ({PADDED_RETURNS_AND_TARGET_SQL})) USING (ticker, bar_date)
WHERE y_hat IS NOT NULL
"""

FORECAST_PNL_SQL = f"SELECT * EXCLUDE (is_last) FROM ({SETTLED_FORECASTS})"

PERFORMANCE_REPORT_SQL = build_report_sql(FORECAST_PNL_SQL, "series_ticker, forecaster")

TICKER_PERFORMANCE_REPORT_SQL = f"SELECT * EXCLUDE (n_tickers) FROM ({build_report_sql(FORECAST_PNL_SQL, 'forecaster, ticker', win_above=0)})"

BACKTEST_RESULTS_EXPORT_SQL = f"""
SELECT replace(series_ticker, '/', '_') AS export_name, forecaster, count(*) AS n_rows,
       count(DISTINCT ticker) AS n_tickers, min(bar_date) AS first_date, max(bar_date) AS last_date,
       sum(pnl) AS sum_pnl, sum(abs(y_hat)) AS sum_abs_y_hat
FROM ({FORECAST_PNL_SQL}) GROUP BY 1, 2
"""

PNL_CURVE_SQL = f"""
WITH curve AS ({build_pnl_curve_sql(FORECAST_PNL_SQL, "series_ticker, forecaster")}),
calendars AS (SELECT series_ticker, list(DISTINCT bar_date ORDER BY bar_date) AS dates FROM curve GROUP BY 1)
SELECT curve.*, bar_date = dates[floor(len(dates) * (1 - 0.2::DOUBLE))::INT + 1] AS is_val_split
FROM curve JOIN calendars USING (series_ticker)
"""

_BY_MONTH = f"SELECT *, date_trunc('month', bar_date)::DATE AS month_start FROM ({FORECAST_PNL_SQL})"

MONTHLY_PERFORMANCE_SQL = f"""
SELECT series_ticker, forecaster, month_start, n_days, total_pnl, sharpe_ratio, win_rate, max_drawdown
FROM ({build_report_sql(_BY_MONTH, "series_ticker, forecaster, month_start")})
"""

TICKER_TOTAL_PNL_SQL = f"""
SELECT series_ticker, forecaster, ticker, count(*) AS n_days, sum(pnl) AS total_pnl,
       row_number() OVER (PARTITION BY series_ticker, forecaster ORDER BY round(sum(pnl), 9) DESC, ticker)
           AS pnl_rank
FROM ({FORECAST_PNL_SQL}) GROUP BY 1, 2, 3
"""

TOP_TICKERS_SQL = f"""
SELECT series_ticker, pnl_rank::INT AS pnl_rank, ticker, right(ticker, 12) AS short_label, total_pnl,
       round(total_pnl, 9) >= 0 AS is_gain
FROM ({TICKER_TOTAL_PNL_SQL}) WHERE forecaster = 'candidate' AND pnl_rank <= 20
"""

FORECAST_ACCURACY_SQL = f"""
SELECT forecaster, bar_date, count(*) AS n_rows, avg((y_hat - y_true) ** 2) AS mse,
       avg(abs(y_hat - y_true)) AS mae, {N_NONZERO_RETURNS} AS n_moved, {SIGN_ACCURACY} AS sign_accuracy, {R_SQUARED} AS r2
FROM ({FORECAST_PNL_SQL}) GROUP BY 1, 2
"""

MODEL_COMPARISON_SQL = f"""
WITH measured AS (
    FROM ({PERFORMANCE_REPORT_SQL}) UNPIVOT INCLUDE NULLS (x FOR metric IN (
        total_pnl, sharpe_ratio, max_drawdown, win_rate, global_r2_test, global_acc_test)))
SELECT series_ticker, metric, c.x AS candidate, b.x AS baseline, c.x - b.x AS difference
FROM (FROM measured WHERE forecaster = 'candidate') c
LEFT JOIN (FROM measured WHERE forecaster = 'baseline') b USING (series_ticker, metric)
"""

L1_PORTFOLIO_WEIGHTS_SQL = f"""
SELECT series_ticker, forecaster, ticker, bar_date, y_hat,
       y_hat / (sum(abs(y_hat)) OVER (PARTITION BY series_ticker, forecaster, bar_date) + 1e-9) AS weight,
       weight * y_true AS weighted_pnl
FROM ({FORECAST_PNL_SQL})
"""

L1_PORTFOLIO_HISTORY_SQL = f"""
WITH held AS (
    SELECT *, dense_rank() OVER (PARTITION BY series_ticker, forecaster ORDER BY bar_date) AS book_no
    FROM ({L1_PORTFOLIO_WEIGHTS_SQL})),
traded AS (
    SELECT series_ticker, forecaster, book_no,
           sum(abs(coalesce(held.weight, 0) - coalesce(earlier.weight, 0))) AS turnover
    FROM held FULL JOIN (SELECT * REPLACE (book_no + 1 AS book_no) FROM held) earlier
        USING (series_ticker, forecaster, book_no, ticker)
    GROUP BY ALL),
books AS (
    SELECT series_ticker, forecaster, bar_date, book_no, count(*) AS n_tickers, sum(weighted_pnl) AS book_pnl,
           sum(weight) AS net_exposure, avg((weighted_pnl > 0)::DOUBLE) AS win_rate
    FROM held GROUP BY ALL)
SELECT series_ticker, forecaster, bar_date, n_tickers, book_pnl,
       sum(book_pnl) OVER (PARTITION BY series_ticker, forecaster ORDER BY bar_date) AS cum_pnl,
       net_exposure, win_rate, turnover
FROM books JOIN traded USING (series_ticker, forecaster, book_no)
"""
