"""DuckDB SQL versions of the run ledger queries."""

from panelcast.models.settings import MAIN_SETTINGS
from panelcast.plans.ingest_sql import LIST_SERIES_TICKERS_SQL, parse_number_sql

_ENTRIES = f"""
WITH entries AS (
    SELECT *, {parse_number_sql("entry_text")} AS x FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, trial_no, entry_kind, entry_name ORDER BY entry_id DESC) = 1)
"""
_IS_TRIAL_VAL_MSE = "trial_no IS NOT NULL AND entry_kind = 'metric' AND entry_name = 'val_mse' AND x IS NOT NULL"

BEST_LOGGED_TRIALS_SQL = f"""
{_ENTRIES},
best AS (
    SELECT run_id, count(*) AS n_finished, first(trial_no ORDER BY x, trial_no) AS trial_no, min(x) AS val_mse
    FROM entries WHERE {_IS_TRIAL_VAL_MSE} GROUP BY 1),
params AS (
    SELECT run_id, trial_no,
           {", ".join(f"max(x) FILTER (entry_name = '{name}') AS {name}" for name in MAIN_SETTINGS)},
           string_agg(entry_name || '=' || entry_text, ';' ORDER BY entry_name) AS listing
    FROM entries WHERE entry_kind = 'param' AND entry_name NOT IN ('objective', 'metric', 'verbosity')
    GROUP BY 1, 2),
named AS (SELECT run_id, arg_max(series_ticker, entry_id) AS series_ticker FROM run_log GROUP BY 1)
SELECT run_id, series_ticker, n_finished, trial_no, val_mse, {", ".join(MAIN_SETTINGS)},
       coalesce(listing, '') AS best_params
FROM best JOIN named USING (run_id) LEFT JOIN params USING (run_id, trial_no)
"""

_FINAL_METRICS = ", ".join(
    f"max(x) FILTER (trial_no IS NULL AND entry_kind = 'metric' AND entry_name = '{name}') AS {name}"
    for name in ("sharpe_ratio", "total_pnl", "max_drawdown")
)

RUN_LEADERBOARD_SQL = f"""
{_ENTRIES},
runs AS (
    SELECT run_id, arg_max(series_ticker, entry_id) AS series_ticker, count(DISTINCT trial_no) AS n_started,
           count(*) FILTER ({_IS_TRIAL_VAL_MSE}) AS n_finished, {_FINAL_METRICS}, total_pnl IS NOT NULL AS is_finished
    FROM entries GROUP BY 1),
ranks AS (
    SELECT run_id,
           row_number() OVER (PARTITION BY series_ticker ORDER BY sharpe_ratio DESC, run_id DESC) AS series_rank
    FROM runs WHERE is_finished AND sharpe_ratio IS NOT NULL)
FROM runs LEFT JOIN ranks USING (run_id)
"""

RUN_LEDGER_APPEND_SQL = f"""
{_ENTRIES},
logged AS (SELECT run_id, coalesce(trial_no, -1) AS trial_no, entry_kind, entry_name, entry_text FROM entries),
listed AS (SELECT series_ticker, count(DISTINCT ticker) AS n FROM ({LIST_SERIES_TICKERS_SQL}) GROUP BY 1),
bounds AS (
    SELECT run_id, min(ts)::DATE::VARCHAR AS dataset_start, max(ts)::DATE::VARCHAR AS dataset_end
    FROM run_requests r JOIN candles c ON split_part(c.ticker, '-', 1) = r.series_ticker
    WHERE epoch_us(as_of) - epoch_us(ts) BETWEEN 0 AND window_days * 86400e6 GROUP BY 1),
described AS (
    SELECT run_id, series_ticker, COLUMNS('window_days|n_lags|n_trials|min_train|refit_freq')::VARCHAR,
           printf('%.4f', val_ratio) AS val_ratio, n::VARCHAR AS n_tickers, dataset_start, dataset_end
    FROM run_requests LEFT JOIN listed USING (series_ticker) LEFT JOIN bounds USING (run_id)
    WHERE ticker IS NULL),
added AS (
    SELECT run_id, -1 AS trial_no, 'param' AS entry_kind, entry_name, entry_text
    FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (run_id)) INTO NAME entry_name VALUE entry_text))
FROM logged UNION ALL FROM added ANTI JOIN logged USING (run_id, trial_no, entry_kind, entry_name)
"""
