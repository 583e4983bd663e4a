"""DuckDB SQL for serving registered models. Trees are traversed with a recursive CTE."""

from panelcast.columns import feature_names
from panelcast.plans.features_sql import (
    FEATURE_MATRIX_SQL,
    FEATURES,
    build_feature_matrix_sql,
)
from panelcast.plans.ingest_sql import parse_number_sql
from panelcast.plans.panels_sql import build_daily_panel_sql
from panelcast.plans.reports_sql import SIGN_ACCURACY


def build_scoring_sql(
    input_sql: str, models: str = "model_versions", features: list[str] | None = None
) -> str:
    """Add ``y_hat`` to ``input_sql``, which must provide ``model_id`` and the full feature vector ``x``."""
    return f"""
WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS input_no FROM ({input_sql})),
tree_nodes AS MATERIALIZED (
    SELECT *, list_position({features or feature_names()}, feature) AS place
    FROM (SELECT model_id, base_score, unnest(nodes, recursive := true) FROM {models})),
visits AS (
    SELECT input_no, n.* FROM inputs JOIN tree_nodes n USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT input_no, n.* FROM visits v JOIN inputs USING (input_no)
    JOIN tree_nodes n ON n.model_id = v.model_id AND n.tree_no = v.tree_no
        AND n.node_no = if(coalesce(x[v.place] <= v.threshold, v.missing_left), v.left_no, v.right_no)),
sums AS (SELECT input_no, any_value(base_score) + sum(leaf_value) AS y_hat FROM visits GROUP BY 1)
FROM inputs LEFT JOIN sums USING (input_no)
"""


def _join_production_model_sql(
    input_sql: str, as_of: str = "TIMESTAMPTZ 'infinity'"
) -> str:
    """Add the ``model_id`` and ``version_no`` that were in production for each row's model name at ``as_of``."""
    return f"""
SELECT r.*, model_id, version_no
FROM (SELECT *, (SELECT last(model_id ORDER BY set_at, change_id) FROM model_aliases a
                 WHERE a.model_name = o.model_name AND alias_name = 'production' AND set_at <= {as_of}) AS aliased
      FROM ({input_sql}) o) r
LEFT JOIN model_versions ON model_id = aliased
"""


_OBSERVATIONS = f"""
SELECT DISTINCT observation_id, model_name, requested_at,
       list_transform([{FEATURES}], lambda t: {parse_number_sql("t")}) AS x
FROM observations
"""

RESOLVE_MODEL_ALIASES_SQL = """
WITH sizes AS (
    SELECT model_id, version_no, created_at, count(DISTINCT node.tree_no)::INT AS n_trees,
           count(DISTINCT node.feature)::INT AS n_features
    FROM (SELECT *, unnest(nodes || [NULL]) AS node FROM model_versions) GROUP BY ALL)
SELECT model_name, alias_name, set_at, a.model_id,
       CASE WHEN a.model_id IS NULL THEN 'removed' WHEN n_trees IS NULL THEN 'dangling' ELSE 'ok' END AS status,
       version_no, created_at, n_trees, n_features
FROM model_aliases a LEFT JOIN sizes USING (model_id)
QUALIFY row_number() OVER (PARTITION BY model_name, alias_name ORDER BY set_at DESC, change_id DESC) = 1
"""

OBSERVATION_PREDICTIONS = f"""
SELECT observation_id, model_name, requested_at, model_id, (50 - list_count(x))::INT AS n_missing,
       y_hat AS prediction
FROM ({build_scoring_sql(_join_production_model_sql(_OBSERVATIONS))})
"""

SCORE_OBSERVATIONS_SQL = (
    f"SELECT * EXCLUDE (requested_at) FROM ({OBSERVATION_PREDICTIONS})"
)

SCORE_OBSERVATIONS_AS_OF_SQL = f"""
SELECT observation_id, requested_at, model_id, version_no, y_hat AS prediction
FROM ({build_scoring_sql(_join_production_model_sql(_OBSERVATIONS, "requested_at"))})
"""

_OUT_OF_SAMPLE_ROWS = f"""
SELECT series_ticker, alias_name, model_id, bar_date, target AS y_true, [{FEATURES}] AS x,
       count(*) OVER (PARTITION BY series_ticker, alias_name, bar_date) AS n_on_date
FROM ({FEATURE_MATRIX_SQL})
JOIN (SELECT *, max(created_at) OVER (PARTITION BY model_name) AS newest FROM ({RESOLVE_MODEL_ALIASES_SQL})
      WHERE status = 'ok' AND alias_name IN ('production', 'challenger'))
    ON model_name = 'model_' || series_ticker AND bar_date > newest::DATE
"""

REGISTERED_MODEL_BACKTEST_SQL = f"""
SELECT series_ticker, alias_name, model_id, count(*) AS n_rows, avg((y_hat - y_true) ** 2) AS mse,
       avg(abs(y_hat - y_true)) AS mae, {SIGN_ACCURACY} AS sign_accuracy,
       sum(sign(y_hat) * y_true / n_on_date) AS total_pnl
FROM ({build_scoring_sql(_OUT_OF_SAMPLE_ROWS)}) GROUP BY 1, 2, 3
"""


def _session_pnl_sql(start_date: str, end_date: str, known_until: str) -> str:
    """Build the daily job's query for a date range. Tickers are temporarily prefixed with their run date."""

    def build_snapshot_sql(table: str) -> str:
        return f"""(
SELECT t.* REPLACE (strftime(run_end, '%Y%m%d') || ticker AS ticker)
FROM {table} t
JOIN generate_series(TIMESTAMPTZ '{start_date} 12:00:00+00', TIMESTAMPTZ '{end_date} 12:00:00+00', INTERVAL 1 DAY) ends(run_end)
    ON ts BETWEEN run_end - INTERVAL 40 DAYS AND run_end AND received_at <= {known_until})
"""

    input_sql = f"""
SELECT strptime(m.ticker[:8], '%Y%m%d')::DATE AS run_date, (run_date + INTERVAL 12 HOURS)::TIMESTAMPTZ AS run_end,
       m.series_ticker[9:] AS series_ticker, m.ticker[9:] AS ticker, 'model_' || m.series_ticker[9:] AS model_name,
       bar_date, target AS y_true, [{FEATURES}] AS x
FROM ({build_feature_matrix_sql(build_daily_panel_sql(build_snapshot_sql("candles"), build_snapshot_sql("trades")), 0)}) m
QUALIFY dense_rank() OVER (PARTITION BY m.series_ticker ORDER BY bar_date DESC) = 2
"""
    return f"""
SELECT run_date, series_ticker, ticker, bar_date, model_id, y_true, y_hat,
       y_hat / (sum(abs(y_hat)) OVER (PARTITION BY run_date, series_ticker) + 1e-9) AS signal,
       signal * y_true AS pnl
FROM ({build_scoring_sql(_join_production_model_sql(input_sql, known_until))}) WHERE model_id IS NOT NULL
"""


_LATEST_SESSION = _session_pnl_sql(
    "2026-03-01", "2026-03-01", known_until="TIMESTAMPTZ 'infinity'"
)

YESTERDAY_PNL_SQL = f"SELECT * EXCLUDE (run_date) FROM ({_LATEST_SESSION})"

YESTERDAY_PNL_BACKFILL_SQL = _session_pnl_sql(
    "2026-02-01", "2026-02-28", known_until="run_end"
)

YESTERDAY_PNL_DOCUMENTS_SQL = f"""
SELECT series_ticker, bar_date, model_id, count(*) AS n_tickers, count(*) FILTER (signal > 0) AS n_long,
       count(*) FILTER (signal < 0) AS n_short, avg((pnl > 0)::DOUBLE) AS win_rate, sum(pnl) AS total_pnl,
       sum(signal) AS net_exposure, sum(abs(signal)) AS gross_exposure
FROM ({YESTERDAY_PNL_SQL}) GROUP BY 1, 2, 3
"""
