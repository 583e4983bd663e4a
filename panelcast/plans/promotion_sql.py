"""DuckDB SQL for promoting runs and serving the promoted models."""

from panelcast.columns import get_feature_names
from panelcast.plans.features_sql import build_features_sql
from panelcast.plans.maintenance_sql import CANDLE_UPSERT_SQL, TRADE_MERGE_SQL
from panelcast.plans.panels_sql import build_daily_panel_sql
from panelcast.plans.serving_sql import build_scoring_sql
from panelcast.plans.tracking_sql import RUN_LEADERBOARD_SQL

# These queries support models with at most this many lags.
_MAX_LAGS = 20

_VALIDATED_REQUESTS = f"""
SELECT DISTINCT request_id, run_id, requested_at, 'model_' || series_ticker AS model_name,
       CASE WHEN is_finished IS NULL THEN 'unknown_run' WHEN NOT is_finished THEN 'not_finished'
            WHEN n_lags IS NULL THEN 'no_model' ELSE 'promoted' END AS status
FROM promotion_requests LEFT JOIN ({RUN_LEADERBOARD_SQL}) USING (run_id) LEFT JOIN run_models USING (run_id)
"""

_VERSIONS = f"""
WITH applied AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn FROM ({_VALIDATED_REQUESTS}) WHERE status = 'promoted'),
runs AS (
    SELECT run_id, model_name, min(turn) AS first_turn, max(turn) AS last_turn, max(requested_at) AS last_at
    FROM applied GROUP BY ALL),
versioned AS (SELECT model_name, max(version_no) AS highest FROM model_versions GROUP BY 1),
aliased AS (SELECT model_name, max(set_at) AS set_at FROM model_aliases WHERE alias_name = 'production' GROUP BY 1)
SELECT run_id, run_id AS model_id, model_name, n_lags, len(list_distinct([n.tree_no FOR n IN nodes]))::INT AS n_trees,
       (coalesce(highest, 0) + rank() OVER (PARTITION BY model_name ORDER BY first_turn))::INT AS version_no,
       last_turn = max(last_turn) OVER (PARTITION BY model_name) AND coalesce(last_at >= set_at, true) AS is_live
FROM runs JOIN run_models USING (run_id) LEFT JOIN versioned USING (model_name) LEFT JOIN aliased USING (model_name)
"""


def _score_by_run_sql(input_sql: str) -> str:
    return build_scoring_sql(
        input_sql,
        "(SELECT run_id AS model_id, * FROM run_models)",
        get_feature_names(_MAX_LAGS),
    )


PROMOTE_RUN_SQL = f"""
SELECT request_id, run_id, status, v.model_name, version_no, is_live, n_lags, n_trees, y_hat AS empty_prediction
FROM ({_VALIDATED_REQUESTS}) LEFT JOIN ({_score_by_run_sql(f"SELECT *, []::DOUBLE[] AS x FROM ({_VERSIONS})")}) v USING (run_id)
"""

_IN_WINDOW = "ts BETWEEN TIMESTAMPTZ '2026-01-23 12:00:00+00' AND TIMESTAMPTZ '2026-03-04 12:00:00+00'"
_FRESH_PANEL = build_daily_panel_sql(
    f"(SELECT *, 0 AS candle_id FROM ({CANDLE_UPSERT_SQL}) WHERE {_IN_WINDOW})",
    f"(FROM ({TRADE_MERGE_SQL}) WHERE {_IN_WINDOW})",
)
_LAST_SESSIONS = f"""
SELECT series_ticker, ticker, bar_date, run_id, model_id, version_no, n_lags, target AS y_true,
       [{", ".join(get_feature_names(_MAX_LAGS))}][:4 * n_lags + 10] AS x
FROM ({build_features_sql(_FRESH_PANEL, n_lags=_MAX_LAGS)}) JOIN ({_VERSIONS}) ON model_name = 'model_' || series_ticker
WHERE is_live AND list_count(x) = len(x)
QUALIFY dense_rank() OVER (PARTITION BY series_ticker ORDER BY bar_date DESC) = 2
"""

SERVE_PROMOTED_SERIES_SQL = f"""
SELECT series_ticker, ticker, bar_date, run_id, version_no, n_lags, y_true, y_hat,
       y_hat / (sum(abs(y_hat)) OVER (PARTITION BY series_ticker) + 1e-9) AS signal, signal * y_true AS pnl
FROM ({_score_by_run_sql(_LAST_SESSIONS)})
"""
