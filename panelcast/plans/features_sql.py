"""DuckDB SQL for feature engineering and the train/validation split."""

from panelcast.columns import feature_names, get_lag_names
from panelcast.plans.panels_sql import DAILY_PANEL_SQL, EXACT_TIME_PANEL_SQL

FEATURES = ", ".join(feature_names())


def _rolling_sql(agg_func: str, column: str, window_size: int) -> str:
    frame = f"OVER (w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {window_size} THEN {agg_func}({column}) {frame} END"


def build_features_sql(
    panel_sql: str, time_col: str = "bar_date", n_lags: int = 10
) -> str:
    """Build a query that adds returns, all features and the target to a panel."""
    lags = ", ".join(
        f"lag({column}, {lag}) OVER w AS {name}_{lag}"
        for lag in range(1, n_lags + 1)
        for name, column in {
            "ret": "ret",
            "vol_yes": "vol_yes",
            "vol_no": "vol_no",
            "vol_total": "v",
        }.items()
    )
    rolling = ", ".join(
        f"{_rolling_sql('avg', 'ret', n)} AS ret_mean_{n}, {_rolling_sql('stddev_samp', 'ret', n)} AS ret_std_{n}, "
        f"{_rolling_sql('avg', 'v', n)} AS vol_mean_{n}"
        for n in (5, 10)
    )
    window = f"WINDOW w AS (PARTITION BY ticker ORDER BY {time_col})"
    return f"""
WITH padded AS (
    SELECT *, nullif(price, 0) AS p, nullif(vol_total, 0) AS v,
           last_value(nullif(price, 0) IGNORE NULLS) OVER w AS q
    FROM ({panel_sql}) {window}),
returned AS (SELECT *, q / lag(q) OVER w - 1 AS ret, lag(p) OVER w AS p_1 FROM padded {window}),
looked_back AS (
    SELECT *, {lags}, {rolling}, {_rolling_sql("min", "p", 20)} AS low_20, {_rolling_sql("max", "p", 20)} AS high_20,
           lag((vol_yes - vol_no) / (v + 1e-9)) OVER w AS vol_imbalance,
           coalesce(lead(ret) OVER w, 0) AS target, lead({time_col}) OVER w IS NULL AS is_last
    FROM returned {window})
SELECT *, (p_1 - 50) / 50 AS dist_50, (p_1 - low_20) / (high_20 - low_20 + 1e-9) AS dist_min_20,
       (high_20 - p_1) / (high_20 - low_20 + 1e-9) AS dist_max_20
FROM looked_back
"""


def build_feature_matrix_sql(panel_sql: str, min_obs: int) -> str:
    """Build a query for daily rows with no null features, keeping tickers with at least ``min_obs`` such rows."""
    return f"""
SELECT series_ticker, ticker, bar_date, {FEATURES}, target FROM ({build_features_sql(panel_sql)})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in feature_names())}
QUALIFY count(*) OVER (PARTITION BY ticker) >= {min_obs}
"""


def _select_features_sql(columns: str) -> str:
    return f"SELECT ticker, bar_date, {columns} FROM ({build_features_sql(DAILY_PANEL_SQL)})"


FEATURE_MATRIX_SQL = build_feature_matrix_sql(DAILY_PANEL_SQL, 30)
TICKER_FEATURE_MATRIX_SQL = f"SELECT ticker, ts, {FEATURES}, target FROM ({build_features_sql(EXACT_TIME_PANEL_SQL, 'ts')})"
PADDED_RETURNS_AND_TARGET_SQL = _select_features_sql(
    "p AS price, q AS padded_price, ret, p / p_1 - 1 AS ret_unpadded, target, is_last"
)
LAG_FEATURES_SQL = _select_features_sql(", ".join(get_lag_names()))
ROLLING_RETURN_STATS_SQL = _select_features_sql(
    "ret_mean_5, ret_std_5, ret_mean_10, ret_std_10"
)
VOLUME_FLOW_FEATURES_SQL = _select_features_sql(
    "vol_mean_5, vol_mean_10, vol_imbalance"
)
PRICE_POSITION_FEATURES_SQL = _select_features_sql(
    "dist_50, low_20, high_20, dist_min_20, dist_max_20"
)

POSITIONAL_SPLIT_SQL = f"""
WITH numbered AS (
    SELECT series_ticker, ticker, bar_date,
           row_number() OVER (PARTITION BY series_ticker ORDER BY bar_date, ticker) - 1 AS row_no
    FROM ({FEATURE_MATRIX_SQL})),
sizes AS (
    SELECT series_ticker, count(*) AS n, list(DISTINCT bar_date ORDER BY bar_date) AS dates
    FROM numbered GROUP BY 1)
SELECT numbered.*, if(row_no < floor(n * (1 - 0.2::DOUBLE)), 'train', 'validation') AS split,
       dates[floor(len(dates) * (1 - 0.2::DOUBLE))::INT + 1] AS val_split_date
FROM numbered JOIN sizes USING (series_ticker)
"""
