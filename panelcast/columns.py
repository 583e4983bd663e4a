"""Candle and feature column names, and the feature vector layout."""

from __future__ import annotations

DOLLAR_COLUMNS = (
    "open_dollars",
    "high_dollars",
    "low_dollars",
    "close_dollars",
    "mean_dollars",
)
CANDLE_VALUE_COLUMNS = (*DOLLAR_COLUMNS, "volume")
TRADE_VALUE_COLUMNS = ("count_fp", "yes_price_dollars", "no_price_dollars")
TRADE_COLUMNS = ("trade_id", "ticker", "ts", "taker_side", *TRADE_VALUE_COLUMNS)
SIDE_VOLUME_COLUMNS = ("vol_yes", "vol_no", "vol_total")

DEFAULT_LAGS = 10

# Each column produces one feature per lag: ret_1, ret_2 and so on.
LAGGED_COLUMNS = ("ret", *SIDE_VOLUME_COLUMNS)

# Features that do not depend on the number of lags.
WINDOW_FEATURES = (
    "ret_mean_5",
    "ret_std_5",
    "vol_mean_5",
    "ret_mean_10",
    "ret_std_10",
    "vol_mean_10",
    "dist_50",
    "dist_min_20",
    "dist_max_20",
    "vol_imbalance",
)


def get_lag_names(n_lags: int = DEFAULT_LAGS) -> list[str]:
    """Return the lag feature names in ascending lag order."""
    return [
        f"{column}_{lag}" for lag in range(1, n_lags + 1) for column in LAGGED_COLUMNS
    ]


def feature_names(n_lags: int = DEFAULT_LAGS) -> list[str]:
    """Return all feature names in table column order."""
    return [*get_lag_names(n_lags), *WINDOW_FEATURES]


def get_feature_names(n_lags: int = DEFAULT_LAGS) -> list[str]:
    """Return all feature names in feature vector order.

    Lag features come last, so a feature's index does not depend on ``n_lags`` and runs with
    different ``n_lags`` can share a DataFrame. Indices past the end of a vector are treated as missing.
    """
    return [*WINDOW_FEATURES, *get_lag_names(n_lags)]


def get_feature_name(index: int) -> str:
    """Return the name of the feature at the given feature vector index."""
    if index < len(WINDOW_FEATURES):
        return WINDOW_FEATURES[index]
    lag_idx, column_idx = divmod(index - len(WINDOW_FEATURES), len(LAGGED_COLUMNS))
    return f"{LAGGED_COLUMNS[column_idx]}_{lag_idx + 1}"


def vector_position(name: str) -> int:
    """Return a feature's index in the feature vector."""
    if name in WINDOW_FEATURES:
        return WINDOW_FEATURES.index(name)
    column, _, lag = name.rpartition("_")
    return (
        len(WINDOW_FEATURES)
        + (int(lag) - 1) * len(LAGGED_COLUMNS)
        + LAGGED_COLUMNS.index(column)
    )


def build_schema_ddl(
    names: tuple[str, ...] | list[str], data_type: str = "DOUBLE"
) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)
