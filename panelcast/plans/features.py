"""Jobs that build training sets and individual feature groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import DEFAULT_LAGS, feature_names, get_lag_names
from panelcast.operators import features, splits
from panelcast.operators.features import DEFAULT_MIN_OBS
from panelcast.operators.ordering import add_row_number
from panelcast.operators.skew import join_lookup
from panelcast.operators.timeline import SERIES_DAYS, TICKER_DAYS, TICKER_TIMES
from panelcast.plans.panels import daily_panel, exact_time_panel, price_panel
from panelcast.session import materialize


def build_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default feature matrix lazily, so that a job computes only the features it uses."""
    return features.build_feature_matrix(daily_panel(spark, data_dir))


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    n_lags: int = DEFAULT_LAGS,
    min_obs: int = DEFAULT_MIN_OBS,
) -> DataFrame:
    """Build the training set for all series: features and next return for the complete rows of liquid tickers."""
    matrix = features.build_feature_matrix(
        daily_panel(spark, data_dir), n_lags=n_lags, min_obs=min_obs
    )
    if matrix.select("ticker").isEmpty():
        raise ValueError(
            f"No ticker has {max(min_obs, 1)} rows with all features of {n_lags} lags. "
            "Lower min_obs or n_lags, or supply a longer history."
        )
    return matrix


def ticker_feature_matrix(
    spark: SparkSession, data_dir: str, n_lags: int = DEFAULT_LAGS
) -> DataFrame:
    """Build the per-ticker training sets, keeping all rows and leaving missing features null."""
    features_df = features.with_features(
        exact_time_panel(spark, data_dir), TICKER_TIMES, n_lags
    )
    return features_df.selectExpr(
        *TICKER_TIMES.columns, *feature_names(n_lags), "target"
    )


def padded_returns_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's returns with and without forward-filled prices, and the next return as the target."""
    columns = ("price", "padded_price", "ret", "ret_unpadded", "target", "is_last")
    return features.with_returns(price_panel(spark, data_dir)).select(
        *TICKER_DAYS.columns, *columns
    )


def lag_features(
    spark: SparkSession, data_dir: str, n_lags: int = DEFAULT_LAGS
) -> DataFrame:
    """Compute ``n_lags`` lags of the returns and per-side volumes for each panel row."""
    return _select_features(daily_panel(spark, data_dir), get_lag_names(n_lags), n_lags)


def rolling_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum and volatility as the mean and standard deviation of the previous 5 and 10 returns."""
    return _select_features(
        price_panel(spark, data_dir),
        ["ret_mean_5", "ret_std_5", "ret_mean_10", "ret_std_10"],
    )


def volume_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity and order flow features: rolling mean dollar volume and the previous row's yes/no imbalance."""
    return _select_features(
        daily_panel(spark, data_dir), ["vol_mean_5", "vol_mean_10", "vol_imbalance"]
    )


def price_position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous price's distance from 50 cents (even odds) and from its 20-row low and high."""
    feature_cols = ["dist_50", "low_20", "high_20", "dist_min_20", "dist_max_20"]
    return _select_features(price_panel(spark, data_dir), feature_cols)


def positional_split(
    spark: SparkSession, data_dir: str, val_ratio: float = splits.DEFAULT_VAL_RATIO
) -> DataFrame:
    """Number each series' training rows by date and ticker, and hold out the last ``val_ratio`` for validation.

    Rows from one date may fall into both sets. ``val_split_date`` splits by date count instead of row count.
    """
    row_keys = materialize(
        build_training_rows(spark, data_dir).select(
            "series_ticker", "ticker", "bar_date"
        )
    )
    calendar = splits.build_calendar(row_keys, SERIES_DAYS)
    split_points = calendar.groupBy("series_ticker").agg(
        F.max(splits.training_size("n_rows", val_ratio)).alias("n_train"),
        splits.validation_start_date(val_ratio),
    )
    numbered_rows = add_row_number(
        row_keys, ["series_ticker"], ["bar_date", "ticker"], "place"
    )
    split_expr = "IF(place <= n_train, 'train', 'validation') AS split"
    return join_lookup(numbered_rows, split_points, ["series_ticker"]).selectExpr(
        *row_keys.columns, "place - 1 AS row_no", split_expr, "val_split_date"
    )


def _select_features(
    panel: DataFrame, feature_cols: Sequence[str], n_lags: int = 0
) -> DataFrame:
    return features.with_features(panel, n_lags=n_lags).selectExpr(
        *TICKER_DAYS.columns, *feature_cols
    )
