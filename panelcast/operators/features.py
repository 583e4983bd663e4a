"""Compute returns, features and the target for each panel row.

Offsets are in rows, not days. Features use only preceding rows, and the target uses the next row. All
windows share the same partitioning and ordering, so they need one shuffle and one sort, and Spark prunes
those whose columns are not selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    DEFAULT_LAGS,
    LAGGED_COLUMNS,
    SIDE_VOLUME_COLUMNS,
    WINDOW_FEATURES,
    feature_names,
    get_feature_names,
)
from panelcast.functions.numbers import EPSILON
from panelcast.operators.timeline import TICKER_DAYS, Timeline

ROLLING_ROWS = (5, 10)
RANGE_ROWS = 20
EVEN_ODDS = 50
DEFAULT_MIN_OBS = 30

# Time series that need more lags than this use a separate window, to avoid widening the frame for all others.
TYPICAL_LAGS = 24


def with_returns(
    panel: DataFrame, timeline: Timeline = TICKER_DAYS, pad: bool = True
) -> DataFrame:
    """Add ``ret``, ``target`` (the next return), a 1-based ``row_no`` and ``is_last``.

    A ``price`` of 0 becomes null. With ``pad``, missing prices are forward-filled, so a gap has a
    return of 0 and the next priced row gets the full price change. An unknown target defaults to 0.
    """
    window = timeline.ordered
    filled_price = F.last("price", ignorenulls=True)
    df = panel.withColumn("price", F.nullifzero("price")).withColumns(
        {
            "row_no": F.row_number().over(window),
            "padded_price": filled_price.over(timeline.so_far),
            "previous_padded_price": filled_price.over(timeline.earlier),
            "previous_price": F.lag("price").over(window),
            "next_price": F.lead("price").over(window),
            "is_last": F.lead(timeline.time).over(window).isNull(),
        }
    )
    unpadded_ret = F.expr("price / previous_price - 1")
    ret = F.expr("padded_price / previous_padded_price - 1") if pad else unpadded_ret
    target = F.zeroifnull(
        F.col("next_price") / F.col("padded_price" if pad else "price") - 1
    )
    return df.withColumns({"ret": ret, "ret_unpadded": unpadded_ret, "target": target})


def with_streaks(
    panel: DataFrame, timeline: Timeline = TICKER_DAYS, pad: bool = True
) -> DataFrame:
    """Add returns, ``price_streak``, ``ret_streak`` and ``vol_total_streak``.

    A streak is the number of consecutive non-null values immediately before the current row. A ``vol_total``
    of 0 is also treated as missing and becomes null.
    """
    preceding_window = timeline.over("UNBOUNDED")
    streak_exprs = [
        f"row_no - 1 - nvl(max(IF({name} IS NULL, row_no, 0)) {preceding_window}, 0) AS {name}_streak"
        for name in ("price", "ret", "vol_total")
    ]
    df = with_returns(
        panel.withColumn("vol_total", F.nullifzero("vol_total")), timeline, pad
    )
    return df.selectExpr("*", *streak_exprs)


def with_features(
    panel: DataFrame,
    timeline: Timeline = TICKER_DAYS,
    n_lags: int = DEFAULT_LAGS,
    pad: bool = True,
) -> DataFrame:
    """Add returns, streaks and all features. A feature is null if its window has too few rows or contains a null."""
    return _add_features(with_streaks(panel, timeline, pad), timeline, n_lags)


def _add_features(df: DataFrame, timeline: Timeline, n_lags: int) -> DataFrame:
    over = timeline.over
    window_exprs = {
        "vol_imbalance": f"lag(try_divide(vol_yes - vol_no, vol_total + {EPSILON})) {over()}"
    }
    for lag in range(1, n_lags + 1):
        window_exprs.update(
            {f"{name}_{lag}": f"lag({name}, {lag}) {over()}" for name in LAGGED_COLUMNS}
        )

    rolling_specs = {
        "low_20": ("min", "price", RANGE_ROWS),
        "high_20": ("max", "price", RANGE_ROWS),
    }
    for window_size in ROLLING_ROWS:
        rolling_specs[f"ret_mean_{window_size}"] = ("avg", "ret", window_size)
        rolling_specs[f"ret_std_{window_size}"] = ("stddev_samp", "ret", window_size)
        rolling_specs[f"vol_mean_{window_size}"] = ("avg", "vol_total", window_size)
    masked_features = {}
    for name, (agg_func, column, window_size) in rolling_specs.items():
        window_exprs[name] = f"{agg_func}({column}) {over(window_size)}"
        masked_features[name] = F.expr(
            f"IF({column}_streak >= {window_size}, {name}, NULL)"
        )

    return (
        df.selectExpr(
            "*",
            *(f"{expression} AS {name}" for name, expression in window_exprs.items()),
        )
        .withColumns(masked_features)
        .selectExpr(
            "*",
            f"(previous_price - {EVEN_ODDS}) / {EVEN_ODDS} AS dist_50",
            f"(previous_price - low_20) / (high_20 - low_20 + {EPSILON}) AS dist_min_20",
            f"(high_20 - previous_price) / (high_20 - low_20 + {EPSILON}) AS dist_max_20",
        )
    )


def build_next_session_features(prices: DataFrame) -> DataFrame:
    """Build price features for the session after each ticker's ``last_date`` from daily ``price`` rows."""
    last_dates = prices.groupBy("ticker").agg(F.max("bar_date").alias("last_date"))
    next_sessions = last_dates.withColumn("bar_date", F.date_add("last_date", 1))
    zero_volumes = dict.fromkeys(SIDE_VOLUME_COLUMNS, F.lit(0.0))
    panel = prices.unionByName(next_sessions, allowMissingColumns=True).withColumns(
        zero_volumes
    )
    latest = with_features(panel, n_lags=1).filter("is_last")
    return latest.withColumn("n_days", F.col("row_no").cast("bigint") - 1)


def is_complete(n_lags: int | Column = DEFAULT_LAGS) -> Column:
    """Check whether all of a row's features are available, using the streaks instead of computing the features."""
    min_streak = F.greatest(F.lit(n_lags), F.lit(max(ROLLING_ROWS)))
    return (F.col("price_streak") >= RANGE_ROWS) & (
        F.least("ret_streak", "vol_total_streak") >= min_streak
    )


def is_liquid(
    complete: Column, min_obs: int | Column, timeline: Timeline = TICKER_DAYS
) -> Column:
    """Check whether a row's ticker has at least ``max(min_obs, 1)`` rows that satisfy ``complete``."""
    return F.count_if(complete).over(timeline.whole) >= F.greatest(
        F.lit(min_obs), F.lit(1)
    )


def filter_liquid_tickers(
    df: DataFrame, timeline: Timeline, complete: Column, min_obs: int | Column
) -> DataFrame:
    """Keep all rows of liquid tickers, to avoid computing features for illiquid ones."""
    return (
        df.withColumn("is_liquid", is_liquid(complete, min_obs, timeline))
        .filter("is_liquid")
        .drop("is_liquid")
    )


def build_feature_matrix(
    panel: DataFrame,
    timeline: Timeline = TICKER_DAYS,
    n_lags: int = DEFAULT_LAGS,
    min_obs: int = DEFAULT_MIN_OBS,
    pad: bool = True,
    drop_last_target: bool = False,
    needed_lags: Column | None = None,
) -> DataFrame:
    """Build a training set from a daily panel's complete rows, for tickers with at least ``min_obs`` of them.

    ``drop_last_target`` excludes each ticker's last row, whose target of 0 is only a placeholder.
    If ``needed_lags`` is set, a row requires only that many of the ``n_lags`` to be complete.
    """
    if n_lags < 1:
        raise ValueError(f"n_lags must be at least 1, not {n_lags}.")
    complete = is_complete(n_lags if needed_lags is None else needed_lags)
    complete &= ~(F.col("is_last") & F.lit(drop_last_target))
    liquid_df = filter_liquid_tickers(
        with_streaks(panel, timeline, pad), timeline, complete, min_obs
    )
    features_df = _add_features(liquid_df, timeline, n_lags).filter(complete)
    return features_df.selectExpr(
        "series_ticker", *timeline.columns, *feature_names(n_lags), "target"
    )


def feature_vector(n_lags: int = DEFAULT_LAGS) -> Column:
    """Assemble the feature columns into the ``features`` array used as model input."""
    return F.expr(f"array({', '.join(get_feature_names(n_lags))}) AS features")


def row_hash(time_col: str = "bar_date") -> Column:
    """Return the ``row_hash`` used to sample rows for each tree. It depends only on the ticker and time."""
    return F.xxhash64("ticker", time_col).alias("row_hash")


def with_feature_vectors(df: DataFrame, timeline: Timeline, max_lags: int) -> DataFrame:
    """Add ``features`` to ``with_streaks`` output, using each time series' own ``n_lags`` (at most ``max_lags``)."""

    def add_vectors(subset_df: DataFrame, window_size: int) -> DataFrame:
        lags_sql = f"collect_list(array({', '.join(LAGGED_COLUMNS)})) {timeline.over(window_size)}"
        vector_sql = f"concat(array({', '.join(WINDOW_FEATURES)}), flatten(slice(reverse({lags_sql}), 1, n_lags)))"
        return _add_features(subset_df, timeline, n_lags=0).withColumn(
            "features", F.expr(vector_sql)
        )

    if max_lags <= TYPICAL_LAGS:
        return add_vectors(df, max_lags)
    is_typical = F.col("n_lags") <= TYPICAL_LAGS
    return add_vectors(df.filter(is_typical), TYPICAL_LAGS).union(
        add_vectors(df.filter(~is_typical), max_lags)
    )
