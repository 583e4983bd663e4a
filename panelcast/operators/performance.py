"""Compute PnL, PnL curves and performance reports from predictions.

A *results* DataFrame has ``ticker``, a time column, ``y_true``, ``y_hat``, ``signal`` and ``pnl``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import measures
from panelcast.functions.names import extract_series
from panelcast.operators.skew import get_latest_by_key
from panelcast.operators.timeline import Timeline

RESULT_VALUES = ("y_true", "y_hat", "signal", "pnl")
REPORT_METRICS = (
    "total_pnl",
    "mean_daily_pnl",
    "sharpe_ratio",
    "max_drawdown",
    "win_rate",
    "global_r2_test",
    "global_acc_test",
)

# A day's offsetting gains and losses can leave a floating-point error below this, which must not count as a win.
FLAT_PNL_TOLERANCE = 1e-12

# Totals are rounded to this many decimals before comparison, so that summation order cannot affect ranks.
RANK_DECIMALS = 9


def add_signal_and_pnl(predictions: DataFrame) -> DataFrame:
    """Add ``signal`` and ``pnl`` for a unit position in the predicted direction."""
    signal = F.signum("y_hat")
    return predictions.withColumns({"signal": signal, "pnl": signal * F.col("y_true")})


def settle_forecasts(forecasts: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute results for the latest forecast per forecaster, ticker and day; a null forecast is a withdrawal.

    ``is_last`` flags results that are pending the ticker's next candle.
    """
    latest = get_latest_by_key(
        forecasts,
        ["forecaster", "ticker", "bar_date"],
        "forecast_id",
        ["expected_return"],
    )
    actuals = returns.select(
        "ticker", "bar_date", "is_last", F.col("target").alias("y_true")
    )
    matched = latest.filter("expected_return IS NOT NULL").join(
        actuals, ["ticker", "bar_date"]
    )
    predictions = matched.withColumns(
        {"series_ticker": extract_series(), "y_hat": F.col("expected_return")}
    )
    return add_signal_and_pnl(predictions).select(
        "series_ticker", "forecaster", "ticker", "bar_date", *RESULT_VALUES, "is_last"
    )


def daily_pnl(results: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the PnL per date, equally weighted across tickers."""
    return results.groupBy(*timeline.columns).agg(
        F.count("*").alias("n_tickers"), F.avg("pnl").alias("daily_pnl")
    )


def add_pnl_curve(daily_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``cum_pnl``, its running maximum ``peak_pnl``, and ``drawdown`` to ``daily_pnl`` rows.

    The peak starts at the first day's value, so a first-day loss does not count as a drawdown.
    """
    return (
        daily_df.withColumn("cum_pnl", F.sum("daily_pnl").over(timeline.so_far))
        .withColumn("peak_pnl", F.max("cum_pnl").over(timeline.so_far))
        .withColumn("drawdown", F.col("cum_pnl") - F.col("peak_pnl"))
    )


def mark_validation_split(
    curves: DataFrame, splits: DataFrame, join_key: str
) -> DataFrame:
    """Add ``is_val_split`` to ``curves``, flagging the ``val_split_date`` in ``splits`` for each ``join_key``."""
    joined = curves.join(splits.select(join_key, "val_split_date"), join_key)
    return joined.selectExpr(
        *curves.columns, "bar_date <=> val_split_date AS is_val_split"
    )


def pnl_curve_metrics(win_above: float = FLAT_PNL_TOLERANCE) -> list[Column]:
    """Return the aggregate expressions that summarize a PnL curve."""
    return [
        F.count("*").alias("n_days"),
        F.sum("daily_pnl").alias("total_pnl"),
        F.avg("daily_pnl").alias("mean_daily_pnl"),
        measures.sharpe_ratio().alias("sharpe_ratio"),
        F.min("drawdown").alias("max_drawdown"),
        measures.fraction_where(F.col("daily_pnl") > win_above).alias("win_rate"),
    ]


def accuracy_metrics(r2_name: str, accuracy_name: str) -> list[Column]:
    """Return the R-squared and sign accuracy aggregates, aliased to the given names."""
    return [
        measures.r_squared().alias(r2_name),
        measures.sign_accuracy().alias(accuracy_name),
    ]


def build_panel_report(results: DataFrame, timeline: Timeline) -> DataFrame:
    """Build a performance report for each group across its tickers. ``results`` is read three times."""
    keys = list(timeline.keys)
    ticker_counts = results.groupBy(*keys).agg(
        F.count_distinct("ticker").alias("n_tickers")
    )
    pnl_stats = (
        add_pnl_curve(daily_pnl(results, timeline), timeline)
        .groupBy(*keys)
        .agg(*pnl_curve_metrics())
    )
    accuracy_stats = results.groupBy(*keys).agg(
        *accuracy_metrics("global_r2_test", "global_acc_test")
    )
    return ticker_counts.join(pnl_stats, keys).join(accuracy_stats, keys)


def ticker_curves(results: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the PnL curve to per-ticker results, which have one row per day."""
    return add_pnl_curve(results.withColumn("daily_pnl", F.col("pnl")), timeline)


def build_ticker_report(curves: DataFrame, timeline: Timeline) -> DataFrame:
    """Build a performance report for each ticker from the output of ``ticker_curves``."""
    accuracy_aggs = accuracy_metrics("global_r2_test", "global_acc_test")
    return curves.groupBy(*timeline.keys).agg(
        *pnl_curve_metrics(win_above=0.0), *accuracy_aggs
    )


def mean_training_scores(refit_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average each group's training scores across refits."""
    return refit_metrics.groupBy(*keys).agg(
        F.avg("r2_train").alias("mean_r2_train"),
        F.avg("acc_train").alias("mean_acc_train"),
    )


def aggregate_ticker_pnl(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_days`` and ``total_pnl`` per group and ticker."""
    agg_exprs = [F.count("*").alias("n_days"), F.sum("pnl").alias("total_pnl")]
    return results.groupBy(*keys, "ticker").agg(*agg_exprs)


def rounded_total_pnl() -> Column:
    """Return ``total_pnl`` rounded for stable comparisons."""
    return F.round("total_pnl", RANK_DECIMALS)


def pnl_rank_order() -> list[Column]:
    """Return the sort order for ``aggregate_ticker_pnl`` output: descending PnL, with ties broken by ticker."""
    return [rounded_total_pnl().desc(), F.asc("ticker")]


def compare_reports(
    reports: DataFrame,
    keys: Sequence[str],
    label_col: str,
    candidate: str,
    baseline: str,
) -> DataFrame:
    """Compare the candidate and baseline reports, identified by ``label_col``, with one row per group and metric."""
    metric_cols = [name for name in REPORT_METRICS if name != "mean_daily_pnl"]
    is_candidate = F.col(label_col) == candidate
    return (
        reports.filter(F.col(label_col).isin(candidate, baseline))
        .unpivot([*keys, label_col], metric_cols, "metric", "value")
        .groupBy(*keys, "metric")
        .agg(
            F.bool_or(is_candidate).alias("has_candidate"),
            F.max(F.when(is_candidate, F.col("value"))).alias("candidate"),
            F.max(F.when(~is_candidate, F.col("value"))).alias("baseline"),
        )
        .filter("has_candidate")
        .selectExpr(
            *keys,
            "metric",
            "candidate",
            "baseline",
            "candidate - baseline AS difference",
        )
    )
