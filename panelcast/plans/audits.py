"""Data quality audits for the stored history and its source downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.times import utc_day
from panelcast.operators import audits
from panelcast.operators.features import with_returns
from panelcast.operators.panel import price_in_cents
from panelcast.operators.skew import get_latest_by_key
from panelcast.operators.timeline import TICKER_DAYS
from panelcast.sources.catalog import read_history, read_table
from panelcast.sources.landing import parse_landed
from panelcast.sources.pages import get_listed_tickers, parse_payloads


def trade_download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each trade download completed, with the resume cursor for those that did not."""
    return audits.trace_download_pagination(
        parse_payloads(read_table(spark, data_dir, "trade_pages"), "trade_pages")
    )


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listed tickers with the stored history to find missing data and trades without a candle."""
    listed_tickers = get_listed_tickers(parse_landed(spark, data_dir, "market_pages"))
    return audits.audit_listing_coverage(listed_tickers, *read_history(spark, data_dir))


def candle_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ticker has one candle per day, no gaps and valid prices."""
    return audits.audit_candle_quality(read_table(spark, data_dir, "candles"))


def candle_trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each candle's volume with the stored trades to detect incomplete trade downloads."""
    return audits.reconcile_volumes(*read_history(spark, data_dir))


def forecast_lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and PnL of forecasts submitted after their settlement candle arrived, per forecaster.

    The settlement candle is the latest version of the ticker's next available daily candle. Forecasts
    without one are open. ``n_exposed`` counts forecasts submitted after any version of that candle arrived.
    """
    candles, forecasts = (
        read_table(spark, data_dir, name) for name in ("candles", "forecasts")
    )
    daily_candles = candles.groupBy("ticker", utc_day("ts").alias("bar_date")).agg(
        F.max_by(price_in_cents(), "candle_id").alias("price"),
        F.max_by("received_at", "candle_id").alias("settled_at"),
        F.min("received_at").alias("exposed_at"),
    )
    next_candle_times = {
        name: F.lead(name).over(TICKER_DAYS.ordered)
        for name in ("settled_at", "exposed_at")
    }
    latest_forecasts = get_latest_by_key(
        forecasts,
        ["forecaster", *TICKER_DAYS.columns],
        "forecast_id",
        ["expected_return", "filed_at"],
    )
    outcomes = with_returns(daily_candles).withColumns(next_candle_times)
    forecast_outcomes = latest_forecasts.filter("expected_return IS NOT NULL").join(
        outcomes, TICKER_DAYS.columns
    )
    is_lookahead = F.col("filed_at") > F.col("settled_at")
    return forecast_outcomes.groupBy("forecaster").agg(
        F.count("*").alias("n_forecasts"),
        F.count_if(F.isnull("settled_at")).alias("n_open"),
        F.count_if(is_lookahead).alias("n_lookahead"),
        F.count_if(F.col("filed_at") > F.col("exposed_at")).alias("n_exposed"),
        F.try_divide(F.count_if(is_lookahead), F.count("settled_at")).alias(
            "lookahead_share"
        ),
        F.zeroifnull(
            F.sum(F.when(is_lookahead, F.signum("expected_return") * F.col("target")))
        ).alias("lookahead_pnl"),
    )
