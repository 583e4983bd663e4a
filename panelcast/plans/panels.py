"""Build volumes, bars and panels from the stored candles and trades."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import extract_series
from panelcast.functions.times import HOUR, in_window, utc_day
from panelcast.operators import panel, trades
from panelcast.sources.catalog import read_history, read_table

DEFAULT_HISTORY_END = datetime(2026, 3, 1, tzinfo=UTC)


def history_window_scan(
    spark: SparkSession,
    data_dir: str,
    end: datetime = DEFAULT_HISTORY_END,
    window_days: int = 365,
) -> DataFrame:
    """Read candles in the ``window_days`` up to ``end`` (both bounds inclusive), without deduplicating."""
    candles = read_table(spark, data_dir, "candles").filter(in_window(end, window_days))
    return candles.select(
        "candle_id",
        extract_series().alias("series_ticker"),
        "ticker",
        "ts",
        utc_day("ts").alias("bar_date"),
        panel.price_in_cents().alias("price"),
        F.zeroifnull("volume").alias("volume"),
    )


def trade_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's dollar notional at the price the taker paid."""
    bar_date = utc_day("ts").alias("bar_date")
    notional = trades.notional().alias("notional")
    return read_table(spark, data_dir, "trades").select(
        "trade_id", "ticker", bar_date, "taker_side", notional
    )


def daily_side_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yes and no dollar volume per ticker and day. Trades are not deduplicated."""
    trades_with_side = read_table(spark, data_dir, "trades").filter(
        "taker_side IS NOT NULL"
    )
    return trades.aggregate_side_volumes(trades_with_side).drop("n_trades")


def hourly_trade_bars(
    spark: SparkSession, data_dir: str, interval: timedelta = HOUR
) -> DataFrame:
    """Build price bars from raw trades, at a finer ``interval`` than the exchange's daily candles."""
    return trades.build_price_bars(read_table(spark, data_dir, "trades"), interval)


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel for series-level jobs: one candle per ticker and day, joined with that day's volumes."""
    return panel.build_daily_panel(*read_history(spark, data_dir))


def exact_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel for single-ticker jobs: forward-filled candles joined with volumes on the exact timestamp."""
    return panel.build_exact_time_panel(*read_history(spark, data_dir))


def price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel without trade volumes, for jobs that don't need to read trades."""
    return panel.build_daily_panel(read_table(spark, data_dir, "candles"))
