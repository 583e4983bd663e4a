"""Compute trade notionals and aggregate trades into per-side volumes and price bars."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.times import floor_time, to_micros, utc_day

SIDES = ("yes", "no")

_SIZE_AND_PRICE = ("count_fp", "yes_price_dollars")


def notional() -> Column:
    """Return the dollar amount paid by the taker. Any side other than exactly 'yes' uses the 'no' price."""
    return F.expr(
        "count_fp * IF(taker_side = 'yes', yes_price_dollars, no_price_dollars)"
    )


def side_notionals() -> dict[str, Column]:
    """Return a trade's contribution to ``vol_yes`` and ``vol_no``. Both are null for any other taker side."""
    return {
        f"vol_{side}": F.when(F.col("taker_side") == side, notional()) for side in SIDES
    }


def aggregate_side_volumes(trades: DataFrame) -> DataFrame:
    """Aggregate the row count and per-side dollar volume by ticker and UTC day."""
    volume_aggs = [
        F.zeroifnull(F.sum(value)).alias(name)
        for name, value in side_notionals().items()
    ]
    return (
        trades.groupBy("ticker", utc_day("ts").alias("bar_date"))
        .agg(F.count("*").alias("n_trades"), *volume_aggs)
        .withColumn("vol_total", F.col("vol_yes") + F.col("vol_no"))
    )


def build_price_bars(trades: DataFrame, interval: timedelta) -> DataFrame:
    """Build OHLC bars of 'yes' prices from deduplicated trades with a positive size and price."""
    # Duplicates of a trade fall into the same bar, so deduplication and aggregation share one shuffle.
    return finalize_bars(
        merge_bars(
            to_single_trade_bars(trades, interval)
            .repartition("ticker", "bar_start")
            .distinct()
        )
    )


def to_single_trade_bars(trades: DataFrame, interval: timedelta) -> DataFrame:
    """Convert each trade with a positive size and price into a single-trade bar for ``merge_bars``."""
    size, price = map(F.col, _SIZE_AND_PRICE)
    tick = F.struct("ts", "trade_id", price.alias("dollars"))
    return trades.filter((size > 0) & (price > 0)).select(
        "ticker",
        floor_time("ts", interval).alias("bar_start"),
        tick.alias("open"),
        price.alias("high_dollars"),
        price.alias("low_dollars"),
        tick.alias("close"),
        (size * price).alias("dollars"),
        size.alias("volume"),
        F.lit(1).alias("n_trades"),
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars into one bar per ticker and interval."""
    return bars.groupBy("ticker", "bar_start").agg(
        *(F.min(name).alias(name) for name in ("open", "low_dollars")),
        *(F.max(name).alias(name) for name in ("close", "high_dollars")),
        *(F.sum(name).alias(name) for name in ("dollars", "volume", "n_trades")),
    )


def finalize_bars(bars: DataFrame) -> DataFrame:
    """Extract the open and close prices of merged bars and compute the volume-weighted mean price."""
    prices = (
        "open.dollars AS open_dollars",
        "high_dollars",
        "low_dollars",
        "close.dollars AS close_dollars",
    )
    return bars.selectExpr(
        "ticker",
        "bar_start",
        *prices,
        "dollars / volume AS mean_dollars",
        "volume",
        "n_trades",
    )


def is_late(interval: timedelta, grace_period: timedelta) -> Column:
    """Return whether a trade was received more than ``grace_period`` after the end of its bar."""
    elapsed_micros = F.unix_micros("received_at") - F.unix_micros(
        floor_time("ts", interval)
    )
    return elapsed_micros > to_micros(interval + grace_period)
