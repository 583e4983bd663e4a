"""Streaming jobs for trade response pages and the trade feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import TRADE_COLUMNS
from panelcast.functions.times import HOUR, utc_day
from panelcast.operators.trades import (
    SIDES,
    to_single_trade_bars,
    is_late,
    merge_bars,
    finalize_bars,
    aggregate_side_volumes,
)
from panelcast.session import resolve_output_dir
from panelcast.sources import pages
from panelcast.sources.catalog import TRADE_SCHEMA
from panelcast.sources.landing import QUARANTINE_SCHEMA
from panelcast.sources.tables import Table, bucket_by_month
from panelcast.streaming.repeats import deduplicate_stream
from panelcast.streaming.runner import AVAILABLE_NOW, Pace, start, await_queries

PAGES_PER_BUCKET = 10_000_000

DAY_KEY = ["ticker", "bar_date"]
BAR_KEY = ["ticker", "bar_start"]


def stream_trade_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally ingest trade response pages into a typed, deduplicated trades table.

    Exact duplicates are appended once; records that differ in any trade column are all retained.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_trades"
    trades_table = Table(
        spark,
        f"{job_dir}/trades",
        TRADE_SCHEMA,
        bucket_by=bucket_by_month(utc_day("ts")),
    )
    page_bucket = F.expr(f"page_id DIV {PAGES_PER_BUCKET}")
    quarantine_table = Table(
        spark, f"{job_dir}/quarantine", QUARANTINE_SCHEMA, bucket_by=page_bucket
    )
    parsed_df = pages.parse_trade_pages(
        pace.read(spark, data_dir, "trade_pages"), require_id=True
    )
    # Key invalid records by their source position so that deduplication does not collapse them.
    error_location = F.when(
        F.isnotnull("reason"), F.concat_ws("/", "page_id", "trade_no")
    )
    deduped_df = deduplicate_stream(
        parsed_df.withColumn("fault_place", error_location),
        [*TRADE_COLUMNS, "fault_place"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.write(pages.faults(batch_df), batch_id)
        trades_table.write(pages.filter_valid_records(batch_df), batch_id)

    await_queries(start(deduped_df, process_batch, f"{job_dir}/state", pace))
    return trades_table.read()


def stream_daily_side_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily dollar volume per side (yes/no). Each trade counts once, even if late or redelivered."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_side_volume"
    trades_df = pace.read(spark, data_dir, "trades").filter(
        F.col("taker_side").isin(*SIDES)
    )
    volumes_df = aggregate_side_volumes(
        deduplicate_stream(trades_df.select(*TRADE_COLUMNS), ["trade_id"])
    )
    volumes_table = Table(
        spark,
        f"{job_dir}/volumes",
        volumes_df.schema,
        key=DAY_KEY,
        bucket_by=bucket_by_month("bar_date"),
    )
    await_queries(start(volumes_df, volumes_table.write, f"{job_dir}/state", pace))
    return volumes_table.read()


def stream_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    interval: timedelta = HOUR,
    grace: timedelta = HOUR,
) -> DataFrame:
    """Stream price bars, routing trades received more than ``grace`` after their bar ends to a separate table.

    Lateness is based on each trade's event and arrival times; a watermark would make it depend on batch boundaries.
    The feed is read once and the state holds only trade IDs; each micro-batch is merged into the stored bars.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_bars"
    trades_df = deduplicate_stream(pace.read(spark, data_dir, "trades"), ["trade_id"])
    is_late_trade = is_late(interval, grace)
    bar_schema = merge_bars(to_single_trade_bars(trades_df, interval)).schema
    bars_table = Table(
        spark,
        f"{job_dir}/bars",
        bar_schema,
        key=BAR_KEY,
        bucket_by=bucket_by_month(utc_day("bar_start")),
    )
    late_table = Table(
        spark,
        f"{job_dir}/late_trades",
        trades_df.schema,
        bucket_by=bucket_by_month(utc_day("received_at")),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.write(batch_df.filter(is_late_trade), batch_id)
        new_bars_df = to_single_trade_bars(batch_df.filter(~is_late_trade), interval)
        existing_bars_df = bars_table.read(new_bars_df).join(
            new_bars_df.select(*BAR_KEY).distinct(), BAR_KEY, "semi"
        )
        bars_table.write(
            merge_bars(existing_bars_df.unionByName(new_bars_df)), batch_id
        )

    await_queries(start(trades_df, process_batch, f"{job_dir}/state", pace))
    return finalize_bars(bars_table.read())
