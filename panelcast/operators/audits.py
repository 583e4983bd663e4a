"""Data quality checks for the implicit assumptions that the panel and features make about their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.times import DAY, floor_time, to_micros, utc_day
from panelcast.operators.ordering import add_running_min
from panelcast.operators.panel import get_latest_candles
from panelcast.operators.skew import join_lookup
from panelcast.operators.timeline import TICKER_DAYS
from panelcast.session import materialize_sized

# Contract counts have a precision of 0.01, so a smaller difference is floating-point error.
VOLUME_TOLERANCE = 0.005


def audit_candle_quality(candles: DataFrame) -> DataFrame:
    """Count duplicate, superseded and invalid candles and missing days per ticker."""
    audited_cols = ["ts", "mean_dollars", "high_dollars", "low_dollars"]
    versions = candles.groupBy("ticker", "candle_id", *audited_cols).agg(
        F.count("*").alias("n_rows")
    )
    daily_stats = versions.groupBy("ticker", utc_day("ts").alias("bar_date")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        *(F.max_by(name, "candle_id").alias(name) for name in audited_cols),
    )
    gap_days = F.zeroifnull(
        F.datediff("bar_date", F.lag("bar_date").over(TICKER_DAYS.ordered)) - 1
    )
    return (
        daily_stats.withColumn("gap", gap_days.cast("bigint"))
        .groupBy("ticker")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_days"),
            (F.sum("n_rows") - F.sum("n_versions")).alias("n_repeats"),
            (F.sum("n_versions") - F.count("*")).alias("n_superseded"),
            F.count_if(F.zeroifnull("mean_dollars") == 0).alias("n_no_price"),
            F.count_if(F.col("high_dollars") < F.col("low_dollars")).alias(
                "n_bad_range"
            ),
            F.count_if(F.col("ts") != floor_time("ts", DAY)).alias("n_off_midnight"),
            F.sum("gap").alias("n_missing_days"),
            F.max("gap").alias("longest_gap"),
        )
    )


def audit_listing_coverage(
    listings: DataFrame, candles: DataFrame, trades: DataFrame
) -> DataFrame:
    """Report data coverage and the number of trades without a candle for each ticker that is listed or has data."""
    bar_date = utc_day("ts").alias("bar_date")
    distinct_trades = trades.select("ticker", bar_date, "trade_id").distinct()
    source_records = (
        distinct_trades.select("ticker", "bar_date", F.lit("trade").alias("kind"))
        .unionByName(candles.select("ticker", bar_date, F.lit("candle").alias("kind")))
        .unionByName(
            listings.select("ticker", F.lit("listing").alias("kind")),
            allowMissingColumns=True,
        )
    )
    daily_coverage = source_records.groupBy("ticker", "bar_date").agg(
        F.expr("bool_or(kind = 'listing') AS is_listed"),
        F.expr("bool_or(kind = 'candle') AS has_candle"),
        F.expr("count_if(kind = 'trade') AS n_trades"),
    )
    ticker_coverage = daily_coverage.groupBy("ticker").agg(
        F.expr("bool_or(is_listed) AS is_listed"),
        F.expr("count_if(has_candle) AS n_candle_days"),
        F.expr("sum(n_trades) AS n_trades"),
        F.expr("sum(IF(has_candle, 0, n_trades)) AS n_orphan_trades"),
    )
    status = F.expr("""CASE WHEN NOT is_listed THEN 'unlisted'
                WHEN n_candle_days = 0 AND n_trades = 0 THEN 'no_data'
                WHEN n_candle_days = 0 THEN 'no_candles'
                WHEN n_trades = 0 THEN 'no_trades'
                ELSE 'covered' END""")
    return ticker_coverage.withColumn("status", status)


def reconcile_volumes(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile the volume of each candle's latest version with the deduplicated trades in its trailing 24 hours."""
    join_keys = TICKER_DAYS.columns
    bars = get_latest_candles(candles).select(
        *join_keys,
        F.unix_micros("ts").alias("bar_end"),
        F.zeroifnull("volume").alias("volume"),
    )
    # A trade can only match the same day's or the next day's candle, which gives the range join equi-join keys.
    trade_date = utc_day("ts")
    candidate_trades = (
        trades.select("trade_id", "ticker", "ts", "count_fp")
        .distinct()
        .withColumn(
            "bar_date", F.explode(F.array(trade_date, F.date_add(trade_date, 1)))
        )
    )
    trade_volumes = (
        join_lookup(candidate_trades, bars, join_keys)
        .filter((F.col("bar_end") - F.unix_micros("ts")).between(0, to_micros(DAY) - 1))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_trades"), F.sum("count_fp").alias("traded"))
    )
    volume_diff = F.col("traded") - F.col("volume")
    status = F.when(F.abs(volume_diff) < VOLUME_TOLERANCE, "match").when(
        volume_diff < 0, "trades_short"
    )
    return (
        bars.join(trade_volumes, join_keys, "left")
        .fillna(0, ["n_trades", "traded"])
        .select(
            *join_keys,
            "volume",
            "n_trades",
            "traded",
            status.otherwise("trades_over").alias("status"),
        )
    )


def trace_download_pagination(parsed_pages: DataFrame) -> DataFrame:
    """Trace each trade download's cursor chain from its first page and report whether it is complete or broken.

    Uses pointer jumping: each iteration joins every chain to the chain starting at its next page, doubling
    its length. A million-page download takes twenty iterations and is never collected into a single task.
    """
    chains = materialize_sized(_build_page_links(parsed_pages))
    while not chains.filter("is_start AND next_page_id IS NOT NULL").isEmpty():
        successors = chains.select(
            F.col("first_page_id").alias("next_page_id"), F.struct("*").alias("onward")
        )
        extended_chains = chains.join(successors, "next_page_id").selectExpr(
            "first_page_id",
            "ticker",
            "is_start",
            "onward.last_page_id",
            "onward.next_page_id",
            "onward.cursor",
            "n_pages + onward.n_pages AS n_pages",
            "n_trades + onward.n_trades AS n_trades",
        )
        chains = materialize_sized(
            chains.filter("next_page_id IS NULL").unionByName(extended_chains)
        )
    return chains.filter("is_start").selectExpr(
        "first_page_id",
        "ticker",
        "IF(cursor IS NULL, 'complete', 'broken') AS status",
        "last_page_id",
        "n_pages",
        "n_trades",
        "cursor AS resume_cursor",
    )


def _build_page_links(parsed_pages: DataFrame) -> DataFrame:
    """Build a single-page chain per valid page, linked to the first later page requested with its cursor."""
    valid_pages = parsed_pages.filter("reason IS NULL").selectExpr(
        "page_id",
        "ticker",
        "nullif(request_cursor, '') AS request_cursor",
        "CAST(nvl(array_size(body.trades), 0) AS BIGINT) AS n_trades",
        "IF(array_size(body.trades) > 0, nullif(body.cursor, ''), NULL) AS cursor",
    )
    # Emit each page under both its response cursor and its request cursor. In descending page order,
    # the running minimum of the requesting page IDs is the successor of the page that returned the cursor.
    links = valid_pages.selectExpr(
        "*", "stack(2, false, nvl(cursor, ''), true, request_cursor) AS (asks, link)"
    ).filter("link IS NOT NULL")
    request_page_id = F.when(F.col("asks"), F.col("page_id"))
    linked = add_running_min(
        links,
        ["ticker", "link"],
        [F.desc("page_id"), "asks"],
        request_page_id,
        "next_page_id",
    )
    return linked.filter("NOT asks").selectExpr(
        "page_id AS first_page_id",
        "ticker",
        "request_cursor IS NULL AS is_start",
        "page_id AS last_page_id",
        "next_page_id",
        "cursor",
        "1L AS n_pages",
        "n_trades",
    )
