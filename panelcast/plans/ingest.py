"""Parse the exchange's landed JSON responses into typed rows and panels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import CANDLE_VALUE_COLUMNS, DOLLAR_COLUMNS, TRADE_COLUMNS
from panelcast.functions.names import extract_series
from panelcast.operators import panel
from panelcast.operators.ordering import add_running_total
from panelcast.operators.skew import join_lookup, get_latest_by_key
from panelcast.operators.timeline import TICKER_TIMES
from panelcast.session import resolve_output_dir
from panelcast.sources import pages
from panelcast.sources.catalog import read_table
from panelcast.sources.landing import parse_landed, read_landed
from panelcast.sources.tables import overwrite_table


def list_series_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every entry of each series' listing pages in page order, flagging each ticker's first occurrence."""
    listings = parse_landed(spark, data_dir, "market_pages").select(
        "series_ticker", "page_id", "tickers"
    )
    running_totals = add_running_total(
        listings.filter("size(tickers) > 0"),
        ["series_ticker"],
        ["page_id"],
        F.size("tickers"),
        "last_no",
    )
    entries = running_totals.select(
        "*", F.posexplode("tickers").alias("place", "ticker")
    ).selectExpr(
        "series_ticker",
        "last_no - size(tickers) + place + 1 AS listing_no",
        "page_id",
        "ticker",
    )
    first_occurrences = entries.groupBy("series_ticker", "ticker").agg(
        F.min("listing_no").alias("first_no")
    )
    joined_df = join_lookup(entries, first_occurrences, ["series_ticker", "ticker"])
    return joined_df.selectExpr(*entries.columns, "listing_no = first_no AS is_first")


def flatten_candle_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten batched responses into one typed row per candle, keeping duplicates and adding the price in cents.

    Invalid records are written to ``quarantine``; with ``strict``, an unparseable number also fails the job.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    (candles,) = read_landed(spark, data_dir, output_dir, "candle_pages", strict=strict)
    price = panel.price_in_cents().alias("price")
    return candles.select(
        "page_id",
        "market_no",
        "candle_no",
        "ticker",
        "ts",
        *CANDLE_VALUE_COLUMNS,
        price,
    )


def flatten_ticker_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten single-ticker responses to the latest candle per ticker and timestamp, forward-filling prices."""
    output_dir = resolve_output_dir(spark, output_dir)
    (candles,) = read_landed(spark, data_dir, output_dir, "ticker_pages", strict=strict)
    n_prices = F.size(F.array_compact(F.array(*DOLLAR_COLUMNS)))
    latest_df = get_latest_by_key(
        candles, TICKER_TIMES.columns, "candle_id", CANDLE_VALUE_COLUMNS
    )
    return panel.forward_fill(
        latest_df.withColumn("n_own", n_prices), TICKER_TIMES, DOLLAR_COLUMNS
    ).select(
        extract_series().alias("series_ticker"),
        *TICKER_TIMES.columns,
        *CANDLE_VALUE_COLUMNS,
        panel.price_in_cents().alias("price"),
        (n_prices > F.col("n_own")).alias("was_filled"),
    )


def flatten_trade_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten paginated responses into one typed row per trade, using the requested ticker and keeping duplicates."""
    output_dir = resolve_output_dir(spark, output_dir)
    (trades,) = read_landed(spark, data_dir, output_dir, "trade_pages", strict=strict)
    return trades.select("page_id", "trade_no", *TRADE_COLUMNS)


def page_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine responses that failed, are malformed or contain invalid records.

    They are written to ``faulty_pages`` with their raw payloads, for inspection or refetching.
    """
    invalid_dfs = [
        pages.faulty_pages(read_table(spark, data_dir, name), name)
        for name in pages.PARSERS
    ]
    path = f"{resolve_output_dir(spark, output_dir)}/faulty_pages"
    return (
        overwrite_table(reduce(DataFrame.unionByName, invalid_dfs), path)
        .read()
        .drop("payload")
    )


def series_panel_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily panel of every series' listed tickers from the landed responses.

    The ``series_panel`` table is partitioned by month and sorted by series and date, to allow partition
    pruning and data skipping. Series with no candles are written to ``series_without_candles``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    sources = ("market_pages", "candle_pages", "trade_pages")
    listings, candles, trades = read_landed(spark, data_dir, output_dir, *sources)
    daily_df = panel.build_daily_panel(candles, trades)
    listed_df = pages.get_listed_tickers(listings).join(
        daily_df.drop("series_ticker"), "ticker"
    )
    panel_df = overwrite_table(
        listed_df.select(
            *daily_df.columns, F.trunc("bar_date", "month").alias("bar_month")
        ),
        f"{output_dir}/series_panel",
        partition_by=["bar_month"],
        sort_by=["series_ticker", "bar_date", "ticker"],
    ).read()
    _write_missing_keys(
        listings, panel_df, "series_ticker", f"{output_dir}/series_without_candles"
    )
    return panel_df.drop("bar_month")


def ticker_panel_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build forward-filled time series with side volumes from the single-ticker responses.

    The result is written to ``ticker_panel``, and requested tickers with no candles to ``tickers_without_candles``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    candles, trades = read_landed(
        spark, data_dir, output_dir, "ticker_pages", "trade_pages"
    )
    panel_df = overwrite_table(
        panel.build_exact_time_panel(candles, trades), f"{output_dir}/ticker_panel"
    ).read()
    requested_df = read_table(spark, data_dir, "ticker_pages")
    _write_missing_keys(
        requested_df, panel_df, "ticker", f"{output_dir}/tickers_without_candles"
    )
    return panel_df


def _write_missing_keys(
    expected_df: DataFrame, actual_df: DataFrame, key: str, path: str
) -> None:
    overwrite_table(
        expected_df.select(key)
        .distinct()
        .join(actual_df.select(key).distinct(), key, "anti"),
        path,
    )
