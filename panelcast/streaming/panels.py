"""Streaming jobs over candles and related feeds. Candles may be revised at any time.

Feeds are unioned and aggregated instead of using a stream-stream join. This keeps state to one small row
per ticker and day, regardless of which feed is ahead. Values that depend on adjacent days are recomputed
with the batch operators for the tickers changed in each micro-batch. Tables are bucketed by ticker or
month, and a micro-batch reads and compacts only the affected buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import SIDE_VOLUME_COLUMNS, build_schema_ddl
from panelcast.functions.names import extract_series
from panelcast.functions.times import utc_day
from panelcast.operators.features import build_next_session_features, with_returns
from panelcast.operators.panel import build_cells, cells_to_panel, price_in_cents
from panelcast.operators.performance import settle_forecasts
from panelcast.operators.skew import join_lookup, get_latest_by_key
from panelcast.operators.timeline import TICKER_DAYS
from panelcast.session import materialize, resolve_output_dir
from panelcast.sources.tables import Table, bucket_by_month, bucket_by_ticker
from panelcast.streaming.runner import AVAILABLE_NOW, Pace, start, await_queries

DAY_KEY = TICKER_DAYS.columns
PORTFOLIO_KEY = ["series_ticker", "forecaster", "bar_date"]
FORECAST_KEY = ["forecaster", "ticker", "bar_date"]
INPUT_KEY = ["is_candle", *FORECAST_KEY]

PRICE_FEATURES = (
    "ret_1",
    "ret_mean_5",
    "ret_std_5",
    "ret_mean_10",
    "ret_std_10",
    "dist_50",
    "dist_min_20",
    "dist_max_20",
)
LATEST_SCHEMA = (
    f"ticker STRING, last_date DATE, n_days BIGINT, {build_schema_ddl(PRICE_FEATURES)}"
)
SETTLEMENT_SCHEMA = (
    "forecaster STRING, ticker STRING, bar_date DATE, status STRING, pnl DOUBLE"
)
BOOK_SCHEMA = (
    "series_ticker STRING, forecaster STRING, bar_date DATE, n_settled BIGINT, n_open BIGINT, "
    "n_wins BIGINT, daily_pnl DOUBLE"
)


def stream_daily_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the daily panel from the candle and trade feeds."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_panel"
    cells = build_cells(
        pace.read(spark, data_dir, "candles"), pace.read(spark, data_dir, "trades")
    )
    panel = cells_to_panel(cells).select(
        *DAY_KEY, "candle_id", "price", "volume", *SIDE_VOLUME_COLUMNS
    )
    table = Table(
        spark,
        f"{job_dir}/panel",
        panel.schema,
        key=DAY_KEY,
        bucket_by=bucket_by_month("bar_date"),
    )
    await_queries(start(panel, table.write, f"{job_dir}/state", pace))
    return table.read()


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each ticker's price features for its next session."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_features"
    price_updates = cells_to_panel(
        build_cells(pace.read(spark, data_dir, "candles"), None)
    ).select(*DAY_KEY, "price")
    prices = Table(
        spark,
        f"{job_dir}/prices",
        price_updates.schema,
        key=DAY_KEY,
        bucket_by=bucket_by_ticker(),
    )
    latest_features = Table(
        spark,
        f"{job_dir}/latest",
        LATEST_SCHEMA,
        key=["ticker"],
        bucket_by=bucket_by_ticker(),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prices.write(batch, batch_id)
        latest_features.write(
            build_next_session_features(_read_changed_ticker_histories(prices)),
            batch_id,
        )

    await_queries(start(price_updates, process_batch, f"{job_dir}/state", pace))
    return latest_features.read()


def stream_forecast_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update daily PnL. A forecast stays open until its ticker's next candle settles it.

    Resubmitted forecasts and revised candles update ``settlements``, and only the days with changed
    settlements are re-aggregated.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_pnl"
    input_updates = _get_latest_inputs(
        pace.read(spark, data_dir, "forecasts"), pace.read(spark, data_dir, "candles")
    )
    inputs = Table(
        spark,
        f"{job_dir}/inputs",
        input_updates.schema,
        key=INPUT_KEY,
        bucket_by=bucket_by_ticker(),
    )
    month_bucket = bucket_by_month("bar_date")
    settlements = Table(
        spark,
        f"{job_dir}/settlements",
        SETTLEMENT_SCHEMA,
        key=FORECAST_KEY,
        bucket_by=month_bucket,
    )
    daily_pnl = Table(
        spark,
        f"{job_dir}/daily_pnl",
        BOOK_SCHEMA,
        key=PORTFOLIO_KEY,
        bucket_by=month_bucket,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        inputs.write(batch, batch_id)
        histories = materialize(_read_changed_ticker_histories(inputs))
        recomputed = _settle_forecasts(histories).join(
            _get_first_affected_dates(histories, inputs.last_write()), "ticker"
        )
        affected = materialize(recomputed.filter("bar_date >= reach").drop("reach"))
        settlements.write(
            affected.join(settlements.read(affected), affected.columns, "anti"),
            batch_id,
        )

        changed_keys = (
            settlements.last_write()
            .withColumn("series_ticker", extract_series())
            .select(*PORTFOLIO_KEY)
            .distinct()
        )
        rows = settlements.read(changed_keys).withColumn(
            "series_ticker", extract_series()
        )
        daily_pnl.write(
            _aggregate_books(join_lookup(rows, changed_keys, PORTFOLIO_KEY, "semi")),
            batch_id,
            clear=changed_keys,
        )

    await_queries(start(input_updates, process_batch, f"{job_dir}/state", pace))
    return daily_pnl.read()


def _read_changed_ticker_histories(table: Table) -> DataFrame:
    """Read all stored rows for the tickers in the table's latest commit."""
    tickers = table.last_write().select("ticker").distinct()
    return table.read(tickers).join(tickers, "ticker", "semi")


def _get_first_affected_dates(histories: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each ticker's earliest affected date. Changes can settle forecasts dated on the preceding candle."""
    first_changes = changes.groupBy("ticker").agg(
        F.min("bar_date").alias("first_change")
    )
    prev_candle_date = F.max(
        F.when(
            F.col("is_candle") & (F.col("bar_date") < F.col("first_change")),
            F.col("bar_date"),
        )
    )
    by_ticker = histories.join(first_changes, "ticker").groupBy("ticker")
    return by_ticker.agg(
        F.coalesce(prev_candle_date, F.min("first_change")).alias("reach")
    )


def _get_latest_inputs(forecasts: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the latest ``value`` of each forecast and each daily price."""
    forecast_rows = forecasts.select(
        F.lit(False), *FORECAST_KEY, "forecast_id", "expected_return"
    )
    price_rows = candles.select(
        F.lit(True), F.lit(""), "ticker", utc_day("ts"), "candle_id", price_in_cents()
    )
    return get_latest_by_key(
        forecast_rows.union(price_rows).toDF(*INPUT_KEY, "version", "value"),
        INPUT_KEY,
        "version",
        ["value"],
    )


def _settle_forecasts(inputs: DataFrame) -> DataFrame:
    """Return each forecast's PnL and status: 'settled', 'open', or 'void' if withdrawn or its day has no candle."""
    forecasts = inputs.filter("NOT is_candle").withColumnsRenamed(
        {"version": "forecast_id", "value": "expected_return"}
    )
    returns = with_returns(
        inputs.filter("is_candle").selectExpr(*DAY_KEY, "value AS price")
    )
    status = "CASE WHEN is_last THEN 'open' WHEN NOT is_last THEN 'settled' ELSE 'void' END AS status"
    joined = forecasts.select(*FORECAST_KEY).join(
        settle_forecasts(forecasts, returns), FORECAST_KEY, "left"
    )
    return joined.selectExpr(*FORECAST_KEY, status, "nvl(pnl, 0) AS pnl")


def _aggregate_books(settlements: DataFrame) -> DataFrame:
    return (
        settlements.filter("status != 'void'")
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            F.expr("count_if(status = 'settled') AS n_settled"),
            F.expr("count_if(status = 'open') AS n_open"),
            F.expr("count_if(status = 'settled' AND pnl > 0) AS n_wins"),
            F.expr("avg(pnl) FILTER (WHERE status = 'settled') AS daily_pnl"),
        )
    )
