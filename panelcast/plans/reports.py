"""Settle submitted forecasts and build performance reports, PnL curves, rankings and portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import measures
from panelcast.functions.names import to_export_name, extract_series, to_short_label
from panelcast.operators import performance, portfolio, splits
from panelcast.operators.features import with_returns
from panelcast.operators.ordering import add_row_number
from panelcast.operators.performance import REPORT_METRICS, RESULT_VALUES
from panelcast.operators.timeline import SERIES_DAYS, Timeline
from panelcast.operators.tracking import as_entries
from panelcast.plans.panels import price_panel
from panelcast.session import materialize, resolve_output_dir
from panelcast.sources.catalog import read_table
from panelcast.sources.ledger import Ledger
from panelcast.sources.tables import EXPORT_ROWS, ONE_FILE, overwrite_table

FORECASTER_DAYS = Timeline(("series_ticker", "forecaster"))
FORECASTER_TICKER_DAYS = Timeline(("forecaster", "ticker"))


def forecast_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each forecast against its ticker's next return, trading one unit in the predicted direction."""
    forecasts = read_table(spark, data_dir, "forecasts")
    return performance.settle_forecasts(
        forecasts, with_returns(price_panel(spark, data_dir))
    ).drop("is_last")


def performance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute PnL, Sharpe ratio, drawdown, win rate and accuracy per series and forecaster.

    Returns unrounded values and writes a rounded copy to ``forecaster_reports`` as JSON, partitioned by series.
    """
    report = materialize(_build_forecaster_reports(spark, data_dir))
    rounded = report.select(
        *map(measures.as_published, report.columns),
        to_export_name().alias("export_name"),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/forecaster_reports"
    overwrite_table(
        rounded,
        path,
        partition_by=["export_name"],
        rows_per_file=ONE_FILE,
        file_format="json",
    )
    return report


def ticker_performance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a performance report per forecaster and ticker, treating each row as one day.

    Writes the cumulative PnL to ``ticker_curves``, and logs each report to the ledger as a run whose
    id is the hash of its forecaster and ticker.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    timeline = FORECASTER_TICKER_DAYS
    curves = performance.ticker_curves(forecast_pnl(spark, data_dir), timeline)
    report = performance.build_ticker_report(
        overwrite_table(curves, f"{output_dir}/ticker_curves").read(), timeline
    )
    runs = report.select(
        *map(measures.as_published, report.columns),
        F.xxhash64(*timeline.keys).alias("run_id"),
        extract_series().alias("series_ticker"),
    )
    Ledger(spark, output_dir).log(
        as_entries(runs, params=timeline.keys, metrics=["n_days", *REPORT_METRICS])
    )
    return report


def backtest_results_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export settled forecasts as CSV partitioned by series and forecaster, then read back and summarize them."""
    partition_cols = ["export_name", "forecaster"]
    results = forecast_pnl(spark, data_dir).withColumn("export_name", to_export_name())
    exported = overwrite_table(
        results.select("bar_date", "ticker", *RESULT_VALUES, *partition_cols),
        f"{resolve_output_dir(spark, output_dir)}/forecast_results",
        partition_by=partition_cols,
        sort_by=["bar_date", "ticker"],
        rows_per_file=EXPORT_ROWS,
        file_format="csv",
    ).read()
    # Empty partition values and CSV fields are read back as null. These columns are never null, so restore "".
    return (
        exported.fillna("", [*partition_cols, "ticker"])
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            F.sum("pnl").alias("sum_pnl"),
            F.sum(F.abs("y_hat")).alias("sum_abs_y_hat"),
        )
    )


def pnl_curve(
    spark: SparkSession, data_dir: str, val_ratio: float = splits.DEFAULT_VAL_RATIO
) -> DataFrame:
    """Compute equal-weight daily PnL, cumulative PnL and drawdown, and flag the validation start date."""
    daily_pnl = materialize(
        performance.daily_pnl(forecast_pnl(spark, data_dir), FORECASTER_DAYS)
    )
    split_dates = (
        splits.build_calendar(daily_pnl, SERIES_DAYS)
        .groupBy("series_ticker")
        .agg(splits.validation_start_date(val_ratio))
    )
    return performance.mark_validation_split(
        performance.add_pnl_curve(daily_pnl, FORECASTER_DAYS),
        split_dates,
        "series_ticker",
    )


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's PnL metrics per calendar month, resetting cumulative PnL each month."""
    monthly_timeline = Timeline((*FORECASTER_DAYS.keys, "month_start"))
    daily_pnl = performance.daily_pnl(forecast_pnl(spark, data_dir), FORECASTER_DAYS)
    return (
        performance.add_pnl_curve(
            daily_pnl.withColumn("month_start", F.trunc("bar_date", "month")),
            monthly_timeline,
        )
        .groupBy(*monthly_timeline.keys)
        .agg(*performance.pnl_curve_metrics())
        .select(
            *monthly_timeline.keys,
            "n_days",
            "total_pnl",
            "sharpe_ratio",
            "win_rate",
            "max_drawdown",
        )
    )


def ticker_total_pnl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank tickers by total PnL per series and forecaster, and write the totals as CSV in descending order."""
    keys = FORECASTER_DAYS.keys
    totals = performance.aggregate_ticker_pnl(forecast_pnl(spark, data_dir), keys)
    ranked = add_row_number(totals, keys, performance.pnl_rank_order(), "pnl_rank")
    partition_cols = [
        to_export_name().alias("export_name"),
        to_export_name("forecaster").alias("forecaster"),
    ]
    overwrite_table(
        ranked.select("ticker", "total_pnl", *partition_cols),
        f"{resolve_output_dir(spark, output_dir)}/forecaster_ticker_pnl",
        partition_by=["export_name", "forecaster"],
        sort_by=performance.pnl_rank_order(),
        rows_per_file=EXPORT_ROWS,
        file_format="csv",
    )
    return ranked


def top_tickers(
    spark: SparkSession, data_dir: str, forecaster: str = "candidate", top: int = 20
) -> DataFrame:
    """Return the ``top`` most profitable tickers in each series, with chart labels."""
    results = forecast_pnl(spark, data_dir).filter(F.col("forecaster") == forecaster)
    # Filtering on the rank lets Spark keep only each task's top rows before shuffling by series.
    rank = F.row_number().over(
        Window.partitionBy("series_ticker").orderBy(*performance.pnl_rank_order())
    )
    ranked = performance.aggregate_ticker_pnl(results, ["series_ticker"]).withColumn(
        "pnl_rank", rank
    )
    return ranked.filter(F.col("pnl_rank") <= top).select(
        "series_ticker",
        "pnl_rank",
        "ticker",
        to_short_label().alias("short_label"),
        "total_pnl",
        (performance.rounded_total_pnl() >= 0).alias("is_gain"),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's daily MSE, MAE, sign accuracy and R-squared across all series."""
    return (
        forecast_pnl(spark, data_dir)
        .groupBy("forecaster", "bar_date")
        .agg(
            F.count("*").alias("n_rows"),
            measures.mse().alias("mse"),
            measures.mae().alias("mae"),
            measures.n_moved().alias("n_moved"),
            measures.sign_accuracy().alias("sign_accuracy"),
            measures.r_squared().alias("r2"),
        )
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    candidate: str = "candidate",
    baseline: str = "baseline",
) -> DataFrame:
    """Compare two forecasters' report metrics; a positive difference favours the candidate."""
    reports = _build_forecaster_reports(spark, data_dir)
    return performance.compare_reports(
        reports, ["series_ticker"], "forecaster", candidate, baseline
    )


def l1_portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize forecasts into portfolio weights whose absolute values sum to one per series, forecaster and day."""
    weights = portfolio.add_weights(
        materialize(forecast_pnl(spark, data_dir)), FORECASTER_DAYS.columns
    )
    return weights.select(
        *FORECASTER_DAYS.keys, "ticker", "bar_date", "y_hat", "weight", "weighted_pnl"
    )


def l1_portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PnL, exposure and turnover of the L1-normalized portfolio."""
    history = portfolio.build_portfolio_history(
        materialize(forecast_pnl(spark, data_dir)), FORECASTER_DAYS
    )
    columns = (
        "n_tickers",
        "book_pnl",
        "cum_pnl",
        "net_exposure",
        "win_rate",
        "turnover",
    )
    return history.select(*FORECASTER_DAYS.columns, *columns)


def _build_forecaster_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.build_panel_report(
        materialize(forecast_pnl(spark, data_dir)), FORECASTER_DAYS
    )
