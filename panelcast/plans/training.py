"""End-to-end training jobs: from landed responses to tuned models, backtests and reports.

Runs are processed in batches. A run's summary row is written last and serves as its completion
marker, so a restarted job skips completed runs and resumes the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import DEFAULT_LAGS, build_schema_ddl
from panelcast.functions.measures import as_published
from panelcast.functions.names import to_export_name, extract_series
from panelcast.functions.times import timestamp_lit, utc_day
from panelcast.models.boosted_backtest import backtest_boosted, with_baseline
from panelcast.models.settings import DEFAULT_TRIALS, SEARCH_SPACE
from panelcast.models.tuning import get_best_settings, tune
from panelcast.operators import performance
from panelcast.operators.ordering import highest
from panelcast.operators.panel import PANEL_VALUES
from panelcast.operators.performance import REPORT_METRICS, RESULT_VALUES
from panelcast.operators.runs import (
    RUN_ARGUMENTS,
    Runs,
    has_valid_arguments,
    in_run_windows,
    prepare_series_runs,
    prepare_ticker_runs,
    series_run_entries,
)
from panelcast.operators.skew import join_lookup
from panelcast.operators.splits import DEFAULT_MIN_TRAIN, DEFAULT_VAL_RATIO
from panelcast.operators.timeline import Timeline
from panelcast.operators.tracking import as_entries
from panelcast.plans.runs import save_final_models, series_requests, ticker_requests
from panelcast.session import (
    materialize,
    materialize_sized,
    resolve_output_dir,
    run_together,
)
from panelcast.sources.landing import parse_landed, quarantine_invalid_records
from panelcast.sources.ledger import Ledger
from panelcast.sources.pages import get_listed_tickers
from panelcast.sources.registry import Registry
from panelcast.sources.tables import EXPORT_ROWS, ONE_FILE, Table

# An interruption loses at most one batch of roughly this many runs. Logged trials are preserved.
RUNS_PER_BATCH = 20_000

SERIES_COUNTS = ("n_tickers", "n_days")
TRAINING_SCORES = ("mean_r2_train", "mean_acc_train")
SERIES_MEASURES = (
    *REPORT_METRICS,
    "baseline_total_pnl",
    *TRAINING_SCORES,
    "best_val_mse",
)
TICKER_MEASURES = (*REPORT_METRICS, *TRAINING_SCORES, "best_val_mae")
SERIES_SUMMARY_SCHEMA = (
    "run_id BIGINT, series_ticker STRING, status STRING, val_split_date DATE, n_tickers BIGINT, "
    f"n_days BIGINT, {build_schema_ddl(SERIES_MEASURES)}"
)
TICKER_SUMMARY_SCHEMA = f"run_id BIGINT, ticker STRING, status STRING, n_rows BIGINT, n_days BIGINT, {build_schema_ddl(TICKER_MEASURES)}"

DATASET_PARAMS = ("dataset_name", "dataset_columns", "dataset_rows", "dataset_tickers")
ARTIFACTS = ("results_opt", "results_def", "per_ticker_pnl", "report", "model")

MODEL_DAYS = Timeline(("run_id", "model"))


@dataclass(frozen=True)
class RunArguments:
    """Parameters for a training run over the ``window_days`` of history up to ``as_of``."""

    as_of: datetime
    window_days: int = 365
    n_lags: int = DEFAULT_LAGS
    n_trials: int = DEFAULT_TRIALS
    val_ratio: float = DEFAULT_VAL_RATIO
    min_train: int = DEFAULT_MIN_TRAIN
    refit_freq: int = 1


def train_series(
    spark: SparkSession,
    data_dir: str,
    series_ticker: str,
    arguments: RunArguments,
    output_dir: str,
    experiment_name: str | None = None,
) -> DataFrame:
    """Run ``series_train_and_backtest`` for one series. The same request always gets the same run id."""
    request = _build_single_request(
        spark, arguments, series_ticker=F.lit(series_ticker)
    )
    return series_train_and_backtest(
        spark, data_dir, output_dir, request, experiment_name
    )


def train_ticker(
    spark: SparkSession,
    data_dir: str,
    ticker: str,
    arguments: RunArguments,
    output_dir: str,
    experiment_name: str | None = None,
) -> DataFrame:
    """Run ``ticker_train_and_backtest`` for one ticker. The same request always gets the same run id."""
    request = _build_single_request(
        spark,
        arguments,
        series_ticker=extract_series(F.lit(ticker)),
        ticker=F.lit(ticker),
    )
    return ticker_train_and_backtest(
        spark, data_dir, output_dir, request, experiment_name
    )


def series_train_and_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
    experiment_name: str | None = None,
) -> DataFrame:
    """Tune a model for each series run, backtest it against the default model, and save it with a report.

    Returns one summary row per request; a run that cannot proceed has only its ``status``. Writes results,
    refit metrics, ticker PnL, curves and the baseline comparison as CSV, and reports as JSON, under
    ``series``. The output directory also holds the saved models, the quarantine table and the ledger,
    which records each run's ``experiment_name``, dataset, and artifact and model locations.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    requests = series_requests(spark, data_dir) if requests is None else requests
    summary_table = Table(spark, f"{output_dir}/series/summary", SERIES_SUMMARY_SCHEMA)
    pending_requests = _get_pending_requests(requests, summary_table, experiment_name)
    if batches := _split_into_batches(pending_requests):
        listed_tickers, candles, trades = _read_series_pages(
            pending_requests, data_dir, output_dir
        )
        for batch in batches:
            runs = _prepare_listed_series(batch, listed_tickers, candles, trades)
            summary_table.write(
                _complete_series_runs(runs, listed_tickers, data_dir, output_dir)
            )
    return summary_table.read().join(requests, "run_id", "semi")


def ticker_train_and_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
    experiment_name: str | None = None,
) -> DataFrame:
    """Tune, backtest and report on a model for each single-ticker run, using only that ticker's history.

    Returns one summary row per request. Writes results, refit metrics and cumulative PnL as CSV under
    ``tickers``. The output directory also holds the ledger and the quarantine table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    requests = ticker_requests(spark, data_dir) if requests is None else requests
    summary_table = Table(spark, f"{output_dir}/tickers/summary", TICKER_SUMMARY_SCHEMA)
    pending_requests = _get_pending_requests(requests, summary_table, experiment_name)
    if batches := _split_into_batches(pending_requests):
        tickers = pending_requests.select("ticker").distinct()
        parsed_dfs = (
            parse_landed(spark, data_dir, name, tickers)
            for name in ("ticker_pages", "trade_pages")
        )
        candles, trades = quarantine_invalid_records(output_dir, *parsed_dfs)
        for batch in batches:
            summary_table.write(
                _complete_ticker_runs(
                    prepare_ticker_runs(batch, candles, trades), output_dir
                )
            )
    return summary_table.read().join(requests, "run_id", "semi")


def _build_single_request(
    spark: SparkSession, arguments: RunArguments, **subject: Column
) -> DataFrame:
    literals = {
        name: F.lit(value)
        for name, value in asdict(arguments).items()
        if name != "as_of"
    }
    request = (
        spark.range(1)
        .withColumns({**subject, **literals, "as_of": timestamp_lit(arguments.as_of)})
        .drop("id")
    )
    return request.withColumn(
        "run_id", F.shiftrightunsigned(F.xxhash64(*request.columns), 1)
    )


def _get_pending_requests(
    requests: DataFrame, summary_table: Table, experiment_name: str | None
) -> DataFrame:
    tagged_requests = requests.withColumn(
        "experiment_name", F.lit(experiment_name).cast("string")
    )
    return materialize_sized(
        tagged_requests.join(summary_table.read(), "run_id", "anti")
    )


def _split_into_batches(requests: DataFrame) -> list[DataFrame]:
    n_batches = math.ceil(requests.count() / RUNS_PER_BATCH)
    return [
        requests.filter(F.pmod(F.xxhash64("run_id"), F.lit(n_batches)) == index)
        for index in range(n_batches)
    ]


def _read_series_pages(
    requests: DataFrame, data_dir: str, output_dir: str
) -> list[DataFrame]:
    """Return the listed tickers, candles and trades for the requested series."""
    spark = requests.sparkSession
    series = requests.select("series_ticker").distinct()
    (listings,) = quarantine_invalid_records(
        output_dir, parse_landed(spark, data_dir, "market_pages", series)
    )
    listed_tickers = materialize_sized(get_listed_tickers(listings))
    tickers = listed_tickers.select("ticker").distinct()
    # Any batched response may contain candles for a listed ticker, so parse them all and filter afterwards.
    candles = parse_landed(spark, data_dir, "candle_pages")
    flagged_candles = join_lookup(
        candles, tickers.withColumn("is_listed", F.lit(True)), ["ticker"], "left"
    )
    trades = parse_landed(spark, data_dir, "trade_pages", tickers)
    return [
        listed_tickers,
        *quarantine_invalid_records(
            output_dir,
            flagged_candles.filter("is_listed OR reason IS NOT NULL").drop("is_listed"),
            trades,
        ),
    ]


def _prepare_listed_series(
    requests: DataFrame,
    listed_tickers: DataFrame,
    candles: DataFrame,
    trades: DataFrame,
) -> Runs:
    """Prepare series runs using the tickers that the exchange lists for each series."""
    run_tickers = materialize_sized(
        listed_tickers.join(requests.filter(has_valid_arguments()), "series_ticker")
    )
    candles, trades = (
        in_run_windows(df, run_tickers, "ticker") for df in (candles, trades)
    )
    day_counts = candles.groupBy("run_id", "ticker").agg(
        F.size(F.collect_set(utc_day("ts"))).alias("n_days")
    )
    datasets = day_counts.groupBy("run_id").agg(
        F.lit("daily panel of landed responses").alias("dataset_name"),
        F.lit(", ".join(("ticker", "bar_date", *PANEL_VALUES))).alias(
            "dataset_columns"
        ),
        F.sum("n_days").alias("dataset_rows"),
        F.count("*").alias("dataset_tickers"),
    )
    listed_series = listed_tickers.select(
        "series_ticker", F.lit(True).alias("is_listed")
    ).distinct()
    status = F.expr(
        "IF(status = 'no_candles' AND is_listed IS NULL, 'no_tickers', status)"
    )

    def enrich_requests(checked_requests: DataFrame) -> DataFrame:
        enriched = checked_requests.join(listed_series, "series_ticker", "left").join(
            datasets, "run_id", "left"
        )
        return enriched.withColumn("status", status).drop("is_listed")

    return prepare_series_runs(requests, candles, trades, describe=enrich_requests)


def _complete_series_runs(
    runs: Runs, listed_tickers: DataFrame, data_dir: str, output_dir: str
) -> DataFrame:
    spark = runs.rows.sparkSession
    ledger = Ledger(spark, output_dir)
    registry = Registry(spark, data_dir, output_dir)
    lineage_entries = as_entries(runs.checked, ["experiment_name", *DATASET_PARAMS])
    ledger.log(series_run_entries(runs.checked, listed_tickers).union(lineage_entries))
    best_settings = materialize_sized(
        get_best_settings(tune(runs, "mse", ledger), "mse")
    )
    (summary, export_locations), _ = run_together(
        spark,
        lambda: _backtest_series(runs, best_settings, output_dir),
        lambda: save_final_models(runs, best_settings, registry),
    )
    artifact_locations = export_locations.union(
        _get_artifact_locations(registry.saved, output_dir, F.lit("model"))
    )
    artifacts = (
        artifact_locations.groupBy("run_id")
        .pivot("item", ARTIFACTS)
        .agg(F.max("location"))
    )
    finished_runs = summary.drop("model").join(
        artifacts.withColumn("status", F.lit("ok")), ["run_id", "status"], "left"
    )
    metric_names = SERIES_COUNTS + SERIES_MEASURES
    outcomes = finished_runs.withColumns(
        {name: as_published(name) for name in metric_names}
    ).select("*", "settings.*")
    ledger.log(as_entries(outcomes, ["status", *SEARCH_SPACE], metric_names, ARTIFACTS))
    return summary


def _get_artifact_locations(
    table: Table, output_dir: str, artifact_name: Column
) -> DataFrame:
    """Return each run's artifact path relative to ``output_dir``, labeled with ``artifact_name``."""
    location = F.concat(
        F.lit(table.path.removeprefix(f"{output_dir}/") + "/"), "location"
    )
    return table.locations().select(
        "run_id", artifact_name.alias("item"), location.alias("location")
    )


def _backtest_series(
    runs: Runs, best_settings: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Backtest the runs, export the results, and return the summary and the main artifact locations."""
    spark = runs.rows.sparkSession
    model_keys = list(MODEL_DAYS.keys)
    backtest = backtest_boosted(
        runs.rows, runs.schedule(), with_baseline(best_settings), runs.timeline
    )
    results = backtest.results.select(*model_keys, "bar_date", "ticker", *RESULT_VALUES)
    metrics = backtest.refit_metrics()
    reports = materialize(performance.build_panel_report(results, MODEL_DAYS))
    baseline = reports.filter("model = 'def'").selectExpr(
        "run_id", "total_pnl AS baseline_total_pnl"
    )
    tuned = reports.join(
        performance.mean_training_scores(metrics, model_keys), model_keys
    ).filter("model = 'opt'")
    summary = _summarize_runs(
        runs.checked.drop("n_tickers"),
        tuned.join(baseline, "run_id").join(best_settings, "run_id"),
        results,
    )

    published_reports = summary.filter("status = 'ok'").select(
        *map(
            as_published,
            [
                "run_id",
                "series_ticker",
                "val_split_date",
                *SERIES_COUNTS,
                *SERIES_MEASURES,
            ],
        ),
        F.col("settings").alias("best_params"),
    )
    curves = performance.add_pnl_curve(
        performance.daily_pnl(results, MODEL_DAYS), MODEL_DAYS
    )
    ticker_pnl = performance.aggregate_ticker_pnl(results, model_keys).select(
        *model_keys, "ticker", "total_pnl"
    )
    export_names = summary.select("run_id", to_export_name().alias("export_name"))
    export = _Exporter(f"{output_dir}/series", export_names, highest(summary, "n_rows"))
    results_table, ticker_pnl_table, reports_table, *_ = run_together(
        spark,
        lambda: export("results", results, ["bar_date", "ticker"], split_by=["model"]),
        lambda: export(
            "ticker_pnl", ticker_pnl, performance.pnl_rank_order(), split_by=["model"]
        ),
        lambda: export("reports", published_reports, file_format="json"),
        lambda: export("refit_metrics", metrics, ["model", "fit_date"]),
        lambda: export(
            "curves",
            performance.mark_validation_split(curves, summary, "run_id"),
            ["model", "bar_date"],
        ),
        lambda: export(
            "comparison",
            performance.compare_reports(reports, ["run_id"], "model", "opt", "def"),
        ),
    )
    return summary, (
        _get_artifact_locations(
            results_table, output_dir, F.concat(F.lit("results_"), "model")
        )
        .union(
            _get_artifact_locations(
                ticker_pnl_table,
                output_dir,
                F.expr("IF(model = 'opt', 'per_ticker_pnl', NULL)"),
            )
        )
        .union(_get_artifact_locations(reports_table, output_dir, F.lit("report")))
    )


def _complete_ticker_runs(runs: Runs, output_dir: str) -> DataFrame:
    spark = runs.rows.sparkSession
    ledger = Ledger(spark, output_dir)
    best_settings = materialize_sized(
        get_best_settings(tune(runs, "mae", ledger), "mae")
    )
    backtest = backtest_boosted(
        runs.rows,
        runs.schedule(),
        best_settings.withColumn("model", F.lit("opt")),
        runs.timeline,
    )
    results = backtest.results
    metrics = backtest.ticker_refit_metrics()
    curves = performance.ticker_curves(results, runs.timeline)
    reports = performance.build_ticker_report(curves, runs.timeline).join(
        best_settings, "run_id"
    )
    reports = reports.join(
        performance.mean_training_scores(metrics, ["run_id"]), "run_id", "left"
    )
    summary = _summarize_runs(runs.checked, reports, results)
    params = ["ticker", "status", "experiment_name", *RUN_ARGUMENTS]

    export = _Exporter(
        f"{output_dir}/tickers",
        summary.select("run_id", to_export_name("ticker").alias("export_name")),
    )
    run_together(
        spark,
        lambda: export(
            "results", results.select("run_id", "ts", *RESULT_VALUES), ["ts"]
        ),
        lambda: export("refit_metrics", metrics, ["fit_ts"]),
        lambda: export(
            "curves", curves.select("run_id", "ts", "cum_pnl", "drawdown"), ["ts"]
        ),
        lambda: ledger.log(as_entries(summary, params, ["n_days", *TICKER_MEASURES])),
    )
    return summary


def _summarize_runs(
    checked_requests: DataFrame, reports: DataFrame, results: DataFrame
) -> DataFrame:
    """Join each request to its report. A run with a failed fit gets no report and the status 'failed'."""
    failed_runs = results.filter("y_hat IS NULL").select("run_id").distinct()
    valid_reports = reports.join(failed_runs, "run_id", "anti").withColumn(
        "is_reported", F.lit(True)
    )
    updates = {
        "status": F.expr("IF(status = 'ok' AND is_reported IS NULL, 'failed', status)"),
        **{
            name: F.when(F.col("is_reported"), F.col(name))
            for name in {"val_split_date"} & set(checked_requests.columns)
        },
    }
    return materialize_sized(
        checked_requests.join(valid_reports, "run_id", "left")
        .withColumns(updates)
        .drop("is_reported")
    )


@dataclass(frozen=True)
class _Exporter:
    """Writes run outputs partitioned by export name and run id. A rerun overwrites that run's rows.

    ``names`` must be materialized. ``most_rows`` is the maximum row count per partition of any ticker-level table.
    """

    folder: str
    names: DataFrame
    most_rows: int = 0

    def __call__(
        self,
        table: str,
        rows: DataFrame,
        sort_by: Sequence[str | Column] = (),
        split_by: Sequence[str] = (),
        file_format: str = "csv",
    ) -> Table:
        export_df = rows.join(self.names, "run_id")
        table = Table(
            rows.sparkSession,
            f"{self.folder}/{table}",
            export_df.schema,
            key=["run_id"],
            partition_by=["export_name", "run_id", *split_by],
            sort_by=sort_by,
            rows_per_file=(
                EXPORT_ROWS
                if "ticker" in rows.columns and self.most_rows > EXPORT_ROWS
                else ONE_FILE
            ),
            file_format=file_format,
        )
        table.write(export_df)
        return table
