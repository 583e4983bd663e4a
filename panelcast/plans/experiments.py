"""Log training runs to the shared ledger and trace them to their results and artifacts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import build_schema_ddl
from panelcast.operators.performance import RESULT_VALUES
from panelcast.plans.tracking import best_logged_trials, run_leaderboard
from panelcast.plans.training import series_train_and_backtest
from panelcast.session import materialize_sized, resolve_output_dir
from panelcast.sources.catalog import read_table
from panelcast.sources.ledger import Ledger
from panelcast.sources.tables import read_locations

# Maps run artifacts to their file format and the schema of their leading columns.
_ARTIFACT_FORMATS = {
    ("results_opt", "results_def"): (
        "csv",
        f"bar_date DATE, ticker STRING, {build_schema_ddl(RESULT_VALUES)}",
    ),
    ("per_ticker_pnl",): ("csv", "ticker STRING, total_pnl DOUBLE"),
    ("report",): ("json", "n_tickers BIGINT"),
    ("model",): ("parquet", "feature_names ARRAY<STRING>"),
}


def track_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment_name: str = "nightly",
) -> DataFrame:
    """Train the requested series under ``experiment_name`` and rank the runs against all earlier runs in the ledger."""
    output_dir = resolve_output_dir(spark, output_dir)
    Ledger(spark, output_dir).start_from(read_table(spark, data_dir, "run_log"))
    series_train_and_backtest(
        spark, data_dir, output_dir, experiment_name=experiment_name
    )
    best_trials = best_logged_trials(spark, data_dir, output_dir)
    best_trials = best_trials.selectExpr(
        "run_id", "trial_no AS best_trial_no", "val_mse AS best_val_mse"
    )
    return (
        run_leaderboard(spark, data_dir, output_dir)
        .join(best_trials, "run_id", "left")
        .select(
            "run_id",
            "experiment_name",
            "series_ticker",
            "n_finished",
            *best_trials.columns[1:],
            "sharpe_ratio",
            "total_pnl",
            "max_drawdown",
            "is_finished",
            "series_rank",
        )
    )


def run_artifact_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the requested series, then list each run's input dataset and artifacts as recorded in the ledger.

    The 'dataset' item is the run's panel before feature engineering. Statistics for a finished run's results,
    per-ticker totals, report and model come from reading them back from their ``location`` under ``output_dir``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    series_train_and_backtest(spark, data_dir, output_dir)
    entries = materialize_sized(
        Ledger(spark, output_dir).entries().filter("trial_no IS NULL")
    )
    param_names = [
        "status",
        "dataset_rows",
        "dataset_tickers",
        "dataset_start",
        "dataset_end",
    ]
    datasets = (
        entries.filter("entry_kind = 'param'")
        .groupBy("run_id", "series_ticker")
        .pivot("entry_name", param_names)
        .agg(F.max("entry_text"))
        .filter(
            "status IN ('ok', 'too_few_dates', 'no_liquid_tickers') AND dataset_rows IS NOT NULL"
        )
        .selectExpr(
            "run_id",
            "'dataset' AS item",
            "series_ticker",
            "string(NULL) AS location",
            "bigint(dataset_rows) AS n_rows",
            "bigint(dataset_tickers) AS n_tickers",
            "date(dataset_start) AS first_date",
            "date(dataset_end) AS last_date",
            "int(NULL) AS n_features",
        )
    )
    artifacts = entries.filter("entry_kind = 'artifact'").selectExpr(
        "run_id", "entry_name AS item", "series_ticker", "entry_text AS location"
    )
    artifact_dfs = (
        read_locations(
            artifacts.filter(F.col("item").isin(*items)), output_dir, *format_and_schema
        )
        for items, format_and_schema in _ARTIFACT_FORMATS.items()
    )
    is_tabular = "item NOT IN ('report', 'model')"
    artifact_stats = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), artifact_dfs
        )
        .groupBy(*artifacts.columns)
        .agg(
            F.expr(f"IF({is_tabular}, count(*), NULL) AS n_rows"),
            F.expr(
                f"IF({is_tabular}, count(DISTINCT nvl(ticker, '')), max(n_tickers)) AS n_tickers"
            ),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            F.max(F.array_size("feature_names")).alias("n_features"),
        )
    )
    return datasets.unionByName(artifact_stats)
