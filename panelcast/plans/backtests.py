"""Walk-forward backtests of rules and linear models on the stored history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import build_schema_ddl
from panelcast.functions.measures import n_moved
from panelcast.functions.numbers import snap_to_zero
from panelcast.models import linear
from panelcast.models.predictors import (
    UnivariateOLS,
    Ridge,
    RulePredictor,
    SparkEstimator,
)
from panelcast.models.settings import SEED
from panelcast.operators import performance, splits
from panelcast.operators.backtest import Backtest, Predictor, compute_error_and_pnl
from panelcast.operators.features import with_features
from panelcast.operators.panel import build_exact_time_panel
from panelcast.operators.performance import RESULT_VALUES
from panelcast.operators.splits import DEFAULT_MIN_TRAIN
from panelcast.operators.timeline import POOL_DAYS, SERIES_DAYS, TICKER_TIMES, Timeline
from panelcast.plans.features import build_training_rows
from panelcast.session import materialize, materialize_sized, resolve_output_dir
from panelcast.sources.catalog import read_table
from panelcast.sources.tables import Table

RESULT_KEY = ("series_ticker", "ticker", "bar_date")
RESUMABLE_SCHEMA = f"series_ticker STRING, ticker STRING, bar_date DATE, {build_schema_ddl(RESULT_VALUES)}, attempt INT"

TREND_LINE = UnivariateOLS("ret_mean_5")
DEFAULT_PAUSE_DATE = date(2025, 11, 30)


def momentum_rule() -> RulePredictor:
    """Return a rule that predicts a gain when the mean of the last 5 returns exceeds that of the last 10."""
    return RulePredictor(snap_to_zero(F.col("ret_mean_5") - F.col("ret_mean_10")))


def walk_forward(
    spark: SparkSession,
    data_dir: str,
    predictor: Predictor,
    min_train: int = DEFAULT_MIN_TRAIN,
    refit_freq: int = 1,
) -> DataFrame:
    """Backtest ``predictor`` per series on all dates after the first ``min_train`` dates of that series."""
    backtest = Backtest.prepare(build_training_rows(spark, data_dir), predictor)
    results = backtest.run(predictor, backtest.schedule(min_train, refit_freq))
    return results.select(*RESULT_KEY, "n_train", *RESULT_VALUES)


def walk_forward_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the momentum rule, the baseline for trained models."""
    return walk_forward(spark, data_dir, momentum_rule()).drop("n_train")


def walk_forward_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a univariate OLS model on the mean of the last 5 returns, refitted on every date."""
    return walk_forward(spark, data_dir, TREND_LINE)


def walk_forward_ridge(
    spark: SparkSession, data_dir: str, penalty: float = 0.1
) -> DataFrame:
    """Backtest a ridge regression on all features, refitted on every date."""
    return walk_forward(spark, data_dir, Ridge(penalty)).drop("n_train")


def pooled_forest_backtest(
    spark: SparkSession, data_dir: str, refit_freq: int = 20, n_trees: int = 30
) -> DataFrame:
    """Backtest one Spark ML random forest across all series, as an alternative to per-series boosting.

    The model is retrained from scratch on all earlier rows every ``refit_freq`` dates.
    """
    forest = SparkEstimator(
        RandomForestRegressor(numTrees=n_trees, minInstancesPerNode=20, seed=SEED)
    )
    matrix = build_training_rows(spark, data_dir).withColumn("pool", F.lit(0))
    backtest = Backtest.prepare(matrix, forest, timeline=POOL_DAYS)
    return backtest.run(forest, backtest.schedule(refit_freq=refit_freq)).select(
        *RESULT_KEY, "n_train", *RESULT_VALUES
    )


def ticker_walk_forward_linear(
    spark: SparkSession, data_dir: str, min_train: int = DEFAULT_MIN_TRAIN
) -> DataFrame:
    """Backtest a univariate OLS model per ticker, refitted on every row. Null feature values are treated as 0.

    Each row is its own time step, so the fits reuse the shuffle and sort from the feature computation.
    """
    features_df = with_features(
        build_exact_time_panel(read_table(spark, data_dir, "candles")),
        TICKER_TIMES,
        n_lags=0,
    )
    x = F.zeroifnull(TREND_LINE.feature)
    fitted = linear.with_expanding_ols(
        features_df.withColumns(linear.build_ols_terms(x)), TICKER_TIMES
    )
    predictions = fitted.filter(
        F.col("n_train") >= max(min_train, splits.MIN_FIT_ROWS)
    ).withColumns(
        {
            "y_true": F.col("target"),
            "y_hat": snap_to_zero(F.col("intercept") + F.col("slope") * x),
        }
    )
    return performance.add_signal_and_pnl(predictions).select(
        *TICKER_TIMES.columns, "n_train", *RESULT_VALUES
    )


def refit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily OLS fit on its full training set and on its test date to track overfitting."""
    backtest = Backtest.prepare(build_training_rows(spark, data_dir), TREND_LINE)
    schedule = materialize_sized(backtest.schedule())
    test_scores = backtest.run(TREND_LINE, schedule).groupBy(*SERIES_DAYS.columns)
    test_scores = test_scores.agg(
        n_moved().alias("n_test"), *performance.accuracy_metrics("r2_test", "acc_test")
    )
    train_scores = _compute_training_scores(backtest, schedule).withColumnRenamed(
        "fit_date", "bar_date"
    )
    metric_cols = ("n_train", "n_test", "r2_train", "acc_train", "r2_test", "acc_test")
    return test_scores.join(train_scores, SERIES_DAYS.columns).select(
        *SERIES_DAYS.columns, *metric_cols
    )


def linear_backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report for the daily refitted OLS model ('linear') and its baseline ('momentum')."""
    momentum = momentum_rule()
    backtest = Backtest.prepare(
        build_training_rows(spark, data_dir), TREND_LINE, momentum
    )
    schedule = materialize_sized(backtest.schedule())

    def run_backtest(predictor: Predictor, name: str) -> DataFrame:
        return backtest.run(predictor, schedule).select(
            *RESULT_KEY, *RESULT_VALUES, F.lit(name).alias("model")
        )

    model_keys = ["series_ticker", "model"]
    results = materialize(
        run_backtest(TREND_LINE, "linear").union(run_backtest(momentum, "momentum"))
    )
    reports = performance.build_panel_report(results, Timeline(tuple(model_keys)))
    train_scores = _compute_training_scores(backtest, schedule).withColumn(
        "model", F.lit("linear")
    )
    test_dates = backtest.calendar().join(schedule, SERIES_DAYS.columns, "semi")
    return reports.join(
        performance.mean_training_scores(train_scores, model_keys), model_keys, "left"
    ).join(
        test_dates.groupBy("series_ticker").agg(splits.validation_start_date()),
        "series_ticker",
    )


def refit_frequency_sweep(
    spark: SparkSession, data_dir: str, frequencies: Sequence[int] = (1, 5, 20, 60)
) -> DataFrame:
    """Compare the OLS model's error and PnL across refit frequencies."""
    backtest = Backtest.prepare(build_training_rows(spark, data_dir), TREND_LINE)
    sweep_timeline = Timeline(("series_ticker", "refit_freq"))
    calendars = backtest.calendar().withColumn(
        "refit_freq", F.explode(F.lit(list(frequencies)))
    )
    schedules = splits.build_refit_schedule(
        calendars, sweep_timeline, refit_freq=F.col("refit_freq")
    )
    fit_counts = schedules.groupBy(*sweep_timeline.keys).agg(
        F.count_if("is_refit").alias("n_fits")
    )
    scores = compute_error_and_pnl(backtest.run(TREND_LINE, schedules), sweep_timeline)
    return fit_counts.join(scores, list(sweep_timeline.keys)).drop("sign_accuracy")


def continue_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    predictor: Predictor = TREND_LINE,
    stop_after: date = date.max,
    dates_per_batch: int = 128,
) -> DataFrame:
    """Resume a long-running backtest after the last committed date and return all stored results.

    Each batch commits its results and its last date atomically. An interrupted batch is never visible,
    so no date is skipped, duplicated or reprocessed. ``attempt`` identifies the call that wrote each row.
    """
    table = Table(
        spark,
        f"{output_dir}/resumable_results",
        RESUMABLE_SCHEMA,
        sort_by=["bar_date", "ticker"],
    )
    attempt = 1 + (table.read().agg(F.max("attempt")).first()[0] or 0)
    backtest = Backtest.prepare(build_training_rows(spark, data_dir), predictor)
    schedule = materialize_sized(backtest.schedule())
    # Safe to collect: there is at most one row per calendar day across all series.
    dates = sorted(
        row.bar_date for row in schedule.select("bar_date").distinct().collect()
    )
    high_watermark = table.progress() or 0
    pending_dates = [
        day for day in dates if high_watermark < day.toordinal() and day <= stop_after
    ]
    for start in range(0, len(pending_dates), dates_per_batch):
        batch = pending_dates[start : start + dates_per_batch]
        results = backtest.run(
            predictor, schedule.filter(F.col("bar_date").between(batch[0], batch[-1]))
        )
        table.write(
            results.withColumn("attempt", F.lit(attempt)),
            progress=batch[-1].toordinal(),
        )
    return table.read()


def backtest_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: date = DEFAULT_PAUSE_DATE,
) -> DataFrame:
    """Run the OLS backtest through ``pause_after``, then resume from the saved progress and run to completion."""
    output_dir = resolve_output_dir(spark, output_dir)
    continue_backtest(spark, data_dir, output_dir, stop_after=pause_after)
    return continue_backtest(spark, data_dir, output_dir)


def _compute_training_scores(backtest: Backtest, schedule: DataFrame) -> DataFrame:
    ols_fits = TREND_LINE.fit(backtest.rows, SERIES_DAYS).join(
        schedule, ["series_ticker", "fit_date"], "semi"
    )
    return linear.compute_ols_training_scores(
        backtest.rows, ols_fits, SERIES_DAYS, TREND_LINE.feature
    )
