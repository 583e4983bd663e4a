"""Hyperparameter tuning for boosted models on a chronological validation split."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import measures
from panelcast.models.boosting import forecast_boosted
from panelcast.models.search import RANDOM_TRIALS, propose_trials
from panelcast.models.settings import SEARCH_SPACE
from panelcast.operators.ordering import highest
from panelcast.operators.runs import Runs
from panelcast.operators.skew import join_lookup
from panelcast.operators.splits import mark_training_rows, training_size
from panelcast.operators.tracking import as_entries, logged_trials
from panelcast.session import materialize
from panelcast.sources.ledger import Ledger

_log = logging.getLogger(__name__)

LOSSES = {"mse": measures.mse, "mae": measures.mae}
TRIAL_KEY = ["run_id", "trial_no"]


def tune(runs: Runs, loss: str, ledger: Ledger) -> DataFrame:
    """Run the trials for all accepted runs and return one row per trial.

    Each row contains the hyperparameters, ``n_train``, ``n_val``, ``val_<loss>``, ``is_best`` and
    ``baseline_<loss>``, the loss from predicting the mean training target. Trials run in batches that
    double in size. Fits within a batch are independent, and each batch uses the results of all earlier
    ones. Batches are logged on completion, so a restarted search resumes from the ledger.
    """
    metric = f"val_{loss}"
    n_train = training_size("n_rows", F.col("val_ratio"))
    split_sizes = [n_train.alias("n_train"), (F.col("n_rows") - n_train).alias("n_val")]
    searches = runs.accepted.select("run_id", "series_ticker", "n_trials", *split_sizes)
    split_df = mark_training_rows(
        runs.rows, runs.calendar, runs.timeline, F.col("val_ratio")
    )
    split_df = split_df.selectExpr(
        "run_id", "NOT is_train AS is_held_out", "row_hash", "features", "target"
    )

    def load_trials() -> DataFrame:
        return logged_trials(ledger.entries(searches), metric, SEARCH_SPACE)

    for batch_end in _iter_trial_batch_ends(highest(searches, "n_trials")):
        _log.info("Running each search up to trial %d", batch_end)
        capped_searches = searches.withColumn(
            "n_trials", F.least("n_trials", F.lit(batch_end))
        )
        batch = materialize(
            propose_trials(capped_searches, load_trials()).join(searches, "run_id")
        )
        errors = (
            _predict_holdout(split_df, batch)
            .groupBy(*TRIAL_KEY)
            .agg(LOSSES[loss]().alias(metric))
        )
        ledger.append(
            as_entries(
                batch.join(errors, TRIAL_KEY, "left"),
                params=list(SEARCH_SPACE),
                metrics=[metric],
            )
        )

    baselines = (
        _predict_mean(split_df)
        .groupBy("run_id")
        .agg(LOSSES[loss]().alias(f"baseline_{loss}"))
    )
    settings = [
        F.col(name).cast(bounds.data_type) for name, bounds in SEARCH_SPACE.items()
    ]
    is_best = (
        F.row_number().over(
            Window.partitionBy("run_id").orderBy(F.asc_nulls_last(metric), "trial_no")
        )
        == 1
    )
    return (
        searches.join(load_trials().withColumnRenamed("error", metric), "run_id")
        .filter("trial_no < n_trials")
        .join(baselines, "run_id", "left")
        .select(
            *TRIAL_KEY,
            "n_train",
            "n_val",
            *settings,
            f"baseline_{loss}",
            metric,
            is_best.alias("is_best"),
        )
    )


def get_best_settings(trials: DataFrame, loss: str) -> DataFrame:
    """Return the ``settings`` and ``best_val_<loss>`` of each run's best trial."""
    settings = F.struct(*SEARCH_SPACE).alias("settings")
    return trials.filter("is_best").select(
        "run_id", settings, F.col(f"val_{loss}").alias(f"best_val_{loss}")
    )


def _predict_holdout(split_df: DataFrame, trials: DataFrame) -> DataFrame:
    """Predict the holdout rows for each trial. ``is_held_out`` serves as the time column, as true sorts after false."""
    settings = f"struct({', '.join(SEARCH_SPACE)}) AS settings"
    test_exprs = ["n_val AS n_test", "true AS first_test", "true AS last_test"]
    fits = trials.filter("n_train > 0 AND n_val > 0").selectExpr(
        *TRIAL_KEY, settings, "n_train", *test_exprs
    )
    return forecast_boosted(split_df, fits, ["run_id"], "is_held_out")


def _predict_mean(split_df: DataFrame) -> DataFrame:
    train_means = (
        split_df.filter("NOT is_held_out")
        .groupBy("run_id")
        .agg(F.avg("target").alias("y_hat"))
    )
    return join_lookup(
        split_df.filter("is_held_out"), train_means, ["run_id"]
    ).withColumnRenamed("target", "y_true")


def _iter_trial_batch_ends(n_trials: int) -> Iterator[int]:
    end = 0
    while end < n_trials:
        end = max(RANDOM_TRIALS, 2 * end)
        yield end
