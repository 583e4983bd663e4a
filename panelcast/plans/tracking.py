"""Jobs that append to the run ledger and query it for earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import extract_series
from panelcast.models.search import propose_trials
from panelcast.models.settings import DEFAULT_TRIALS, MAIN_SETTINGS, SEARCH_SPACE
from panelcast.operators import tracking
from panelcast.operators.ordering import add_row_number
from panelcast.operators.runs import dataset_bounds, in_run_windows, series_run_entries
from panelcast.operators.skew import join_lookup
from panelcast.plans.runs import series_requests
from panelcast.session import materialize, resolve_output_dir
from panelcast.sources.catalog import read_table
from panelcast.sources.landing import parse_landed
from panelcast.sources.ledger import Ledger, browse_entries
from panelcast.sources.pages import get_listed_tickers

# Sentinel trial number shown for run-level entries, which belong to no trial.
NO_TRIAL = -1


def run_ledger_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the arguments and dataset bounds of the requested series runs, and return the full ledger.

    The stored ledger is seeded from ``run_log``. Only entry names that a run has not logged yet are
    inserted, so a restart creates no duplicates and leaves existing entries unchanged.
    """
    ledger = Ledger(spark, resolve_output_dir(spark, output_dir))
    ledger.start_from(read_table(spark, data_dir, "run_log"))
    requests = series_requests(spark, data_dir)
    candles = read_table(spark, data_dir, "candles").withColumn(
        "series_ticker", extract_series()
    )
    runs = requests.join(
        dataset_bounds(in_run_windows(candles, requests, "series_ticker")),
        "run_id",
        "left",
    )
    listed_tickers = get_listed_tickers(parse_landed(spark, data_dir, "market_pages"))
    ledger.log(series_run_entries(runs, listed_tickers), supersede=False)
    return (
        ledger.entries()
        .fillna(NO_TRIAL, ["trial_no"])
        .select(*tracking.ENTRY_KEY, "entry_text")
    )


def best_logged_trials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment_name: str | None = None,
) -> DataFrame:
    """Return each run's best trial and its tuned hyperparameters, excluding constant parameters.

    If ``output_dir`` is set, include the runs trained there. If ``experiment_name`` is set, filter to its runs.
    """
    return tracking.best_trials(
        _read_ledger_entries(spark, data_dir, output_dir, experiment_name),
        MAIN_SETTINGS,
    )


def run_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment_name: str | None = None,
) -> DataFrame:
    """Rank each series' finished runs by Sharpe ratio, newest first on ties. Unfinished runs get a null rank.

    If ``output_dir`` is set, include the runs trained there and add ``experiment_name`` and ``artifacts`` columns.
    If ``experiment_name`` is set, rank only that experiment's runs.
    """
    entries = _read_ledger_entries(spark, data_dir, output_dir, experiment_name)
    runs = tracking.logged_runs(entries).drop("n_trials")
    if output_dir:
        runs = runs.join(tracking.run_origins(entries), "run_id")
    scored = runs.withColumn(
        "score", F.when(F.col("is_finished"), F.col("sharpe_ratio"))
    )
    ranked = add_row_number(
        scored,
        ["series_ticker"],
        [F.desc_nulls_last("score"), F.desc("run_id")],
        "place",
    )
    return ranked.selectExpr(
        *runs.columns, "IF(score IS NULL, NULL, place) AS series_rank"
    )


def next_trial_proposals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose hyperparameters for each interrupted run's remaining trials, based on its logged validation errors.

    A run is interrupted if it started a trial but logged no final PnL. ``method`` indicates whether a proposal
    is one of the initial 'random' trials or was guided by the ``n_finished`` logged trials.
    """
    entries = materialize(browse_entries(spark, data_dir, output_dir))
    interrupted = tracking.logged_runs(entries).filter(
        "n_started > 0 AND NOT is_finished"
    )
    interrupted = interrupted.select("run_id", "series_ticker", "n_trials").fillna(
        DEFAULT_TRIALS, ["n_trials"]
    )
    finished_trials = tracking.logged_trials(entries, "val_mse", SEARCH_SPACE).filter(
        "error IS NOT NULL"
    )
    return interrupted.drop("n_trials").join(
        propose_trials(interrupted, finished_trials), "run_id"
    )


def _read_ledger_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    experiment_name: str | None,
) -> DataFrame:
    entries = browse_entries(spark, data_dir, output_dir)
    if experiment_name is None:
        return entries
    experiment_runs = tracking.run_origins(entries).filter(
        F.col("experiment_name") == experiment_name
    )
    return join_lookup(entries, experiment_runs, ["run_id"], "semi")
