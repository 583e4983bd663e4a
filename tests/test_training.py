"""End-to-end job tests, from raw API responses to model serving."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast import cli
from panelcast.plans import experiments, tracking, training
from panelcast.plans.training import RunArguments
from tests.support import (
    to_sorted_pandas,
    assert_same_rows,
    last_write,
    count_commits,
    stopping_in,
    collect_sorted_tuples,
    utc,
    list_latest_commit_files,
)

AS_OF = utc("2026-03-04")
N_DAYS = 90


@pytest.fixture(scope="module")
def landed_dir(small_dir, tmp_path_factory) -> str:
    """Write synthetic API responses for two series. One 'BAD-1' price is so small that its return overflows."""
    data_dir = tmp_path_factory.mktemp("landed")
    rng = np.random.default_rng(9)
    days = pd.date_range(end=AS_OF, periods=N_DAYS)
    tables = {
        name: []
        for name in ("market_pages", "candle_pages", "ticker_pages", "trade_pages")
    }
    for ticker in ("A/B-1", "A/B-2", "A/B-3", "BAD-1"):
        prices = 0.5 + 0.2 * np.sin(np.arange(N_DAYS) / 3) + rng.normal(0, 0.01, N_DAYS)
        prices[25] = 5e-324 if ticker == "BAD-1" else prices[25]
        candles = [
            {"end_period_ts": int(d.timestamp()), "price": {"mean_dollars": p}}
            for d, p in zip(days, prices)
        ]
        trade = {"taker_side": "yes", "count_fp": "3", "yes_price_dollars": 0.5}
        payloads = {
            "market_pages": {"markets": [{"ticker": ticker}]},
            "candle_pages": {
                "markets": [{"market_ticker": ticker, "candlesticks": candles}]
            },
            "ticker_pages": {"candlesticks": candles},
            "trade_pages": {
                "trades": [{**trade, "created_time": day.isoformat()} for day in days]
            },
        }
        for name, payload in payloads.items():
            page = {
                "page_id": len(tables[name]),
                "series_ticker": ticker[:3],
                "ticker": ticker,
                "http_status": 200,
            }
            tables[name].append({**page, "payload": json.dumps(payload)})

    defaults = vars(
        RunArguments(AS_OF, n_lags=2, n_trials=3, min_train=30, refit_freq=20)
    )
    requests = [
        {},
        {"series_ticker": "BAD"},
        {"series_ticker": "a/b"},
        {"as_of": utc("2020-01-01")},
        {"n_lags": 0},
    ]
    requests += [
        {"window_days": 30},
        {"min_train": 65},
        {"ticker": "A/B-2"},
        {"ticker": "BAD-1"},
        {"ticker": "?"},
    ]
    requests += [
        {"ticker": "A/B-2", "window_days": 29},
        {"ticker": "A/B-2", "val_ratio": 0.0},
    ]
    tables["run_requests"] = [
        {"run_id": run_id, "series_ticker": "A/B", **defaults, **overrides}
        for run_id, overrides in enumerate(requests)
    ]
    tables["observations"] = [
        {
            "observation_id": 1,
            "model_name": "model_A/B",
            "requested_at": AS_OF,
            "ret_1": "0.2",
        }
    ]
    for name, rows in tables.items():
        schema = pq.read_schema(Path(small_dir, f"{name}.parquet"))
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    for name in ("model_versions", "model_aliases", "run_log"):
        shutil.copyfile(
            Path(small_dir, f"{name}.parquet"), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def series_job(spark, landed_dir, tmp_path_factory) -> tuple[pa.Table, str]:
    output_dir = str(tmp_path_factory.mktemp("series"))
    summary_df = training.series_train_and_backtest(
        spark, landed_dir, output_dir, experiment_name="first"
    )
    return summary_df.toArrow(), output_dir


def _read_output_csv(output_dir: str, table: str, partition_dir: str) -> pd.DataFrame:
    (file,) = list_latest_commit_files(output_dir, table, f"{partition_dir}/*.csv")
    return pd.read_csv(file)


def _compute_expected_metrics(results: pd.DataFrame, time_col: str) -> dict[str, float]:
    daily_pnl = results.groupby(time_col).pnl.mean().to_numpy()
    nonzero_returns = results.query("y_true != 0")
    cum_pnl = np.cumsum(daily_pnl)
    return {
        "n_days": len(daily_pnl),
        "total_pnl": cum_pnl[-1],
        "sharpe_ratio": 252**0.5 * np.mean(daily_pnl) / np.std(daily_pnl, ddof=1),
        "max_drawdown": min(
            cum_pnl[day] - cum_pnl[: day + 1].max() for day in range(len(daily_pnl))
        ),
        "win_rate": np.count_nonzero(daily_pnl > 0) / len(daily_pnl),
        "global_r2_test": 1
        - np.mean((nonzero_returns.y_hat - nonzero_returns.y_true) ** 2)
        / np.var(nonzero_returns.y_true),
        "global_acc_test": np.mean(nonzero_returns.y_hat * nonzero_returns.y_true > 0),
    }


def test_unsuccessful_runs_report_only_status(series_job):
    summary = to_sorted_pandas(series_job[0], ["run_id"])
    failure_statuses = [
        "failed",
        "no_tickers",
        "no_candles",
        "bad_request",
        "no_liquid_tickers",
        "too_few_dates",
    ]
    assert list(summary.status) == ["ok", *failure_statuses]
    assert summary.iloc[0].notna().all() and summary.iloc[1:, 3:].isna().all(axis=None)


def test_leaderboard_includes_new_and_historical_runs(spark, landed_dir, series_job):
    run = to_sorted_pandas(series_job[0], ["run_id"]).iloc[0]
    output_dir = series_job[1]
    historical_df = tracking.run_leaderboard(spark, landed_dir)
    leaderboard_df = tracking.run_leaderboard(spark, landed_dir, output_dir)
    assert_same_rows(
        leaderboard_df.where("experiment_name IS NULL").select(*historical_df.columns),
        historical_df,
    )
    (entry,) = (
        tracking.run_leaderboard(spark, landed_dir, output_dir, "first")
        .where("is_finished")
        .collect()
    )
    assert (entry.run_id, entry.n_finished, entry.series_rank, entry.sharpe_ratio) == (
        0,
        3,
        1,
        round(run.sharpe_ratio, 3),
    )
    assert all(
        any(Path(output_dir, entry.artifacts[name]).glob("part-*"))
        for name in training.ARTIFACTS
    )
    (best_trial,) = tracking.best_logged_trials(
        spark, landed_dir, output_dir, "first"
    ).collect()
    assert best_trial.val_mse == run.best_val_mse


def test_artifact_catalog_reports_input_and_output_stats_per_run(
    spark, landed_dir, series_job
):
    catalog_df = experiments.run_artifact_catalog(spark, landed_dir, series_job[1])
    assert collect_sorted_tuples(
        catalog_df.selectExpr(
            "run_id", "item", "n_rows", "n_tickers", "string(last_date)", "n_features"
        )
    ) == [
        (0, "dataset", 3 * N_DAYS, 3, "2026-03-04", None),
        (0, "model", None, None, None, 18),
        (0, "per_ticker_pnl", 3, 3, None, None),
        (0, "report", None, 3, None, None),
        (0, "results_def", 120, 3, "2026-03-04", None),
        (0, "results_opt", 120, 3, "2026-03-04", None),
        (5, "dataset", 3 * 31, 3, "2026-03-04", None),
        (6, "dataset", 3 * N_DAYS, 3, "2026-03-04", None),
    ]


def test_interrupted_job_resumes_without_repeating_completed_runs(
    spark, landed_dir, output_dir, series_job, monkeypatch
):
    monkeypatch.setattr(training, "RUNS_PER_BATCH", 4)
    with stopping_in("summary", after_writes=1):
        training.series_train_and_backtest(spark, landed_dir, output_dir)
    for _ in range(2):
        assert_same_rows(
            training.series_train_and_backtest(spark, landed_dir, output_dir),
            series_job[0],
        )
        assert count_commits(output_dir, "series/summary") == 2


def test_cli_trains_promotes_and_serves_model(
    spark, landed_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    dir_args = ["--data-dir", landed_dir, "--output-dir", output_dir]
    fast_train_args = [
        "--as-of",
        "2026-03-04",
        "--n-trials",
        "3",
        "--n-lags",
        "12",
        "--refit-freq",
        "50",
    ]
    assert cli.main(["series", "A/B", *fast_train_args, *dir_args]) == 0
    run_id = last_write(spark, output_dir, "series/summary").first().run_id

    def score_observation():
        assert cli.main(["score", *dir_args]) == 0
        return last_write(spark, output_dir, "predictions").first().prediction

    assert score_observation() is None
    assert cli.main(["promote", str(run_id), "--at", "now", *dir_args]) == 0
    assert np.isfinite(score_observation())
