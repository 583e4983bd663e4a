"""Boundary-condition tests for the jobs, with hand-computed expected values. All rows are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from panelcast.plans import audits, panels, reports, serving, tracking
from tests.support import collect_sorted_tuples, utc, write_tables


def _make_candle(
    candle_id: int, ts: str, price: float | None, received_at: str = "2026-02-01"
) -> dict:
    timestamps = {"ts": utc(ts), "received_at": utc(received_at)}
    return {
        "candle_id": candle_id,
        "ticker": "S-1",
        "mean_dollars": price,
        **timestamps,
    }


def _make_trade(trade_id: int, ts: str, side: str, size: float) -> dict:
    prices = {"yes_price_dollars": 0.25, "no_price_dollars": 0.75}
    return {
        "trade_id": trade_id,
        "ticker": "S-1",
        "ts": utc(ts),
        "taker_side": side,
        "count_fp": size,
        **prices,
    }


def _make_forecast(
    forecast_id: int,
    day: int,
    expected_return: float | None,
    filed_at: str = "2026-01-01",
) -> dict:
    forecast = {
        "forecast_id": forecast_id,
        "expected_return": expected_return,
        "filed_at": utc(filed_at),
    }
    return {
        "forecaster": "f",
        "ticker": "S-1",
        "bar_date": date(2026, 1, day),
        **forecast,
    }


def test_panels_handle_midnight_boundary_revisions_and_duplicates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        candles=[
            _make_candle(2, "2026-01-01", 0.5),
            _make_candle(1, "2026-01-01", 0.9),
            _make_candle(3, "2026-01-02T05:00", None),
        ],
        trades=[
            *[_make_trade(1, "2026-01-01T23:59:59.999999", "yes", 4)] * 2,
            _make_trade(2, "2026-01-01T12:00", "YES", 100),
            _make_trade(3, "2026-01-02", "no", 4),
            _make_trade(4, "2026-01-03", "no", 4),
        ],
    )
    value_columns = ("price", "vol_yes", "vol_no")
    assert collect_sorted_tuples(
        panels.daily_panel(spark, data_dir).select(*value_columns)
    ) == [(0, 0, 3), (50, 2, 0)]
    assert collect_sorted_tuples(
        panels.exact_time_panel(spark, data_dir).select(*value_columns)
    ) == [(50, 0, 0), (50, 2, 0)]


def test_forecasts_settle_across_gaps_and_flag_lookahead_strictly_after_candle_arrival(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        candles=[
            _make_candle(1, "2026-01-01", 0.5),
            _make_candle(2, "2026-01-02", None, received_at="2026-01-03"),
            _make_candle(3, "2026-01-09", 0.1, received_at="2026-01-10"),
            _make_candle(4, "2026-01-09", 0.25, received_at="2026-01-12"),
            _make_candle(5, "2026-01-10", 0.5, received_at="2026-01-11"),
            _make_candle(6, "2026-01-11", 0.5),
        ],
        forecasts=[
            _make_forecast(1, 1, 1.0, filed_at="2026-01-03"),
            _make_forecast(2, 2, 1.0),
            _make_forecast(3, 2, -1.0, filed_at="2026-01-11"),
            _make_forecast(4, 9, 1.0, filed_at="2026-01-11T00:00:00.000001"),
            _make_forecast(5, 10, 1.0),
            _make_forecast(6, 10, None),
            _make_forecast(7, 11, 1.0),
            _make_forecast(8, 5, 1.0),
        ],
    )
    settled_df = reports.forecast_pnl(spark, data_dir).selectExpr(
        "day(bar_date)", "pnl"
    )
    assert dict(collect_sorted_tuples(settled_df)) == {1: 0, 2: 0.5, 9: 1, 11: 0}
    assert collect_sorted_tuples(audits.forecast_lookahead_audit(spark, data_dir)) == [
        ("f", 4, 1, 1, 2, pytest.approx(1 / 3), 1)
    ]


def test_request_at_alias_change_timestamp_uses_new_model(spark, tmp_path):
    alias_changes = [
        (1, "2026-01-02"),
        (1, "2026-01-03"),
        (2, "2026-01-03"),
        (None, "2026-01-04"),
    ]
    request_times = [
        "2026-01-01",
        "2026-01-02T23:59:59.999999",
        "2026-01-03",
        "2026-01-04",
    ]
    single_leaf_tree = [{"tree_no": 0, "node_no": 0, "leaf_value": 0.5}]
    data_dir = write_tables(
        tmp_path,
        model_versions=[
            {
                "model_id": version,
                "model_name": "m",
                "version_no": version,
                "base_score": version,
                "nodes": single_leaf_tree,
            }
            for version in (1, 2)
        ],
        model_aliases=[
            {
                "change_id": change_id,
                "model_name": "m",
                "alias_name": "production",
                "model_id": model_id,
                "set_at": utc(set_at),
            }
            for change_id, (model_id, set_at) in enumerate(alias_changes)
        ],
        observations=[
            {"observation_id": i, "model_name": "m", "requested_at": utc(ts)}
            for i, ts in enumerate(request_times)
        ],
    )
    predictions_df = serving.score_observations_as_of(spark, data_dir).select(
        "observation_id", "prediction"
    )
    assert collect_sorted_tuples(predictions_df) == [
        (0, None),
        (1, 1.5),
        (2, 2.5),
        (3, None),
    ]


def test_download_is_marked_broken_when_next_page_fails(spark, tmp_path):
    responses = [
        ("A", None, 200, "x"),
        ("A", "x", 200, ""),
        ("B", None, 200, "x"),
        ("B", "x", 502, ""),
    ]
    pages = [
        {
            "page_id": page_id,
            "ticker": ticker,
            "request_cursor": request_cursor,
            "http_status": status,
        }
        | {"payload": json.dumps({"trades": [{}], "cursor": next_cursor})}
        for page_id, (ticker, request_cursor, status, next_cursor) in enumerate(
            responses
        )
    ]
    audit_df = audits.trade_download_audit(
        spark, write_tables(tmp_path, trade_pages=pages)
    )
    actual = collect_sorted_tuples(
        audit_df.select("ticker", "status", "n_pages", "resume_cursor")
    )
    assert actual == [("A", "complete", 2, None), ("B", "broken", 1, "x")]


def test_run_tracking_breaks_ties_and_uses_latest_log_entry(spark, tmp_path):
    entries = [
        (1, 0, "val_mse", "0.1"),
        (1, 0, "val_mse", "nan"),
        (1, 2, "val_mse", "0.3"),
        (1, 1, "val_mse", "0.3"),
        *(
            (run_id, None, "sharpe_ratio", sharpe)
            for run_id, sharpe in {1: "2", 2: "2", 3: "9"}.items()
        ),
        *((run_id, None, "total_pnl", "0") for run_id in (1, 2)),
    ]
    run_log = [
        {"entry_id": entry_id, "series_ticker": "S", "entry_kind": "metric"}
        | dict(zip(("run_id", "trial_no", "entry_name", "entry_text"), entry))
        for entry_id, entry in enumerate(entries)
    ]
    data_dir = write_tables(tmp_path, run_log=run_log)
    assert collect_sorted_tuples(
        tracking.best_logged_trials(spark, data_dir).select("n_finished", "trial_no")
    ) == [(2, 1)]
    ranks_df = tracking.run_leaderboard(spark, data_dir).select("run_id", "series_rank")
    assert collect_sorted_tuples(ranks_df) == [(1, 2), (2, 1), (3, None)]
