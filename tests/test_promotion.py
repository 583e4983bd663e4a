from __future__ import annotations

import threading
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import promotion, serving
from panelcast.plans.promotion_sql import PROMOTE_RUN_SQL
from panelcast.sources.registry import Registry
from tests.support import (
    to_sorted_pandas,
    assert_same_rows,
    last_write,
    run_sql,
    stopping_in,
    collect_sorted_tuples,
    utc,
    write_tables,
)

END = utc("2026-03-01T12:00")
DAYS = pd.date_range(end="2026-03-01", periods=60, tz="UTC")


def _make_stump(feature: str, threshold: float) -> dict:
    """Build a decision stump that predicts 3 above the threshold and -1 otherwise, including for missing values."""
    root = {
        "feature": feature,
        "threshold": threshold,
        "missing_left": True,
        "left_no": 1,
        "right_no": 2,
    }
    nodes = [root, {"leaf_value": -1.0}, {"leaf_value": 3.0}]
    return {
        "base_score": 0.0,
        "nodes": [{"tree_no": 0, "node_no": i, **node} for i, node in enumerate(nodes)],
    }


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write input tables for two synthetic series.

    Ticker 1 has a volume spike 15 days before the last session, and ticker 3 has zero volume 12 days before it.
    """
    candles, trades = [], []
    for ticker in (f"{series}-{i}" for series in ("NEW", "OLD") for i in (1, 2, 3)):
        for lag, day in enumerate(reversed(DAYS), -1):
            row = {"ticker": ticker, "ts": day, "received_at": day}
            candles.append(
                {
                    **row,
                    "candle_id": len(candles),
                    "mean_dollars": 0.55 if lag < 0 else 0.5,
                }
            )
            volume = {("1", 15): 200.0, ("3", 12): 0.0}.get((ticker[-1], lag), 2.0)
            trade_fields = {
                "taker_side": "yes",
                "count_fp": volume,
                "yes_price_dollars": 0.5,
            }
            trades.append({**row, "trade_id": len(trades), **trade_fields})
    model_names = {1: "model_NEW", 2: "model_OLD"}
    return write_tables(
        tmp_path_factory.mktemp("promotion"),
        candles=candles,
        trades=trades,
        model_versions=[
            {
                "model_id": model_id,
                "model_name": name,
                "version_no": 1,
                "created_at": DAYS[0],
                **_make_stump("vol_yes_1", 0.5),
            }
            for model_id, name in model_names.items()
        ],
        model_aliases=[
            {
                "change_id": model_id,
                "model_name": name,
                "alias_name": "production",
                "model_id": model_id,
                "set_at": DAYS[0],
            }
            for model_id, name in model_names.items()
        ],
        run_log=[
            {"entry_id": 1, "run_id": 7, "series_ticker": "NEW"}
            | {"entry_kind": "metric", "entry_name": "total_pnl", "entry_text": "1"}
        ],
        run_models=[{"run_id": 7, "n_lags": 15, **_make_stump("vol_yes_15", 50.0)}],
    )


def _weights(positions_df) -> dict[str, float]:
    return {
        ticker: round(weight, 6)
        for ticker, weight in collect_sorted_tuples(
            positions_df.select("ticker", "signal")
        )
    }


def test_promoted_model_is_served_with_its_own_lag_count(spark, data_dir, output_dir):
    old_weights = {f"OLD-{i}": 0.333333 for i in (1, 2, 3)}
    assert (
        _weights(serving.yesterday_pnl(spark, data_dir, output_dir, series=["OLD"]))
        == old_weights
    )

    (result,) = promotion.promote(spark, data_dir, output_dir, 7, DAYS[5]).collect()
    assert (
        result.version_no,
        result.is_live,
        result.n_lags,
        result.empty_prediction,
    ) == (2, True, 15, -1)
    # NEW-3 is missing lag 12, which only the 15-lag model requires.
    new_weights = {"NEW-1": 0.75, "NEW-2": -0.25}
    assert (
        _weights(serving.yesterday_pnl(spark, data_dir, output_dir))
        == old_weights | new_weights
    )
    assert (
        _weights(
            serving.yesterday_pnl_backfill(
                spark, data_dir, output_dir, (END.date(), END.date())
            )
        )
        == old_weights | new_weights
    )

    served_df = promotion.serve_series(
        spark, data_dir, output_dir, ["NEW", "UNKNOWN"], END
    )
    np.testing.assert_allclose(
        to_sorted_pandas(served_df, ["ticker"]).pnl, [0.075, -0.025]
    )
    assert (
        _weights(serving.session_pnl_table(spark, output_dir).read())
        == old_weights | new_weights
    )
    assert collect_sorted_tuples(last_write(spark, output_dir, "skipped_series")) == [
        ("UNKNOWN", "too_few_dates")
    ]


def test_promote_raises_on_unknown_run(spark, data_dir, output_dir):
    with pytest.raises(ValueError, match="unknown_run"):
        promotion.promote(spark, data_dir, output_dir, 8, END)


def test_interrupted_promotion_resumes_idempotently(spark, odd_dir, output_dir):
    with stopping_in("model_aliases"):
        promotion.promote_run(spark, odd_dir, output_dir)
    expected = run_sql(PROMOTE_RUN_SQL, odd_dir)
    for _ in range(2):
        assert_same_rows(promotion.promote_run(spark, odd_dir, output_dir), expected)
    registry = Registry(spark, odd_dir, output_dir)
    promoted = to_sorted_pandas(expected).query("status == 'promoted'")
    assert registry.registered.read().count() == promoted.run_id.nunique()
    assert registry.alias_changes.read().count() == len(promoted)


def test_history_merge_and_promotion_run_concurrently(spark, output_dir):
    barrier = threading.Barrier(2, timeout=20)
    promoted_df = spark.range(1).selectExpr(
        "'model_A' AS model_name", "true AS is_live"
    )

    def wait_at_barrier(*_):
        barrier.wait()
        return promoted_df

    step_mocks = {
        "promote_run": wait_at_barrier,
        "candle_upsert": wait_at_barrier,
        "trade_merge": mock.Mock(),
        "_serve_fresh": mock.Mock(),
    }
    with mock.patch.multiple(promotion, **step_mocks):
        promotion.serve_promoted_series(spark, "unread", output_dir)
    step_mocks["trade_merge"].assert_called_once()
    assert collect_sorted_tuples(step_mocks["_serve_fresh"].call_args.args[0]) == [
        ("A",)
    ]
