"""Recovery tests for the streaming jobs.

Each stream reads out-of-order files, one per trigger, and is killed during its second micro-batch.
It must still produce the correct result after a restart.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from panelcast.plans.serving_sql import OBSERVATION_PREDICTIONS
from panelcast.sources import pages
from panelcast.sources.catalog import read_table
from panelcast.streaming import panels, results_sql, scoring, trades
from panelcast.streaming.repeats import deduplicate_within_batches
from panelcast.streaming.runner import STATE_SETTINGS, Pace
from tests.support import assert_same_rows, list_current_files, run_sql, stopping_in

ONE_FILE_PER_TRIGGER = Pace(files_per_batch=1)


def _kill_and_resume(spark, data_dir: str, output_dir: str, job, table: str) -> None:
    with stopping_in(table, after_writes=1):
        job(spark, data_dir, output_dir, ONE_FILE_PER_TRIGGER)
    statement = getattr(results_sql, f"{job.__name__.upper()}_SQL")
    assert_same_rows(
        job(spark, data_dir, output_dir, ONE_FILE_PER_TRIGGER),
        run_sql(statement, data_dir),
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def _read_appended_rows(spark, output_dir: str, table: str):
    return spark.read.parquet(*map(str, list_current_files(output_dir, table, "*")))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (trades.stream_daily_side_volume, "volumes"),
        (panels.stream_daily_panel, "panel"),
        (panels.stream_latest_features, "latest"),
        (panels.stream_forecast_settlement, "daily_pnl"),
    ],
)
def test_restarted_stream_matches_batch_result(spark, odd_dir, output_dir, job, table):
    _kill_and_resume(spark, odd_dir, output_dir, job, table)


def test_page_ingest_quarantines_every_fault_once(spark, odd_dir, output_dir):
    _kill_and_resume(
        spark, odd_dir, output_dir, trades.stream_trade_page_ingest, "trades"
    )
    expected_df = pages.faults(
        pages.parse_trade_pages(
            read_table(spark, odd_dir, "trade_pages"), require_id=True
        )
    )
    assert_same_rows(
        _read_appended_rows(spark, output_dir, "live_trades/quarantine"), expected_df
    )


def test_hourly_bars_route_late_trades_to_side_output(spark, odd_dir, output_dir):
    _kill_and_resume(spark, odd_dir, output_dir, trades.stream_hourly_bars, "bars")
    late_trades_sql = "SELECT DISTINCT trade_id FROM trades WHERE received_at > date_trunc('hour', ts) + INTERVAL 2 HOURS"
    assert_same_rows(
        _read_appended_rows(spark, output_dir, "live_bars/late_trades").select(
            "trade_id"
        ),
        run_sql(late_trades_sql, odd_dir),
    )


def test_scoring_routes_observations_without_model_to_side_output(
    spark, odd_dir, output_dir
):
    _kill_and_resume(
        spark, odd_dir, output_dir, scoring.stream_score_observations, "predictions"
    )
    unscored_df = _read_appended_rows(
        spark, output_dir, "live_predictions/unanswered"
    ).select("observation_id")
    assert_same_rows(
        unscored_df,
        run_sql(
            f"SELECT observation_id FROM ({OBSERVATION_PREDICTIONS}) WHERE model_id IS NULL",
            odd_dir,
        ),
    )


def test_running_stream_processes_new_files_on_arrival(
    spark, odd_dir, tmp_path, output_dir
):
    source_dir = tmp_path / "trades.parquet"
    source_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            trades.stream_daily_side_volume,
            spark,
            str(tmp_path),
            output_dir,
            Pace(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for file in Path(odd_dir, "trades.parquet").iterdir():
                (source_dir / file.name).hardlink_to(file)
                query.processAllAvailable()
            # Wait again, since a directory listing may have started just before the last file arrived.
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result(), run_sql(results_sql.STREAM_DAILY_SIDE_VOLUME_SQL, odd_dir)
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS trade_id", "'x' AS ticker"
    )
    deduplicated_ids = deduplicate_within_batches(skewed_df, ["trade_id"]).toArrow()[
        "trade_id"
    ]
    assert (deduplicated_ids.null_count, len(deduplicated_ids)) == (6, 40_006)
