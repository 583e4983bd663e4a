from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelcast.plans import maintenance, maintenance_sql
from panelcast.plans.tracking import run_ledger_append
from panelcast.plans.tracking_sql import RUN_LEDGER_APPEND_SQL
from tests.support import (
    assert_same_rows,
    last_write,
    count_commits,
    run_sql,
    stopping_in,
    collect_sorted_tuples,
    utc,
)


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (maintenance.candle_upsert, maintenance_sql.CANDLE_UPSERT_SQL, "candles"),
        (maintenance.trade_merge, maintenance_sql.TRADE_MERGE_SQL, "trades"),
        (
            maintenance.daily_panel_refresh,
            maintenance_sql.DAILY_PANEL_REFRESH_SQL,
            "panel",
        ),
        (
            maintenance.feature_table_refresh,
            maintenance_sql.FEATURE_TABLE_REFRESH_SQL,
            "features",
        ),
    ],
    ids=["candles", "trades", "panel", "features"],
)
def test_interrupted_update_resumes_idempotently(
    spark, odd_dir, output_dir, job, statement, table
):
    with stopping_in(table, after_writes=1):
        job(spark, odd_dir, output_dir)
    expected = run_sql(statement, odd_dir)
    for _ in range(2):
        assert_same_rows(job(spark, odd_dir, output_dir), expected)
        assert count_commits(output_dir, table) == 2


def test_late_revision_rewrites_only_affected_rows(
    spark, odd_dir, tmp_path, output_dir
):
    for name in ("candles", "trades"):
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(
            pq.read_table(Path(odd_dir, f"{name}.parquet")),
            tmp_path / f"{name}.parquet/first.parquet",
        )
    n_before = maintenance.feature_table_refresh(
        spark, str(tmp_path), output_dir
    ).count()

    # Set one historical candle's price to null, which invalidates the price range of the next 20 rows.
    candles = pq.read_table(tmp_path / "candles.parquet")
    original = candles.filter(
        (pc.field("ticker") == "-NOSERIES") & (pc.field("ts") == utc("2026-01-15"))
    ).to_pylist()[0]
    revision = {
        **original,
        "candle_id": 10**15,
        "mean_dollars": None,
        "received_at": utc("2026-06-01"),
    }
    pq.write_table(
        candles.from_pylist([revision], candles.schema),
        tmp_path / "candles.parquet/late.parquet",
    )
    refreshed = (
        maintenance.feature_table_refresh(spark, str(tmp_path), output_dir)
        .drop("is_new")
        .toArrow()
    )

    assert_same_rows(
        refreshed,
        run_sql(maintenance_sql.FEATURE_TABLE_REFRESH_SQL, str(tmp_path)).drop(
            "is_new"
        ),
    )
    assert refreshed.num_rows == n_before - 20
    assert last_write(spark, output_dir, "panel").count() == 1
    assert collect_sorted_tuples(
        last_write(spark, output_dir, "features").groupBy("ticker").count()
    ) == [("-NOSERIES", 22)]


@pytest.mark.parametrize(
    "file_name",
    ["later.parquet", "first.parquet"],
    ids=["a new file", "a rewritten file"],
)
def test_refresh_includes_redelivered_trades_with_original_timestamps(
    spark, small_dir, tmp_path, output_dir, file_name
):
    for name in ("candles", "trades"):
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(
            pq.read_table(Path(small_dir, f"{name}.parquet")),
            tmp_path / f"{name}.parquet/first.parquet",
        )
    maintenance.feature_table_refresh(spark, str(tmp_path), output_dir)

    trades = pq.read_table(tmp_path / "trades.parquet")
    duplicates = trades.take(list(range(0, 2000, 10)))
    incoming = (
        duplicates
        if file_name == "later.parquet"
        else pa.concat_tables([trades, duplicates])
    )
    pq.write_table(incoming, tmp_path / "trades.parquet" / file_name)
    for job, statement, change_status_col in [
        (
            maintenance.daily_panel_refresh,
            maintenance_sql.DAILY_PANEL_REFRESH_SQL,
            "outcome",
        ),
        (
            maintenance.feature_table_refresh,
            maintenance_sql.FEATURE_TABLE_REFRESH_SQL,
            "is_new",
        ),
    ]:
        refreshed_df = job(spark, str(tmp_path), output_dir)
        assert_same_rows(
            refreshed_df.drop(change_status_col),
            run_sql(statement, str(tmp_path)).drop(change_status_col),
        )
