from __future__ import annotations

import pytest

from panelcast import cli
from panelcast.plans.audits_sql import CANDLE_QUALITY_AUDIT_SQL
from panelcast.streaming.results_sql import STREAM_DAILY_PANEL_SQL
from tests.support import assert_same_rows, last_write, run_sql


@pytest.fixture
def run(spark, small_dir, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(
        [*args, "--data-dir", small_dir, "--output-dir", output_dir]
    )


@pytest.mark.parametrize(
    ("module", "name", "statement"),
    [
        ("plans.audits", "candle_quality_audit", CANDLE_QUALITY_AUDIT_SQL),
        ("streaming.panels", "stream_daily_panel", STREAM_DAILY_PANEL_SQL),
    ],
    ids=["batch", "stream"],
)
def test_runs_job_by_name(spark, small_dir, output_dir, run, module, name, statement):
    assert run("job", f"{module}.{name}") == 0
    assert_same_rows(
        last_write(spark, output_dir, f"jobs/{name}"), run_sql(statement, small_dir)
    )


def test_unknown_job_exits_with_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("job", "plans.audits.nothing")
    assert "there is no job" in capsys.readouterr().err


def test_rejected_run_prints_reason_and_exits_nonzero(run, capsys):
    assert run("ticker", "UNKNOWN-1", "--as-of", "2026-03-04T12:00+01:00") == 1
    assert "no_candles" in capsys.readouterr().out
