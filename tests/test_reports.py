from __future__ import annotations

import json
from datetime import date

import pandas as pd
import pytest

from panelcast.functions.measures import REPORT_DECIMALS
from panelcast.operators import performance, portfolio
from panelcast.operators.performance import REPORT_METRICS
from panelcast.operators.timeline import SERIES_DAYS
from panelcast.plans import reports
from tests.support import (
    to_sorted_pandas,
    list_current_files,
    make_df,
    last_write,
    list_latest_commit_files,
)


def _make_results_df(spark, rows):
    """Build the results DataFrame for one series from (day, ticker, y_hat, y_true) tuples."""
    schema = "series_ticker STRING, bar_date DATE, ticker STRING, y_hat DOUBLE, y_true DOUBLE"
    return performance.add_signal_and_pnl(
        make_df(
            spark, schema, [("S", date(2026, 1, day), *rest) for day, *rest in rows]
        )
    )


@pytest.mark.parametrize(
    ("daily", "drawdown"), [([-1.0, 0.5], 0), ([1.0, -3.0, 1.0], -3), ([2.0], 0)]
)
def test_drawdown_uses_first_day_as_initial_peak(spark, daily, drawdown):
    results_df = _make_results_df(
        spark, [(day, "a", 1.0, pnl) for day, pnl in enumerate(daily, 1)]
    )
    report = performance.build_panel_report(results_df, SERIES_DAYS).first()
    assert report.max_drawdown == drawdown and (report.sharpe_ratio is None) == (
        len(daily) == 1
    )


def test_turnover_includes_opened_changed_and_closed_positions(spark):
    rows = [
        (1, "a", 0.2, 1.0),
        (1, "b", -0.3, 1.0),
        (5, "a", 7.0, 1.0),
        (6, "a", 0.0, 1.0),
        (9, "b", 1.0, 1.0),
    ]
    history = to_sorted_pandas(
        portfolio.build_portfolio_history(_make_results_df(spark, rows), SERIES_DAYS),
        ["bar_date"],
    )
    assert list(history.net_exposure) == pytest.approx([-0.2, 1, 0, 1])
    assert list(history.turnover) == pytest.approx([1, 1.2, 1, 1])


def test_published_reports_are_rounded_and_preserve_null_metrics(
    spark, odd_dir, output_dir
):
    unrounded = to_sorted_pandas(
        reports.performance_report(spark, odd_dir, output_dir)
    ).set_index(["series_ticker", "forecaster"])
    files = list_latest_commit_files(output_dir, "forecaster_reports", "*.json")
    published = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert "export_name=Ä_ö" in {file.parent.name for file in files} and len(
        published
    ) == len(unrounded)
    for report in published:
        row = unrounded.loc[report["series_ticker"], report["forecaster"]]
        for metric in REPORT_METRICS:
            assert report[metric] == (
                None
                if pd.isna(row[metric])
                else round(row[metric], REPORT_DECIMALS[metric])
            )
    assert any(report["global_r2_test"] is None for report in published)


def test_exports_are_sorted_and_overwritten_on_rerun(spark, odd_dir, output_dir):
    counts = [
        to_sorted_pandas(
            reports.backtest_results_export(spark, odd_dir, output_dir)
        ).n_rows.sum()
        for _ in range(2)
    ]
    files = list_current_files(output_dir, "forecast_results", "*.csv")
    exports = [
        pd.read_csv(file, keep_default_na=False, lineterminator="\n") for file in files
    ]
    assert counts == [sum(map(len, exports))] * 2
    for export in exports:
        assert list(export) == [
            "bar_date",
            "ticker",
            "y_true",
            "y_hat",
            "signal",
            "pnl",
        ]
        assert export.set_index(["bar_date", "ticker"]).index.is_monotonic_increasing


def test_ticker_totals_are_written_in_descending_pnl_order(
    spark, medium_dir, output_dir
):
    ranked_df = reports.ticker_total_pnl(spark, medium_dir, output_dir)
    exports = [
        pd.read_csv(file)
        for file in list_latest_commit_files(
            output_dir, "forecaster_ticker_pnl", "*.csv"
        )
    ]
    assert sum(map(len, exports)) == ranked_df.count()
    for export in exports:
        assert (
            list(export) == ["ticker", "total_pnl"]
            and export.total_pnl.round(9).is_monotonic_decreasing
        )
