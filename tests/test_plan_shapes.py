"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest

from panelcast.plans import features, panels, reports
from panelcast.sources import pages
from panelcast.sources.catalog import read_table
from panelcast.sources.landing import parse_landed


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_feature_matrix_uses_two_shuffles_one_sort_and_no_python_udfs(
    spark, small_dir, plan_of
):
    plan = plan_of(features.build_training_rows(spark, small_dir))
    assert [_count_operators(name, plan) for name in ("Scan", "Exchange", "Sort")] == [
        2,
        2,
        1,
    ]
    assert not re.search("Join|Python|Arrow|open_dollars|trade_id|received_at", plan)


def test_unselected_features_are_pruned(spark, small_dir, plan_of):
    plan = plan_of(
        features.build_training_rows(spark, small_dir).select("ticker", "ret_mean_5")
    )
    assert "stddev" not in plan and "lag(" not in plan


def test_history_window_filter_is_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(panels.history_window_scan(spark, small_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThanOrEqual\(ts", plan
    )


@pytest.mark.parametrize("table", pages.PARSERS)
def test_payload_is_parsed_once(spark, small_dir, plan_of, table):
    assert (
        plan_of(
            pages.filter_valid_records(parse_landed(spark, small_dir, table))
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize("table", pages.PARSERS)
def test_faulty_pages_are_detected_without_shuffle(spark, small_dir, plan_of, table):
    plan = plan_of(pages.faulty_pages(read_table(spark, small_dir, table), table))
    assert (plan.count("from_json"), _count_operators("Exchange", plan)) == (1, 0)


def test_top_tickers_applies_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert (
        _count_operators(
            "WindowGroupLimit", plan_of(reports.top_tickers(spark, small_dir))
        )
        == 2
    )
