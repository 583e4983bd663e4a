"""Tests for the column functions, using synthetic strings and numbers."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from panelcast.functions import measures, times
from panelcast.functions.numbers import parse_number
from tests.support import make_df, collect_sorted_tuples, utc


def _apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, "text STRING", [(text,) for text in texts])
    return dict(collect_sorted_tuples(df.select("text", column_fn(F.col("text")))))


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-3": 0.001,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "−1",
        "1d",
        "0x1p3",
        "1\n",
        "1 2",
        "e5",
        "9" * 400,
        None,
    ]
    assert _apply_to_texts(spark, parse_number, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parse_instant_requires_seconds_and_time_zone(spark):
    valid = {
        "2026-01-02T23:59:59.123456Z": utc("2026-01-02T23:59:59.123456"),
        "2026-01-02T03:04:05-05:00": utc("2026-01-02T08:04:05"),
        "2026-01-02T03:04:05.1+0530": utc("2026-01-01T21:34:05.1"),
    }
    invalid = [
        "2026-01-02",
        "2026-01-02T03:04Z",
        "2026-01-02T03:04:05",
        "2025-02-29T00:00:00Z",
        "now",
    ]
    assert _apply_to_texts(spark, times.parse_instant, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parse_epoch_seconds_returns_null_for_invalid_input(spark):
    parsed = _apply_to_texts(
        spark, times.parse_epoch_seconds, ["86400", "1.5", str(2**62)]
    )
    assert parsed == {"86400": utc("1970-01-02"), "1.5": None, str(2**62): None}


def test_days_and_bars_are_floored_in_utc_before_and_after_epoch(spark):
    df = make_df(
        spark,
        "ts TIMESTAMP",
        [(utc("1969-12-31T23:59:59.999999"),), (utc("2026-03-08"),)],
    )
    assert collect_sorted_tuples(
        df.select(times.utc_day("ts"), times.floor_time("ts", timedelta(minutes=15)))
    ) == [
        (date(1969, 12, 31), utc("1969-12-31T23:45")),
        (date(2026, 3, 8), utc("2026-03-08")),
    ]


def test_in_window_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        times.in_window(datetime(2026, 1, 1), 10)


@pytest.mark.parametrize(
    ("pairs", "r_squared", "accuracy"),
    [
        ([(1.0, 1.0), (0.0, 5.0)], None, None),
        ([(2.0, 2.0), (2.0, 2.0)], 1.0, 1.0),
        ([(2.0, 2.0), (2.0, 0.0)], 0.0, 0.5),
        ([(1.0, -1.0), (-1.0, 1.0), (0.0, 9.0)], -3.0, 0.0),
    ],
    ids=["one move", "constant and met", "constant and missed", "perfectly wrong"],
)
def test_metrics_exclude_zero_targets(spark, pairs, r_squared, accuracy):
    df = make_df(spark, "y_true DOUBLE, y_hat DOUBLE", pairs)
    assert collect_sorted_tuples(
        df.agg(measures.r_squared(), measures.sign_accuracy())
    ) == [(r_squared, accuracy)]
