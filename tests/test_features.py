from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.columns import (
    SIDE_VOLUME_COLUMNS,
    feature_names,
    build_schema_ddl,
    get_feature_name,
    get_feature_names,
    vector_position,
)
from panelcast.operators import features, splits
from panelcast.operators.timeline import SERIES_DAYS, TICKER_DAYS
from panelcast.plans.features import feature_matrix
from panelcast.plans.panels import hourly_trade_bars
from tests.support import to_sorted_pandas, assert_same_rows, make_df

START = date(2026, 1, 1)
ROW_SCHEMA = "series_ticker STRING, ticker STRING, bar_date DATE"


def _make_panel_df(spark, prices):
    """Create a single-ticker panel with a row every other day and volumes that identify each row."""
    rows = [
        ("S", "S-1", START + timedelta(2 * n), float(p), n + 1.0, 1.0, n + 2.0)
        for n, p in enumerate(prices)
    ]
    return make_df(
        spark,
        f"{ROW_SCHEMA}, price DOUBLE, {build_schema_ddl(SIDE_VOLUME_COLUMNS)}",
        rows,
    )


@pytest.fixture(scope="module")
def prices() -> np.ndarray:
    return np.random.default_rng(2).uniform(10, 90, 40)


@pytest.mark.parametrize(
    ("pad", "returns", "targets"),
    [(True, [np.nan, 0, 0.2], [0, 0.2, 0]), (False, [np.nan] * 3, [0, 0, 0])],
)
def test_returns_across_a_price_gap(spark, pad, returns, targets):
    result = to_sorted_pandas(
        features.with_returns(_make_panel_df(spark, [10, 0, 12]), pad=pad), ["bar_date"]
    )
    np.testing.assert_allclose(result.ret, returns)
    np.testing.assert_allclose(result.target, targets)


def test_features_match_hand_computed_values(spark, prices):
    row = to_sorted_pandas(
        features.with_features(_make_panel_df(spark, prices)), ["bar_date"]
    ).iloc[30]
    past_prices = prices[:30]
    returns = past_prices[1:] / past_prices[:-1] - 1
    recent_prices = past_prices[-20:]
    expected = {
        "ret_3": returns[-3],
        "vol_yes_10": 21,
        "ret_mean_5": returns[-5:].mean(),
        "ret_std_10": returns[-10:].std(ddof=1),
        "vol_mean_5": 29,
        "dist_50": past_prices[-1] / 50 - 1,
        "dist_min_20": (past_prices[-1] - recent_prices.min()) / np.ptp(recent_prices),
        "dist_max_20": (recent_prices.max() - past_prices[-1]) / np.ptp(recent_prices),
        "vol_imbalance": 29 / 31,
        "target": prices[31] / prices[30] - 1,
    }
    assert row[list(expected)].to_dict() == pytest.approx(expected)


def test_features_do_not_leak_current_or_future_rows(spark, prices):
    def compute_features_through_row_25(history):
        return (
            features.with_features(_make_panel_df(spark, history))
            .where("row_no <= 26")
            .select("row_no", *feature_names())
        )

    assert_same_rows(
        compute_features_through_row_25(prices),
        compute_features_through_row_25([*prices[:25], 1]),
        atol=0,
    )


@pytest.mark.parametrize(("n_lags", "n_rows"), [(1, 20), (19, 20), (20, 19), (25, 14)])
def test_feature_matrix_contains_exactly_the_rows_without_nulls(
    spark, prices, n_lags, n_rows
):
    panel_df = _make_panel_df(spark, prices)
    matrix = features.build_feature_matrix(
        panel_df, n_lags=n_lags, min_obs=n_rows
    ).toArrow()
    assert matrix.num_rows == n_rows
    assert_same_rows(
        matrix,
        features.with_features(panel_df, n_lags=n_lags)
        .select(matrix.column_names)
        .dropna(),
    )


def test_feature_matrix_can_exclude_short_histories_and_placeholder_targets(
    spark, prices
):
    assert (
        features.build_feature_matrix(_make_panel_df(spark, prices), min_obs=21).count()
        == 0
    )
    assert (
        features.build_feature_matrix(
            _make_panel_df(spark, prices), min_obs=0, drop_last_target=True
        ).count()
        == 19
    )


def test_empty_feature_matrix_raises_actionable_error(spark, small_dir):
    with pytest.raises(ValueError, match="Lower min_obs"):
        feature_matrix(spark, small_dir, min_obs=10_000)


def test_feature_vectors_match_named_features_for_each_lag_count(spark, prices):
    panels_df = features.with_streaks(_make_panel_df(spark, prices)).withColumn(
        "n_lags", F.explode(F.lit([2, 12]))
    )
    vectors = to_sorted_pandas(
        features.with_feature_vectors(panels_df, TICKER_DAYS.within("n_lags"), 12),
        ["bar_date"],
    )
    named_features = to_sorted_pandas(
        features.with_features(_make_panel_df(spark, prices), n_lags=12), ["bar_date"]
    )
    for n_lags, group in vectors.groupby("n_lags"):
        for vector, expected in zip(
            group.features, named_features[get_feature_names(n_lags)].to_numpy()
        ):
            np.testing.assert_array_equal(vector, expected[: len(vector)])
            assert np.isnan(expected[len(vector) :]).all()
    assert [vector_position(name) for name in get_feature_names(12)] == list(range(58))
    assert [get_feature_name(position) for position in range(58)] == get_feature_names(
        12
    )


def test_refit_schedule_is_anchored_at_min_train(spark):
    rows = [
        ("S", f"S-{n}", START + timedelta(day))
        for day in range(23)
        for n in range(4 if day == 0 else 2)
    ]
    calendar_df = splits.build_calendar(make_df(spark, ROW_SCHEMA, rows), SERIES_DAYS)
    schedule = to_sorted_pandas(
        splits.build_refit_schedule(
            calendar_df, SERIES_DAYS, min_train=0, refit_freq=7
        ),
        ["date_no"],
    )
    assert list(schedule.date_no[schedule.is_refit]) == [9, 14, 21]
    assert list(schedule.n_train) == [20] * 5 + [30] * 7 + [44] * 2


@pytest.mark.parametrize("val_ratio", [0.01, 0.2, 0.5, 0.9, 0.99])
def test_train_validation_split_can_fall_within_a_date(
    spark, many_partitions, val_ratio
):
    df = make_df(
        spark,
        ROW_SCHEMA,
        [
            ("S", ticker, START + timedelta(day))
            for day in range(5)
            for ticker in "éaZb"
        ],
    )
    split_df = splits.mark_training_rows(
        df, splits.build_calendar(df, SERIES_DAYS), SERIES_DAYS, val_ratio
    )
    n_train = int(20 * (1 - val_ratio))
    assert list(to_sorted_pandas(split_df, ["bar_date", "ticker"]).is_train) == [
        True
    ] * n_train + [False] * (20 - n_train)


def test_longer_bar_interval_preserves_total_trade_count(spark, small_dir):
    hourly, weekly = (
        to_sorted_pandas(hourly_trade_bars(spark, small_dir, timedelta(hours=n)))
        for n in (1, 168)
    )
    assert len(weekly) < len(hourly) and weekly.n_trades.sum() == hourly.n_trades.sum()
