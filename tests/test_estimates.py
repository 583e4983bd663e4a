"""Check the approximate profiles against exact counts and ranks."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.plans import profiles
from panelcast.plans.features_sql import FEATURE_MATRIX_SQL
from panelcast.plans.panels_sql import TRADE_NOTIONAL_SQL
from tests.support import to_sorted_pandas, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_near_rank(
    values, estimate: float, quantile: float, relative_error: float
) -> None:
    sorted_values = np.sort(values)
    value_tolerance = 1e-9 * abs(estimate) + 1e-12
    min_rank, max_rank = np.searchsorted(
        sorted_values, [estimate - value_tolerance, estimate + value_tolerance]
    ) + [1, 0]
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_distinct_counts(spark, data_dir):
    statement = """
        SELECT coalesce(month, 'all') AS period, count(*) AS n_rows, count(DISTINCT trade_id) AS trades,
               count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, ts::DATE)) AS ticker_days
        FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM trades) GROUP BY ROLLUP (month)
    """
    exact = to_sorted_pandas(run_sql(statement, data_dir), ["period"])
    estimated = to_sorted_pandas(
        profiles.approx_dataset_counts(spark, data_dir), ["period"]
    )
    assert estimated.iloc[:, :2].equals(exact.iloc[:, :2])
    np.testing.assert_allclose(estimated.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.05)


def test_feature_quantiles(spark, data_dir):
    matrix = to_sorted_pandas(run_sql(FEATURE_MATRIX_SQL, data_dir))
    estimates = to_sorted_pandas(profiles.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == 50 * 7 and set(estimates.n_rows) == {len(matrix)}
    for row in estimates.itertuples():
        _assert_near_rank(matrix[row.feature], row.estimate, row.pct / 100, 0.001)


def test_notional_quantiles(spark, data_dir):
    trades = (
        to_sorted_pandas(run_sql(TRADE_NOTIONAL_SQL, data_dir))
        .dropna()
        .query("taker_side in ('yes', 'no')")
    )
    groups = trades.groupby(
        [trades.ticker.str.split("-").str[0], "taker_side"]
    ).notional
    estimates = to_sorted_pandas(
        profiles.approx_notional_quantiles(spark, data_dir),
        ["series_ticker", "taker_side"],
    )
    for (_, values), row in zip(groups, estimates.itertuples(), strict=True):
        assert (row.n_trades, row.max_notional) == (len(values), values.max())
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            _assert_near_rank(values, estimate, quantile, 0.005)
