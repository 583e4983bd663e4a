"""Test the linear models against reference solutions computed directly from the input rows."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.columns import feature_names
from panelcast.models.linear import fit_expanding_ridge
from panelcast.models.median_regression import fit_median_regression
from panelcast.operators.skew import TASK_LIMIT_SETTING
from panelcast.operators.timeline import SERIES_DAYS
from panelcast.plans import fits
from panelcast.plans.backtests import walk_forward_ridge
from panelcast.plans.features_sql import FEATURE_MATRIX_SQL
from tests.support import to_sorted_pandas, run_sql

ORDER = ["series_ticker", "bar_date", "ticker"]


@pytest.fixture(scope="module")
def matrix(odd_dir) -> pd.DataFrame:
    return to_sorted_pandas(run_sql(FEATURE_MATRIX_SQL, odd_dir), ORDER)


def _predict_ridge(x, y, x_new, penalty) -> np.ndarray:
    has_variance = x.var(axis=0) >= 1e-12
    z, z_new = (
        (rows[:, has_variance] - x[:, has_variance].mean(axis=0))
        / x[:, has_variance].std(axis=0)
        for rows in (x, x_new)
    )
    regularized_gram = z.T @ z / len(z) + penalty * np.eye(has_variance.sum())
    return y.mean() + z_new @ np.linalg.solve(
        regularized_gram, z.T @ (y - y.mean()) / len(z)
    )


def test_ridge_backtest_matches_full_refit_for_each_date(spark, odd_dir, matrix):
    expected = []
    for _, series in matrix.groupby("series_ticker"):
        x = series[feature_names()].to_numpy()
        y = series.target.to_numpy()
        for day in series.bar_date.unique()[60:]:
            train_mask = series.bar_date < day
            expected.extend(
                _predict_ridge(
                    x[train_mask], y[train_mask], x[series.bar_date == day], 0.1
                )
            )
    np.testing.assert_allclose(
        to_sorted_pandas(walk_forward_ridge(spark, odd_dir), ORDER).y_hat,
        expected,
        atol=1e-10,
    )


def test_expanding_ridge_stays_exact_with_many_rows_per_date(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng = np.random.default_rng(5)
    # Include a large constant feature: uncentered sums of squares would give it a spurious nonzero variance.
    x = np.column_stack([rng.normal(1000, 1, (3000, 3)), np.full(3000, 123456.789)])
    y = x[:, 0] - x[:, 1] + rng.normal(size=3000)
    days = np.arange(3000) // 1000
    columns = {
        "series_ticker": ["S"] * 3000,
        "ticker": np.arange(3000).astype(str),
        "bar_date": [date(2026, 1, 1) + timedelta(int(day)) for day in days],
        "features": list(x),
        "target": y,
    }
    models = to_sorted_pandas(
        fit_expanding_ridge(spark.createDataFrame(pa.table(columns)), SERIES_DAYS, 0.5),
        ["fit_date"],
    )
    assert len(models) == 2
    for day, model in enumerate(models.itertuples(), 1):
        expected = _predict_ridge(x[days < day], y[days < day], x, 0.5)
        np.testing.assert_allclose(
            model.intercept + x @ model.weights, expected, atol=1e-9
        )
        assert model.weights[3] == 0


def test_penalty_search_validates_on_last_20_percent(spark, odd_dir, matrix):
    trials = to_sorted_pandas(
        fits.ridge_penalty_search(spark, odd_dir), ["series_ticker", "trial_no"]
    )
    for (_, series), (_, actual) in zip(
        matrix.groupby("series_ticker"), trials.groupby("series_ticker"), strict=True
    ):
        x, y, n_train = (
            series[feature_names()].to_numpy(),
            series.target.to_numpy(),
            int(len(series) * 0.8),
        )
        errors = np.array(
            [
                _predict_ridge(x[:n_train], y[:n_train], x[n_train:], 10.0**n)
                - y[n_train:]
                for n in range(-3, 2)
            ]
        )
        np.testing.assert_allclose(
            actual.val_mse, np.square(errors).mean(axis=1), atol=1e-12
        )
        np.testing.assert_allclose(
            actual.val_mae, np.abs(errors).mean(axis=1), atol=1e-12
        )
        assert list(actual.trial_no[actual.is_best]) == [
            np.square(errors).mean(axis=1).argmin()
        ]
        assert set(zip(actual.n_train, actual.n_val)) == {(n_train, len(y) - n_train)}


def test_elastic_net_satisfies_optimality_conditions(spark, odd_dir, matrix):
    terms = to_sorted_pandas(fits.elastic_net_fit(spark, odd_dir)).set_index("term")
    x = matrix[feature_names()]
    fitted = terms.loc[feature_names()]
    np.testing.assert_allclose(
        fitted[["feature_mean", "feature_std"]].T, [x.mean(), x.std(ddof=0)]
    )
    z = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    coefficients = fitted.coefficient.to_numpy()
    residual = matrix.target - terms.coefficient["intercept"] - z @ coefficients
    neg_gradient = z.T @ residual / len(z) - 0.1 * coefficients
    is_active = coefficients != 0
    assert (
        abs(residual.mean()) < 1e-12
        and 0 < is_active.sum() < 50
        and (np.abs(neg_gradient[~is_active]) <= 0.0005).all()
    )
    np.testing.assert_allclose(
        neg_gradient[is_active],
        0.0005 * np.sign(coefficients[is_active]),
        rtol=0,
        atol=1e-10,
    )


def _compute_mae_lower_bound(x, y) -> float:
    """Return a lower bound on the mean absolute error of any linear model, using a dual feasible point."""
    basis, singular_values, _ = np.linalg.svd(x, full_matrices=False)
    basis = basis[:, singular_values > 1e-10 * singular_values[0]]
    clipped = np.zeros(len(y))
    multiplier = np.zeros(len(y))
    for _ in range(20_000):
        dual = clipped - multiplier + 30 * y / (np.abs(y).mean() or 1)
        dual -= basis @ (basis.T @ dual)
        clipped = np.clip(dual + multiplier, -1, 1)
        multiplier += dual - clipped
    return y @ dual / max(1, np.abs(dual).max()) / len(y)


def test_median_regression_mae_is_within_tolerance_of_optimum(spark, odd_dir, matrix):
    models = to_sorted_pandas(
        fits.median_regression_fit(spark, odd_dir), ["series_ticker"]
    )
    for (_, series), (_, model) in zip(
        matrix.groupby("series_ticker"), models.iterrows(), strict=True
    ):
        x = series.assign(one=1.0)[["one", *fits.MEDIAN_REGRESSION_FEATURES]].to_numpy()
        y = series.target.to_numpy()
        coefficients = model["intercept":"coef_vol_imbalance"].to_numpy(float)
        assert model.n_rows == len(y)
        assert model.train_mae == pytest.approx(np.abs(y - x @ coefficients).mean())
        assert model.baseline_mae == pytest.approx(np.abs(y - np.median(y)).mean())
        assert model.train_mae <= 1.001 * _compute_mae_lower_bound(x, y)


@pytest.mark.parametrize("task_limit", [10_000, 0], ids=["in a task", "on the cluster"])
def test_median_regression_is_robust_to_outliers(spark, configure, task_limit):
    configure({TASK_LIMIT_SETTING: task_limit})
    rng = np.random.default_rng(6)
    x = rng.normal(size=120)
    y = 2 * x + rng.standard_cauchy(120)
    df = spark.createDataFrame(
        pa.table({"key": [1] * 120, "x": x, "same": x, "target": y})
    )
    ((intercept, *slopes),) = to_sorted_pandas(
        fit_median_regression(df, ["key"], ["x", "same"])
    ).coefficients
    # The optimal line passes through two of the data points.
    candidate_lines = (
        y[i] + (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])
        for i, j in combinations(range(120), 2)
    )
    assert np.abs(y - intercept - sum(slopes) * x).mean() <= 1.001 * min(
        np.abs(y - line).mean() for line in candidate_lines
    )
