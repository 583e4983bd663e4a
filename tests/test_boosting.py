from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from panelcast.models.ensembles import predict
from panelcast.plans.backtests import walk_forward
from panelcast.plans.features_sql import FEATURE_MATRIX_SQL
from panelcast.plans.fits import boosting_learning_curve, pooled_boosted_holdout
from tests.support import to_sorted_pandas, run_sql


def _make_training_df(spark, x, y, group=0):
    columns = {
        "id": np.arange(len(y)),
        "part": np.broadcast_to(group, len(y)).copy(),
        "features": pa.array(list(x), from_pandas=True),
        "target": y,
    }
    return spark.createDataFrame(pa.table(columns)).withColumn(
        "row_hash", F.xxhash64("id")
    )


def _predict(df, models) -> np.ndarray:
    return to_sorted_pandas(
        predict(df, models, ["part"], ["id"]), ["id"]
    ).y_hat.to_numpy()


@pytest.fixture(scope="module")
def examples():
    """Generate low-cardinality data so binning is lossless, with one partly NaN and one all-NaN feature."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 12, (600, 5)).astype(float)
    x[rng.random(600) < 0.2, 1] = np.nan
    x[:, 4] = np.nan
    return x, np.sin(x[:, 0]) + np.isnan(x[:, 1]) * x[:, 2] / 6 + rng.normal(
        0, 0.2, 600
    )


def _predict_tree_brute_force(x, residuals, depth, params) -> np.ndarray:
    """Return each row's leaf value, using an exhaustive split search on the unbinned data."""

    def soft_threshold_sum(node_residuals):
        return np.sign(node_residuals.sum()) * max(
            abs(node_residuals.sum()) - params.reg_alpha, 0
        )

    def score_node(node_residuals):
        return soft_threshold_sum(node_residuals) ** 2 / (
            len(node_residuals) + params.reg_lambda
        )

    split_masks = [
        (col <= threshold) | (np.isnan(col) & missing_left)
        for col in x.T
        for threshold in np.unique(col)
        for missing_left in (False, True)
    ]
    split_masks = [
        mask
        for mask in split_masks
        if depth and min(mask.sum(), (~mask).sum()) >= params.min_child_samples
    ]
    left_mask = max(
        split_masks,
        key=lambda mask: score_node(residuals[mask]) + score_node(residuals[~mask]),
        default=None,
    )
    leaf_values = np.full(
        len(x), soft_threshold_sum(residuals) / (len(x) + params.reg_lambda)
    )
    if left_mask is not None and score_node(residuals[left_mask]) + score_node(
        residuals[~left_mask]
    ) > score_node(residuals):
        for child_mask in (left_mask, ~left_mask):
            leaf_values[child_mask] = _predict_tree_brute_force(
                x[child_mask], residuals[child_mask], depth - 1, params
            )
    return leaf_values


def test_pooled_model_beats_mean_baseline_on_holdout(spark, medium_dir):
    matrix = to_sorted_pandas(
        run_sql(FEATURE_MATRIX_SQL, medium_dir), ["bar_date", "ticker"]
    )
    training = matrix[: int(len(matrix) * 0.8)]
    validation = matrix[int(len(matrix) * 0.8) :]
    holdout = to_sorted_pandas(
        pooled_boosted_holdout(spark, medium_dir), ["bar_date", "ticker"]
    )
    np.testing.assert_allclose(holdout.y_true, validation.target)
    np.testing.assert_allclose(holdout.y_base, training.target.mean())
    model_mse, baseline_mse = (
        np.mean((holdout[name] - holdout.y_true) ** 2) for name in ("y_hat", "y_base")
    )
    assert model_mse < baseline_mse

    curve = to_sorted_pandas(boosting_learning_curve(spark, medium_dir), ["n_trees"])
    assert (
        list(curve.n_trees) == list(range(101))
        and (curve.train_mse.diff()[1:] < 0).all()
    )
    assert set(zip(curve.n_train, curve.n_val)) == {(len(training), len(validation))}
    np.testing.assert_allclose(curve.base_train_mse, training.target.var(ddof=0))
    np.testing.assert_allclose(curve.val_mse[[0, 100]], [baseline_mse, model_mse])
    assert list(curve.n_trees[curve.is_best]) == [curve.val_mse.idxmin()]
