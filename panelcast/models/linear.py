"""Least-squares models that use cumulative sums to compute every refit of a backtest in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.models import scores
from panelcast.models.moments import (
    MIN_VARIANCE,
    MomentHistory,
    Moments,
    solve_by_date,
    solve_by_group,
)
from panelcast.operators.skew import apply_in_shards
from panelcast.operators.timeline import Timeline

LINEAR_SCHEMA = "intercept DOUBLE, weights ARRAY<DOUBLE>"


def build_ols_terms(x: Column) -> dict[str, Column]:
    """Build the per-row terms that sum to the sufficient statistics for regressing ``target`` on ``x``."""
    y = F.col("target")
    return {"sum_1": F.lit(1), "sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_xy": x * y}


def with_expanding_ols(sums_by_date: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``n_train``, ``slope`` and ``intercept`` fitted on all prior dates, given sums of ``build_ols_terms``."""
    sum_cols = ("sum_1", "sum_x", "sum_y", "sum_xx", "sum_xy")
    prior_sums = sums_by_date.withColumns(
        {name: F.sum(name).over(timeline.earlier) for name in sum_cols}
    )
    n_train = F.col("sum_1")
    x, y, xx, xy = (F.col(name) / n_train for name in sum_cols[1:])
    variance = xx - x * x
    slope = F.when(
        variance >= MIN_VARIANCE, F.try_divide(xy - x * y, variance)
    ).otherwise(0.0)
    fitted = prior_sums.withColumns({"n_train": n_train, "slope": slope})
    return fitted.withColumn("intercept", y - F.col("slope") * x).drop(*sum_cols)


def compute_ols_training_scores(
    df: DataFrame, models: DataFrame, timeline: Timeline, feature: str
) -> DataFrame:
    """Compute each model's ``n_train``, ``r2_train`` and ``acc_train`` on the price moves before its ``fit_date``.

    Sign accuracy cannot be derived from cumulative sums, so a group's models (one per date) are replicated
    to each of its shards. Shards return only per-model totals, so (row, model) pairs are never materialized.
    """
    keys = list(timeline.keys)
    time_col = timeline.time
    model_keys = [*keys, "fit_date"]

    def score_shard(shard: pa.Table, group_models: pa.Table) -> pa.Table:
        shard = shard.sort_by(time_col)
        x = shard[feature].to_numpy()
        y = shard["target"].to_numpy()
        train_ends = np.searchsorted(
            shard[time_col].to_numpy(), group_models["fit_date"].to_numpy()
        )
        partial_sums = [
            model
            | scores.sums_of(y[:end], model["intercept"] + model["slope"] * x[:end])
            for model, end in zip(group_models.to_pylist(), train_ends)
        ]
        return pa.Table.from_pylist(partial_sums)

    schema = StructType([*models.select(*model_keys).schema, *scores.sums_schema()])
    examples = df.select(*timeline.columns, "ticker", feature, "target")
    sums = scores.merge_sums(
        apply_in_shards(examples, models, keys, ["ticker"], score_shard, schema),
        model_keys,
    )
    return sums.select(
        *model_keys, F.col("n_moved").alias("n_train"), *scores.training_scores()
    )


def linear_prediction(n_features: int) -> Column:
    """Build ``y_hat`` from ``features`` and a joined model, unrolling the dot product to enable Spark codegen."""
    dot_product = " + ".join(
        f"weights[{index}] * features[{index}]" for index in range(n_features)
    )
    return F.expr(f"intercept + ({dot_product}) AS y_hat")


def fit_expanding_ridge(df: DataFrame, timeline: Timeline, penalty: float) -> DataFrame:
    """Fit a ridge model for each group and ``fit_date`` on all rows before that date."""

    def solve(history: MomentHistory) -> pa.Table:
        models = [
            {"fit_date": date, **_solve_ridge(moments, penalty)}
            for (_, moments), (date, _) in pairwise(history)
        ]
        return pa.Table.from_pylist(models)

    time_type = df.schema[timeline.time].dataType.simpleString()
    return solve_by_date(df, timeline, solve, f"fit_date {time_type}, {LINEAR_SCHEMA}")


def fit_ridge_path(
    df: DataFrame, keys: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Fit one ridge model per penalty on all rows of each group. ``trial_no`` is the index of the penalty."""

    def solve(moments: Moments) -> pa.Table:
        models = [
            {
                "trial_no": trial_no,
                "penalty": penalty,
                "n_train": moments.n_rows,
                **_solve_ridge(moments, penalty),
            }
            for trial_no, penalty in enumerate(penalties)
        ]
        return pa.Table.from_pylist(models)

    return solve_by_group(
        df,
        keys,
        solve,
        f"trial_no INT, penalty DOUBLE, n_train BIGINT, {LINEAR_SCHEMA}",
    )


def fit_elastic_net(
    df: DataFrame,
    keys: Sequence[str],
    feature_names: Sequence[str],
    l1_penalty: float,
    l2_penalty: float,
) -> DataFrame:
    """Fit an elastic net per group on standardized features, returning one coefficient per term.
    The objective is ``mse / 2 + l1_penalty * sum(|c|) + l2_penalty * sum(c ** 2)``."""
    if l1_penalty < 0 or l2_penalty <= 0:
        raise ValueError("A unique minimum needs l1_penalty >= 0 and l2_penalty > 0.")

    def solve(moments: Moments) -> pa.Table:
        _, feature_cov, target_cov = moments.standardized()
        coefficients = _run_coordinate_descent(
            feature_cov, target_cov, l1_penalty, l2_penalty
        )
        return pa.table(
            {
                "term": [*feature_names, "intercept"],
                "feature_mean": [*moments.mean[:-1], None],
                "feature_std": [*moments.std, None],
                "coefficient": [*coefficients, moments.mean[-1]],
            }
        )

    schema = "term STRING, feature_mean DOUBLE, feature_std DOUBLE, coefficient DOUBLE"
    return solve_by_group(df, keys, solve, schema)


def _solve_ridge(moments: Moments, penalty: float) -> dict:
    """Minimize ``mse + penalty * sum(c ** 2)`` on standardized features and return the model on the original scale."""
    scale, feature_cov, target_cov = moments.standardized()
    weights = scale * np.linalg.solve(
        feature_cov + penalty * np.eye(len(scale)), target_cov
    )
    return {
        "intercept": moments.mean[-1] - weights @ moments.mean[:-1],
        "weights": weights,
    }


def _run_coordinate_descent(
    feature_cov: np.ndarray,
    target_cov: np.ndarray,
    l1_penalty: float,
    l2_penalty: float,
) -> np.ndarray:
    coefficients = np.zeros(len(target_cov))
    max_change = np.inf
    while max_change > 1e-13 * max(1.0, np.abs(coefficients).max()):
        previous_coefficients = coefficients.copy()
        for index, cov_row in enumerate(feature_cov):
            residual_cov = (
                target_cov[index]
                - cov_row @ coefficients
                + cov_row[index] * coefficients[index]
            )
            soft_thresholded = residual_cov - min(
                max(residual_cov, -l1_penalty), l1_penalty
            )
            coefficients[index] = soft_thresholded / (cov_row[index] + 2 * l2_penalty)
        max_change = np.abs(coefficients - previous_coefficients).max()
    return coefficients
