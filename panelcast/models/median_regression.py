"""Median (least absolute deviations) regression using iteratively reweighted least squares (IRLS).

Each iteration needs only aggregates over the rows. Groups that fit in one task compute them locally, while all larger
groups share one distributed aggregation per iteration. Both paths call ``_update_fit_state``, so they use the same
stopping criterion.

That criterion is the duality gap. After a weighted fit, the weighted residuals ``u`` are orthogonal to every feature,
so ``sum(u * target) / max(abs(u))`` is a lower bound on the absolute error of any model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.models.arrays import to_matrix
from panelcast.operators.skew import apply_per_group, join_lookup, task_limit
from panelcast.session import materialize_sized

# Relative duality gap tolerance: stop once the error is provably within this fraction of the optimum.
MAX_GAP = 8e-4

# Also stop when rounding error dominates. This tolerance applies both to the gap, relative to the error of
# predicting 0, and to the relative progress per iteration.
PRECISION = 1e-13

# Residuals below this fraction of the mean error all get the same weight.
RESIDUAL_FLOOR = 1e-3
MIN_RESIDUAL_FLOOR = 1e-100

# Over-relaxation factor. An IRLS step still lowers the error when scaled by up to 2, and larger steps need fewer passes.
STEP_SIZE = 1.7

# ``solved`` is the least-squares solution with weights from ``previous`` and ``previous_floor``.
# ``coefficients`` is the over-relaxed update that extrapolates past it.
_STATE_SCHEMA = (
    "coefficients ARRAY<DOUBLE>, previous ARRAY<DOUBLE>, solved ARRAY<DOUBLE>, floor DOUBLE, previous_floor DOUBLE, "
    "previous_smooth_error DOUBLE, is_done BOOLEAN"
)


def fit_median_regression(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Fit ``target`` per group and return the ``coefficients``, intercept first. ``df`` is read many times."""
    keys = list(keys)
    design = df.select(*keys, F.array(F.lit(1.0), *features).alias("x"), "target")
    group_sizes = materialize_sized(df.groupBy(*keys).count())
    is_small = F.col("count") * (len(features) + 1) <= task_limit(df.sparkSession)
    small_groups_df = join_lookup(design, group_sizes.filter(is_small), keys, "semi")
    models = apply_per_group(
        small_groups_df, keys, _fit_in_task, "coefficients ARRAY<DOUBLE>"
    )
    return models.unionByName(
        _fit_on_cluster(design, group_sizes.filter(~is_small), keys, len(features) + 1)
    )


def _start(n_terms: int) -> dict:
    zeros = dict.fromkeys(("coefficients", "previous", "solved"), [0.0] * n_terms)
    return zeros | {
        "floor": 1.0,
        "previous_floor": np.inf,
        "previous_smooth_error": np.inf,
        "is_done": False,
    }


def _update_fit_state(state: dict) -> dict:
    """Compute the next IRLS state from the current state and its aggregates. Features may be collinear."""
    coefficients = np.array(state["coefficients"])
    error = state["error"]
    smooth_error = state["smooth_error"]
    lower_bound = (
        state["dual_value"] / state["dual_size"] if state["dual_size"] else 0.0
    )
    exceeds_max_gap = (
        error > (1 + MAX_GAP) * lower_bound + PRECISION * state["zero_error"]
    )
    is_progressing = (
        abs(state["previous_smooth_error"] - smooth_error) > PRECISION * smooth_error
    )
    delta = np.zeros(len(coefficients))
    if exceeds_max_gap and is_progressing:
        delta = np.linalg.lstsq(
            np.reshape(state["gram"], (len(delta), -1)), state["pull"], rcond=1e-14
        )[0]
    return {
        "coefficients": coefficients + STEP_SIZE * delta,
        "previous": coefficients,
        "solved": coefficients + delta,
        "floor": max(RESIDUAL_FLOOR * error, MIN_RESIDUAL_FLOOR),
        "previous_floor": state["floor"],
        "previous_smooth_error": smooth_error,
        "is_done": not (exceeds_max_gap and is_progressing),
    }


def _fit_in_task(group: pa.Table) -> pa.Table:
    x = to_matrix(group["x"])
    y = group["target"].to_numpy()
    state = _start(x.shape[1])
    while not state["is_done"]:
        residual = y - x @ state["coefficients"]
        weight = 1 / np.maximum(np.abs(residual), state["floor"])
        dual = (y - x @ state["solved"]) / np.maximum(
            np.abs(y - x @ state["previous"]), state["previous_floor"]
        )
        aggs = {
            "gram": x.T * weight @ x,
            "pull": x.T @ (weight * residual),
            "error": np.abs(residual).mean(),
            "smooth_error": np.mean(1 / weight + weight * residual**2),
            "zero_error": np.abs(y).mean(),
            "dual_value": np.mean(dual * y),
            "dual_size": np.abs(dual).max(),
        }
        state = _update_fit_state(state | aggs)
    return pa.table({"coefficients": [state["coefficients"]]})


def _fit_on_cluster(
    design: DataFrame, groups: DataFrame, keys: list[str], n_terms: int
) -> DataFrame:
    x = [F.col("x")[term] for term in range(n_terms)]
    y = F.col("target")

    def compute_residual(coefficients_col: str) -> Column:
        return y - sum(
            F.col(coefficients_col)[term] * value for term, value in enumerate(x)
        )

    residual, weight, dual = map(F.col, ("residual", "weight", "dual"))
    row_exprs = {
        "residual": compute_residual("coefficients"),
        "weight": 1 / F.greatest(F.abs(compute_residual("coefficients")), "floor"),
        "dual": compute_residual("solved")
        / F.greatest(F.abs(compute_residual("previous")), "previous_floor"),
    }
    aggs = [
        F.array(*(F.sum(weight * x_i * x_j) for x_i in x for x_j in x)).alias("gram"),
        F.array(*(F.sum(weight * x_i * residual) for x_i in x)).alias("pull"),
        F.avg(F.abs(residual)).alias("error"),
        F.avg(1 / weight + weight * residual * residual).alias("smooth_error"),
        F.avg(F.abs(y)).alias("zero_error"),
        F.avg(dual * y).alias("dual_value"),
        F.max(F.abs(dual)).alias("dual_size"),
    ]

    def update(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_update_fit_state(*group.to_pylist())])

    states = groups.select(
        *keys, *(F.lit(value).alias(name) for name, value in _start(n_terms).items())
    )
    while not (active := states.filter("NOT is_done")).isEmpty():
        stats = active.join(
            join_lookup(design, active, keys)
            .withColumns(row_exprs)
            .groupBy(*keys)
            .agg(*aggs),
            keys,
        )
        states = materialize_sized(
            states.filter("is_done").unionByName(
                apply_per_group(stats, keys, update, _STATE_SCHEMA)
            )
        )
    return states.select(*keys, "coefficients")
