"""Hyperparameter sampling for the next trials of a search, across all runs in parallel.

The initial trials use random search. Later trials use the tree-structured Parzen estimator (TPE) of
Bergstra et al. (2011): sample candidates near the best trials so far, then select the one with the
highest ratio of density under those trials to density under the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.models.settings import SEARCH_SPACE, SEED
from panelcast.operators.skew import apply_per_group

RANDOM_TRIALS = 10
GOOD_TRIAL_FRACTION = 0.25
N_CANDIDATES = 24

PROPOSAL_SCHEMA = "trial_no INT, n_finished BIGINT, method STRING, " + ", ".join(
    f"{name} {bounds.data_type}" for name, bounds in SEARCH_SPACE.items()
)


def propose_trials(runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Propose hyperparameters for each ``trial_no`` below a run's ``n_trials`` that is missing from ``trials``.

    ``trials`` has one column per hyperparameter and an ``error`` column, all nullable. A proposal depends
    only on its trial number and the trial history of its own run.
    """
    past_trials = trials.select("run_id", "trial_no", "error", *SEARCH_SPACE)
    histories = runs.select("run_id", "n_trials").join(past_trials, "run_id", "left")
    return apply_per_group(histories, ["run_id"], _propose_run_trials, PROPOSAL_SCHEMA)


def _propose_run_trials(history: pa.Table) -> pa.Table:
    pending_trials = sorted(
        set(range(history["n_trials"][0].as_py()))
        - set(history["trial_no"].to_pylist())
    )
    finished = history.filter(history["error"].is_valid())
    ranked = finished.sort_by([("error", "ascending"), ("trial_no", "ascending")])
    ranked_points = np.column_stack(
        [r.position_of(ranked[name].to_numpy()) for name, r in SEARCH_SPACE.items()]
    )

    positions = np.empty((len(pending_trials), len(SEARCH_SPACE)))
    methods = []
    for index, trial_no in enumerate(pending_trials):
        rng = np.random.default_rng([SEED, trial_no])
        use_tpe = trial_no >= RANDOM_TRIALS and len(ranked_points) > 1
        positions[index] = (
            _select_best_candidate(ranked_points, rng)
            if use_tpe
            else rng.random(len(SEARCH_SPACE))
        )
        methods.append("parzen" if use_tpe else "random")
    settings = {
        name: r.value_at(column)
        for (name, r), column in zip(SEARCH_SPACE.items(), positions.T)
    }
    finished_counts = [len(ranked_points)] * len(pending_trials)
    return pa.table(
        {
            "trial_no": pending_trials,
            "n_finished": finished_counts,
            "method": methods,
            **settings,
        }
    )


def _select_best_candidate(
    ranked_points: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Select a point in the unit hypercube, given past points sorted best to worst. NaN marks unknown values."""
    good, bad = np.split(
        ranked_points, [math.ceil(GOOD_TRIAL_FRACTION * len(ranked_points))]
    )
    shape = (N_CANDIDATES, ranked_points.shape[1])
    samples = rng.choice(good, N_CANDIDATES) + rng.normal(0, _bandwidth(good), shape)
    reflected = 1 - np.abs(1 - np.abs(samples) % 2)
    candidates = np.where(np.isnan(reflected), rng.random(shape), reflected)
    return candidates[
        np.argmax(_log_density(candidates, good) - _log_density(candidates, bad))
    ]


def _bandwidth(points: np.ndarray) -> float:
    return 0.25 * len(points) ** -0.2


def _log_density(candidates: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the log density of each candidate, treating hyperparameters as independent.

    Each hyperparameter is modeled as a mixture of a uniform prior and one Gaussian kernel per point.
    """
    sigma = _bandwidth(points)
    kernels = np.exp(-0.5 * np.square((candidates[:, None] - points) / sigma)) / (
        sigma * math.sqrt(math.tau)
    )
    return np.log(
        (1 + np.nansum(kernels, axis=1)) / (1 + np.isfinite(points).sum(axis=0))
    ).sum(axis=1)
