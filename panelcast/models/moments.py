"""Means and co-moments of high-dimensional vectors, for least-squares fits of any size.

The triangular factor of a group's QR decomposition has the same Gram matrix as the original rows, but no
more rows than columns. Rows are compacted to this factor in a two-phase aggregation: first within each
partition, then again after the shuffle. Each compacted group fits in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.models.arrays import to_matrix, to_vectors
from panelcast.operators.skew import apply_per_group
from panelcast.operators.timeline import Timeline

# Features with variance below this threshold are treated as constant and excluded from the fit.
MIN_VARIANCE = 1e-12


class Moments(NamedTuple):
    """Row count, means and scatter matrix of the features and the target, with the target last."""

    n_rows: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute moments from a raw or compacted matrix whose first column was originally all ones."""
        ones, values = matrix[:, 0], matrix[:, 1:]
        mean = ones @ values / (ones @ ones)
        deviations = values - np.outer(ones, mean)
        return cls(np.rint(ones @ ones), mean, deviations.T @ deviations)

    def merge(self, other: Moments) -> Moments:
        """Merge two sets of moments, avoiding the catastrophic cancellation of raw sums of squares."""
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta * (self.n_rows * other.n_rows / n_rows))
        mean = self.mean + delta * (other.n_rows / n_rows)
        return Moments(n_rows, mean, self.scatter + other.scatter + between_scatter)

    @property
    def std(self) -> np.ndarray:
        """The population standard deviation of each feature."""
        return np.sqrt(self.scatter.diagonal()[:-1] / self.n_rows)

    def standardized(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scale factors, scaled feature covariance matrix and scaled feature-target covariances.
        The factors scale features to unit variance and are 0 for constant features."""
        std = self.std
        scale = np.divide(
            1.0, std, out=np.zeros_like(std), where=std**2 >= MIN_VARIANCE
        )
        covariance = self.scatter[:-1] * (scale / self.n_rows)[:, None]
        return scale, covariance[:, :-1] * scale, covariance[:, -1]


MomentHistory = Iterator[tuple[object, Moments]]


def solve_by_group(
    df: DataFrame,
    keys: Sequence[str],
    solve: Callable[[Moments], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``solve`` with each group's moments. ``features`` and ``target`` must have no missing values."""
    compacted = _aggregate_moments(df, list(keys))
    return apply_per_group(
        compacted,
        keys,
        lambda group: solve(Moments.of(to_matrix(group["vector"]))),
        schema,
    )


def solve_by_date(
    df: DataFrame,
    timeline: Timeline,
    solve: Callable[[MomentHistory], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``solve`` per group with its sorted dates, each paired with the cumulative moments through that date."""
    compacted = _aggregate_moments(df, timeline.columns)
    time_col = timeline.time
    return apply_per_group(
        compacted,
        timeline.keys,
        lambda group: solve(_iter_cumulative_moments(group, time_col)),
        schema,
    )


def _aggregate_moments(df: DataFrame, keys: list[str]) -> DataFrame:
    def compact_partitions(vectors: DataFrame) -> DataFrame:
        return vectors.sortWithinPartitions(*keys).mapInArrow(
            partial(_compact_batches, keys=keys), vectors.schema
        )

    vectors = df.selectExpr(
        *keys, "concat(array(1D), features, array(target)) AS vector"
    )
    return compact_partitions(compact_partitions(vectors).repartition(*keys))


def _find_group_bounds(
    table: pa.Table, keys: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each group in a table sorted by ``keys``."""
    key_changed = np.any(
        [pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys],
        axis=0,
    )
    bounds = np.concatenate([[0], np.flatnonzero(key_changed) + 1, [table.num_rows]])
    return bounds[:-1], bounds[1:]


def _compact_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        matrix = to_matrix(table["vector"]).copy()
        mask = np.ones(table.num_rows, dtype=bool)
        width = matrix.shape[1]
        starts, ends = _find_group_bounds(table, keys)
        for start, end in zip(
            starts[ends - starts > width], ends[ends - starts > width]
        ):
            matrix[start : start + width] = np.linalg.qr(matrix[start:end], mode="r")
            mask[start + width : end] = False
        table = pa.table(
            [*table.select(keys).filter(mask).columns, to_vectors(matrix[mask])],
            schema=table.schema,
        )
        # Buffer the trailing rows because the last group may continue in the next batch.
        n_ready = max(0, table.num_rows - width)
        yield from table[:n_ready].to_batches()
        buffered = table[n_ready:].to_batches()
    yield from buffered


def _iter_cumulative_moments(compacted: pa.Table, time_col: str) -> MomentHistory:
    table = compacted.sort_by(time_col)
    matrix = to_matrix(table["vector"])
    cumulative = None
    starts, ends = _find_group_bounds(table, [time_col])
    for date, start, end in zip(table[time_col].take(starts).to_pylist(), starts, ends):
        date_moments = Moments.of(matrix[start:end])
        cumulative = (
            date_moments if cumulative is None else cumulative.merge(date_moments)
        )
        yield date, cumulative
