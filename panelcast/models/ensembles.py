"""Batch inference with stored tree ensembles.

There may be as many models as series, so they are never broadcast or collected. Instead, each model
is shuffled to the shards containing the rows it scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.columns import vector_position
from panelcast.models.arrays import to_matrix
from panelcast.operators.skew import apply_in_shards, add_group_keys

# Approximate number of (row, tree) pairs per traversal chunk, sized to fit in the CPU cache.
CHUNK_PAIRS = 32_768


def predict(
    df: DataFrame, models: DataFrame, keys: Sequence[str], shard_by: Sequence[str]
) -> DataFrame:
    """Replace ``features`` with the prediction ``y_hat`` from the model matching each row's non-null ``keys``.

    ``y_hat`` is null for rows with no matching model. ``df`` is read twice.
    """
    schema = StructType(list(df.drop("features").schema)).add("y_hat", "double")

    def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        if not _is_fitted(model):
            return shard.append_column("y_hat", pa.nulls(shard.num_rows, pa.float64()))
        return shard.append_column(
            "y_hat", [predict_ensemble(model, shard["features"])]
        )

    return apply_in_shards(
        df,
        models.select(*keys, "base_score", "nodes"),
        keys,
        shard_by,
        score_shard,
        schema,
    )


def predict_ensemble(model: pa.Table, features: pa.ChunkedArray) -> np.ndarray:
    """Compute predictions within a task from a single-row model table. Predictions are NaN if training failed."""
    leaf_sums = np.concatenate(
        [
            np.zeros(0),
            *(leaves.sum(axis=1) for _, leaves in _iter_leaf_values(model, features)),
        ]
    )
    return model["base_score"].to_numpy()[0] + leaf_sums


def compute_staged_errors(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    shard_by: Sequence[str],
    n_stages: int,
) -> DataFrame:
    """Compute ``mse`` per key using only the first ``n_trees`` trees, for ``n_trees`` from 0 to ``n_stages``."""
    partial_schema = StructType.fromDDL(
        "n_trees INT, n_rows BIGINT, squared_errors DOUBLE"
    )

    def compute_shard_errors(shard: pa.Table, model: pa.Table) -> pa.Table:
        base_residuals = shard["target"].to_numpy() - model["base_score"].to_numpy()[0]
        squared_errors = 0
        for chunk, leaves in _iter_leaf_values(model, shard["features"]):
            staged_sums = np.pad(leaves.cumsum(axis=1), ((0, 0), (1, 0)))
            squared_errors = squared_errors + np.square(
                base_residuals[chunk, None] - staged_sums
            ).sum(axis=0)
        # A model has fewer trees than stages if its later trees found no split.
        stages = np.arange(n_stages + 1)
        totals = [
            stages,
            np.full(len(stages), shard.num_rows),
            squared_errors.take(stages, mode="clip"),
        ]
        return add_group_keys(shard, keys, pa.table(totals, names=partial_schema.names))

    schema = StructType([*df.select(*keys).schema, *partial_schema])
    partials = apply_in_shards(df, models, keys, shard_by, compute_shard_errors, schema)
    return partials.groupBy(*keys, "n_trees").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("squared_errors") / F.sum("n_rows")).alias("mse"),
    )


def _is_fitted(model: pa.Table) -> bool:
    return model.num_rows > 0 and model["base_score"][0].is_valid


def _iter_leaf_values(
    model: pa.Table, features: pa.ChunkedArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's row slice and the leaf value that each of its rows reaches in each tree."""
    nodes = pa.Table.from_struct_array(model["nodes"][0].values)
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])

    def get_field(name: str, default=0) -> np.ndarray:
        return nodes[name].fill_null(default).to_numpy()

    def get_node_ids(name: str) -> np.ndarray:
        return (get_field("tree_no").astype(np.int64) << 32) + get_field(name)

    is_leaf = nodes["leaf_value"].is_valid().to_numpy()
    left, right = (
        np.searchsorted(get_node_ids("node_no"), get_node_ids(side))
        for side in ("left_no", "right_no")
    )
    children = np.where(is_leaf, np.arange(nodes.num_rows), [left, right]).T.ravel()
    feature_names = nodes["feature"].combine_chunks().dictionary_encode()
    positions = np.array(
        [*map(vector_position, feature_names.dictionary.to_pylist()), 0]
    )
    width = int(positions.max()) + 1
    # Each row is stored twice, with NaN replaced by +inf and by -inf. ``missing_left`` selects the copy a node reads.
    col_idx = positions[
        feature_names.indices.fill_null(-1).to_numpy()
    ] + width * get_field("missing_left", False)
    roots = np.flatnonzero(get_field("node_no") == 0)
    thresholds = get_field("threshold")
    values = get_field("leaf_value")

    matrix = to_matrix(features, width)
    chunk_size = max(1, CHUNK_PAIRS // max(1, len(roots)))
    for start in range(0, len(matrix), chunk_size):
        chunk = matrix[start : start + chunk_size]
        filled = np.hstack(
            [
                np.where(np.isnan(chunk), fill_value, chunk)
                for fill_value in (np.inf, -np.inf)
            ]
        )
        row_starts = np.arange(0, filled.size, 2 * width)[:, None]
        node = np.tile(roots, (len(chunk), 1))
        while not is_leaf.take(node).all():
            node = children.take(
                2 * node
                + (filled.take(row_starts + col_idx.take(node)) > thresholds.take(node))
            )
        yield slice(start, start + chunk_size), values.take(node)
