"""Resolve model aliases such as 'production' to a model version, currently or as of a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ordering import add_running_max

PRODUCTION = "production"
CHALLENGER = "challenger"


def get_current_aliases(changes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest change per model name and alias, with no fallback to earlier changes."""
    keys = [*scope, "model_name", "alias_name"]
    latest = changes.groupBy(*keys).agg(
        F.max(F.struct("set_at", "change_id", "model_id")).alias("change")
    )
    return latest.select(*keys, "change.set_at", "change.model_id")


def get_loadable_aliases(aliases: DataFrame, versions: DataFrame) -> DataFrame:
    """Return aliases that reference a stored model, with its ``version_no``, ``created_at`` and ``n_lags``."""
    return aliases.join(
        versions.select("model_id", "version_no", "created_at", "n_lags"), "model_id"
    )


def describe_aliases(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each current alias with its ``status`` and its model's tree and feature counts."""
    model_sizes = versions.selectExpr(
        "model_id",
        "version_no",
        "created_at",
        "size(array_distinct(nodes.tree_no)) AS n_trees",
        "size(array_distinct(array_compact(nodes.feature))) AS n_features",
    )
    status_sql = "CASE WHEN model_id IS NULL THEN 'removed' WHEN version_no IS NULL THEN 'dangling' ELSE 'ok' END"
    alias_details = get_current_aliases(changes).join(model_sizes, "model_id", "left")
    return alias_details.selectExpr(
        "model_name",
        "alias_name",
        "set_at",
        "model_id",
        f"{status_sql} AS status",
        *model_sizes.columns[1:],
    )


def model_ids_as_of(
    requests: DataFrame, changes: DataFrame, time_col: str
) -> DataFrame:
    """Add the ``model_id`` in effect at each request's ``time_col``, given the ``changes`` of a single alias.

    Implements an as-of join: union changes with requests, order by time and forward-fill the latest change.
    """
    change = F.struct("set_at", "change_id", "model_id").alias("change")
    events = requests.unionByName(
        changes.select("model_name", F.col("set_at").alias(time_col), change),
        allowMissingColumns=True,
    )
    order_by = [
        time_col,
        F.isnull("change"),
        *requests.drop("model_name", time_col).columns,
    ]
    filled = add_running_max(
        events.filter("model_name IS NOT NULL"),
        ["model_name"],
        order_by,
        F.col("change"),
        "last",
    )
    return filled.filter("change IS NULL").select(*requests.columns, "last.model_id")
