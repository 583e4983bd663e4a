"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.blocks import materialize
from panelcast.operators.skew import join_lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for each id connected to a smaller id in ``pairs``, a two-column edge list.

    ``component_id`` is the minimum id in the component. Neighbours are only aggregated and joined, never collected
    into lists, so components can be any size. The iteration count is logarithmic in the longest path length.
    """
    id_columns = pairs.columns
    edges = pairs.select(
        F.greatest(*id_columns).alias("doc_id"), F.least(*id_columns).alias("parent")
    )
    edges = materialize(edges.filter("doc_id > parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("parent", "component_id")


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("doc_id").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    joined = join_lookup(edges, _get_min_parents(edges, "parent"), ["parent"], "left")
    return joined.select("doc_id", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined = join_lookup(edges, _get_min_parents(edges, "doc_id"), ["doc_id"])
    return joined.selectExpr(
        "IF(parent = lowest, doc_id, parent) AS doc_id", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    roles = edges.selectExpr(
        "stack(2, doc_id, 1, parent, 0) AS (id, is_child)"
    ).groupBy("id")
    return (
        roles.agg(F.expr("sum(is_child) + max(1 - is_child) AS n_roles"))
        .filter("n_roles > 1")
        .isEmpty()
    )
