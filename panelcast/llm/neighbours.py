"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id, so duplicates and clusters are spread evenly across shards. Each task builds its
shard's tree once and streams the queries through it in blocks. The per-shard top-k results are then merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.blocks import map_partitions, get_shuffle_partitions
from panelcast.llm.ragged import runs
from panelcast.llm.vantage_tree import VantageTree

_QUERIES_PER_BLOCK = 1024

_SORT_COLUMNS = ("shard", "width", "is_query")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1,
    shard_rows: int = 16_384,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` matches by double-precision inner product.

    Both inputs need (vec_id, embedding); other columns are ignored. A branch is pruned when its triangle-inequality
    lower bound exceeds the distance to the query's current ``k``-th neighbour divided by ``relaxation``. A value of
    1 gives exact search, and larger values trade recall for speed. Only use larger values when vectors have similar
    norms: a single vector with several times the norm of the rest causes most neighbours in its shard to be missed.
    Scores are always exact.

    A query never matches its own id or vectors of a different dimension. Ties are broken by the smaller vec_id.
    Rows are dropped if the id or vector is null, or if the vector is empty, all zeros or has a null or non-finite
    element. Duplicate ids are deduplicated to the lexicographically greatest vector. Empty input gives empty output.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1.")
    n_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    sharded = (
        _clean_vectors(vectors)
        .select("*", shard_id.alias("shard"), F.lit(0).alias("is_query"))
        .unionByName(
            _clean_vectors(queries).select(
                "*", all_shard_ids.alias("shard"), F.lit(1).alias("is_query")
            )
        )
        .repartition(get_shuffle_partitions(vectors.sparkSession), "shard")
        .sortWithinPartitions(*_SORT_COLUMNS)
    )

    def search_partition(batches):
        indexed_key, tree = None, None
        for (*shard_key, is_query), blocks in groupby(
            _iter_vector_blocks(batches), itemgetter(0)
        ):
            if not is_query:
                _, ids, matrices = zip(*blocks)
                indexed_key = shard_key
                tree = VantageTree(
                    np.concatenate(ids), np.vstack(matrices), k, leaf_rows
                )
            elif shard_key == indexed_key:
                for _, ids, matrix in blocks:
                    yield dict(
                        zip(
                            ("query_id", "vec_id", "score"),
                            tree.search(ids, matrix, relaxation),
                        )
                    )

    candidates = map_partitions(
        sharded, search_partition, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        df.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding"))
    )


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Yield (key, ids, vectors) for blocks of consecutive rows with the same (shard, width, is_query) key."""
    for batch in batches:
        keys = [batch[name].to_numpy() for name in _SORT_COLUMNS]
        for start, length in zip(
            *runs(*keys, np.arange(batch.num_rows) // _QUERIES_PER_BLOCK)
        ):
            block = batch.slice(start, length)
            matrix = block["embedding"].flatten().to_numpy().reshape(length, -1)
            yield tuple(key[start] for key in keys), block["vec_id"].to_numpy(), matrix
