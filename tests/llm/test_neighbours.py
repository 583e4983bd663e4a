from __future__ import annotations

import math
from unittest import mock

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import jobs, vantage_tree
from panelcast.llm.neighbours import find_nearest_neighbours
from tests.llm.brute_force import nearest
from tests.support import make_df, collect_sorted_tuples


def _make_vectors_df(spark, rows):
    return make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", list(rows))


def test_unrelaxed_search_is_exact_with_ties_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 4)) * rng.lognormal(size=(900, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = _make_vectors_df(spark, vectors.items())
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 60"),
        7,
        relaxation=1,
        shard_rows=300,
        leaf_rows=4,
    )
    assert collect_sorted_tuples(neighbours_df) == sorted(
        nearest(vectors, range(60), 7), key=repr
    )


def test_large_norm_outliers_do_not_reduce_job_recall(spark, tmp_path):
    matrix = np.random.default_rng(3).normal(size=(2000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[[7, 700, 1400]] *= [[3], [4], [2]]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = make_df(
        spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", list(vectors.items())
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = collect_sorted_tuples(jobs.embedding_neighbours(spark, str(tmp_path)))
    assert actual == sorted(nearest(vectors, range(0, 2000, 20), 20), key=repr)


def test_higher_relaxation_scans_fewer_candidates():
    matrix = np.random.default_rng(2).normal(size=(4000, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    tree = vantage_tree.VantageTree(np.arange(4000), matrix, 5, leaf_rows=16)
    original_scan = vantage_tree._BatchSearch._scan
    scan_counts, results = [], []
    for relaxation in (1, 1.5):
        with mock.patch.object(
            vantage_tree._BatchSearch, "_scan", autospec=True, side_effect=original_scan
        ) as scan_spy:
            results.append(
                set(zip(*tree.search(np.arange(100), matrix[:100], relaxation)))
            )
        scan_counts.append(
            sum(
                len(rows) * len(queries)
                for (_, rows, queries), _ in scan_spy.call_args_list
            )
        )
    assert (
        scan_counts[1] < scan_counts[0] < 100 * 4000 / 3
        and len(results[0] & results[1]) >= 0.9 * 500
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [5.0, 5.0, 5.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-3.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = _make_vectors_df(
        spark, [*rows, *enumerate(invalid_vectors, 3)]
    ).withColumns({"shard": F.lit("x"), "score": F.lit("y")})
    assert collect_sorted_tuples(
        find_nearest_neighbours(vectors_df, vectors_df, 20)
    ) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 3).isEmpty()


def test_recall_on_corpus_embeddings(spark, medium_dir, column_of):
    vectors = column_of("embeddings", "embedding")
    expected = nearest(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
    actual = collect_sorted_tuples(jobs.embedding_neighbours(spark, medium_dir))
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) >= 0.95 * len(expected)
