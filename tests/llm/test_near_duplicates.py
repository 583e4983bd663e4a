from __future__ import annotations

import random
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm import near_duplicates as operator
from panelcast.llm.components import connected_components
from panelcast.llm.hyperminhash import (
    Banding,
    estimate_jaccard,
    expected_collisions,
    build_sketches,
)
from panelcast.llm.jobs_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from panelcast.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tests.llm.brute_force import find_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import assert_same_rows, make_df, collect_sorted_tuples


def _sketch_pairs(
    size: int, n_shared: int, n_pairs: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(size).integers(
        2**64, size=(n_pairs, 2 * size - n_shared), dtype=np.uint64
    )
    sizes = np.full(n_pairs, size)
    return build_sketches(hashes[:, :size].ravel(), sizes), build_sketches(
        hashes[:, -size:].ravel(), sizes
    )


@pytest.mark.parametrize("size", [9, 180, 3600])
def test_jaccard_estimates_and_band_collisions_match_true_similarity(size):
    left_sketches, right_sketches = _sketch_pairs(size, size * 8 // 9)
    estimates = [
        estimate_jaccard(left, size, right[None], np.array([size]))[0]
        for left, right in zip(left_sketches, right_sketches)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    banding = Banding.for_similarity(0.8, 1e-6)
    band_matches = banding.keys(left_sketches) == banding.keys(right_sketches)
    assert (
        band_matches.mean() == pytest.approx(0.8**banding.n_rows, abs=0.02)
        and band_matches.any(axis=1).all()
    )


def test_disjoint_sets_collide_at_expected_rate():
    left_sketches, right_sketches = _sketch_pairs(1000, 0, n_pairs=4000)
    mean_collisions = (
        np.count_nonzero((left_sketches == right_sketches) & (left_sketches > 0)) / 4000
    )
    assert mean_collisions == pytest.approx(
        expected_collisions(1000, np.array([1000]))[0], rel=0.25
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges_df = make_df(
        spark,
        "a BIGINT, b BIGINT",
        [*pairwise(path), *((99, node) for node in range(50, 100))],
    )
    expected = {node: 0 for node in range(1, 40)} | {
        node: 50 for node in range(51, 100)
    }
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(
        expected.items(), key=repr
    )


@pytest.mark.parametrize(
    ("similarity", "bucket_load"),
    [(SimilarityConfig(), 32_768), (SimilarityConfig(3, 85), 1024)],
)
def test_groups_match_brute_force_regardless_of_bucket_load(
    spark, similarity, bucket_load
):
    base = generate_words(150, 1)
    long_text = generate_words(20_000, 2)
    texts = [
        *[base] * 9,
        *(replace_random_words(base, 1 + seed % 8, seed) for seed in range(120)),
    ]
    texts += [
        replace_random_words(replace_random_words(base, 7, seed // 2), 1, seed)
        for seed in range(400, 440)
    ]
    texts += [
        base[:90] + generate_words(40, seed // 2) + [str(seed)]
        for seed in range(20, 80)
    ]
    texts += [long_text[start : start + 200] for start in range(0, 150, 10)] + [
        long_text,
        replace_random_words(long_text, 99, 3),
    ]
    # The first two texts share exactly 85% of their three-word shingles; the third is just below the threshold.
    texts += [
        generate_words(22, 4),
        generate_words(19, 4),
        generate_words(16, 4),
        ["Ab", "É"],
        ["aB", "É"],
        ["ab", "é"],
    ]
    random.Random(5).shuffle(texts)
    texts_by_id = dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, texts)], -9)
    )

    groups_df = find_near_duplicate_groups(
        documents(spark, texts_by_id.items()), similarity, bucket_load
    )
    assert collect_sorted_tuples(groups_df) == sorted(
        find_near_duplicates(texts_by_id, similarity.shingle_words, similarity.percent),
        key=repr,
    )


def test_large_near_duplicate_cluster_avoids_large_tiles(spark):
    base = generate_words(150, 1)
    texts = dict(
        enumerate(
            " ".join(replace_random_words(base, seed % 9, seed))
            for seed in range(1, 900)
        )
    )
    with mock.patch.object(operator, "_link", wraps=operator._link) as link_spy:
        groups_df = find_near_duplicate_groups(
            documents(spark, texts.items()), SimilarityConfig(3, 85)
        )
    assert collect_sorted_tuples(groups_df) == sorted(
        find_near_duplicates(texts, 3, 85), key=repr
    )
    tiles_df = link_spy.call_args_list[1].args[0]
    assert tiles_df.groupBy("group").count().filter("count > 20").isEmpty()


def test_handles_null_ids_duplicate_rows_and_column_conflicts(spark):
    docs_df = documents(spark, [(None, "a b"), (2, "a b"), (2, "a b"), (3, "A\nb")])
    groups_df = find_near_duplicate_groups(
        docs_df.withColumns({"kept": F.lit("old"), "digest": F.lit(1)})
    )
    assert collect_sorted_tuples(groups_df) == [
        (2, 1, 2, True),
        (2, 1, 2, True),
        (3, 1, 2, False),
        (None, 1, None, True),
    ]
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_near_duplicate_job_matches_brute_force_and_sql_on_corpus(
    spark, medium_dir, column_of, run_sql
):
    groups_df = jobs.near_duplicate_components(spark, medium_dir)
    assert collect_sorted_tuples(groups_df) == sorted(
        find_near_duplicates(column_of("documents", "text"), 3, 85), key=repr
    )
    assert_same_rows(groups_df, run_sql(NEAR_DUPLICATE_COMPONENTS_SQL))
