"""The benchmark items defined in these tests are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.decontamination import (
    common_subsequence_length,
    find_benchmark_matches,
)
from panelcast.llm.passages import N_FEATURES, Passages, compute_signed_idf
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import make_df, collect_sorted_tuples

BENCHMARK_ITEMS = [generate_words(size, 100 + size) for size in (12, 20, 40, 300)]


def _make_benchmark_df(spark, rows):
    text_rows = [
        (item_id, *(words and " ".join(words) for words in texts))
        for item_id, *texts in rows
    ]
    return make_df(spark, "item_id BIGINT, text STRING, answer STRING", text_rows)


def _collect_match_pairs(matches_df) -> list[tuple]:
    return collect_sorted_tuples(matches_df.select("doc_id", "item_id"))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=30)
)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    dp = np.zeros((len(first) + 1, len(second) + 1), int)
    for row, column in np.ndindex(len(first), len(second)):
        dp[row + 1, column + 1] = max(
            dp[row, column] + (first[row] == second[column]),
            dp[row, column + 1],
            dp[row + 1, column],
        )
    assert common_subsequence_length(first, second) == dp[-1, -1]


def test_sparse_products_match_dense_products():
    passages = Passages(pa.array([*EDGE_CASE_TEXTS, " ".join(generate_words(2000, 1))]))
    weights = compute_signed_idf(passages.frequencies())
    cells = passages.cells(np.arange(len(passages.start)))
    dense = np.array(
        [
            np.bincount(row_cells % N_FEATURES, weights[row_cells], N_FEATURES)
            for row_cells in cells
        ]
    )
    probes = np.random.default_rng(1).normal(size=(N_FEATURES, 3)).astype(np.float32)
    np.testing.assert_allclose(
        passages.times(weights, probes), dense @ probes, atol=1e-3
    )
    np.testing.assert_allclose(
        passages.gram_product(weights, probes), dense.T @ dense @ probes, atol=0.05
    )


def test_finds_copies_at_every_offset_across_benchmark_chunks(spark):
    contaminated = {
        i: generate_words(i, i)
        + BENCHMARK_ITEMS[i % 4]
        + generate_words(i % 3 * 20, 500 + i)
        for i in range(64)
    }
    contaminated[64] = generate_words(60_000, 1000) + [
        f"“{word.upper()}”," for word in BENCHMARK_ITEMS[0]
    ]
    clean = {
        i: generate_words(200, i * 7) + BENCHMARK_ITEMS[2][:8] for i in range(100, 200)
    }
    benchmark_df = _make_benchmark_df(
        spark, [(i, item, None) for i, item in enumerate(BENCHMARK_ITEMS)]
    )
    matches_df = find_benchmark_matches(
        documents(spark, (contaminated | clean).items()),
        benchmark_df,
        max_benchmark_bytes=1000,
    )
    expected = sorted(((i, i % 4) for i in contaminated), key=repr)
    assert (
        _collect_match_pairs(matches_df.filter("lcs_share = 1"))
        == _collect_match_pairs(matches_df)
        == expected
    )


def test_paraphrase_matches_only_when_answer_is_present(spark):
    question = BENCHMARK_ITEMS[2]
    answer = ["forty", "two"]
    paraphrase = replace_random_words(question[:30], 16, 1) + question[30:]
    texts = [
        paraphrase + answer[::-1],
        paraphrase + ["seven"],
        replace_random_words(question, 5, 2),
        answer,
        question[:20],
    ]
    texts.append(question[:10] + ["aside"] + question[10:20])
    docs_df = documents(
        spark,
        (
            (i, generate_words(50, i) + text + generate_words(50, 9 + i))
            for i, text in enumerate(texts)
        ),
    )
    benchmark_df = _make_benchmark_df(spark, [(1, question, answer)])
    assert _collect_match_pairs(
        find_benchmark_matches(docs_df, benchmark_df, answer_column="answer")
    ) == [(0, 1), (2, 1), (4, 1)]
    assert _collect_match_pairs(find_benchmark_matches(docs_df, benchmark_df)) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (4, 1),
    ]


def test_long_excerpt_matches_regardless_of_item_coverage(spark):
    short_item = generate_words(59, 7)
    long_item = BENCHMARK_ITEMS[3]
    excerpts = [
        short_item[:40],
        long_item[:200],
        long_item[100:113],
        long_item[-13:],
        long_item[100:112],
    ]
    texts = [
        generate_words(30, 20 + i) + excerpt + generate_words(30, 40 + i)
        for i, excerpt in enumerate(excerpts)
    ]
    # A contiguous match must not cross document or benchmark item boundaries.
    texts += [
        long_item[50:57],
        long_item[57:64],
        short_item[-7:] + long_item[:7],
        long_item[-7:] + short_item[:7],
    ]
    benchmark_df = _make_benchmark_df(
        spark, [(1, short_item, None), (2, long_item, None)]
    )
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)).coalesce(1), benchmark_df
    )
    assert _collect_match_pairs(matches_df) == [(0, 1), (1, 2), (2, 2), (3, 2)]


def test_finds_short_items_and_paraphrases_in_longer_documents(spark):
    items = [
        generate_words(size, 2000 + i) for i, size in enumerate((8, 10, 12, 16, 20) * 8)
    ]
    contaminated = {}
    for i in range(400):
        item = items[i % 40]
        if i >= 200:
            item = (
                replace_random_words(item[: -len(item) // 4], len(item) // 2, i)
                + item[-len(item) // 4 :]
            )
        contaminated[i] = (
            generate_words(i % 67, 3000 + i)
            + item
            + generate_words(i % 3 * 40, 4000 + i)
        )
    benchmark_df = _make_benchmark_df(
        spark, [(i, item, None) for i, item in enumerate(items)]
    )
    matches_df = find_benchmark_matches(
        documents(spark, contaminated.items()), benchmark_df
    )
    # Document 163 coincidentally contains half of item 30 as a subsequence, along with the rare term in its answer.
    assert _collect_match_pairs(matches_df) == sorted(
        [(163, 30), *((i, i % 40) for i in contaminated)], key=repr
    )


def test_scattered_common_words_with_one_rare_term_do_not_match(spark):
    rare = [f"rare{i}" for i in range(6)]
    common = "the of and to in a is that it for".split()
    scattered = [
        word
        for i, term in enumerate([rare[0], *common])
        for word in (term, *(f"{x}{i}" for x in "wxyz"))
    ]
    docs_df = documents(
        spark,
        [
            (0, scattered),
            (1, rare + common),
            *((i, generate_words(200, i)) for i in range(2, 50)),
        ],
    )
    assert _collect_match_pairs(
        find_benchmark_matches(
            docs_df, _make_benchmark_df(spark, [(1, rare + common, None)])
        )
    ) == [(1, 1)]


def test_handles_edge_cases_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (9, BENCHMARK_ITEMS[1]),
            (9, BENCHMARK_ITEMS[1]),
            (None, BENCHMARK_ITEMS[1]),
        ],
    )
    docs_df = docs_df.withColumns({"item_id": F.lit("old"), "lcs_share": F.lit(2)})
    benchmark_df = _make_benchmark_df(
        spark,
        [(1, None, None), (2, ["one"], None), *[(None, BENCHMARK_ITEMS[1], None)] * 2],
    )
    assert _collect_match_pairs(find_benchmark_matches(docs_df, benchmark_df)) == [
        (9, None),
        (None, None),
    ]
    assert find_benchmark_matches(docs_df, benchmark_df.limit(0)).isEmpty()
    assert find_benchmark_matches(docs_df.limit(0), benchmark_df.limit(0)).isEmpty()


def test_contamination_job_matches_substring_search_on_corpus(
    spark, medium_dir, column_of
):
    texts = column_of("documents", "text")
    items = column_of("benchmark", "text").values()
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result_df = jobs.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert collect_sorted_tuples(result_df) == sorted(expected, key=repr)
