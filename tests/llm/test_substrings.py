from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.fm_index import FMIndex
from panelcast.llm.jobs_sql import REPEATED_PASSAGES_SQL
from panelcast.llm.substrings import remove_repeated_substrings
from tests.llm.brute_force import sha256, words_of, remove_duplicate_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def _encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(
        [ord(letter) - ord("a") for letter in "".join(texts)], np.int64
    ), np.array(list(map(len, texts)))


def _find_longest_match_length(text: str, suffix: str, start_limit: int) -> int:
    return max(
        size
        for size in range(len(suffix) + 1)
        if not size or 0 <= text.find(suffix[:size]) < start_limit
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=40), min_size=1, max_size=9),
    st.lists(st.text("abcz"), min_size=1, max_size=4),
)
def test_matching_statistics_agree_with_naive_search(passages, queries):
    index = FMIndex(*_encode_passages(passages))
    text = "|".join(passages)
    expected_lengths = [
        _find_longest_match_length(text, query[offset:], len(text))
        for query in queries
        for offset in range(len(query))
    ]
    assert (
        list(index.matching_statistics(*_encode_passages(queries))) == expected_lengths
    )
    passages_with_starts = zip(passages, index.starts)
    expected_prior_lengths = [
        _find_longest_match_length(text, passage[offset:], start + offset)
        for passage, start in passages_with_starts
        for offset in range(len(passage))
    ]
    assert (
        list(index.matching_statistics(*_encode_passages(passages), index.starts))
        == expected_prior_lengths
    )


@pytest.mark.parametrize(
    ("window", "max_anchor_load"), [(20, 8192), (20, 300), (3, 100)]
)
def test_dedup_matches_brute_force_on_copies_shared_passages_and_periodic_text(
    spark, window, max_anchor_load
):
    base = generate_words(300, 1)
    shared_passage = generate_words(27, 2)
    rng = random.Random(3)
    texts = [
        base,
        *[base] * 20,
        *(replace_random_words(base, 6, seed) for seed in range(20)),
    ]
    texts += [
        generate_words(9, seed % 7)
        + shared_passage[seed % 9 :]
        + generate_words(15, seed % 30)
        for seed in range(80)
    ]
    texts += [["la"] * size for size in (19, 20, 3000)] + [
        ["lo"] * 21,
        generate_words(7, 4) * 60,
        generate_words(20_000, 5) + base,
    ]
    texts += [rng.choices("ab", k=400) for _ in range(9)]
    rng.shuffle(texts)
    texts_by_id = {
        3 * i - 50: text
        for i, text in enumerate([*EDGE_CASE_TEXTS, *map(" ".join, texts)])
    }

    deduped_rows = remove_repeated_substrings(
        documents(spark, texts_by_id.items()).repartition(3), window, max_anchor_load
    ).collect()
    assert {
        row.doc_id: words_of(row.text) for row in deduped_rows
    } == remove_duplicate_spans(texts_by_id, window)
    for row in deduped_rows:
        assert (
            row.n_words
            == len(words_of(texts_by_id[row.doc_id]))
            == row.n_removed + len(words_of(row.text))
        )


def test_handles_whitespace_null_ids_duplicate_rows_and_column_conflicts(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta\nb  c\ny a b c\n"),
        (3, None),
        (4, "A b c"),
        (None, "a b c"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"version": F.lit("kept"), "removed": F.lit("old")}
    )
    assert collect_sorted_tuples(remove_repeated_substrings(docs_df, window=3)) == [
        (1, "a b c", "kept", 3, 0, []),
        (1, "a b c", "kept", 3, 0, []),
        (2, " x\ty ", "kept", 8, 6, [{"start": 1, "end": 4}, {"start": 5, "end": 8}]),
        (3, None, "kept", 0, 0, []),
        (4, "A b c", "kept", 3, 0, []),
        (None, "a b c", "kept", 3, 0, []),
    ]
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_repeated_passages_job_matches_brute_force_and_sql_on_corpus(
    spark, medium_dir, column_of, run_sql
):
    texts = column_of("documents", "text")
    expected = [
        (
            doc_id,
            len(words_of(texts[doc_id])),
            len(words_of(texts[doc_id])) - len(deduped_words),
            sha256(" ".join(deduped_words)),
        )
        for doc_id, deduped_words in remove_duplicate_spans(texts, 20).items()
    ]
    result_df = jobs.repeated_passages(spark, medium_dir)
    assert collect_sorted_tuples(result_df) == sorted(expected, key=repr)
    assert_same_rows(result_df, run_sql(REPEATED_PASSAGES_SQL))


def test_null_text_hashes_as_empty_string(spark, tmp_path):
    documents(spark, [(1, None), (2, " a\x0b\x0bb\r\x1f ")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_tuples(jobs.repeated_passages(spark, str(tmp_path)))
    assert actual == [(1, 0, 0, sha256("")), (2, 3, 0, sha256("a b \x1f"))]
