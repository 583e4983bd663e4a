from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.blocks import blocks
from panelcast.llm.latent import randomized_svd
from panelcast.llm.words import split_terms, split_words
from tests.llm.brute_force import words_of

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x00 ", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_with_unique_hashes_and_codes(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.cut(words.starts, words.ends).to_pylist() == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    for word_ids in (words.hashes(), words.codes()):
        assert (
            len(set(zip(expected, word_ids)))
            == len(set(expected))
            == len(set(word_ids))
        )


def test_terms_ignore_case_and_punctuation():
    terms = split_terms(pa.array(["“ÉTÉ”—x2, it's"]))
    assert terms.cut(terms.starts, terms.ends).to_pylist() == ["été", "x2", "it", "s"]


def test_blocks_preserve_all_rows_without_splitting_groups():
    table = pa.table({"key": np.arange(100) // 7, "text": ["x" * 300] * 100})
    actual_blocks = list(
        blocks(table.to_batches(max_chunksize=9), block_bytes=5000, key="key")
    )
    assert pa.Table.from_batches(actual_blocks).equals(table) and [
        len(block) for block in actual_blocks
    ] == [14] * 7 + [2]


@pytest.mark.parametrize("n_partitions", [4, 1024])
def test_randomized_svd_recovers_leading_singular_vectors(
    spark, configure, n_partitions
):
    configure({"spark.sql.shuffle.partitions": n_partitions})
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(300, 3)) * [9, 5, 2]) @ rng.normal(
        size=(3, 40)
    ) + rng.normal(0, 0.1, (300, 40))

    def gram_product(probes, texts):
        rows = matrix[texts.cast(pa.int64()).to_numpy()]
        return rows.T @ rows @ probes

    row_ids_df = spark.range(0, 300, numPartitions=4).selectExpr("string(id) AS text")
    basis = randomized_svd(row_ids_df, gram_product, n_features=40, rank=3, n_passes=2)
    np.testing.assert_allclose(
        np.abs(np.linalg.svd(matrix).Vh[:3] @ basis), np.eye(3), atol=1e-3
    )
