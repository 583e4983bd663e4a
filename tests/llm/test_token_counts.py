from __future__ import annotations

from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import token_counts
from panelcast.llm.token_counts import (
    CountTree,
    apply_edits,
    build_count_trees,
    make_token_counter,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import make_df, collect_sorted_tuples

TEXT_FRAGMENTS = st.text("al'  \n\n1é.", max_size=25)
EDIT_SCHEMA = (
    "doc_id BIGINT, edit_no INT, position BIGINT, n_deleted BIGINT, inserted STRING"
)


@settings(deadline=None, database=None, max_examples=600)
@given(
    TEXT_FRAGMENTS,
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 9), TEXT_FRAGMENTS), max_size=6
    ),
    st.integers(1, 3),
)
def test_incremental_counts_match_full_encoding(encoder, text, edits, leaf_size):
    count_tokens = make_token_counter(encoder)
    with mock.patch.multiple(
        token_counts, LEAF_PRE_TOKENS=leaf_size, _MAX_LEAF_PRE_TOKENS=2 * leaf_size
    ):
        tree = CountTree.of(text, count_tokens)
        for position, n_deleted, inserted in edits:
            tree.edit(position, n_deleted, inserted, count_tokens)
            text = text[:position] + inserted + text[position + n_deleted :]
            assert (tree.text, tree.char_sums[1]) == (text, len(text))
            assert tree.n_tokens == len(encoder.encode_ordinary(text))


def test_stored_trees_reencode_only_edited_regions(spark, ranks, encoder, output_dir):
    text = " ".join(generate_words(50_000, 1))
    build_count_trees(documents(spark, [(1, text)]), ranks).write.parquet(output_dir)
    trees_df = spark.read.parquet(output_dir)
    for position in (200_000, 7):
        trees_df = apply_edits(
            trees_df,
            make_df(spark, EDIT_SCHEMA, [(1, 1, position, 3, " it's new ")]),
            ranks,
        )
        text = f"{text[:position]} it's new {text[position + 3 :]}"
    (tree,) = trees_df.collect()
    assert (tree.text, tree.n_tokens) == (
        text,
        len(encoder.encode_ordinary(text)),
    ) and tree.n_reencoded < 600


def test_apply_edits_handles_nulls_duplicates_column_collisions_and_empty_inputs(
    spark, ranks, encoder
):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (9, "abc"), (9, "abc"), (None, "x")]
    )
    trees_df = build_count_trees(docs_df.withColumn("n_tokens", F.lit("old")), ranks)
    rows = [
        (9, 2, None, None, "!"),
        (9, 2, None, None, "!"),
        (9, None, -5, 1, None),
        (9, 1, 1, 99, "ye"),
    ]
    edits_df = make_df(
        spark,
        EDIT_SCHEMA,
        [*rows, (0, 1, 9, -1, "new"), (None, 1, 0, 1, ""), (77, 1, 0, 0, "lost")],
    )
    edited_df = apply_edits(trees_df, edits_df.withColumn("text", F.lit(1)), ranks)

    expected_texts = [
        (0, "new"),
        *enumerate(EDGE_CASE_TEXTS[1:], 1),
        (9, "bye!"),
        (9, "bye!"),
        (None, "x"),
    ]
    expected = [
        (doc_id, text, len(encoder.encode_ordinary(text)))
        for doc_id, text in expected_texts
    ]
    assert (
        collect_sorted_tuples(edited_df.select("doc_id", "text", "n_tokens"))
        == expected
    )
    assert collect_sorted_tuples(
        apply_edits(trees_df, edits_df.limit(0), ranks).select(*trees_df.columns)
    ) == collect_sorted_tuples(trees_df)
    assert apply_edits(trees_df.limit(0), edits_df, ranks).isEmpty()
