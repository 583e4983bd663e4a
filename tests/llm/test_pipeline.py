from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.corpus import read_corpus
from tests.llm.brute_force import find_near_duplicates, words_of, remove_duplicate_spans
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_tuples

CONFLICTING_COLUMNS = (
    "quality_score",
    "kept",
    "n_words",
    "n_removed",
    "removed",
    "version",
    "row",
    "item_id",
    "label",
    "words",
)


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, column_of, encoder
):
    accepted_df = corpus_pipeline.drop_low_quality(
        spark, read_corpus(spark, medium_dir, "documents"), medium_dir
    )
    texts = dict(collect_sorted_tuples(accepted_df.select("doc_id", "text")))
    labels = column_of("labels", "quality")
    assert {doc_id for doc_id in labels if doc_id in texts} == {
        doc_id for doc_id in labels if labels[doc_id]
    }

    deduped_texts = {
        doc_id: texts[doc_id]
        for doc_id, _, _, is_canonical in find_near_duplicates(texts, 5, 80)
        if is_canonical
    }
    benchmark_items = [
        " ".join(words_of(item)) for item in column_of("benchmark", "text").values()
    ]
    expected = {
        doc_id: words
        for doc_id, words in remove_duplicate_spans(deduped_texts, 20).items()
        if words and not any(item in " ".join(words) for item in benchmark_items)
    }
    rows = corpus_pipeline.run(spark, medium_dir).collect()
    assert {
        row.doc_id: words_of(encoder.decode(row.token_ids)) for row in rows
    } == expected
    assert all(
        row.n_chars == len(encoder.decode(row.token_ids))
        and row.n_tokens == len(row.token_ids)
        for row in rows
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_preserves_edge_case_rows_and_extra_columns_and_handles_empty_input(
    spark, small_dir, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -20),
        (-2, generate_words(30_000, 1)),
        (None, "no id"),
        *[(-1, generate_words(40, 2))] * 2,
    ]
    extra_columns = {
        "n_chars": F.lit(None).cast("long"),
        **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")),
    }
    docs_df = documents(spark, rows).withColumns(extra_columns)
    result_df = stage(spark, docs_df, small_dir)
    if name == "bpe_encoding":
        assert collect_sorted_tuples(
            result_df.drop("token_ids", "n_tokens")
        ) == collect_sorted_tuples(docs_df.drop("text"))
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
            docs_df.distinct() if name == "near_dedup" else docs_df
        )
    assert stage(spark, docs_df.limit(0), small_dir).isEmpty()
