from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.examples import sample_examples
from panelcast.llm.quality import MIN_QUALITY, fit_quality, embed_texts, score_quality
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import to_sorted_pandas, make_df, collect_sorted_tuples


def _text(seed: int, n_words: int = 90) -> str:
    """Generate prose, or synthetic low-quality text when ``seed % 5`` is 0 or 1."""
    words = generate_words(n_words, seed)
    low_quality_variants = {
        0: [f"{word}$$$" for word in words],
        1: [word for word in words[::9] for _ in range(9)],
    }
    return " ".join(low_quality_variants.get(seed % 5, words))


def _make_labels_df(spark, doc_ids):
    return make_df(
        spark,
        "doc_id BIGINT, label INT",
        [(doc_id, int(doc_id % 5 > 1)) for doc_id in doc_ids],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        documents(spark, ((seed, _text(seed)) for seed in range(100))),
        _make_labels_df(spark, range(100)),
    )


def test_scores_match_weighted_knn_vote(spark, model):
    texts = [
        *map(_text, range(100, 140)),
        *(_text(seed, 45) + " " + _text(seed + 2, 200) for seed in range(140, 150)),
    ]
    similarities = (
        embed_texts(pa.array(texts), model.idf, model.basis) @ model.examples.T
    )
    top_k = np.argsort(-similarities, axis=1)[:, :25]
    weights = np.take_along_axis(similarities, top_k, axis=1).clip(0) ** 2
    scored_pdf = to_sorted_pandas(
        score_quality(documents(spark, enumerate(texts)), model, 25, sharpness=2),
        ["doc_id"],
    )
    np.testing.assert_allclose(
        scored_pdf.quality_score, np.average(model.labels[top_k], 1, weights), atol=1e-5
    )


def test_handles_edge_cases_long_texts_duplicates_and_column_conflicts(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, _text(200, 50_000)),
        (None, _text(200, 50_000)),
        (50, _text(202, 50_000)),
    ]
    docs_df = documents(spark, rows).withColumn("quality_score", F.lit("old"))
    scores = to_sorted_pandas(score_quality(docs_df, model), ["doc_id"]).quality_score
    np.testing.assert_allclose(scores[:3], 0.6, atol=0.01)
    assert scores.between(0, 1).all() and list(scores[-3:] >= MIN_QUALITY) == [
        True,
        False,
        False,
    ]


def test_score_defaults_to_half_without_training_examples(spark):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, _make_labels_df(spark, []))
    assert collect_sorted_tuples(
        score_quality(documents(spark, [(1, "a")]), model)
    ) == [(1, "a", 0.5)]
    assert score_quality(empty_df, model).isEmpty()


def test_sampled_examples_are_capped_and_deduplicated(spark):
    docs_df = documents(
        spark, ((doc_id, _text(min(doc_id, 40))) for doc_id in range(100))
    )
    assert (
        sample_examples(docs_df, _make_labels_df(spark, range(500)), 1000).count() == 42
    )
    assert sample_examples(docs_df, _make_labels_df(spark, range(40)), 10).count() == 10


def test_quality_job_classifies_held_out_corpus_documents(spark, medium_dir, column_of):
    scored_pdf = to_sorted_pandas(jobs.quality_scores(spark, medium_dir), ["doc_id"])
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf.assign(
        label=scored_pdf.doc_id.map(column_of("labels", "quality"))
    ).query("held_out")
    acceptance_rates = held_out_pdf.groupby("label").predicted.mean()
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.1
