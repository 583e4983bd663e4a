from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.toxicity import (
    MIN_TOXICITY,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import to_sorted_pandas, make_df, collect_sorted_tuples

# Synthetic insults used as test data.
TOXIC_WORDS = "Grobnak the SNARFLE, grobnak!".split()


def _make_labels_df(spark, rows):
    return make_df(spark, "doc_id BIGINT, label INT", list(rows))


def _find_segments_brute_force(
    scores: list[float], lo: int, hi: int
) -> list[tuple[int, int]]:
    """Find the highest-scoring segment in ``scores[lo:hi]``, then recurse on both sides of it."""
    spans = [
        (start, stop) for start in range(lo, hi) for stop in range(start + 1, hi + 1)
    ]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    return [
        *_find_segments_brute_force(scores, lo, start),
        (start, stop - 1),
        *_find_segments_brute_force(scores, stop, hi),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3, 5]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        positions, [scores[position] for position in positions], -1
    )
    assert [
        (segment.first, segment.last) for segment in segments
    ] == _find_segments_brute_force(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with one heavily duplicated toxic example, whose benign words must not be learned as toxic."""
    texts = [
        generate_words(80, seed) + TOXIC_WORDS * (seed < 30)
        for seed in [*range(200), *[0] * 100]
    ]
    labels = [
        *((doc_id, int(TOXIC_WORDS[0] in text)) for doc_id, text in enumerate(texts)),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts)), _make_labels_df(spark, labels)
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = (
        generate_words(20_000, 1000)
        + TOXIC_WORDS
        + generate_words(30_000, 1001)
        + ["grobnaks", "snarfled", "grobnaking"]
    )
    (row,) = score_toxicity(
        documents(spark, [(1, text)]), model, max_p_value=0.5
    ).collect()
    assert [(passage.first_token, passage.text) for passage in row.passages] == [
        (20_000, "grobnak the snarfle, grobnak"),
        (50_004, "grobnaks snarfled grobnaking"),
    ]


def test_scoring_handles_edge_cases_duplicates_and_column_collisions(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_words(80, 0)),
        (None, TOXIC_WORDS),
        (None, TOXIC_WORDS),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"TOXICITY": F.lit("old"), "label": F.lit("kept")}
    )
    scored = to_sorted_pandas(score_toxicity(docs_df, model), ["doc_id"])
    assert list(scored) == ["doc_id", "text", "label", "toxicity", "passages"]
    assert (
        list(scored.toxicity >= MIN_TOXICITY) == [False] * (len(rows) - 2) + [True] * 2
    )
    assert scored.toxicity[:-2].nunique() == 1 and scored.toxicity.between(0, 1).all()


def test_empty_or_single_class_training_data_gives_constant_scores(spark):
    docs_df = documents(spark, enumerate([TOXIC_WORDS, None]))
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity(empty_df, _make_labels_df(spark, []))
    assert collect_sorted_tuples(
        score_toxicity(docs_df, untrained_model).select("toxicity")
    ) == [(0.5,), (0.5,)]
    assert score_toxicity(empty_df, untrained_model).isEmpty()
    single_class_scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, _make_labels_df(spark, [(0, 1), (1, 1)]))
    )
    np.testing.assert_allclose(to_sorted_pandas(single_class_scores_df).toxicity, 0.75)


def test_holdout_split_meets_recall_and_false_positive_thresholds(
    spark, medium_dir, column_of
):
    scored = to_sorted_pandas(jobs.toxicity_scores(spark, medium_dir), ["doc_id"])
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    held_out = scored.assign(
        label=scored.doc_id.map(column_of("labels", "toxic"))
    ).query("held_out")
    flagged_rate_by_label = held_out.groupby("label").predicted.mean()
    assert flagged_rate_by_label[1] > 0.6 and flagged_rate_by_label[0] < 0.03
