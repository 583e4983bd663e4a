"""Toxic passage detection using maximal-scoring segments of token log-odds.

A token's score is the log-odds of its word or stem in toxic versus clean text, under Dirichlet priors; tokens outside
the lexicon get a slightly negative score. A single pass (Ruzzo and Tompa, 1999) finds every maximal segment. Segment
scores follow an extreme-value distribution in clean text (Karlin and Altschul, 1990), which gives each segment a
p-value adjusted for document length. The p-values are summed on a log scale and calibrated to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.blocks import map_blocks, with_text_columns
from panelcast.llm.examples import sample_examples
from panelcast.llm.ragged import (
    distinct_per_row,
    lengths_to_row_indices,
    runs,
    to_lists,
)
from panelcast.llm.words import Words, split_terms
from panelcast.operators.skew import join_lookup

# The minimum score for a text to be classified as toxic.
MIN_TOXICITY = 0.7

# The prefix length used as a word's stem, to cover inflections missing from the training examples.
STEM_BYTES = 4

# The Dirichlet pseudocount per term, split between the classes in proportion to their token counts.
PRIOR_COUNT = 2.0

# The minimum likelihood-ratio statistic for a term; about one term in 1,000 reaches it by chance.
MIN_SIGNIFICANCE = 10.0

_SCORE_SCHEMA = (
    "toxicity DOUBLE, "
    "passages ARRAY<STRUCT<first_token BIGINT, n_tokens BIGINT, log_odds DOUBLE, p_value DOUBLE, text STRING>>"
)


class Segment(NamedTuple):
    """Tokens ``first`` to ``last`` inclusive, with the cumulative score before and after them."""

    first: int
    last: int
    before: float
    after: float
    # Index of the nearest earlier segment that starts at a lower cumulative score, or -1.
    lower: int


class Segments(NamedTuple):
    """The maximal segments of a block of texts, in order."""

    text_no: np.ndarray
    first: np.ndarray
    last: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Term scores, the null distribution of segment scores in clean text, and the calibration parameters.

    Clean text has ``segment_rate * exp(-decay * x)`` segments per token that score at least ``x``.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    background: float
    segment_rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def segments(self, words: Words) -> Segments:
        """Find all maximal segments in each text."""
        scores = np.maximum(
            *(self._scores(terms) for terms in _hash_words_and_stems(words))
        )
        hits = np.flatnonzero(scores > 0)
        text_indices = np.searchsorted(words.offsets, hits, side="right") - 1
        rows = []
        for start, n_hits in zip(*runs(text_indices)):
            text_idx = text_indices[start]
            text_hits = hits[start : start + n_hits]
            positions = (text_hits - words.offsets[text_idx]).tolist()
            for segment in find_maximal_segments(
                positions, scores[text_hits].tolist(), self.background
            ):
                rows.append(
                    (
                        text_idx,
                        segment.first,
                        segment.last,
                        segment.after - segment.before,
                    )
                )
        columns = np.array(rows).reshape(-1, 4).T
        return Segments(*columns[:3].astype(np.int64), columns[3])

    def surprise(self, log_odds: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log probability that clean text of ``n_tokens`` has a segment scoring >= ``log_odds``."""
        log_expected = np.log(self.segment_rate * n_tokens) - self.decay * log_odds
        # In the far tail the p-value equals the expected count, so stay in log space to avoid underflow.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic, given the sum of its segments' negative log p-values."""
        return _sigmoid(self.intercept + self.slope * np.log1p(evidence))

    def _scores(self, terms: np.ndarray) -> np.ndarray:
        scores = np.full(len(terms), self.background)
        if len(self.terms):
            term_idx = np.minimum(
                np.searchsorted(self.terms, terms), len(self.terms) - 1
            )
            in_lexicon = self.terms[term_idx] == terms
            scores[in_lexicon] = self.log_odds[term_idx[in_lexicon]]
        return scores


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background: float
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time.

    The tokens at ``positions`` have the positive ``scores``, and all others have the negative ``background`` score.
    Neighbouring segments are merged only if the result scores higher than either one alone.
    """
    segments: list[Segment] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        first = position
        start_total = total + (position - prev_position - 1) * background
        total = start_total + score
        prev_position = position
        lower_idx = len(segments) - 1
        while True:
            while lower_idx >= 0 and segments[lower_idx].before >= start_total:
                lower_idx = segments[lower_idx].lower
            if lower_idx < 0 or segments[lower_idx].after >= total:
                break
            to_merge = segments[lower_idx]
            del segments[lower_idx:]
            first = to_merge.first
            start_total = to_merge.before
            lower_idx = to_merge.lower
        segments.append(Segment(first, position, start_total, total, lower_idx))
    return segments


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents, using ``labels`` (doc_id, label): 1 for toxic, 0 for clean.

    The model keeps the ``max_terms`` terms with the highest attribution. Unless both classes have examples it keeps no
    terms, and scores every text with the smoothed fraction of toxic examples: 0.5 if there are no examples at all.
    """
    examples = sample_examples(docs, labels, max_examples)
    token_counts = with_text_columns(
        examples, lambda texts: {"n": split_terms(texts).counts}, "n BIGINT"
    )
    n_tokens = {0: 0, 1: 0, **dict(token_counts.groupBy("label").sum("n").collect())}
    lexicon = _build_lexicon(
        examples, (n_tokens[1] + 1) / (n_tokens[0] + n_tokens[1] + 2)
    )
    lexicon = (
        lexicon.orderBy(F.desc("blamed"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )

    clean_rate, toxic_rate = (
        lexicon[name].to_numpy().sum() / (n_tokens[label] + 1)
        for label, name in enumerate(("clean", "toxic"))
    )
    background = math.log1p(clean_rate) - math.log1p(toxic_rate)
    return _calibrate(
        ToxicityModel(
            lexicon["term"].to_numpy(), lexicon["log_odds"].to_numpy(), background
        ),
        examples,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and the ``passages`` whose p-value is at most ``max_p_value``.

    Tokens are runs of letters and digits, indexed from 0, and passage text is lowercased. Texts are scanned in full.
    A null or empty text has no passages and gets the same score as any text without a toxic term. Every row is scored,
    including duplicates; input columns with the two new names are replaced. Empty input produces empty output.
    """

    def score_texts(texts):
        words = split_terms(texts)
        segments = model.segments(words)
        neg_log_p = model.surprise(segments.log_odds, words.counts[segments.text_no])
        is_significant = neg_log_p >= -math.log(max_p_value)
        text_idx, first, last, log_odds = (
            column[is_significant] for column in segments
        )
        base_offsets = words.offsets[text_idx]
        fields = {
            "first_token": first,
            "n_tokens": last - first + 1,
            "log_odds": log_odds,
            "p_value": np.exp(-neg_log_p[is_significant]),
            "text": words.cut(
                words.starts[base_offsets + first], words.ends[base_offsets + last]
            ),
        }
        return {
            "toxicity": model.probability(
                np.bincount(segments.text_no, neg_log_p, len(texts))
            ),
            "passages": to_lists(
                pa.record_batch(fields).to_struct_array(),
                np.bincount(text_idx, minlength=len(texts)),
            ),
        }

    return with_text_columns(docs, score_texts, _SCORE_SCHEMA)


def _hash_words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's word hash and stem hash, which are equal for short words."""
    return words.hashes().view(np.int64), words.hashes(STEM_BYTES).view(np.int64) + (
        words.lengths > STEM_BYTES
    )


def _extract_distinct_terms(block: pa.RecordBatch) -> dict[str, pa.Array]:
    words = split_terms(block["text"])
    term_lists = to_lists(
        *distinct_per_row(
            np.column_stack(_hash_words_and_stems(words)).ravel(), 2 * words.counts
        )
    )
    return {
        "example_id": block["example_id"],
        "label": block["label"],
        "terms": term_lists,
    }


def _build_lexicon(examples: DataFrame, toxic_fraction: float) -> DataFrame:
    """Return the terms that indicate toxic text, with their document frequencies and log-odds.

    Most words in a toxic example are not toxic themselves. Each example therefore gives a term an attribution equal to
    its odds relative to the example's strongest term. A term is kept only if it is still overrepresented when counted
    by total attribution.
    """

    def explode_terms(df: DataFrame) -> DataFrame:
        term_lists = map_blocks(
            df,
            _extract_distinct_terms,
            "example_id BIGINT, label INT, terms ARRAY<BIGINT>",
        )
        return term_lists.select(
            "example_id", "label", F.explode("terms").alias("term")
        )

    def log_odds(toxic_count_col: str) -> Column:
        scaled_clean = F.col("clean") / (1 - toxic_fraction)
        return F.log(
            (F.col(toxic_count_col) / toxic_fraction + PRIOR_COUNT)
            / (scaled_clean + PRIOR_COUNT)
        )

    def deviance(count_col: str, fraction: float) -> Column:
        return 2 * F.zeroifnull(
            F.col(count_col)
            * F.log(F.col(count_col) / (F.expr("toxic + clean") * fraction))
        )

    candidates = (
        explode_terms(examples)
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter(
            deviance("toxic", toxic_fraction) + deviance("clean", 1 - toxic_fraction)
            >= MIN_SIGNIFICANCE
        )
        .withColumn("log_odds", log_odds("toxic"))
        .filter("log_odds > 0")
    )
    attribution = F.exp(
        F.col("log_odds") - F.max("log_odds").over(Window.partitionBy("example_id"))
    )
    return (
        join_lookup(explode_terms(examples.filter("label = 1")), candidates, ["term"])
        .withColumn("blame", attribution)
        .groupBy("term", "toxic", "clean", "log_odds")
        .agg(F.sum("blame").alias("blamed"))
        .filter((F.col("blamed") >= 1) & (log_odds("blamed") > 0))
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the tail distribution on segments from clean examples, then calibrate probabilities on all examples."""

    def score_segments(texts):
        words = split_terms(texts)
        segments = model.segments(words)
        n_segments = np.bincount(segments.text_no, minlength=len(texts))
        return {
            "n_tokens": words.counts,
            "scores": to_lists(segments.log_odds, n_segments),
        }

    scored = (
        with_text_columns(
            examples, score_segments, "n_tokens BIGINT, scores ARRAY<DOUBLE>"
        )
        .drop("text")
        .toArrow()
    )
    labels = scored["label"].to_numpy()
    n_tokens = scored["n_tokens"].to_numpy()
    score_lists = scored["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    example_idx = lengths_to_row_indices(score_lists.value_lengths().to_numpy())

    # One pseudo-observation at the mean term score keeps the distribution defined if clean examples have no segments.
    clean_scores = np.append(
        scores[labels[example_idx] == 0],
        model.log_odds.mean() if len(model.terms) else 1.0,
    )
    model = replace(
        model,
        segment_rate=len(clean_scores) / (n_tokens[labels == 0].sum() + 1),
        decay=1 / clean_scores.mean(),
    )
    evidence = np.bincount(
        example_idx, model.surprise(scores, n_tokens[example_idx]), len(labels)
    )
    intercept, slope = _fit_sigmoid(np.log1p(evidence), labels)
    return replace(model, intercept=intercept, slope=slope)


def _fit_sigmoid(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression on smoothed targets, which stays finite if the classes are separable."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    features = np.column_stack((np.ones(len(values)), values))
    weights = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(features @ weights)
        hessian = features.T * (fitted * (1 - fitted)) @ features + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, features.T @ (targets - fitted))
    return float(weights[0]), float(weights[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
