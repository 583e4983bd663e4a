"""Document quality classifier using similarity-weighted k-nearest neighbours in a latent semantic space.

Features are words and word shapes. A shape encodes which character classes a word contains and whether it repeats
the previous word. Shape features help detect low-quality text regardless of language or vocabulary.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.blocks import sum_over_texts, with_text_columns
from panelcast.llm.examples import sample_examples
from panelcast.llm.latent import compute_idf, randomized_svd, normalize_rows
from panelcast.llm.ragged import lengths_to_row_indices
from panelcast.llm.words import split_words
from panelcast.models.arrays import to_matrix, to_vectors

# Minimum score for a text to be classified as high quality.
MIN_QUALITY = 0.3

_CHARACTER_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_KIND_BITS = bytes(
    sum((value in chars) << bit for bit, chars in enumerate(_CHARACTER_KINDS))
    for value in range(256)
)

_N_SHAPES = 2 << len(_CHARACTER_KINDS)
_N_WORD_CELLS = 2048
_N_FEATURES = _N_SHAPES + _N_WORD_CELLS

# Texts scored per chunk, which limits the size of the in-memory cosine similarity matrix.
_ROWS_PER_PRODUCT = 128

# Weight of the class prior in the vote. It only matters when no example is similar.
_PRIOR_WEIGHT = 1e-12


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: IDF weights, the LSA basis, and the unit-norm embeddings and labels of the training examples."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, rank: int = 48
) -> QualityModel:
    """Fit on up to ``max_examples`` documents labelled in ``labels`` (doc_id, label): 1 for high quality, 0 for low.

    The model stores at most ``max_examples * rank`` values plus a fixed-size basis, regardless of corpus size.
    """
    examples = sample_examples(docs, labels, max_examples)
    doc_frequencies = sum_over_texts(
        examples, lambda texts: (_count_terms(texts) > 0).sum(axis=0), (_N_FEATURES,)
    )
    idf = compute_idf(doc_frequencies, examples.count())

    def gram_product(vectors, texts):
        tf_idf = _compute_tf_idf(texts, idf)
        return tf_idf.T @ (tf_idf @ vectors)

    basis = randomized_svd(examples, gram_product, _N_FEATURES, rank, n_passes=2)

    def embed_batch(texts):
        return {"vector": to_vectors(embed_texts(texts, idf, basis))}

    table = (
        with_text_columns(examples, embed_batch, "vector ARRAY<FLOAT>")
        .drop("text")
        .toArrow()
        .sort_by("example_id")
    )
    return QualityModel(
        idf,
        basis,
        to_matrix(table["vector"], basis.shape[1]),
        table["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 15, sharpness: float = 8
) -> DataFrame:
    """Add ``quality_score`` in [0, 1]: the weighted fraction of positive labels among a text's nearest examples.

    Each of the ``n_neighbours`` is weighted by its cosine similarity to the power ``sharpness``, and ties with the
    last neighbour are included. Texts are not truncated. A text with no similar example, such as a null or empty
    one, gets the class prior, or 0.5 if there are no examples. Every row is scored, including duplicates, and an
    existing ``quality_score`` column is overwritten. Empty input gives empty output.
    """
    idf, basis = model.idf, model.basis
    broadcast_examples = docs.sparkSession.sparkContext.broadcast(
        (model.examples, model.labels)
    )

    def score_batch(texts):
        vectors = embed_texts(texts, idf, basis)
        chunks = np.split(
            vectors, range(_ROWS_PER_PRODUCT, len(vectors), _ROWS_PER_PRODUCT)
        )
        scores = [
            _knn_vote(chunk, *broadcast_examples.value, n_neighbours, sharpness)
            for chunk in chunks
        ]
        return {"quality_score": np.concatenate(scores)}

    return with_text_columns(docs, score_batch, "quality_score DOUBLE")


def embed_texts(texts: pa.Array, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Embed each text as a unit vector in the latent space. Texts without words map to the zero vector."""
    return normalize_rows(_compute_tf_idf(texts, idf) @ basis)


def _knn_vote(
    vectors: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    n_neighbours: int,
    sharpness: float,
) -> np.ndarray:
    if not len(labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ examples.T
    kth = max(len(labels) - n_neighbours, 0)
    cutoff = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth, None], np.finfo(np.float32).tiny
    )
    rows, neighbours = np.divmod(np.flatnonzero(similarities >= cutoff), len(labels))
    weights = similarities[rows, neighbours].astype(np.float64) ** sharpness
    positive, total = (
        np.bincount(rows, votes, len(vectors))
        for votes in (weights * labels[neighbours], weights)
    )
    return (positive + _PRIOR_WEIGHT * labels.mean()) / (total + _PRIOR_WEIGHT)


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return normalize_rows(np.sqrt(_count_terms(texts)) * idf)


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    hashes = words.hashes().view(np.int64)
    char_class_bits = np.frombuffer(
        words.data.tobytes().translate(_KIND_BITS), np.uint8
    )
    shapes = 2 * np.bitwise_or.reduceat(char_class_bits, words.starts).astype(np.int64)
    row_offsets = lengths_to_row_indices(words.counts) * _N_FEATURES
    shapes[1:] += (hashes[1:] == hashes[:-1]) & (row_offsets[1:] == row_offsets[:-1])
    counts = np.zeros(len(texts) * _N_FEATURES, np.float32)
    for feature_indices in (shapes, _N_SHAPES + (hashes & (_N_WORD_CELLS - 1))):
        np.add.at(counts, row_offsets + feature_indices, np.float32(1))
    return counts.reshape(len(texts), _N_FEATURES)
