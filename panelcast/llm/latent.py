"""Latent semantic analysis (LSA): truncated SVD of a distributed TF-IDF matrix."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.blocks import sum_over_texts

_OVERSAMPLING = 8
_SEED = 7

# Eigenvalues below this fraction of the largest one are treated as floating-point noise.
_RANK_TOLERANCE = 1e-6


def compute_idf(doc_frequencies: np.ndarray, n_docs: float) -> np.ndarray:
    """Compute smoothed IDF weights from each term's document frequency among ``n_docs`` documents."""
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def randomized_svd(
    df: DataFrame,
    gram_product: Callable[[np.ndarray, pa.Array], np.ndarray],
    n_features: int,
    rank: int,
    n_passes: int,
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors of a matrix A as columns, or fewer if A has a lower rank.

    ``gram_product(basis, texts)`` must return ``A.T @ A @ basis`` for the rows of A derived from a batch of texts.
    The basis is initialized randomly and refined in each pass over ``df``; the Nystrom method then avoids an extra
    pass (Halko, Martinsson and Tropp, 2011). Executors only return matrices with ``n_features`` rows.
    """
    sketch = np.random.default_rng(_SEED).standard_normal(
        (n_features, min(rank + _OVERSAMPLING, n_features))
    )
    for _ in range(n_passes):
        basis = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
        sketch = sum_over_texts(df, partial(gram_product, basis), basis.shape)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
    nystrom_factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(
        np.linalg.svd(nystrom_factor, full_matrices=False).U[:, :rank], np.float32
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row so that dot products are cosine similarities. Zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]
