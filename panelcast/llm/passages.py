"""Overlapping passages from a batch of texts, represented as rows of a sparse TF-IDF matrix.

Each text is split into strides of 16 terms, and a passage is two consecutive strides. Terms are hashed into buckets
(*cells*), each with an IDF weight. Signed feature hashing then maps the cells to fewer features, which preserves
inner products in expectation (Weinberger et al., 2009).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelcast.llm.latent import compute_idf
from panelcast.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from panelcast.llm.words import hash_ngrams, mix64, split_terms

STRIDE = 16
N_CELLS = 1 << 18
N_FEATURES = 1 << 10

# Strides per matrix multiplication, chosen so that the rows gathered from the dense matrix fit in the CPU cache.
_STRIDES_PER_BATCH = 64


class Passages:
    """Overlapping passages of ``texts``. Passage ``i`` starts at term offset ``start[i]`` of text ``text_no[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_terms(texts)
        self.terms = words.hashes()
        self.offsets = words.offsets
        n_passages = np.where(
            words.counts > 0, np.maximum((words.counts - 1) // STRIDE, 1), 0
        )
        stride_offsets = lengths_to_offsets(n_passages + (n_passages > 0))
        self.text_no = lengths_to_row_indices(n_passages)
        self.start = STRIDE * concat_ranges(0, n_passages)
        self._first_stride = concat_ranges(stride_offsets[:-1], n_passages)

        # Cell 0 is a sentinel that pads the last stride and replaces duplicate terms within a stride.
        self._strides = np.zeros((stride_offsets[-1], STRIDE), np.int32)
        self._strides.ravel()[
            concat_ranges(STRIDE * stride_offsets[:-1], words.counts)
        ] = hash_to_cells(self.terms)
        self._strides.sort(axis=1)
        self._strides[:, 1:][self._strides[:, 1:] == self._strides[:, :-1]] = 0

    def terms_of(self, text_index: int) -> np.ndarray:
        """Return the term hashes of one text, in order."""
        return self.terms[self.offsets[text_index] : self.offsets[text_index + 1]]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert positions in ``terms`` to text indices and offsets within those texts."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``terms`` and the hash of every n-gram of ``size`` terms within a single text."""
        positions = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - size + 1, 0)
        )
        return positions, hash_ngrams(self.terms, size)[positions]

    def cells(self, passage_indices: np.ndarray) -> np.ndarray:
        """Return the cells of the given passages, one row per passage."""
        first_stride = self._first_stride[passage_indices]
        return np.hstack((self._strides[first_stride], self._strides[first_stride + 1]))

    def frequencies(self) -> np.ndarray:
        """Count the strides containing each cell. Index 0 holds the total number of strides."""
        counts = np.bincount(self._strides.ravel(), minlength=N_CELLS)
        counts[0] = len(self._strides)
        return counts

    def times(self, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A @ matrix``, where A has one row per passage and one column per feature."""
        values = weights[self._strides][:, None]
        features = self._strides & N_FEATURES - 1
        products = np.empty((len(features), 1, matrix.shape[1]), np.float32)
        for start in range(0, len(features), _STRIDES_PER_BATCH):
            batch = slice(start, start + _STRIDES_PER_BATCH)
            np.matmul(
                values[batch], matrix.take(features[batch], axis=0), out=products[batch]
            )
        return products[self._first_stride, 0] + products[self._first_stride + 1, 0]

    def gram_product(self, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ matrix``."""
        by_passage = self.times(weights, matrix)
        by_stride = np.zeros((len(self._strides), matrix.shape[1]), np.float32)
        by_stride[self._first_stride] = by_passage
        by_stride[self._first_stride + 1] += by_passage

        cells = self._strides.ravel()
        features = (cells & N_FEATURES - 1).astype(np.uint16)
        order = np.argsort(features, kind="stable")
        values = weights[cells[order]]
        stride_indices = order // STRIDE
        column_offsets = lengths_to_offsets(
            np.bincount(features, minlength=N_FEATURES)
        ).tolist()
        column_slices = map(slice, column_offsets, column_offsets[1:])
        return np.array(
            [
                values[column] @ by_stride.take(stride_indices[column], axis=0)
                for column in column_slices
            ]
        )


def hash_to_cells(term_hashes: np.ndarray) -> np.ndarray:
    """Map each term hash to a cell index. Indices start at 1 because cell 0 is reserved."""
    return np.maximum(term_hashes.view(np.int64) & N_CELLS - 1, 1)


def compute_signed_idf(frequencies: np.ndarray) -> np.ndarray:
    """Compute each cell's signed IDF weight from the summed ``Passages.frequencies``."""
    signs = 1 - 2 * (mix64(np.arange(N_CELLS, dtype=np.uint64)) & 1).astype(np.float32)
    signs[0] = 0
    return signs * compute_idf(frequencies, frequencies[0])
