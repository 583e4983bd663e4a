"""Word shingle sets for a batch of texts.

Texts are ASCII-lowercased and tokenized on ASCII whitespace. A text shorter than the shingle size produces a single
shingle containing all its words, and a text without words produces none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.ragged import distinct_per_row, lengths_to_offsets, concat_ranges
from panelcast.llm.words import hash_ngrams, split_words


class Shingles:
    """The shingles (n-grams) of ``size`` words in each of ``texts``."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        self.words = split_words(pc.ascii_lower(texts))
        self.size = size
        word_counts = self.words.counts
        # Pad short texts to one full shingle with a sentinel value.
        self.padded = lengths_to_offsets(np.maximum(word_counts, size))
        self.n_shingles = np.where(
            word_counts > 0, np.maximum(word_counts - size + 1, 1), 0
        )
        self.firsts = concat_ranges(self.padded[:-1], self.n_shingles)

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened sets as 64-bit hashes that are stable across batches, and the set sizes."""
        hashes = hash_ngrams(self._pad(self.words.hashes()), self.size)
        return distinct_per_row(hashes[self.firsts], self.n_shingles)

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened sets as collision-free dictionary ids local to this batch, and the set sizes."""
        word_ids = self._pad(self.words.codes().astype(np.int64) + 1)
        shingle_ids = word_ids[self.firsts]
        for offset in range(1, self.size):
            packed_pairs = pa.array(shingle_ids << 32 | word_ids[self.firsts + offset])
            shingle_ids = (
                packed_pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return distinct_per_row(shingle_ids, self.n_shingles)

    def _pad(self, values: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.padded[-1], values.dtype)
        padded[concat_ranges(self.padded[:-1], self.words.counts)] = values
        return padded
