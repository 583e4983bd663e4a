"""Exact lookups of hashed terms in a block of texts, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from panelcast.llm.passages import N_CELLS, hash_to_cells
from panelcast.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    runs,
)

POSITION_BITS = 32

_LOOKUPS_PER_BATCH = 1 << 17


class Postings:
    """An inverted index over 64-bit ``hashes``, which may contain duplicates."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._taken = np.bincount(hash_to_cells(hashes), minlength=N_CELLS) > 0

    def find(self, query_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all hash matches in batches of (positions in ``query_hashes``, positions in the indexed hashes)."""
        positions = np.flatnonzero(self._taken[hash_to_cells(query_hashes)])
        starts = np.searchsorted(self._sorted, query_hashes[positions])
        counts = (
            np.searchsorted(self._sorted, query_hashes[positions], "right") - starts
        )
        for batch in _iter_batch_slices(counts):
            yield np.repeat(positions[batch], counts[batch]), self._order[
                concat_ranges(starts[batch], counts[batch])
            ]


class TermBags:
    """The distinct terms of each text, sorted by descending IDF and weighted by ``weight_fn(count, idf, text_size)``."""

    def __init__(
        self,
        texts: Sequence[np.ndarray],
        idf: np.ndarray,
        weight_fn: Callable[..., np.ndarray],
    ) -> None:
        sizes = np.fromiter(map(len, texts), np.int64)
        terms = np.concatenate([np.zeros(0, np.uint64), *texts])
        text_idx = lengths_to_row_indices(sizes)
        order = np.lexsort((terms, -idf[hash_to_cells(terms)], text_idx))
        run_starts, counts = runs(text_idx[order], terms[order])
        self.terms = terms[order[run_starts]]
        self.owners = text_idx[order[run_starts]]
        self._weights = weight_fn(
            counts,
            idf[hash_to_cells(self.terms)].astype(np.float64),
            sizes[self.owners],
        )
        self.totals = np.bincount(self.owners, self._weights, len(texts))
        self._offsets = lengths_to_offsets(
            np.bincount(self.owners, minlength=len(texts))
        )

    def rarest(self, min_fraction: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's rarest terms and their bag indices, for prefix filtering.

        A text containing none of a bag's returned terms matches less than ``min_fraction`` of its weight.
        """
        fractions = self._weights / self.totals[self.owners]
        prefix_sums = np.cumsum(fractions) - fractions
        in_prefix = (
            1 - (prefix_sums - prefix_sums[self._offsets[self.owners]]) >= min_fraction
        )
        return self.terms[in_prefix], self.owners[in_prefix]

    def shares(
        self,
        bag_idx: np.ndarray,
        index: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the weighted fraction of each bag's terms whose hash cells occur at a position in [start, end).

        ``index`` is the output of ``build_positional_index``.
        """
        sizes = np.diff(self._offsets)[bag_idx]
        matched_weights = np.zeros(len(bag_idx))
        for batch in _iter_batch_slices(sizes):
            term_idx = concat_ranges(self._offsets[bag_idx[batch]], sizes[batch])
            row_idx = lengths_to_row_indices(sizes[batch])
            cells = hash_to_cells(self.terms[term_idx]) << POSITION_BITS
            in_range = index[np.searchsorted(index, cells | starts[batch][row_idx])] < (
                cells | ends[batch][row_idx]
            )
            matched_weights[batch] = np.bincount(
                row_idx, self._weights[term_idx] * in_range, len(sizes[batch])
            )
        return matched_weights / self.totals[bag_idx]


def build_positional_index(terms: np.ndarray) -> np.ndarray:
    """Pack each term's hash cell and position into one integer, sort ascending and append an upper-bound sentinel."""
    return np.append(
        np.sort(hash_to_cells(terms) << POSITION_BITS | np.arange(len(terms))),
        N_CELLS << POSITION_BITS,
    )


def _iter_batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    starts, lengths = runs(lengths_to_offsets(sizes)[:-1] // _LOOKUPS_PER_BATCH)
    return map(slice, starts, starts + lengths)
