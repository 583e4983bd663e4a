"""FM-index over one shard of passages, with search vectorized across query passages.

The text is stored only as its Burrows-Wheeler transform, in a bit-packed wavelet tree. The index also stores the
suffix array and the longest common prefix (LCP) array, so on a mismatch a search can shorten its current match
instead of restarting (Ohlebusch, Gog and Kuegel, 2010).
"""

from __future__ import annotations

import numpy as np

from panelcast.llm.ragged import lengths_to_offsets, concat_ranges

_FAN_OUT = 16
_SLOTS = np.arange(_FAN_OUT, dtype=np.int8)


class WaveletTree:
    """A wavelet matrix with one bit vector per level, least significant bit first.

    Each 64-bit entry packs 32 bits of a level with the count of preceding ones, so rank takes one read per level.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(
                np.pad(bits, (0, 32 - len(bits) % 32)), bitorder="little"
            ).view("<u4")
            n_ones = lengths_to_offsets(np.bitwise_count(packed))
            self.levels.append((n_ones[:-1] << 32 | packed, len(bits) - n_ones[-1]))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def rank_sorted(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each (symbol, position), count all smaller symbols plus occurrences of the symbol before that position."""
        for level, (entries, n_zeros) in enumerate(self.levels):
            entry = entries[positions >> 5]
            n_ones = (entry >> 32) + np.bitwise_count(
                entry & (1 << (positions & 31)) - 1
            )
            positions = np.where(
                symbols >> level & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class MinimumTree:
    """A tree of block minima for finding the next value below a limit."""

    def __init__(self, values: np.ndarray) -> None:
        # Pad with a sentinel below every limit, so a search never goes further than one past the last value.
        padding = _FAN_OUT - len(values) % _FAN_OUT
        self.blocks = np.pad(values, (0, padding), constant_values=-1).reshape(
            -1, _FAN_OUT
        )
        self.above = (
            MinimumTree(self.blocks[:-1].min(axis=1)) if len(self.blocks) > 1 else None
        )

    def next_below(self, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the first position at or after each start with a value below its limit. Limits must be non-negative."""
        block, slot = np.divmod(starts, _FAN_OUT)
        limits = limits.astype(self.blocks.dtype)
        is_below = (self.blocks.take(block, axis=0) < limits[:, None]) & (
            slot.astype(np.int8)[:, None] <= _SLOTS
        )
        slot = is_below.argmax(axis=1)
        misses = np.flatnonzero((slot == 0) & ~is_below[:, 0])
        if len(misses):
            block[misses] = self.above.next_below(block[misses] + 1, limits[misses])
            slot[misses] = (
                self.blocks.take(block[misses], axis=0) < limits[misses, None]
            ).argmax(axis=1)
        return block * _FAN_OUT + slot


class FMIndex:
    """An FM-index built from concatenated zero-based symbols and passage lengths. Matches never span two passages.

    In the indexed text, each passage is followed by a separator, and passage ``i`` begins at ``starts[i]``.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        offsets = lengths_to_offsets(lengths + 1)
        self.starts = offsets[:-1]
        self.size = int(offsets[-1])
        text = np.zeros(self.size, np.int32)
        text[concat_ranges(self.starts, lengths)] = symbols + 1
        suffix_array, lcp = _sort_suffixes(text)
        self.n_symbols = int(text.max())
        self.transform = WaveletTree(text[suffix_array - 1])
        self.origins = MinimumTree(suffix_array.astype(np.int32))
        # Entry i is the LCP length of rows i - 1 and i, with a -1 sentinel at each end of the array.
        self.shared = np.pad(lcp, 1, constant_values=-1).astype(
            np.min_scalar_type(-int(lcp.max(initial=0)) - 1)
        )
        self.shared_after, self.shared_before = MinimumTree(self.shared), MinimumTree(
            self.shared[::-1]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        text_offsets: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each symbol of the query passages.

        If ``text_offsets`` is given, each passage is treated as starting at that offset in the indexed text, and
        only matches that start before the symbol's own position are counted.
        """
        offsets = lengths_to_offsets(lengths)
        limits = (
            np.full(len(symbols), self.size)
            if text_offsets is None
            else concat_ranges(text_offsets, lengths)
        )
        statistics = np.zeros(len(symbols), np.int64)

        # Backward search: ``intervals`` holds each passage's row range for the ``match_len`` symbols after ``pos``.
        starts = offsets[:-1][lengths > 0]
        pos = offsets[1:][lengths > 0] - 1
        intervals = np.repeat([[0], [self.size]], len(pos), axis=1)
        match_len = np.zeros(len(pos), np.int64)
        while len(pos):
            extended = self.transform.rank_sorted(symbols[pos] + 1, intervals)
            found = (
                self.origins.next_below(extended[0], limits[pos]) < extended[1]
            ) & (symbols[pos] < self.n_symbols)
            intervals = np.where(found, extended, intervals)
            match_len = match_len + found
            statistics[pos] = match_len
            needs_retry = ~found & (match_len > 0)
            intervals[:, needs_retry], match_len[needs_retry] = self._shorten(
                *intervals[:, needs_retry]
            )
            pos = pos - ~needs_retry
            active = np.flatnonzero(pos >= starts)
            starts = starts[active]
            pos = pos[active]
            intervals = intervals.take(active, axis=1)
            match_len = match_len[active]
        return statistics

    def _shorten(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and its prefix length (the longest prefix matching more rows)."""
        length = np.maximum(np.maximum(self.shared[low], self.shared[high]), 0)
        low = self.size - self.shared_before.next_below(self.size - low, length)
        return np.stack((low, self.shared_after.next_below(high, length))), length


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling. Each zero is treated as a unique separator."""
    size = len(text)
    separators = np.flatnonzero(text == 0)
    ranks = [text + np.int32(len(separators))]
    ranks[0][separators] = np.arange(len(separators))
    while True:
        prefix_length = 1 << len(ranks) - 1
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-prefix_length] |= ranks[-1][prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        sorted_pairs = rank_pairs[suffix_array]
        is_new_rank = sorted_pairs[1:] != sorted_pairs[:-1]
        if is_new_rank.all():
            break
        ranks.append(np.zeros(size, np.int32))
        ranks[-1][suffix_array[1:]] = np.cumsum(is_new_rank, dtype=np.int32)

    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]).astype(
            np.int64
        ) << level
    return suffix_array, lcp
