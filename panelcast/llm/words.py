"""Tokenization and token hashing for batches of text, operating on UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.ragged import lengths_to_offsets, concat_ranges

# Lookup tables that flag which byte values belong to a word.
_NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Tokenized texts in one contiguous buffer, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``text_starts[t]`` and contains words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes``, that is stable across tasks and runs."""
        lengths = np.clip(self.lengths, 0, max_bytes)
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        offset = 8 * concat_ranges(1, n_extra_blocks)
        blocks = (
            uint64_view[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(blocks + offset.view(np.uint64) * GOLDEN_GAMMA)
        )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based IDs, which are comparable only within this batch."""
        boundaries = np.column_stack((self.starts, self.ends)).ravel()
        segments = to_strings(self.data, np.diff(boundaries, prepend=0))
        return (
            segments.take(np.arange(1, len(boundaries), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the substring for each pair of start and end byte offsets."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.string(),
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing them. Null texts produce no tokens."""
    return _split(texts, _NON_WHITESPACE)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens. Null texts produce no tokens."""
    return _split(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        _LETTER_OR_DIGIT,
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of each n-gram of ``size`` consecutive values, indexed by start position."""
    n_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, dtype=np.uint64)
    for offset in range(size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return mix64(ngram_hashes)


def to_strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and the byte length of each string."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), buffers)


def _split(texts: pa.Array, is_word_byte: bytes) -> Words:
    # Pad with spaces to terminate each text's last word and keep eight-byte reads in bounds.
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " " * 8
    )
    text_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = padded.buffers()[2][: text_offsets[-1]].to_pybytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        np.frombuffer(data, np.uint8),
        starts,
        ends,
        text_offsets[:-1],
        np.searchsorted(starts, text_offsets),
    )
