"""HyperMinHash sketches (Yu and Weber, 2020) for sets of 64-bit hashes, with LSH banding and Jaccard estimation.

Each hash is assigned to one of 256 buckets. A bucket's register encodes its minimum hash in 16 bits: six for the
leading-zero count and ten for the mantissa that follows. An empty bucket's register is 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from panelcast.llm.ragged import lengths_to_row_indices
from panelcast.llm.words import GOLDEN_GAMMA, mix64

BUCKET_BITS, MANTISSA_BITS = 8, 10
N_BUCKETS = 1 << BUCKET_BITS

_VALUE_BITS = 52

# For each bucket, the order in which donor buckets are probed to fill it when it is empty.
_DONOR_BUCKETS = (
    mix64(np.arange(N_BUCKETS**2, dtype=np.uint64))
    .reshape(N_BUCKETS, N_BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)


def build_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set, given the sets' concatenated hashes and their sizes."""
    sentinel = 1 << _VALUE_BITS
    min_hashes = np.full(len(sizes) * N_BUCKETS, sentinel)
    buckets = lengths_to_row_indices(sizes) * N_BUCKETS + (
        hashes >> 64 - BUCKET_BITS
    ).view(np.int64)
    np.minimum.at(min_hashes, buckets, hashes.view(np.int64) & sentinel - 1 | 1)
    fraction, n_bits = np.frexp(min_hashes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((_VALUE_BITS + 1 - n_bits) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(-1, N_BUCKETS)
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard estimates between one non-empty set and several others, and the bucket count used for each."""
    n_used = np.count_nonzero(other_registers | registers, axis=1)
    n_equal = np.count_nonzero(other_registers == registers, axis=1) - (
        N_BUCKETS - n_used
    )
    return (n_equal - expected_collisions(size, other_sizes)) / n_used, n_used


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets, due to limited register precision.

    A bucket's minimum is approximately exponentially distributed. Each additional leading zero halves the value
    range, and each range is divided into intervals one mantissa step wide.
    """
    rate = size / N_BUCKETS
    other_rates = other_sizes[:, None] / N_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, 25)
    joint_survival = np.exp(-(rate + other_rates) * lower_bounds)
    density = (
        rate * other_rates / (rate + other_rates) * (joint_survival - joint_survival**2)
    )
    return N_BUCKETS * (density @ lower_bounds) / (1 << MANTISSA_BITS)


@dataclass(frozen=True)
class Banding:
    """LSH banding with ``n_bands`` bands of ``n_rows`` registers. Sets that match on a full band are candidates."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_similarity(cls, similarity: float, false_negative_rate: float) -> Banding:
        """Choose the longest bands that stay within ``false_negative_rate`` for pairs at exactly ``similarity``."""
        for n_rows in range(N_BUCKETS, 0, -1):
            band_match_prob = min(similarity**n_rows, 1 - false_negative_rate)
            if (1 - band_match_prob) ** (N_BUCKETS // n_rows) <= false_negative_rate:
                return cls(
                    math.ceil(
                        math.log(false_negative_rate) / math.log1p(-band_match_prob)
                    ),
                    n_rows,
                )
        raise ValueError(
            f"{N_BUCKETS} registers cannot find pairs of similarity {similarity} reliably."
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash key for each band of each sketch."""
        bands = _densify(registers)[:, : self.n_bands * self.n_rows].reshape(
            -1, self.n_bands, self.n_rows
        )
        keys = np.tile(
            mix64(np.arange(self.n_bands, dtype=np.uint64)), (len(registers), 1)
        )
        for row in range(self.n_rows):
            keys = keys * GOLDEN_GAMMA + bands[:, :, row]
        return mix64(keys).view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket with the register and index of a non-empty donor bucket (Shrivastava, 2017).

    Corresponding entries of two sketches then match with probability equal to their similarity, even for small sets.
    """
    flat = registers.ravel()
    dense = flat.astype(np.uint32)
    empty_idxs = np.flatnonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for donors in _DONOR_BUCKETS:
        if not len(empty_idxs):
            break
        bucket = empty_idxs & N_BUCKETS - 1
        donor_bucket = donors[bucket].astype(np.uint32)
        donor_registers = flat[empty_idxs - bucket + donor_bucket]
        dense[empty_idxs] = donor_bucket + 1 << 16 | donor_registers
        empty_idxs = empty_idxs[donor_registers == 0]
    return dense.reshape(registers.shape)
