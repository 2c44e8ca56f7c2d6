"""MinHash signatures for benchmark items and the document windows they are compared with."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from doublebill.llm.arrays import (
    lengths_to_offsets,
    odd_multipliers,
    ragged_indices,
    mix64,
)

# Multiplier on the number of MinHashes needed for a single match, so that several matches can be required.
OVERSAMPLING = 2
# Windows of up to 2 ** BASE_LEVEL shingles are hashed directly. Larger ones take the minimum over their blocks.
BASE_LEVEL = 4
# Approximate number of shingles per batch when computing window signatures.
SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria for deciding whether a document contains a benchmark item.

    The document must contain at least ``min_containment`` of the item's distinct shingles of ``shingle_words`` words.
    The false negative probability is at most ``miss_rate``, regardless of where they occur in the document.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_containment <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and min_containment and miss_rate between 0 and 1"
            )

    def may_lack(self, size: int) -> int:
        """Return how many of an item's ``size`` shingles may be missing from a matching document."""
        estimate = int(size * (1 - self.min_containment))
        return next(
            n_missing
            for n_missing in range(estimate + 1, -1, -1)
            if (size - n_missing) / size >= self.min_containment
        )

    def demand(self, n_shingles: int, max_missing: int) -> tuple[int, int]:
        """Return the number of MinHashes to compute over ``n_shingles`` shingles and how many must match a document's.

        A MinHash matches if a shared shingle has the minimum hash over the union of the item and its window, where
        every shingle is equally likely to be the minimum. The match count is therefore bounded below by a binomial
        distribution, whose ``miss_rate`` quantile is the required number of matches.
        """
        match_prob = (n_shingles - max_missing) / (
            (1 << get_partition_level(n_shingles)) + n_shingles - 1
        )
        if match_prob == 1:
            return 1, 1
        n_hashes = OVERSAMPLING * math.ceil(
            math.log(self.miss_rate) / math.log1p(-match_prob)
        )
        min_matches, cdf = 0, (1 - match_prob) ** n_hashes
        while cdf <= self.miss_rate:
            min_matches += 1
            cdf += (
                math.comb(n_hashes, min_matches)
                * match_prob**min_matches
                * (1 - match_prob) ** (n_hashes - min_matches)
            )
        return n_hashes, min_matches


class SizePartition(NamedTuple):
    """Items whose signatures cover more than ``2 ** (level - 1)`` and at most ``2 ** level`` shingles of ``width`` words."""

    width: int
    level: int
    hashes: int

    def sign(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split texts with the given shingle ``counts`` into windows, and yield batches of text indices and signatures.

        For each of the ``hashes`` hash functions, a window's signature holds the low 32 bits of the shingle with the
        minimum hash. A benchmark item is a single window.
        """
        window_size = 1 << self.level
        multipliers = odd_multipliers(self.hashes).astype(np.uint32)
        inverses = np.array(
            [pow(multiplier, -1, 1 << 32) for multiplier in multipliers.tolist()],
            np.uint32,
        )
        (text_indices, window_indices), offsets = ragged_indices(
            -(-counts // window_size)
        ), lengths_to_offsets(counts)
        starts = offsets[text_indices] + window_indices * window_size
        batch_size = max(SHINGLE_BATCH_SIZE // window_size, 1)
        ends = np.minimum(starts + window_size, offsets[text_indices + 1])
        low_bits = shingles.astype(np.uint32)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(text_indices), batch_size)
        ):
            yield text_indices[batch], _compute_window_minhashes(
                low_bits,
                starts[batch],
                ends[batch],
                min(window_size, 1 << BASE_LEVEL),
                multipliers,
            ) * inverses

    def keys(self, hash_indices: np.ndarray, min_shingles: np.ndarray) -> np.ndarray:
        """Build join keys from hash function indices and the shingles that minimize those functions."""
        return (
            mix64(hash_indices.astype(np.uint64) << 32 | min_shingles)
            + (self.width << 8 | self.level)
        ).view(np.int64)


def get_partition_level(size: int) -> int:
    """Return the partition level for an item whose signature covers ``size`` shingles."""
    return (size - 1).bit_length()


def bloom_filter_bits(
    shingles: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle's low 32 bits to a word index and a mask of up to four bits.

    The Bloom filter consists of ``n_words`` 64-bit words.
    """
    hashes = mix64(shingles.astype(np.uint32).astype(np.uint64) + 1)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12, 18)]
    )
    return ((hashes >> 32) * n_words >> 32).astype(np.intp), masks


def bloom_might_contain(bloom_filter: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Check whether each shingle may be in ``bloom_filter``. There are no false negatives."""
    word_indices, masks = bloom_filter_bits(shingles, len(bloom_filter))
    return bloom_filter[word_indices] & masks == masks


def _compute_window_minhashes(
    low_bits: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    block_size: int,
    multipliers: np.ndarray,
) -> np.ndarray:
    """Compute each window's minimum hash per multiplier, using fixed-size blocks padded with their last value."""
    window_indices, block_indices = ragged_indices(-(-(ends - starts) // block_size))
    blocks = low_bits[
        np.minimum(
            starts[window_indices]
            + block_indices * block_size
            + np.arange(block_size)[:, None],
            ends[window_indices] - 1,
        )
    ]
    block_minima = np.stack(
        [(blocks * multiplier).min(axis=0) for multiplier in multipliers], axis=1
    )
    return np.minimum.reduceat(block_minima, np.flatnonzero(block_indices == 0))
