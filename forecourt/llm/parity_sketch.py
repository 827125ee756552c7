"""Parity sketches of shingle sets, for candidate filtering by the pigeonhole principle.

A sketch is an array of 64-bit blocks. Each shingle's hash selects a block and is XORed into it.
Shingles common to two sets cancel out, so the number of differing blocks is at most the size of the
sets' symmetric difference. Two sets that differ by at most ``reach`` shingles therefore agree on at
least one of any ``reach + 1`` blocks.

The reach grows with set size, so sizes are bucketed into bands, each with its own sketch width. Two
sets are compared in the band of the smaller one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import find_run_starts, splitmix64, assign_hash_buckets

FOLDED_WORDS = 32
_FIRST_BAND, _BAND_RATIO = 384, 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their word shingles is at least ``percent``."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")

    def links(self, left: bytes, right: bytes) -> bool:
        """Return whether two sets of packed shingle hashes meet the Jaccard threshold."""
        merged = np.sort(np.frombuffer(left + right, np.uint64))
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )

    def sketches(
        self, shingles: np.ndarray, width_factor: int
    ) -> list[tuple[int, np.ndarray]]:
        """Return the reach and block keys for each band in which the set could have a match.

        A sketch has ``width_factor`` times as many blocks as its band's maximum reach. Empty blocks
        would match everything, so they are omitted; a single sentinel key represents them only if
        there are too few non-empty blocks.
        """
        band_sketches = []
        for upper_bound, reach in self._bands(len(shingles)):
            width = (
                1 + width_factor * upper_bound * (100 - self.percent) // self.percent
            )
            blocks = np.bitwise_xor.reduceat(
                shingles, find_run_starts(assign_hash_buckets(shingles, width))
            )
            if len(blocks) <= reach:
                blocks = np.append(blocks, np.uint64(0))
            band_sketches.append(
                (reach, splitmix64(blocks + np.uint64(upper_bound)).view(np.int64))
            )
        return band_sketches

    def _bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield the upper size bound and the reach for each band a set of ``size`` belongs to."""
        lower_bound, upper_bound = 0, _FIRST_BAND
        while lower_bound < size:
            if 100 * upper_bound >= self.percent * size:
                max_match_size = (
                    upper_bound if upper_bound < size else 100 * size // self.percent
                )
                yield upper_bound, (size + max_match_size) * (100 - self.percent) // (
                    100 + self.percent
                )
            lower_bound = upper_bound
            upper_bound = upper_bound * _BAND_RATIO


def compute_folded_sketch(shingles: bytes) -> np.ndarray:
    """Compute a fixed-length sketch in which each shingle flips a single bit.

    The Hamming distance between two sketches is at most the size of the sets' symmetric difference.
    """
    num_bits = 64 * FOLDED_WORDS
    bit_indices = assign_hash_buckets(
        np.frombuffer(shingles, np.uint64), num_bits
    ).astype(np.intp)
    return np.packbits(np.bincount(bit_indices, minlength=num_bits) & 1).view(np.int64)
