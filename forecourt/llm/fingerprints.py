"""Compact MinHash fingerprints for estimating the Jaccard similarity of texts' shingle sets.

See Li, Owen and Zhang, "One Permutation Hashing" (NeurIPS 2012); Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing" (ICML 2017); and Li and König, "b-Bit Minwise
Hashing" (WWW 2010).

As in optimal densification, each empty bin is filled using its own random permutation. Here the
candidates are all shingles rather than just the per-bin minima, so two shingles of a short text
that collide in one bin can both contribute.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    find_run_starts,
    splitmix64,
    hash_shingles,
    assign_hash_buckets,
)
from forecourt.llm.steps import make_arrow_udf


@dataclass(frozen=True)
class MinHash:
    """MinHash fingerprints of ``bins * bits`` bits, comparable only under identical settings.

    The defaults produce 128-byte fingerprints with a standard error of at most 0.034.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 8:
            raise ValueError("a bin keeps from 1 to 8 bits")

    def fingerprint(self, text: Column) -> Column:
        """Compute a text's binary fingerprint. Nulls and texts without words share one value."""
        probe_keys = self._probe_keys()
        fingerprint_udf = make_arrow_udf(
            lambda data: self._fingerprint(data or b"", probe_keys), "binary"
        )
        return fingerprint_udf(text.cast("binary"))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        return make_arrow_udf(self._likeness, "double")(left, right)

    def _probe_keys(self) -> np.ndarray:
        """Return one odd multiplier per bin, each defining a permutation of the shingle hashes."""
        return splitmix64(np.arange(1, self.bins + 1, dtype=np.uint64)) | np.uint64(1)

    def _fingerprint(self, text: bytes, probe_keys: np.ndarray) -> bytes:
        shingles = hash_shingles(text, self.shingle_words)
        min_hashes = np.zeros(self.bins, np.uint64)
        if len(shingles):
            bin_ids = assign_hash_buckets(shingles, self.bins).astype(np.intp)
            min_indices = find_run_starts(bin_ids)
            filled_bins = bin_ids[min_indices]
            min_hashes[filled_bins] = shingles[min_indices]
            is_empty = np.bincount(filled_bins, minlength=self.bins) == 0
            min_hashes[is_empty] = shingles[
                np.outer(probe_keys[is_empty], shingles).argmin(axis=1)
            ]
        # Salt with the bin index so bins filled from the same shingle collide independently.
        bin_values = splitmix64(
            min_hashes + np.arange(self.bins, dtype=np.uint64)
        ).astype(np.uint8)
        return np.packbits(
            np.unpackbits(bin_values).reshape(-1, 8)[:, -self.bits :]
        ).tobytes()

    def _likeness(self, left: bytes | None, right: bytes | None) -> float | None:
        if left is None or right is None:
            return None
        diff_bytes = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
        diff_bits = np.unpackbits(diff_bytes, count=self.bins * self.bits).reshape(
            self.bins, -1
        )
        match_rate = 1 - diff_bits.any(axis=1).mean()
        collision_prob = 2.0**-self.bits
        return max(0.0, (match_rate - collision_prob) / (1 - collision_prob))


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column to each document, without a shuffle.

    The fingerprint depends only on the full text, so identical texts and duplicate rows get the
    same value regardless of id. Null text is treated as empty, and empty input gives empty output.
    An existing ``fingerprint`` column is overwritten; all other columns are preserved.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))
