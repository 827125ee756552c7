"""Sort suffixes within a single task using mergesort and prefix hashes.

The hashes test two substrings for equality in constant time. A binary search therefore finds the
longest common prefix (LCP) of two suffixes, and the next symbol determines their order. Symbols are
unsigned integers, such as bytes or word hashes.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.arrays import find_run_starts

HASH_BASE = 0x9FB21C651E98DF25
_PAIR_BATCH_SIZE = 1024


class PolynomialHasher:
    """Polynomial hashing modulo 2 ** 64 with an odd ``base``, for texts of up to ``size`` bytes."""

    def __init__(self, size: int, base: int = HASH_BASE):
        self._powers = np.full(size, base, np.uint64).cumprod()
        self.scales = np.full(
            size, pow(base, -1, 2**64), np.uint64
        ).cumprod() * np.uint64(base)

    def prefix_sums(self, text: np.ndarray) -> np.ndarray:
        """Return sums such that ``(sums[b] - sums[a]) * scales[a]`` hashes ``text[a:b]``."""
        sums = np.zeros(len(text) + 1, np.uint64)
        (text * self._powers[: len(text)]).cumsum(out=sums[1:])
        return sums


class _HashComparator:
    """Compares suffixes of a text by their first ``depth`` symbols, in ``log(depth)`` steps."""

    def __init__(self, text: np.ndarray, depth: int, base: int):
        hasher = PolynomialHasher(len(text), base)
        self._text, self._depth = text, depth
        self._sums = hasher.prefix_sums(text)
        self._scales = hasher.scales

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at ``depth - 1``."""
        sums, limit = self._sums, self._depth - 1
        prefix_a = sums[a]
        prefix_b = sums[b]
        scale_a = self._scales[a]
        scale_b = self._scales[b]
        lcp = np.zeros(len(a), np.intp)
        for bit in reversed(range(limit.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            is_match = (sums[a + candidate] - prefix_a) * scale_a == (
                sums[b + candidate] - prefix_b
            ) * scale_b
            lcp = np.where(is_match, candidate, lcp)
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each suffix in ``a`` is less than or equal to the one in ``b``."""
        lcp = self.common_extension(a, b)
        return self._text[a + lcp] <= self._text[b + lcp]


class _ExactComparator:
    """Compares suffixes of a text by their first ``depth`` symbols, without hashing."""

    def __init__(self, text: np.ndarray, depth: int):
        self._text = text
        self._prefixes = sliding_window_view(text, depth)

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 per pair if suffix ``a`` is less than, equal to or greater than ``b``."""
        lcp = np.zeros(len(a), np.intp)
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            lcp[batch] = (self._prefixes[a[batch]] != self._prefixes[b[batch]]).argmax(
                axis=1
            )
        symbol_a = self._text[a + lcp]
        symbol_b = self._text[b + lcp]
        return (symbol_a > symbol_b).astype(np.int8) - (symbol_a < symbol_b)

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each suffix in ``a`` is less than or equal to the one in ``b``."""
        return self.differences(a, b) <= 0


def sort_suffixes(
    text: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, given as start offsets, by bucket and then by their first ``depth`` symbols.

    Returns the suffix array and the indices of entries with the same bucket and prefix as the next
    entry. Adjacent entries are verified symbol by symbol. If a hash collision caused a wrong order,
    the sort falls back to direct symbol comparison, so the result is always exact.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    suffixes = suffixes[bucket_order]
    buckets = buckets[bucket_order]
    pair_indices = np.flatnonzero(buckets[1:] == buckets[:-1])
    exact_comparator = _ExactComparator(text, depth)
    for comparator in (_HashComparator(text, depth, base), exact_comparator):
        suffixes = _mergesort(suffixes, find_run_starts(buckets), comparator)
        comparisons = exact_comparator.differences(
            suffixes[pair_indices], suffixes[pair_indices + 1]
        )
        if (comparisons <= 0).all():
            break
    return suffixes, pair_indices[comparisons == 0]


def _mergesort(
    suffixes: np.ndarray,
    bucket_starts: np.ndarray,
    comparator: _HashComparator | _ExactComparator,
) -> np.ndarray:
    """Sort each bucket with bottom-up mergesort, vectorized across all merges of the same width."""
    sizes = np.diff(bucket_starts, append=len(suffixes))
    run_starts = np.arange(len(suffixes))
    offsets = run_starts - bucket_starts.repeat(sizes)
    bucket_ends = (bucket_starts + sizes).repeat(sizes)
    for level in count():
        width = 1 << level
        needs_merge = ((offsets & width) == 0) & (run_starts + width < bucket_ends)
        run_starts = run_starts[needs_merge]
        offsets = offsets[needs_merge]
        bucket_ends = bucket_ends[needs_merge]
        if not len(run_starts):
            return suffixes
        suffixes = _merge_runs(
            suffixes,
            run_starts,
            width,
            np.minimum(run_starts + 2 * width, bucket_ends),
            comparator,
        )


def _merge_runs(
    suffixes: np.ndarray,
    left: np.ndarray,
    width: int,
    end: np.ndarray,
    comparator: _HashComparator | _ExactComparator,
) -> np.ndarray:
    """Merge each sorted run of ``width`` suffixes at ``left`` with the next run, up to ``end``."""
    merged = suffixes.copy()
    right = middle = left + width
    while len(left):
        take_left = left < middle
        to_compare = np.flatnonzero(take_left & (right < end))
        take_left[to_compare] = comparator.in_order(
            suffixes[left[to_compare]], suffixes[right[to_compare]]
        )
        merged[left + right - middle] = suffixes[np.where(take_left, left, right)]
        left, right = left + take_left, right + ~take_left
        # Once the left run is exhausted, the rest of the right run is already in place.
        active = left < middle
        left = left[active]
        middle = middle[active]
        right = right[active]
        end = end[active]
    return merged
