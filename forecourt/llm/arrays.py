"""Small numpy routines for the work inside tasks."""

import numpy as np
import xxhash

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values one to one onto others that look random (SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def assign_hash_buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    """Deal hashes into ``count`` slots by their leading bits, so that sorted ones stay sorted."""
    return ((hashes >> 32) * np.uint64(count)) >> 32


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a value differs from the one before, the first included."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return is_new.nonzero()[0]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value also stands elsewhere in the array."""
    order = np.argsort(values)
    ordered = values[order]
    twins = np.flatnonzero(ordered[1:] == ordered[:-1])
    found = np.zeros(len(values), bool)
    found[order[twins]] = found[order[twins + 1]] = True
    return found


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of a text's runs of ``width`` words.

    Words are parted by ASCII white space, and A-Z count as a-z. Fewer words make one shingle
    together, and no words make none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = shingles * _GOLDEN_GAMMA + hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles)
    return shingles[find_run_starts(shingles)]
