"""Shingle sets (hashed word n-grams), MinHash signatures and exact Jaccard similarity."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

SIGNATURE_SIZE = 128
SHINGLE_BATCH_SIZE = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


_PERMUTATIONS = (mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)) | 1)[:, None]


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of lowercased ``width``-word shingles; a shorter text is one shingle."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    hashes = word_hashes[: max(len(word_hashes) - width + 1, 1)]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (
            hashes * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + len(hashes)]
        )
    hashes = np.sort(mix64(hashes))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum hash per permutation. The probability that two sets match on one is their Jaccard index."""
    batches = (
        shingles[start : start + SHINGLE_BATCH_SIZE]
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE)
    )
    return np.min([(_PERMUTATIONS * batch).min(axis=1) for batch in batches], axis=0)


def majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(
        np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True
    )
    return shingles[2 * counts > len(sets)]


def is_in_core(shingles: np.ndarray, consensus: np.ndarray, threshold: float) -> bool:
    """Check whether a set is close enough to ``consensus`` that any two such sets meet the similarity threshold.

    The intersection of two sets is at least the consensus minus the shingles missing from either, and their union
    is at most the consensus plus their extra shingles.
    """
    n_shared = len(np.intersect1d(shingles, consensus, assume_unique=True))
    n_missing = len(consensus) - n_shared
    n_extra = len(shingles) - n_shared
    return (len(consensus) - 2 * n_missing) / (len(consensus) + 2 * n_extra) > threshold


def jaccard_matrix(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities between the sets indexed by ``left`` and those indexed by ``right``.

    Entries are only valid where the two indices differ. Only shingles that occur in multiple sets can contribute
    to an intersection; their incidence matrix is multiplied in batches.
    """
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, columns.max(initial=-1) + 1, SHINGLE_BATCH_SIZE):
        lo, hi = np.searchsorted(columns, [start, start + SHINGLE_BATCH_SIZE])
        incidence = np.zeros((len(sets), columns[hi - 1] + 1 - start), np.float32)
        incidence[rows[lo:hi], columns[lo:hi] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
