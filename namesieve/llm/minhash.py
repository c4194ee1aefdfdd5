"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesieve.llm.arrays import (
    GOLDEN_RATIO_64,
    dense_ids,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from namesieve.llm.texts import Words, to_utf8_buffer

# Number of signature values compared in each pruning step.
HASHES_PER_STEP = 32
_SHINGLES_PER_MATMUL = 2048


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased word shingle, and the shingle count per text.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = Words(pc.utf8_lower(texts))
    offsets = counts_to_offsets(words.counts + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)]), counts


def signatures(texts: pa.Array, shingle_size: int, n_hashes: int) -> pa.Array:
    """Compute `n_hashes` one-byte MinHash values per text, or null for a text with no words.

    Distinct values collide with probability 1/256 (Li and König, "b-Bit Minwise Hashing", 2010).
    Collisions can only inflate the estimated similarity, so they add no false negatives.
    """
    hashes, counts = hash_shingles(texts, shingle_size)
    values = hashes.astype(np.uint32) | 1
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.zeros((n_hashes, len(texts)), np.uint64)
    permuted = np.empty_like(values)
    for row, multiplier in zip(min_hashes, multipliers, strict=True):
        row[counts > 0] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    rows = [row.tobytes() for row in mix64(min_hashes).astype(np.uint8).T]
    return pa.array(rows, pa.binary(), mask=counts == 0)


def min_signature_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of matching signature values for a pair to remain a candidate.

    Under a uniform prior, the posterior similarity after `m` matches in `n` comparisons is
    Beta(m + 1, n - m + 1). The probability that it reaches the threshold equals the binomial
    probability of at most `m` successes in `n + 1` trials.
    """
    trials = n_compared + 1
    probabilities = (
        comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(n_compared)
    )
    return sum(posterior < tolerance for posterior in accumulate(probabilities))


class BayesianPruner:
    """Prune candidate pairs as soon as they are unlikely to reach the similarity threshold.

    `needed` holds the result of `min_signature_matches` for each step.
    """

    def __init__(self, signatures: pa.Array, needed: list[int]):
        values = np.frombuffer(to_utf8_buffer(signatures)[0], np.uint8).reshape(
            len(signatures), -1, HASHES_PER_STEP
        )
        self._steps = list(zip(values.swapaxes(0, 1).copy(), needed, strict=True))

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that pass every pruning step."""
        match_counts = np.zeros(len(left), np.int64)
        for values, min_matches in self._steps:
            is_match = values.take(left, axis=0) == values.take(right, axis=0)
            match_counts += sum(np.bitwise_count(is_match.view(np.uint64)).T)
            keep_idx = np.flatnonzero(match_counts >= min_matches)
            left = left[keep_idx]
            right = right[keep_idx]
            match_counts = match_counts[keep_idx]
        return left, right


def jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the shingle sets for the given pairs of texts.

    Intersection sizes come from multiplying a text-by-shingle incidence matrix by its transpose,
    using only shingles shared by at least two texts. Comparing hundreds of near-duplicates
    therefore costs little more than reading them.
    """
    unique_rows, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, n_texts = inverse[: len(left)], inverse[len(left) :], len(unique_rows)
    hashes, counts = hash_shingles(texts.take(unique_rows), shingle_size)
    flat_idx = np.sort(
        dense_ids(hashes) * n_texts + np.repeat(np.arange(n_texts), counts)
    )
    shingle_ids, text_ids = np.divmod(
        flat_idx[np.diff(flat_idx, prepend=-1) > 0], n_texts
    )
    set_sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    columns = np.cumsum(np.diff(shingle_ids[is_shared], prepend=-1) > 0) - 1
    text_ids = text_ids[is_shared]

    intersection = np.zeros((n_texts, n_texts))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_MATMUL):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_MATMUL]))
        incidence = np.zeros((n_texts, _SHINGLES_PER_MATMUL), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        intersection += incidence @ incidence.T
    return intersection[left, right] / (
        set_sizes[left] + set_sizes[right] - intersection[left, right]
    )
