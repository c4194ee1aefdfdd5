"""Task-local inverted index over a broadcast watchlist, using the key schemes of `join_keys`.

Each name is compared only with watchlist names that share a key and a block with it, so the cost
scales with the number of candidates rather than the watchlist size.
"""

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pandas as pd

from namesieve.functions.join_keys import MAX_SEGMENTED_NAME_LENGTH, band_hashes
from namesieve.functions.lcs import EncodedNames, score_indexed_pairs

# Yields batches of (name indices, keys), with one row of keys per name.
KeyGenerator = Callable[[EncodedNames], Iterator[tuple[np.ndarray, np.ndarray]]]

_HASH_BASE = 0x9E3779B97F4A7C15
_CANDIDATES_PER_BLOCK = 200_000


class KeyIndex:
    """Inverted index from (block, join key) to watchlist names, for similarity search."""

    def __init__(
        self,
        names: EncodedNames,
        blocks: np.ndarray,
        index_keys: KeyGenerator,
        probe_keys: KeyGenerator,
    ):
        self._names, self._probe_keys = names, probe_keys
        self._masks = names.position_masks()
        self._letters = names.letter_bits()
        name_ids, keys = _build_blocked_keys(index_keys, names, blocks)
        order = np.argsort(keys)
        unique_keys, starts = np.unique(keys[order], return_index=True)
        self._keys = pd.Index(unique_keys)
        self._holders = name_ids[order]
        self._starts = np.append(starts, len(keys))

    def search(
        self, probes: EncodedNames, blocks: np.ndarray, floor: int
    ) -> np.ndarray:
        """Return probe indices, watchlist indices and scores for candidates that reach `floor`."""
        probe_bits = probes.letter_bits()
        matches = [np.zeros((3, 0), np.int64)]
        for rows, name_ids in self.candidates(probes, blocks):
            diff_bits = probe_bits.take(rows, axis=0) ^ self._letters.take(
                name_ids, axis=0
            )
            total_length = probes.lengths[rows] + self._names.lengths[name_ids]
            can_match = (
                200 * (total_length - sum(np.bitwise_count(diff_bits).T))
                >= (2 * floor - 1) * total_length
            )
            pairs = np.divmod(
                pd.unique(rows[can_match] << 32 | name_ids[can_match]), 2**32
            )
            scores = score_indexed_pairs(probes, self._names, self._masks, pairs, floor)
            matches.append(np.stack([*pairs, scores])[:, scores >= floor])
        return np.hstack(matches)

    def candidates(
        self, probes: EncodedNames, blocks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of probe and watchlist indices, one pair per shared key."""
        rows, keys = _build_blocked_keys(self._probe_keys, probes, blocks)
        slots = self._keys.get_indexer(keys)
        rows, slots = rows[slots >= 0], slots[slots >= 0]
        counts = self._starts[slots + 1] - self._starts[slots]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _CANDIDATES_PER_BLOCK)) + 1
        )
        for row, slot, count in np.split(
            np.stack([rows, slots, counts]), split_points, axis=1
        ):
            offsets = np.repeat(self._starts[slot + 1] - np.cumsum(count), count)
            yield np.repeat(row, count), self._holders[
                offsets + np.arange(len(offsets))
            ]


def band_scheme(banding: int) -> tuple[KeyGenerator, KeyGenerator]:
    """Return the index and probe key generators equivalent to `join_keys.band_keys`."""

    def generate_keys(names: EncodedNames) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield np.arange(len(names.texts)), band_hashes(names.texts, banding).view(
            np.uint64
        )

    return generate_keys, generate_keys


def piece_scheme(floor: int) -> tuple[KeyGenerator, KeyGenerator]:
    """Return Pass-Join key generators for watchlist segments and probe substrings at `floor`."""
    slope = min(2 * floor - 1, 200)

    def get_candidate_lengths(length: int) -> range:
        return range(
            -(-slope * length // (400 - slope)), (400 - slope) * length // slope + 1
        )

    def get_segments(length: int) -> list[tuple[int, int, int, int]]:
        """Return (name length, index, start, end) tuples. Unsplit names get one empty segment."""
        count = (length + get_candidate_lengths(length)[-1]) * (200 - slope) // 200 + 1
        if not count <= length <= MAX_SEGMENTED_NAME_LENGTH:
            return [(length, 0, 0, 0)]
        return [
            (length, n, n * length // count, (n + 1) * length // count)
            for n in range(count)
        ]

    def iter_probe_spans(length: int) -> Iterator[tuple[int, int, int, int]]:
        for other_length in get_candidate_lengths(length):
            segments = get_segments(other_length)
            min_lcs = -(-slope * (length + other_length) // 400)
            if not segments[0][3]:
                yield segments[0]
                continue
            for deletions, insertions in product(
                range(other_length - min_lcs + 1), range(length - min_lcs + 1)
            ):
                _, segment_index, start, end = segments[deletions + insertions]
                if (
                    0 <= start + insertions - deletions
                    and end + insertions - deletions <= length
                ):
                    yield other_length, segment_index, start + insertions - deletions, end + insertions - deletions

    return _substring_keys(get_segments), _substring_keys(iter_probe_spans)


def _substring_keys(get_spans: Callable) -> KeyGenerator:
    """Build a key generator that hashes `get_spans(length)` using prefix sums over all names."""
    spans_by_length: dict[int, np.ndarray] = {}

    def generate_keys(names: EncodedNames) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(names.classes) + 1, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.cumulative_sum(
            names.classes.astype(np.uint64) * powers[1:], include_initial=True
        )
        for length in np.unique(names.lengths).tolist():
            if length not in spans_by_length:
                spans_by_length[length] = np.array(list(get_spans(length))).T
            indexed_length, segment_index, start, end = spans_by_length[length]
            rows = np.flatnonzero(names.lengths == length)
            start = names.starts[rows, None] + start
            end = names.starts[rows, None] + end
            segment_id = (
                indexed_length * MAX_SEGMENTED_NAME_LENGTH + segment_index
            ).astype(np.uint64)
            yield rows, (prefix_sums[end] - prefix_sums[start]) * inverse_powers[
                start
            ] + segment_id

    return generate_keys


def _build_blocked_keys(
    keys: KeyGenerator, names: EncodedNames, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    name_ids = [np.zeros(0, np.int64)]
    blocked_keys = [np.zeros(0, np.uint64)]
    for rows, key_matrix in keys(names):
        name_ids.append(np.repeat(rows, key_matrix.shape[1]))
        blocked_keys.append((key_matrix + blocks[rows, None]).ravel())
    return np.concatenate(name_ids), np.concatenate(blocked_keys)
