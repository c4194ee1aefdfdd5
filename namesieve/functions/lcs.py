"""Name similarity scoring in NumPy, per Arrow batch. Spark has no built-in for this metric.

Two keys with a combined length of `n`, and `d` characters outside their longest common subsequence
(LCS), score `100 * (1 - d / n)`, rounded half to even. The LCS is computed with the bit-vector
recurrence of Crochemore et al. (2001).
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np

# Each of these characters has its own class; all others are hashed into the remaining classes.
_PLAIN = b"abcdefghijklmnopqrstuvwxyz _0123456789"
CLASSES = 64
# Letter counts are capped at this many occurrences.
_REPEATS = 6
_WORD_BITS = 64
_MAX_VECTOR_STEPS = 512
_CELLS_PER_BLOCK = 250_000
_PROBES_PER_BLOCK = 128
_CACHED_BYTES = 150_000
_PAIRS_PER_BLOCK = 20_000


class EncodedNames:
    """A batch of names encoded as one flat array of character classes."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owners = np.repeat(np.arange(len(texts)), self.lengths)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        plain_classes = np.full(128, -1)
        plain_classes[list(_PLAIN)] = np.arange(len(_PLAIN))
        self.classes = plain_classes[np.minimum(code_points, 127)]
        is_hashed = self.classes < 0
        self.classes[is_hashed] = len(_PLAIN) + code_points[is_hashed] % (
            CLASSES - len(_PLAIN)
        )
        self.is_plain = np.bincount(self.owners[is_hashed], minlength=len(texts)) == 0

    def position_masks(self) -> np.ndarray:
        """Return a bitmask of the positions where each character class occurs in each name."""
        positions = np.arange(len(self.owners)) - self.starts[self.owners]
        masks = np.zeros(len(self.texts) * CLASSES, np.uint64)
        bits = np.uint64(1) << (positions % _WORD_BITS).astype(np.uint64)
        np.add.at(masks, self.owners * CLASSES + self.classes, bits)
        return masks

    def letter_slots(self) -> np.ndarray:
        """Encode each character's (class, occurrence number within its name) as an integer."""
        sorted_codes = np.sort(self.owners * CLASSES + self.classes)
        occurrence = np.arange(len(sorted_codes)) - np.searchsorted(
            sorted_codes, sorted_codes
        )
        return sorted_codes % CLASSES * _REPEATS + np.minimum(occurrence, _REPEATS - 1)

    def letter_bits(self) -> np.ndarray:
        """Pack unary counts of 32 letter classes, capped at 4, into two 64-bit words per name."""
        counts = np.bincount(
            self.owners * 32 + self.classes % 32, minlength=len(self.texts) * 32
        )
        return (
            np.packbits(counts[:, None] > np.arange(4)).view(np.uint64).reshape(-1, 2)
        )


class NameIndex:
    """Inverted index from letters to the watchlist names that contain them.

    The LCS of two names cannot exceed the number of letters they share, so length and letter count
    filters prune nearly all candidates before scoring, with no false negatives.
    """

    def __init__(self, texts: Sequence[str]):
        self._order = np.argsort([len(text) for text in texts], kind="stable")
        self._names = EncodedNames([texts[index] for index in self._order])
        self._masks = self._names.position_masks()
        self._holders = np.zeros((CLASSES * _REPEATS, len(texts)), np.uint8)
        self._holders[self._names.letter_slots(), self._names.owners] = 1

    def search(
        self, texts: Sequence[str], floor: int, margin: int = 100
    ) -> list[np.ndarray]:
        """Return text indices, watchlist indices and scores for pairs scoring at least `floor`.

        Pairs more than `margin` below their text's best score are excluded.
        """
        probes = EncodedNames(texts)
        slots = probes.letter_slots()
        verified, pending = [], np.empty((2, 0), np.int64)
        for length in np.unique(probes.lengths):
            rows = np.flatnonzero(probes.lengths == length)
            letters = slots[probes.starts[rows, None] + np.arange(length)]
            for probe_ids, name_ids in self._candidates(letters, floor):
                pending = np.hstack([pending, [rows[probe_ids], name_ids]])
                if pending.shape[1] >= _PAIRS_PER_BLOCK:
                    verified.append(self._verified(probes, pending, floor, margin))
                    pending = pending[:, :0]
        verified.append(self._verified(probes, pending, floor, margin))
        return [np.concatenate(column) for column in zip(*verified, strict=True)]

    def closest(self, texts: Sequence[str], rivals: np.ndarray) -> np.ndarray:
        """Like `search`, but with a per-text score threshold of `rivals[best score]`.

        The character-class score is an upper bound on the exact score and nearly always equals it.
        It is computed once for every watchlist name. The top candidate is verified first, followed
        by only those candidates whose upper bound meets the resulting threshold.
        """
        probes = EncodedNames(texts)
        pairs = np.hstack(
            [np.zeros((2, 0), np.int64), *self._rival_pairs(probes, rivals)]
        )
        matches = np.stack(self._verified(probes, pairs, 0, 100))
        best_scores = np.zeros(len(texts), np.int64)
        np.maximum.at(best_scores, matches[0], matches[2])
        return matches[:, matches[2] >= rivals[best_scores[matches[0]]]]

    def _rival_pairs(
        self, probes: EncodedNames, rivals: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of pairs whose upper bound reaches `rivals[top candidate's exact score]`."""
        names = self._names
        num_short = max(1, names.lengths.searchsorted(_WORD_BITS, "right"))
        for rows, bounds in self._class_scores(probes) if names.texts else ():
            top_ids = bounds[:, :num_short].argmax(axis=1)
            top_scores = bounds[np.arange(len(rows)), top_ids].astype(np.int64)
            is_plain = probes.is_plain[rows] | names.is_plain[top_ids]
            needs_rescore = ~is_plain | (names.lengths[top_ids] > _WORD_BITS)
            i, j = rows[needs_rescore], top_ids[needs_rescore]
            total_length = probes.lengths[i] + names.lengths[j]
            top_scores[needs_rescore] = _score(
                _lcs_bigint(probes, i, names, j), total_length
            )
            cutoff = (rivals[top_scores, None] - 0.6).astype(np.float32)
            probe_ids, name_ids = np.divmod(
                np.flatnonzero(bounds >= cutoff), len(names.texts)
            )
            yield [rows[probe_ids], name_ids]

    def _class_scores(
        self, probes: EncodedNames
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probes with score upper bounds, using the smallest word size that fits.

        NumPy call overhead dominates for small arrays, so probes of different lengths share a
        batch, and each word size processes as many probes at once as fit in the CPU cache.
        """
        lengths = self._names.lengths
        masks = self._masks.reshape(-1, CLASSES)
        boundaries = lengths.searchsorted([-1, 16, 32, 64], "right")
        mask_groups = [
            (slice(start, end), np.ascontiguousarray(masks[start:end].T, dtype))
            for (start, end), dtype in zip(
                pairwise(boundaries), ("u2", "u4", "u8"), strict=True
            )
            if start < end
        ]
        long_names = slice(boundaries[-1], None)
        scaled_lengths = np.float32(lengths / 200)
        length_order = np.argsort(probes.lengths)
        batch_size = min(_PROBES_PER_BLOCK, _CELLS_PER_BLOCK // len(lengths))
        for batch in _block_slices(len(length_order), batch_size):
            rows = length_order[batch]
            probe_lengths = probes.lengths[rows, None]
            bounds = np.empty((len(rows), len(lengths)), np.float32)
            bounds[:, long_names] = np.minimum(probe_lengths, lengths[long_names])
            for name_slice, mask_table in mask_groups:
                for chunk in _block_slices(
                    len(rows), _CACHED_BYTES // mask_table[0].nbytes
                ):
                    bounds[chunk, name_slice] = _lcs_with_all(
                        probes, rows[chunk], mask_table
                    )
            bounds /= np.float32(np.maximum(probe_lengths, 1) / 200) + scaled_lengths
            # Two empty names are an exact match even though they share no characters.
            bounds[probe_lengths[:, 0] == 0, : lengths.searchsorted(1)] = 100
            yield rows, bounds

    def _verified(
        self, probes: EncodedNames, pairs: np.ndarray, floor: int, margin: int
    ) -> tuple:
        rows, name_ids = pairs
        scores = score_indexed_pairs(
            probes, self._names, self._masks, (rows, name_ids), floor
        )
        min_scores = np.full(len(probes.texts), floor, scores.dtype)
        np.maximum.at(min_scores, rows, scores - margin)
        is_match = scores >= min_scores[rows]
        return rows[is_match], self._order[name_ids[is_match]], scores[is_match]

    def _candidates(
        self, letters: np.ndarray, floor: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For probes of equal length, yield batches of pairs that pass the letter count filter."""
        count, length = letters.shape
        min_overlap = np.ceil(
            (2 * floor - 1) * (length + self._names.lengths) / 400
        ).clip(0)
        eligible_ids = np.flatnonzero(
            min_overlap <= np.minimum(length, self._names.lengths)
        )
        if not len(eligible_ids):
            return
        window = slice(eligible_ids[0], eligible_ids[-1] + 1)
        postings = np.ascontiguousarray(self._holders[:, window])
        min_overlap = min_overlap[window].astype(np.min_scalar_type(length))
        batch_size = max(1, _CELLS_PER_BLOCK // len(min_overlap))
        for start in range(0, count, batch_size):
            batch = letters[start : start + batch_size]
            overlap = np.zeros((len(batch), len(min_overlap)), min_overlap.dtype)
            for slot in batch.T:
                overlap += postings.take(slot, axis=0)
            probe_ids, name_ids = np.divmod(
                np.flatnonzero(overlap >= min_overlap), len(min_overlap)
            )
            yield probe_ids + start, name_ids + window.start


def score_pairs(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Score two sequences of names element-wise."""
    rows = np.arange(len(left))
    right_names = EncodedNames(right)
    return score_indexed_pairs(
        EncodedNames(left),
        right_names,
        right_names.position_masks(),
        (rows, rows),
        floor=0,
    )


def score_indexed_pairs(
    left: EncodedNames, right: EncodedNames, masks: np.ndarray, pairs: tuple, floor: int
) -> np.ndarray:
    """Score (left indices, right indices) pairs. Only results below `floor` may be inexact."""
    i, j = pairs
    total_length = left.lengths[i] + right.lengths[j]
    lcs_length = np.minimum(left.lengths[i], right.lengths[j])
    can_vectorize = (left.lengths[i] <= _MAX_VECTOR_STEPS) & (
        right.lengths[j] <= _WORD_BITS
    )
    lcs_length[can_vectorize] = _lcs_vectorized(
        left, i[can_vectorize], masks, j[can_vectorize]
    )
    # This is still only an upper bound for long names, or if both names have hashed characters.
    is_exact = can_vectorize & (left.is_plain[i] | right.is_plain[j])
    needs_rescore = ~is_exact & (_score(lcs_length, total_length) >= floor)
    lcs_length[needs_rescore] = _lcs_bigint(
        left, i[needs_rescore], right, j[needs_rescore]
    )
    return _score(lcs_length, total_length)


def _score(common: np.ndarray, total_length: np.ndarray) -> np.ndarray:
    return np.rint(
        100 * (1 - (total_length - 2 * common) / np.maximum(total_length, 1))
    ).astype(np.int32)


def _lcs_vectorized(
    left: EncodedNames, i: np.ndarray, masks: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute LCS lengths for all pairs at once, using one machine word per pair."""
    order = np.argsort(left.lengths[i], kind="stable")
    lengths = left.lengths[i[order]]
    starts = left.starts[i[order]]
    mask_offsets = j[order] * CLASSES
    state = ~np.zeros(len(i), np.uint64)
    for position in range(lengths.max(initial=0)):
        active = slice(lengths.searchsorted(position, "right"), None)
        letters = left.classes[position:].take(starts[active])
        matched = state[active] & masks.take(mask_offsets[active] + letters)
        state[active] = (state[active] + matched) | (state[active] - matched)
    lcs_length = np.empty(len(i), np.int64)
    lcs_length[order] = np.bitwise_count(~state)
    return lcs_length


def _block_slices(count: int, size: int) -> list[slice]:
    """Split `count` items into slices of `size`, with a minimum size of 1."""
    size = max(1, size)
    return [slice(start, start + size) for start in range(0, count, size)]


def _lcs_with_all(left: EncodedNames, i: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Compute LCS lengths of left names `i` (must be shortest first) with each `masks` column."""
    lengths, starts = left.lengths[i], left.starts[i]
    states = ~np.zeros((len(i), masks.shape[1]), masks.dtype)
    for prev_length, length in pairwise(sorted({0, *lengths.tolist()})):
        active = slice(lengths.searchsorted(length), None)
        state = states[active]
        for letters in left.classes[
            starts[active] + np.arange(prev_length, length)[:, None]
        ]:
            matched = masks.take(letters, axis=0)
            matched &= state
            unmatched = state - matched
            state += matched
            state |= unmatched
    return np.bitwise_count(~states)


def _lcs_bigint(
    left: EncodedNames, i: np.ndarray, right: EncodedNames, j: np.ndarray
) -> np.ndarray:
    """Compute exact LCS lengths with Python integers, for names of any length and script.

    Pairs are grouped by right name so that its masks are built only once.
    """
    lcs_length = np.empty(len(i), np.int64)
    left_ids = i.tolist()
    right_ids = j.tolist()
    for right_id, pairs in groupby(
        np.argsort(j).tolist(), lambda pair: right_ids[pair]
    ):
        text = right.texts[right_id]
        masks = _character_masks(text)
        all_ones = (1 << len(text)) - 1
        for pair in pairs:
            state = all_ones
            # Skip characters missing from the right name, since they do not change the state.
            for mask in filter(None, map(masks.get, left.texts[left_ids[pair]])):
                matched = state & mask
                state = ((state + matched) | (state - matched)) & all_ones
            lcs_length[pair] = len(text) - state.bit_count()
    return lcs_length


def _character_masks(text: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for position, char in enumerate(text):
        masks[char] = masks.get(char, 0) | 1 << position
    return masks
