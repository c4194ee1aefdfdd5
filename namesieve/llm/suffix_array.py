"""A suffix array over the word ids of one shard, built and searched with numpy."""

from collections.abc import Iterator

import numpy as np

from namesieve.llm.arrays import concat_ranges


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, where each pass re-sorts only the suffixes that are still tied
    (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """
    size = len(symbols)
    alphabet_size = int(symbols.max(initial=0)) + 1
    depth = max(1, min(62 // alphabet_size.bit_length(), size))
    keys = symbols.astype(np.int64)
    for shift in range(1, depth):
        keys *= alphabet_size
        keys[:-shift] += symbols[shift:]

    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        keys = keys[sort_order]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return suffix_array


def find_maximal_matches(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    min_lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Find exact matches between `query` and `symbols` that cannot be extended at either end.

    Yields (starts in `query`, starts in `symbols`, length). A match at query position `p` needs at
    least `min_lengths[p]` symbols; a value of 0 skips that position. `query` must end in a negative
    sentinel, which matches nothing, and must not contain the last element of `symbols`.

    The search is vectorized over all query suffixes. At each depth, two binary searches narrow each
    suffix's range in `suffix_array`, and the entries that drop out match to exactly that depth.
    """
    starts = np.flatnonzero(min_lengths)
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    depth = 0
    while len(starts):
        targets = query[starts + depth]
        new_low = _lower_bound(symbols[depth:], suffix_array, low, high, targets)
        new_high = _lower_bound(
            symbols[depth:], suffix_array, new_low, high, targets + 1
        )
        meets_min_length = depth >= min_lengths[starts]
        for range_start, range_end in ((low, new_low), (new_high, high)):
            counts = (range_end - range_start) * meets_min_length
            if counts.any():
                query_pos = np.repeat(starts, counts)
                shard_pos = suffix_array[concat_ranges(range_start, counts)]
                is_maximal = query[query_pos - 1] != symbols[shard_pos - 1]
                yield query_pos[is_maximal], shard_pos[is_maximal], depth
        is_active = new_low < new_high
        starts = starts[is_active]
        low = new_low[is_active]
        high = new_high[is_active]
        depth += 1


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Run a vectorized lower-bound binary search over multiple ranges of `suffix_array`."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
