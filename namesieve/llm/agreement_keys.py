"""Join keys for rows of token codes that must match in a minimum number of positions.

Positions are partitioned round-robin into few enough groups that, by the pigeonhole principle, one
group contains three matches. Each combination of three positions in a group forms a key (Arasu,
Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006). Unrelated lines rarely share a key.
"""

from functools import lru_cache
from itertools import combinations

import numpy as np

_TOKENS_PER_KEY = 3
_CODE_BITS = 16


def agreement_keys(codes: np.ndarray, needed: int) -> np.ndarray:
    """Return join keys such that equal-length rows matching in `needed` positions share a key.

    Code 0 never matches. When half of the positions must match, there is about one key per
    position.
    """
    key_codes = codes[_key_positions(len(codes), needed)]
    keys = np.arange(len(key_codes))
    for code in key_codes.T:
        keys = keys << _CODE_BITS | code
    return np.unique(keys[key_codes.all(axis=1)])


@lru_cache(maxsize=256)
def _key_positions(width: int, needed: int) -> np.ndarray:
    key_size = min(max(needed, 0), _TOKENS_PER_KEY)
    num_groups = (needed - 1) // (key_size - 1) if key_size > 1 else 1
    # Distant positions are more selective than adjacent ones, which often form a common phrase.
    groups = (range(start, width, num_groups) for start in range(num_groups))
    positions = [
        combination for group in groups for combination in combinations(group, key_size)
    ]
    return np.array(positions, np.int64).reshape(len(positions), key_size)
