"""Test that broadcast watchlist indexes find every matching pair while scoring few candidates."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from namesieve.functions import lcs
from namesieve.functions.key_index import KeyIndex, band_scheme, piece_scheme
from namesieve.functions.lcs import NameIndex, EncodedNames
from namesieve.rules import STANDARD_RULES
from tests import made_up
from tests.brute_force import name_key, name_score
from tests.test_name_join import LEFT, RIGHT


def make_single_block(names):
    return EncodedNames(names), np.zeros(len(names), np.uint64)


@pytest.mark.parametrize("floor", [90, 93, 95, 100])
def test_segment_index_finds_all_pairs(floor):
    index = KeyIndex(*make_single_block(RIGHT), *piece_scheme(floor))
    pairs = product(enumerate(LEFT), enumerate(RIGHT))
    expected = [
        (i, j, name_score(a, b))
        for (i, a), (j, b) in pairs
        if name_score(a, b) >= floor
    ]
    assert (
        sorted(map(tuple, index.search(*make_single_block(LEFT), floor).T)) == expected
    )


@pytest.mark.parametrize(
    ("scheme", "share"), [(piece_scheme(95), 0.001), (band_scheme(0), 0.005)]
)
def test_candidates_are_small_fraction_of_all_pairs(medium_dir, scheme, share):
    names, watchlist = (
        sorted(
            set(
                pd.read_parquet(f"{medium_dir}/{table}.parquet")[column]
                .dropna()
                .map(name_key)
            )
        )
        for table, column in (
            ("credit_card", "full_name"),
            ("extended_watchlist", "entity_name"),
        )
    )
    candidates = KeyIndex(*make_single_block(watchlist), *scheme).candidates(
        *make_single_block(names)
    )
    assert sum(len(rows) for rows, _ in candidates) < share * len(names) * len(
        watchlist
    )


def test_closest_finds_best_and_near_best_matches_in_one_search():
    watchlist = [*RIGHT, name_key(made_up.NAMES[-1])]
    names = [*LEFT, "щщ юю", "name " * 40]
    cutoffs = np.array(
        [STANDARD_RULES.lowest_name_score(max(best, 1)) for best in range(101)]
    )
    scores = np.array([[name_score(a, b) for b in watchlist] for a in names])
    rows, cols = np.nonzero(scores >= cutoffs[scores.max(axis=1)][:, None])
    expected = list(zip(rows, cols, scores[rows, cols], strict=True))
    assert (
        sorted(map(tuple, NameIndex(watchlist).closest(names, cutoffs).T)) == expected
    )
    assert NameIndex([]).closest(names, cutoffs).size == 0


def test_mixed_length_names_are_scored_in_one_batch():
    names = ["ab" * length for length in range(40)]
    with patch.object(lcs, "_lcs_with_all", wraps=lcs._lcs_with_all) as lcs_spy:
        rows, _, scores = NameIndex(["abba"]).closest(names, np.arange(101))
    assert lcs_spy.call_count == 1
    assert scores[np.argsort(rows)].tolist() == [
        name_score(name, "abba") for name in names
    ]


def test_character_masks_are_built_once_per_long_watchlist_name():
    watchlist = ["z", "ab " * 30, "ba " * 40]
    names = [f"ab ba {i}" for i in range(50)]
    with patch.object(lcs, "_character_masks", wraps=lcs._character_masks) as masks_spy:
        rows, _, scores = NameIndex(watchlist).closest(names, np.arange(101))
    assert masks_spy.call_count == 2
    assert scores[np.argsort(rows)].tolist() == [
        name_score(name, watchlist[1]) for name in names
    ]
