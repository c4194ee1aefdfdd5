import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.functions.lcs import NameIndex, score_pairs
from tests import brute_force

# 'а' and 'ъ' are Cyrillic letters that fall in the same character class.
NAME = st.text("ab c_1аъ\U00020a33", max_size=24) | st.text(
    "abc ", min_size=58, max_size=70
)


@pytest.mark.parametrize(
    ("left", "right", "score"),
    [
        ("abcdefgh", "abcdexyz", 62),
        ("abcdefghij", "abcdefghxy", 80),
        ("abc", "abc", 100),
        ("", "", 100),
        ("", "abc", 0),
        ("ааа", "ъъъ", 0),
    ],
)
def test_known_scores(left, right, score):
    assert score_pairs([left, right], [right, left]).tolist() == [score, score]


@pytest.mark.parametrize("length", [62, 63, 64, 65, 200, 600])
def test_long_names_are_not_truncated(length):
    left = ("abcde " * length)[:length]
    candidates = [left[1:] + "z", left[::-1], "edcba abcde"]
    expected = [brute_force.name_score(left, candidate) for candidate in candidates]
    assert score_pairs([left] * 3, candidates).tolist() == expected
    assert score_pairs(candidates, [left] * 3).tolist() == expected
    assert sorted(NameIndex(candidates).search([left], 0)[2]) == sorted(expected)


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.tuples(NAME, NAME), max_size=6))
def test_scores_match_reference_implementation(pairs):
    actual = score_pairs([left for left, _ in pairs], [right for _, right in pairs])
    assert actual.tolist() == [brute_force.name_score(*pair) for pair in pairs]


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(NAME, max_size=6), st.lists(NAME, max_size=20), st.integers(-5, 105))
def test_search_returns_exactly_the_pairs_meeting_threshold(
    names, watchlist, min_score
):
    expected = [
        (i, j, brute_force.name_score(name, candidate))
        for i, name in enumerate(names)
        for j, candidate in enumerate(watchlist)
        if brute_force.name_score(name, candidate) >= min_score
    ]
    assert (
        sorted(zip(*NameIndex(watchlist).search(names, min_score), strict=True))
        == expected
    )


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(NAME, max_size=12), st.lists(NAME, max_size=20), st.integers(0, 5))
def test_closest_returns_names_within_margin_of_best_score(names, watchlist, margin):
    cutoffs = np.maximum(np.arange(101) - margin, 1)
    expected = []
    for i, name in enumerate(names):
        scores = [brute_force.name_score(name, candidate) for candidate in watchlist]
        min_score = cutoffs[max(scores, default=0)]
        expected += [
            (i, j, score) for j, score in enumerate(scores) if score >= min_score
        ]
    assert (
        sorted(map(tuple, NameIndex(watchlist).closest(names, cutoffs).T)) == expected
    )
