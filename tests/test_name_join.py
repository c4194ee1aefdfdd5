import random
from collections import Counter
from itertools import combinations, product

import pytest

from namesieve.operators import name_join
from tests import made_up
from tests.brute_force import name_key, name_score
from tests.support import row_multiset, rows_moved

# Skew limits that yield no hot keys, some hot keys, and all keys split into multiple buckets.
LIGHT, MIXED, HEAVY = (
    name_join.SkewLimits(*sizes) for sizes in [(999, 999), (6, 30), (0, 9)]
)
# Skew limits low enough that a block counts as oversized and is split by join key.
TIGHT_KEY_LIMITS = name_join.SkewLimits(0, 1)


def generate_name_variants(seed, count):
    rng = random.Random(seed)
    names = [*made_up.NAMES[:-1], "a", "x" * 47]
    variants = (
        made_up.add_typos(rng, rng.choice(names), rng.randrange(5))
        for _ in range(count)
    )
    return sorted({"", *map(name_key, variants)})


LEFT = generate_name_variants(1, 220)
RIGHT = generate_name_variants(2, 120)


def expected_pairs_at_threshold(floor):
    scored = ((a, b, name_score(a, b)) for a, b in product(LEFT, RIGHT))
    return Counter(pair for pair in scored if pair[2] >= floor)


@pytest.mark.parametrize(
    ("floor", "limits"),
    [(90, LIGHT), (90, HEAVY), (80, MIXED), (95, MIXED), (100, MIXED)],
)
def test_segment_join_finds_all_pairs(spark, floor, limits):
    left, right = (
        made_up.frame(
            spark, "block floor:int name", list(product(blocks, [floor], side))
        )
        for side, blocks in ((LEFT, "ab"), (RIGHT, "ac"))
    )
    assert row_multiset(
        name_join.join_on_segments(left, right, limits)
    ) == expected_pairs_at_threshold(floor)


@pytest.mark.parametrize(
    ("floor", "limits"), [(80, LIGHT), (80, HEAVY), (55, MIXED), (0, MIXED)]
)
def test_length_join_finds_all_pairs_without_duplicates(spark, floor, limits):
    left, right = (
        made_up.frame(spark, "name", list(zip(side * 2))) for side in (LEFT, RIGHT)
    )
    assert row_multiset(
        name_join.join_on_length(left, right, floor, limits=limits)
    ) == expected_pairs_at_threshold(floor)


def test_band_join_finds_all_exact_and_most_fuzzy_matches(spark):
    schema = "block floor:int banding:int name"
    left, right = (
        made_up.frame(spark, schema, [("", 85, 0, name) for name in side])
        for side in (LEFT, RIGHT)
    )
    actual = row_multiset(name_join.join_on_bands(left, right, LIGHT).drop("block"))
    expected = expected_pairs_at_threshold(85)
    assert expected_pairs_at_threshold(100) <= actual <= expected
    assert len(actual) >= 0.9 * len(expected)
    assert (
        row_multiset(name_join.join_on_bands(left, right, MIXED).drop("block"))
        == actual
    )


@pytest.mark.parametrize("limits", [LIGHT, MIXED, HEAVY])
def test_self_join_within_blocks_returns_each_pair_once(spark, limits):
    blocks = {"hot": LEFT, "small": RIGHT, "single": ["tora"]}
    rows = [(block, name) for block, names in blocks.items() for name in names]
    expected = Counter(
        (block, a, b, name_score(a, b))
        for block, names in blocks.items()
        for a, b in combinations(names, 2)
        if name_score(a, b) >= 80
    )
    names = made_up.frame(spark, "block name", rows)
    assert (
        row_multiset(name_join.self_join_within_blocks(names, 80, limits)) == expected
    )


def make_single_block_df(spark, names, floor, banding=0):
    rows = [("", floor, banding, name) for name in names]
    return made_up.frame(spark, "block floor:int banding:int name", rows)


def test_band_join_avoids_shuffling_one_row_per_band(spark):
    left, right = (make_single_block_df(spark, side, 85) for side in (LEFT, RIGHT))
    with rows_moved(spark) as metrics:
        actual = row_multiset(name_join.join_on_bands(left, right))
    assert 0 < metrics["shuffled"] < len(actual) + 5 * len(LEFT + RIGHT)


def test_band_join_returns_same_pairs_when_block_is_split(spark):
    left, right = (
        make_single_block_df(spark, side, 80, banding=1) for side in (LEFT, RIGHT)
    )
    unsplit_df, split_df = (
        name_join.join_on_bands(left, right, limits)
        for limits in (LIGHT, TIGHT_KEY_LIMITS)
    )
    assert row_multiset(split_df) == row_multiset(unsplit_df) != Counter()


def test_segment_join_avoids_shuffling_one_row_per_segment(spark):
    left, right = (make_single_block_df(spark, side, 90) for side in (LEFT, RIGHT))
    with rows_moved(spark) as metrics:
        actual = row_multiset(name_join.join_on_segments(left, right))
    assert actual == expected_pairs_at_threshold(90)
    assert 0 < metrics["shuffled"] < len(actual) + 5 * len(LEFT + RIGHT)


def test_segment_join_finds_all_pairs_in_oversized_block(spark):
    left, right = (make_single_block_df(spark, side, 90) for side in (LEFT, RIGHT))
    limits = name_join.SkewLimits(0, 3)
    assert row_multiset(
        name_join.join_on_segments(left, right, limits)
    ) == expected_pairs_at_threshold(90)


def test_keeps_first_entry_per_score_within_margin_of_best(spark):
    watchlist = RIGHT[::-1]
    rows = [("", 90, name, entry_no) for entry_no, name in enumerate(watchlist)]
    right = made_up.frame(spark, "block floor:int name entry_no:long", rows)
    expected = Counter()
    for name in LEFT:
        scores = [name_score(name, candidate) for candidate in watchlist]
        top_scores = {score for score in scores if score >= max(90, max(scores) - 5)}
        expected.update(
            (name, watchlist[scores.index(score)], score) for score in top_scores
        )
    actual_df = name_join.join_on_segments(
        make_single_block_df(spark, LEFT, 90), right, margin=5
    )
    assert row_multiset(actual_df.drop("block")) == expected
