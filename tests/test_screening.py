"""Test the matching rules with both the broadcast and shuffle join strategies for the watchlist.

All person records are test data, either synthesized here or taken from `test_sample_book`.
"""

import random
import unicodedata
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col

from namesieve import MatchRules, Screener
from namesieve.operators import list_search
from namesieve.operators.second_look import find_accent_sensitive_records
from namesieve.plans import batch, matching, matching_sql
from tests import brute_force, made_up
from tests.made_up import ENTRY_COLUMNS, PERSON_COLUMNS, make_watchlist_rows
from tests.support import (
    assert_same_rows,
    row_multiset,
    get_final_plan,
    collect_rows,
    run_sql,
)

NO_MATCH = (None, 0, False, False)
WATCHLIST = make_watchlist_rows(
    [
        ("tora lind", "1970-01-01", "AA"),
        ("abcdefghxy", "1971-01-01", "BB"),
        ("Ulla Brevik", "1972-01-01", "CC"),
        ("Ulla Brevik", "1972-01-01", "CC"),
        ("maret solvber", "1973-01-01", "DD"),
        ("maret solvberg", "1974-01-01", "EE"),
        ("...", "1975-01-01", "FF"),
        ("klmnopqrxy", None, "GG"),
        (None, "1976-01-01", "HH"),
        ("None", "1977-01-01", "II"),
    ]
)
CASES = {
    "the name alone can hit": (("Lind, Tora", "x", "x"), ("E1", 100, False, False)),
    "birth date lifts 80 to 85": (
        ("abcdefghij", " 1971-01-01", "x"),
        ("E2", 85, True, False),
    ),
    "so does nationality": (("abcdefghij", "x", "bb\t"), ("E2", 85, False, True)),
    "both add only five": (("abcdefghij", "1971-01-01", "BB"), ("E2", 85, True, True)),
    "a near miss shows nothing": (("abcdefghij", "x", "x"), NO_MATCH),
    "the earlier of equal entries wins": (
        ("Ulla Brevik", "x", "x"),
        ("E3", 100, False, False),
    ),
    "ties count after the cap": (
        ("maret solvberg", "1973-01-01", "x"),
        ("E5", 100, True, False),
    ),
    "empty keys are equal": (("---", "x", "x"), ("E7", 100, False, False)),
    "two nulls agree": (("klmnopqrst", None, "x"), ("E8", 85, True, False)),
    "null and blank do not": (("klmnopqrst", "", "x"), NO_MATCH),
    "a null name matches nothing": ((None, "1976-01-01", "HH"), NO_MATCH),
}

_rng = random.Random(7)
EDGE_CASE_PEOPLE = [made_up.generate_edge_case_person(_rng) for _ in range(250)]
EDGE_CASE_WATCHLIST = _rng.sample(
    make_watchlist_rows(made_up.generate_edge_case_person(_rng) for _ in range(30)), 30
)


@pytest.fixture(
    params=[list_search.BROADCAST_ENTRIES, 0], ids=["broadcast", "shuffled"]
)
def screener_of(request, spark):
    def build_screener(entries, rules=MatchRules()):
        watchlist_df = made_up.frame(spark, ENTRY_COLUMNS, entries)
        return Screener(watchlist_df, rules, broadcast_entries=request.param)

    return build_screener


@pytest.fixture
def people(spark):
    return partial(made_up.frame, spark, PERSON_COLUMNS)


def pair_fields(struct_col):
    return [f"{struct_col}.{field}" for field in brute_force.Pair._fields]


def count_best_matches(**kwargs):
    matches = (
        (person, brute_force.best(person, EDGE_CASE_WATCHLIST, **kwargs))
        for person in EDGE_CASE_PEOPLE
    )
    return Counter((*person, *(pair or [None] * 5)) for person, pair in matches)


def test_matching_rules(screener_of, people):
    screened_df = screener_of(WATCHLIST).screen(
        people([person for person, _ in CASES.values()])
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(screened_df.drop("matched_entity_name", "category"))
    }
    assert {
        rule: (person, actual[person]) for rule, (person, _) in CASES.items()
    } == CASES


@pytest.mark.parametrize(
    ("name", "listed", "threshold", "score"),
    [
        ("Elena Petrova", "Elena Petrova", 85, 100),
        ("Elena Petrov", "Elena Petrova", 85, 100),
        ("Elena P", "Elena Petrova", 50, 75),
        ("Elena P", "Elena Petrova", 95, 0),
        ("David Lee Chang", "Elena Petrova", 85, 0),
        ("John Michael Smith", "John Michael Smith Jr", 85, 97),
        ("Ahmed Hassan Rashid", "Ahmad Hassan Al-Rashid", 85, 93),
        ("Omar Abdullahi", "Omar Hassan Abdullahi", 85, 85),
        ("Viktor Petrov", "Viktor Petrov Ivanov", 85, 0),
        ("Raj Patel", "Raj Kumar Patel", 85, 0),
    ],
)
def test_scores_when_dob_and_nationality_match(
    spark, people, name, listed, threshold, score
):
    watchlist_df = made_up.frame(
        spark, ENTRY_COLUMNS, make_watchlist_rows([(listed, "1982-05-18", "AA")])
    )
    customer_df = people([(name, "1982-05-18", "AA")])
    assert (
        Screener(watchlist_df, MatchRules(threshold))
        .screen(customer_df)
        .first()
        .match_score
        == score
    )


@pytest.mark.parametrize(
    "rules",
    [
        *map(MatchRules, [0, 60, 85, 95, 100, 101]),
        MatchRules(85, match_on_dob=False),
        MatchRules(95, match_on_nationality=False),
        MatchRules(90, match_on_dob=False, match_on_nationality=False),
    ],
    ids=str,
)
def test_matches_equal_brute_force_results(screener_of, people, rules):
    matches_df = screener_of(EDGE_CASE_WATCHLIST, rules).match(people(EDGE_CASE_PEOPLE))
    assert row_multiset(
        matches_df.select(*PERSON_COLUMNS.split(), *pair_fields("match"))
    ) == count_best_matches(rules=rules)


@pytest.mark.parametrize("rules", [MatchRules(85), MatchRules(50)], ids=str)
def test_closest_ignores_threshold(screener_of, people, rules):
    matches_df = screener_of(EDGE_CASE_WATCHLIST, rules).closest(
        people(EDGE_CASE_PEOPLE)
    )
    expected = count_best_matches(rules=rules, min_score=1)
    assert (
        row_multiset(matches_df.select(*PERSON_COLUMNS.split(), *pair_fields("match")))
        == expected
    )


def test_ranking_runs_only_with_multiple_candidates(screener_of, people):
    entries = [
        ("abcdefghxy", "1", "AA"),
        ("abcdefghxz", "2", "BB"),
        ("klm", None, None),
    ]
    expected = [
        ("abcdefghij", "2", "x", 2, 85),
        ("abcdefghij", "x", "x", 1, 80),
        *[("klmn", None, "x", 3, 91)] * 2,
        *[(name, None, None, None, None) for name in ("q", "", None)],
    ]
    matches_df = screener_of(make_watchlist_rows(entries)).closest(
        people([row[:3] for row in expected])
    )
    actual_df = matches_df.select(
        *PERSON_COLUMNS.split(), "match.entry_no", "match.pair_score"
    )
    assert row_multiset(actual_df) == Counter(expected)
    (ranking_node,) = (
        node for node in get_final_plan(actual_df).splitlines() if "array_min" in node
    )
    assert "Project" in ranking_node and "CASE WHEN (size(" in ranking_node


def test_returns_all_pairs_without_duplicates(screener_of, people):
    pairs_df = screener_of(EDGE_CASE_WATCHLIST).pairs(people(EDGE_CASE_PEOPLE), 70)
    assert row_multiset(
        pairs_df.select(*PERSON_COLUMNS.split(), *pair_fields("pair"))
    ) == Counter(
        (*person, *pair)
        for person in EDGE_CASE_PEOPLE
        for pair in brute_force.pairs(person, EDGE_CASE_WATCHLIST)
        if pair.pair_score >= 70
    )


def test_prunes_candidates_for_high_frequency_watchlist_name(screener_of, people):
    entries = make_watchlist_rows(
        ("Tora Lind", f"day {n}", f"C{n % 50}") for n in range(3000)
    )
    candidates_df = screener_of(entries).with_contenders(
        people([("Tora Lind", "day 99", "C7")]), 85
    )
    assert sorted(entry.entry_no for entry in candidates_df.first().contenders) == [
        1,
        8,
        100,
    ]


def test_watchlist_over_byte_limit_is_not_broadcast(spark, monkeypatch):
    entries_df = made_up.frame(spark, "entry_no:long name_key", [(1, "x" * 2000)])
    monkeypatch.setattr(list_search, "BROADCAST_BYTES", 1000)
    assert isinstance(
        list_search.prepare_search(entries_df), list_search.ShuffledSearch
    )


def test_extended_watchlist_shuffle_join_matches_reference_sql(spark, medium_dir):
    hits_df = matching.screen_extended_watchlist(spark, medium_dir, broadcast_entries=0)
    assert_same_rows(
        hits_df.toArrow(), run_sql(medium_dir, matching_sql.SCREEN_EXTENDED_WATCHLIST)
    )


def test_screening_avoids_shuffle_and_allows_predicate_pushdown(spark, small_dir):
    predicate = (col("source_system") == "credit_card") & (col("customer_id") > "CC")
    screened_df = batch.screen_customers(spark, small_dir).filter(
        predicate & (col("match_score") > 0)
    )
    plan = get_final_plan(screened_df.select("match_score"))
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
    assert "GreaterThan(customer_id,CC)" in plan and "address" not in plan


def test_accent_folding_reports_exactly_the_changed_results(spark, people):
    def strip_accents(name):
        decomposed = unicodedata.normalize("NFKD", name or "")
        return name and "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )

    def get_best_match(person, entries):
        pair = brute_force.best(person, entries)
        return (pair.entry_no, pair.pair_score) if pair else (None, 0)

    folded_watchlist = [
        (*entry[:2], strip_accents(entry[2]), *entry[3:])
        for entry in EDGE_CASE_WATCHLIST
    ]
    results = [
        (
            person,
            get_best_match(person, EDGE_CASE_WATCHLIST),
            get_best_match((strip_accents(person[0]), *person[1:]), folded_watchlist),
        )
        for person in EDGE_CASE_PEOPLE
    ]
    expected = Counter(
        (*person, *old, *new) for person, old, new in results if old != new
    )
    changed_df = find_accent_sensitive_records(
        people(EDGE_CASE_PEOPLE),
        made_up.frame(spark, ENTRY_COLUMNS, EDGE_CASE_WATCHLIST),
    )
    assert expected and row_multiset(changed_df) == expected
