"""Brute-force reference matcher that compares every record with every watchlist entry."""

from collections import namedtuple
from functools import cache

import regex

from namesieve import MatchRules

Pair = namedtuple("Pair", "entry_no name_score pair_score dob_match nationality_match")


@cache
def name_key(name):
    cleaned = "".join(char for char in name.lower() if not 0x80 <= ord(char) <= 0xFF)
    return " ".join(sorted(regex.findall(r"[\p{L}\p{N}_]+", cleaned)))


@cache
def name_score(a, b):
    if a == b:
        return 100
    prev_row = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[-1], prev_row[j + 1]))
        prev_row = row
    total_length = len(a) + len(b)
    return round(100 * (1 - (total_length - 2 * prev_row[-1]) / total_length))


def _normalize_attributes(dob, nationality):
    return dob and dob.strip(), nationality and nationality.strip().upper()


def pairs(person, watchlist, rules=MatchRules()):
    """Score a (name, birth date, nationality) tuple against each watchlist row."""
    name, *person_attrs = person
    for entry_no, _, entity_name, *entry_attrs, _, _ in watchlist:
        if name is None or entity_name is None:
            continue
        score = name_score(name_key(name), name_key(entity_name))
        flags = [
            a == b
            for a, b in zip(
                _normalize_attributes(*person_attrs),
                _normalize_attributes(*entry_attrs),
                strict=True,
            )
        ]
        has_attr_match = (flags[0] and rules.match_on_dob) or (
            flags[1] and rules.match_on_nationality
        )
        boost = 5 if has_attr_match and score >= rules.threshold - 15 else 0
        yield Pair(entry_no, score, min(100, score + boost), *flags)


def best(person, watchlist, rules=MatchRules(), min_score=None):
    """Return the highest-scoring eligible pair, or None. Ties go to the lowest entry number."""
    min_score = max(1, min_score or rules.threshold)
    eligible = [
        pair for pair in pairs(person, watchlist, rules) if pair.pair_score >= min_score
    ]
    return min(
        eligible, key=lambda pair: (-pair.pair_score, pair.entry_no), default=None
    )
