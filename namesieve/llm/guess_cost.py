"""Password strength estimation: the guesses needed by an attacker who knows common patterns.

The value is split into words, dates, repeats, keyboard walks and brute-force segments. Dynamic
programming finds the minimum-cost segmentation (Wheeler, "zxcvbn: Low-Budget Password
Strength Estimation", 2016). All costs are base-10 logarithms of a number of guesses.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby, pairwise
from math import log10
from typing import NamedTuple

BRUTE_FORCE = "brute_force"
CHARACTER_COST = 1.0
# An attacker must also guess which kind of pattern comes next.
PATTERN_COST = log10(4)

# Passwords and placeholders that are tried first, in descending order of likelihood.
COMMON_PASSWORDS = """
    password secret changeme admin test example default welcome letmein login token root user
    guest pass key api your my here null none true false dummy sample placeholder redacted hidden
    iloveyou monkey dragon master hello shadow sunshine princess football baseball superman
    summer winter spring autumn
""".split()

# US keyboard rows as (unshifted keys, shifted keys, horizontal offset in key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.5),
)
_KEYBOARD_POSITIONS = {
    key: (row, offset + column)
    for row, (*layers, offset) in enumerate(_KEYBOARD_ROWS)
    for keys in layers
    for column, key in enumerate(keys)
}
_ALPHABET_POSITIONS = {chr(base + n): (0, n) for base in b"aA" for n in range(26)}
_NUM_DIRECTIONS = 6

_LEET_TABLE = str.maketrans("@4831!0$57", "aabeiiosst")
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
# Date formats and the number of possible dates in each.
_DATE_PATTERNS = (
    (_YEAR_PATTERN, 200),
    (rf"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})[-./]?[0-9]{{2}}", 2 * 365 * 100),
    (
        rf"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})[-./]?{_YEAR_PATTERN}",
        2 * 365 * 200,
    ),
    (rf"{_YEAR_PATTERN}[-./]?{_MONTH}[-./]?{_DAY}", 365 * 200),
)
_REPEAT_PATTERNS = (r"(.{1,32}?)\1+", r"(.{1,32})\1+")
MAX_WORD_LENGTH = 24


class Segment(NamedTuple):
    """A span of a value, with its pattern kind and guess cost."""

    kind: str
    start: int
    end: int
    cost: float


def rank_words(words: Iterable[str] = ()) -> dict[str, int]:
    """Map each word to its guess rank, with common passwords ranked ahead of `words`."""
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), 1)
    }


class GuessModel:
    """Estimates guess costs using a ranked dictionary from `rank_words`."""

    def __init__(self, ranks: Mapping[str, int]):
        self._ranks = ranks

    def cost(self, value: str) -> float:
        """Return the total cost of the value's minimum-cost segmentation."""
        return sum(segment.cost for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation in linear time. Brute force is preferred on ties."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)
        min_costs, backpointers = [0.0], [None]
        for end in range(1, len(value) + 1):
            candidates = [
                Segment(BRUTE_FORCE, end - 1, end, CHARACTER_COST),
                *segments_by_end.pop(end, ()),
            ]
            backpointers.append(
                min(
                    candidates,
                    key=lambda segment: min_costs[segment.start] + segment.cost,
                )
            )
            min_costs.append(min_costs[backpointers[-1].start] + backpointers[-1].cost)

        best_path, end = [], len(value)
        while end:
            segment = backpointers[end]
            if best_path and segment.kind == best_path[-1].kind == BRUTE_FORCE:
                next_segment = best_path.pop()
                segment = segment._replace(
                    end=next_segment.end, cost=segment.cost + next_segment.cost
                )
            best_path.append(segment)
            end = segment.start
        return best_path[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Return all word, date, repeat and walk matches in the value. Matches may overlap."""
        matches = chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_walks(value),
        )
        return (
            segment._replace(cost=segment.cost + PATTERN_COST) for segment in matches
        )

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches, scored by rank doubled per capital, leet substitution or reversal."""
        lowercased = "".join(character.lower()[0] for character in value)
        for spelling in dict.fromkeys([lowercased, lowercased.translate(_LEET_TABLE)]):
            for start in range(len(value)):
                for end in range(
                    start + 2, min(start + MAX_WORD_LENGTH, len(value)) + 1
                ):
                    word = spelling[start:end]
                    for is_reversed, candidate in enumerate((word, word[::-1])):
                        if rank := self._ranks.get(candidate):
                            num_changes = is_reversed + _changes(value[start:end], word)
                            yield Segment(
                                "word", start, end, log10(rank * 2**num_changes)
                            )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in chain.from_iterable(
            re.finditer(pattern, value) for pattern in _REPEAT_PATTERNS
        ):
            num_repeats = len(match[0]) // len(match[1])
            yield Segment(
                "repeat", *match.span(), self.cost(match[1]) + log10(num_repeats)
            )


def _changes(original: str, word: str) -> int:
    """Count the characters that differ from `word`. All-uppercase counts as one change."""
    return (
        1 if original == word.upper() != word else sum(map(str.__ne__, original, word))
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, num_dates in _DATE_PATTERNS:
        for match in re.finditer(f"(?=({pattern}))", value):
            yield Segment(
                "date",
                *match.span(1),
                log10(num_dates * (1 if match[1].isdigit() else 3)),
            )


def _match_walks(value: str) -> Iterator[Segment]:
    """Yield walks of three or more adjacent keys or letters, scored by start key, length and turns."""
    for layout in (_KEYBOARD_POSITIONS, _ALPHABET_POSITIONS):
        steps = [
            _step_direction(layout.get(a), layout.get(b)) for a, b in pairwise(value)
        ]
        start = 0
        for is_adjacent, run in groupby(steps, bool):
            run = list(run)
            if is_adjacent and len(run) >= 2:
                turns = sum(a != b for a, b in pairwise(run))
                cost = log10(len(layout) * len(run)) + turns * log10(_NUM_DIRECTIONS)
                yield Segment("walk", start, start + len(run) + 1, cost)
            start += len(run)


def _step_direction(a: tuple | None, b: tuple | None) -> tuple | None:
    """Return the direction from key position `a` to `b`, or None if they are not adjacent."""
    if a and b and a != b and abs(b[0] - a[0]) <= 1 and abs(b[1] - a[1]) <= 1:
        return b[0] - a[0], b[1] - a[1]
    return None
