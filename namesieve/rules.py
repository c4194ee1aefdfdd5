"""Match rules that determine hits from a name score and supporting attributes."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import least, lit, when

HIT = "HIT"
NO_HIT = "NO HIT"

MAX_SCORE = 100
# Points added to the name score, at most once, when the date of birth or nationality matches.
BOOST = 5
# Maximum number of points a name score can be below the threshold and still qualify for the boost.
BOOST_MARGIN = 15


@dataclass(frozen=True)
class MatchRules:
    """The minimum pair score for a hit and the attributes that can trigger the score boost."""

    threshold: int = 85
    match_on_dob: bool = True
    match_on_nationality: bool = True

    @property
    def boost_gate(self) -> int:
        """The minimum name score that qualifies for the boost."""
        return self.threshold - BOOST_MARGIN

    def pair_score(
        self, name_score: Column, dob_match: Column, nationality_match: Column
    ) -> Column:
        """Return the name score, boosted if it qualifies and an enabled attribute matches."""
        attribute_match = dob_match & self.match_on_dob
        attribute_match |= nationality_match & self.match_on_nationality
        boosted_score = least(name_score + BOOST, lit(MAX_SCORE))
        return when(
            attribute_match & (name_score >= self.boost_gate), boosted_score
        ).otherwise(name_score)

    def lowest_name_score(self, pair_score: int) -> int:
        """Return the minimum name score that can reach `pair_score`, allowing for the boost."""
        if not (self.match_on_dob or self.match_on_nationality):
            return pair_score
        return min(pair_score, max(pair_score - BOOST, self.boost_gate, 0))


STANDARD_RULES = MatchRules()
