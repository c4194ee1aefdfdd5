"""Screen records against a watchlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    equal_null,
    get,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from namesieve.functions.keys import MATCH_KEYS, match_keys, name_key, nationality_key
from namesieve.functions.scoring import prevent_pushdown, name_score
from namesieve.functions.text import strip
from namesieve.operators.list_search import (
    BROADCAST_ENTRIES,
    BroadcastSearch,
    Floors,
    prepare_search,
)
from namesieve.rules import STANDARD_RULES, MatchRules

MATCH_COLUMNS = (
    "matched_entity_id",
    "matched_entity_name",
    "match_score",
    "category",
    "dob_match",
    "nationality_match",
)


class Screener:
    """Prepares a watchlist once and screens any number of DataFrames against it.

    The watchlist requires `entry_no`, `entity_id`, `entity_name`, `dob`, `nationality` and
    `category`; additional columns are passed through to each pair. Records require `full_name`,
    `dob` and `nationality`, raw or cleansed. A null name on either side never matches.

    Results are the same as comparing every record with every entry. With `approximate`, best
    matches with a name score below 90 are searched for with MinHash LSH, regardless of watchlist
    size. This is faster but misses a few pairs of non-identical names.

    Pass `part_of` when the watchlist is a subset of another screener's. If that screener's
    watchlist was broadcast, this one is broadcast without a size check.
    """

    def __init__(
        self,
        watchlist: DataFrame,
        rules: MatchRules = STANDARD_RULES,
        *,
        broadcast_entries: int = BROADCAST_ENTRIES,
        approximate: bool = False,
        part_of: "Screener | None" = None,
    ):
        self.rules = rules
        entries = (
            watchlist.filter(col("entity_name").isNotNull())
            .withColumns(match_keys("entity_name"))
            .drop("dob", "nationality", "listed_date")
        )
        if part_of and isinstance(part_of._search, BroadcastSearch):
            self._search = BroadcastSearch(entries, approximate)
        else:
            self._search = prepare_search(entries, broadcast_entries, approximate)

    def screen(self, records: DataFrame) -> DataFrame:
        """Add `MATCH_COLUMNS` to every record. Non-hits get nulls, a score of 0 and false flags."""
        passthrough_cols = [
            column for column in records.columns if column not in MATCH_COLUMNS
        ]
        return self.match(records).select(*passthrough_cols, *match_columns())

    def hits(self, records: DataFrame) -> DataFrame:
        """Return the output of `match`, filtered to hits."""
        return self.match(records).filter(col("match").isNotNull())

    def match(self, records: DataFrame, min_score: int | None = None) -> DataFrame:
        """Add the match keys and a `match` struct holding each record's best pair.

        `match` is null unless that pair scores at least `min_score` (default: the threshold).
        """
        min_score = max(1, self.rules.threshold if min_score is None else min_score)
        return self._best(self.with_contenders(records, min_score), min_score)

    def closest(self, records: DataFrame) -> DataFrame:
        """Like `match`, but accept the best pair at any score above 0."""
        return self._best(
            self._search.with_closest(with_match_keys(records), self.rules), 1
        )

    def with_contenders(self, records: DataFrame, min_score: int) -> DataFrame:
        """Add the match keys and `contenders`, the candidates for each record's best match."""
        score_floors = Floors.of(self.rules, min_score)
        return self._search.with_contenders(with_match_keys(records), score_floors)

    def pairs(self, records: DataFrame, min_score: int | None = None) -> DataFrame:
        """Return a row with a `pair` struct per record-entry pair scoring at least `min_score`."""
        return self.pairs_of_keyed(with_match_keys(records), min_score).drop(
            *MATCH_KEYS
        )

    def pairs_of_keyed(
        self, keyed_records: DataFrame, min_score: int | None = None
    ) -> DataFrame:
        """Like `pairs`, for rows that already have their match keys."""
        min_score = self.rules.threshold if min_score is None else min_score
        return (
            self._search.with_candidate(keyed_records, Floors.of(self.rules, min_score))
            .withColumn("pair", score_candidate(col("candidate"), self.rules))
            .filter(col("pair.pair_score") >= min_score)
            .drop("candidate")
        )

    def close(self) -> None:
        """Release the prepared watchlist. Unmaterialized results can no longer be computed."""
        self._search.release()

    def _best(self, records: DataFrame, min_score: int) -> DataFrame:
        # A separate projection uses codegen; inside `prevent_pushdown` it would be interpreted.
        matched = records.withColumn(
            "match", select_best_candidate(self.rules, min_score)
        )
        return matched.withColumn("match", prevent_pushdown(col("match"))).drop(
            "contenders"
        )


def with_match_keys(records: DataFrame) -> DataFrame:
    """Add the normalized name, birth date and nationality keys used for matching."""
    return records.withColumns(match_keys("full_name"))


def score_candidate(candidate: Column, rules: MatchRules) -> Column:
    """Build a *pair* by adding `dob_match`, `nationality_match` and `pair_score` to a candidate."""
    flags = {
        "dob_match": equal_null("dob_key", candidate["dob_key"]),
        "nationality_match": equal_null(
            "nationality_key", candidate["nationality_key"]
        ),
    }
    pair = candidate.withField(
        "pair_score", rules.pair_score(candidate["name_score"], **flags)
    )
    for name, flag in flags.items():
        pair = pair.withField(name, flag)
    return pair


def pair_sort_key(pair: Column) -> Column:
    """Return a key that sorts pairs best first: by descending pair score, then by `entry_no`."""
    return struct(
        (-pair["pair_score"]).alias("score"), pair["entry_no"].alias("entry_no")
    )


def best_pair() -> Column:
    """Return an aggregate expression that selects the best `pair`, aliased as `match`."""
    return min_by("pair", pair_sort_key(col("pair"))).alias("match")


def select_best_candidate(rules: MatchRules, min_score: int) -> Column:
    """Return the best pair in `contenders` under `rules`, or null if none reaches `min_score`."""
    scored = transform(
        "contenders", lambda candidate: score_candidate(candidate, rules)
    )
    eligible = F.filter(scored, lambda pair: pair["pair_score"] >= min_score)
    ranked = transform(
        eligible, lambda pair: struct(pair_sort_key(pair), pair.alias("pair"))
    )
    # Higher-order functions are interpreted, so only rank records with multiple candidates.
    first_pair = score_candidate(get("contenders", 0), rules)
    best = when(array_size("contenders") > 1, array_min(ranked)["pair"])
    return best.when(first_pair["pair_score"] >= min_score, first_pair)


def match_score(match_col: str = "match") -> Column:
    """Return the pair score of a match, or 0 if there is no match."""
    return coalesce(f"{match_col}.pair_score", lit(0)).alias("match_score")


def match_columns() -> list[Column]:
    """Flatten the `match` struct into `MATCH_COLUMNS`."""
    return [
        col("match.entity_id").alias("matched_entity_id"),
        col("match.entity_name").alias("matched_entity_name"),
        match_score(),
        col("match.category"),
        coalesce("match.dob_match", lit(False)).alias("dob_match"),
        coalesce("match.nationality_match", lit(False)).alias("nationality_match"),
    ]


def filter_matched_records(screened: DataFrame) -> DataFrame:
    """Return the screened records that have a matched entity."""
    return screened.filter(col("matched_entity_id").isNotNull())


def score_given_pairs(
    pairs: DataFrame, rules: MatchRules = STANDARD_RULES
) -> DataFrame:
    """Add `name_score`, `dob_match`, `nationality_match` and `pair_score` to existing pairs.

    Each row's `full_name`, `dob` and `nationality` are compared with its `entity_name`,
    `entity_dob` and `entity_nationality`. Birth dates and nationalities use null-safe equality.
    A null name gives a null score.
    """
    comparisons = {
        "name_score": prevent_pushdown(
            name_score(name_key("full_name"), name_key("entity_name"))
        ),
        "dob_match": equal_null(strip("dob"), strip("entity_dob")),
        "nationality_match": equal_null(
            nationality_key("nationality"), nationality_key("entity_nationality")
        ),
    }
    pair_score = rules.pair_score(*map(col, comparisons))
    return pairs.withColumns(comparisons).withColumn("pair_score", pair_score)
