"""Secondary screening checks that go beyond a record's single best match."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_max,
    coalesce,
    col,
    equal_null,
    inline,
    least,
    length,
    lit,
    min_by,
    row_number,
    size,
    struct,
    transform,
    upper,
    when,
)

from namesieve.functions.dates import repaired_date
from namesieve.functions.keys import IDENTITY_COLUMNS, key_tokens, name_key
from namesieve.functions.scoring import prevent_pushdown
from namesieve.functions.text import empty_to_null, fold_accents, strip
from namesieve.operators.keyed import lookup
from namesieve.operators.screening import (
    Screener,
    best_pair,
    match_score,
    pair_sort_key,
)
from namesieve.rules import STANDARD_RULES, MatchRules

UNKNOWN_CATEGORY = "UNKNOWN"


def _get_distinct_hit_identities(screener: Screener, records: DataFrame) -> DataFrame:
    """Deduplicate hit identities, so pairs are generated only for hits and once per identity."""
    return screener.hits(records).select(*IDENTITY_COLUMNS).distinct()


def get_top_candidates(
    screener: Screener, records: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` entities scoring at least the boost gate for each distinct hit identity.

    An entity with multiple aliases is represented by its best-scoring alias.
    """
    entity_matches = (
        screener.pairs(
            _get_distinct_hit_identities(screener, records), screener.rules.boost_gate
        )
        .groupBy(*IDENTITY_COLUMNS, "pair.entity_id")
        .agg(best_pair())
    )
    # Spark limits each identity to `top_n` rows before the shuffle for this window.
    rank = row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy(pair_sort_key(col("match")))
    )
    return (
        entity_matches.withColumn("candidate_rank", rank)
        .filter(col("candidate_rank") <= top_n)
        .select(
            *IDENTITY_COLUMNS,
            "candidate_rank",
            "match.entry_no",
            "entity_id",
            "match.pair_score",
        )
    )


def find_hits_per_category(screener: Screener, records: DataFrame) -> DataFrame:
    """Return one row with the best `match` per record and `list_category` in which it has a hit."""
    category = coalesce(
        empty_to_null(upper(strip("pair.category"))), lit(UNKNOWN_CATEGORY)
    )
    best_matches = (
        screener.pairs(_get_distinct_hit_identities(screener, records))
        .groupBy(*IDENTITY_COLUMNS, category.alias("list_category"))
        .agg(best_pair())
    )
    return lookup(records, best_matches, IDENTITY_COLUMNS, "inner")


def find_accent_sensitive_records(
    records: DataFrame, watchlist: DataFrame, rules: MatchRules = STANDARD_RULES
) -> DataFrame:
    """Return records whose matched entry or score changes if accents are folded, not removed."""
    folded_watchlist = watchlist.withColumn(
        "entity_name", prevent_pushdown(fold_accents("entity_name"))
    )
    baseline = _with_screening_outcome(records, Screener(watchlist, rules), "plain")
    folded_name = fold_accents("full_name")
    outcomes = _with_screening_outcome(
        baseline, Screener(folded_watchlist, rules), "folded", full_name=folded_name
    )
    return _diff_outcomes(outcomes, "folded", ["entry_no", "score"])


def find_date_sensitive_records(
    records: DataFrame, watchlist: DataFrame, rules: MatchRules = STANDARD_RULES
) -> DataFrame:
    """Return records whose entry, score or `dob_match` changes if birth dates are normalized."""
    repaired_dob = repaired_date("dob")
    baseline = _with_screening_outcome(records, Screener(watchlist, rules), "plain")
    screener = Screener(watchlist.withColumn("dob", repaired_dob), rules)
    outcomes = _with_screening_outcome(baseline, screener, "repaired", dob=repaired_dob)
    return _diff_outcomes(outcomes, "repaired", ["entry_no", "score", "dob_match"])


def _with_screening_outcome(
    records: DataFrame, screener: Screener, run: str, **overrides: Column
) -> DataFrame:
    """Add the screening outcome as a struct named `run`, applying `overrides` for matching only."""
    dob_match = coalesce("match.dob_match", lit(False)).alias("dob_match")
    outcome = struct("match.entry_no", match_score().alias("score"), dob_match)
    screened = screener.match(records.withColumns({"record": struct("*"), **overrides}))
    return screened.select("record.*", outcome.alias(run))


def _diff_outcomes(outcomes: DataFrame, run: str, fields: list[str]) -> DataFrame:
    """Return rows where any of `fields` differs between `plain` and `run`, with both values."""
    runs = ("plain", run)
    all_equal = least(
        *(equal_null(f"plain.{field}", f"{run}.{field}") for field in fields)
    )
    flattened_cols = {
        f"{name}_{field}": col(name)[field] for name in runs for field in fields
    }
    return outcomes.filter(~all_equal).withColumns(flattened_cols).drop(*runs)


def find_partial_name_pairs(records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find pairs with the same birth date where one name's tokens are a subset of the other's.

    Both names need at least two tokens. The shorter name's longest token must appear in both, so
    joining on birth date and that token produces each pair exactly once and avoids spurious
    candidates from common particles such as 'al'.
    """
    entries = watchlist.select("entry_no", "entity_id", "entity_name", "dob")
    entry_keys = _explode_word_keys(
        entries, "entity_name", "listed_words", shorter="entry", longer="record"
    )
    record_keys = _explode_word_keys(
        records, "full_name", "words", shorter="record", longer="entry"
    )
    record_token_count = size("words")
    entry_token_count = size("listed_words")
    shared_token_count = size(array_intersect("words", "listed_words"))
    return (
        record_keys.join(entry_keys.drop("dob"), ["birth_date", "shorter", "word"])
        .filter(
            col("shorter")
            == when(record_token_count <= entry_token_count, "record").otherwise(
                "entry"
            )
        )
        .filter(shared_token_count == least(record_token_count, entry_token_count))
        .select(
            *records.columns,
            "entry_no",
            "entity_id",
            "entity_name",
            shared_token_count.alias("shared_tokens"),
            F.abs(record_token_count - entry_token_count).alias("extra_tokens"),
        )
    )


def _explode_word_keys(
    df: DataFrame, name: str, tokens_col: str, shorter: str, longer: str
) -> DataFrame:
    """Explode a name into join keys: its longest token tagged `shorter`, every token `longer`."""

    def build_join_key(side: str, token: Column) -> Column:
        return struct(lit(side).alias("shorter"), token.alias("word"))

    by_length = transform(
        tokens_col, lambda token: struct(length(token), token.alias("word"))
    )
    token_keys = transform(tokens_col, lambda token: build_join_key(longer, token))
    join_keys = array_append(
        token_keys, build_join_key(shorter, array_max(by_length)["word"])
    )
    return (
        df.withColumn("birth_date", strip("dob"))
        .filter(col("birth_date") != "")
        .withColumn(tokens_col, prevent_pushdown(key_tokens(name_key(name))))
        .filter(size(tokens_col) >= 2)
        .select("*", inline(join_keys))
    )


def compute_list_coverage(
    core_list: DataFrame, extended_list: DataFrame, rules: MatchRules = STANDARD_RULES
) -> DataFrame:
    """Return each entry of `core_list` with its best hit, if any, in the larger `extended_list`.

    Scores are symmetric, so the larger list is screened against the smaller one.
    """
    extended_records = extended_list.select(
        col("entry_no").alias("extended_entry_no"),
        col("entity_id").alias("extended_entity_id"),
        col("entity_name").alias("full_name"),
        "dob",
        "nationality",
    )
    match = struct("extended_entry_no", "extended_entity_id", "pair.pair_score")
    sort_key = struct(-col("pair.pair_score"), "extended_entry_no")
    pairs = Screener(core_list, rules).pairs(extended_records)
    best_matches = pairs.groupBy("pair.entry_no").agg(
        min_by(match, sort_key).alias("match")
    )
    return core_list.join(best_matches, "entry_no", "left").select(
        "entry_no",
        "entity_id",
        col("match").isNotNull().alias("covered"),
        "match.extended_entry_no",
        "match.extended_entity_id",
        match_score(),
    )
