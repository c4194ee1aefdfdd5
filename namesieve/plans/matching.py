"""Jobs for match diagnostics, alternative screening strategies and parameter tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from namesieve.functions import keys
from namesieve.functions.keys import IDENTITY_COLUMNS, MATCH_KEYS
from namesieve.operators import cross_script, second_look, tuning
from namesieve.operators.ingest import RECORD_COLUMNS
from namesieve.operators.keyed import union_all
from namesieve.operators.list_search import BROADCAST_ENTRIES
from namesieve.operators.screening import Screener, match_columns, match_score
from namesieve.operators.verdicts import filter_decided_reviews
from namesieve.plans.inputs import (
    read_customers,
    read_feeds,
    read_reviews,
    read_scored_reviews,
    load_screening_inputs,
)
from namesieve.rules import MatchRules
from namesieve.sources.tables import read_table, repartition_small_table

STRICT_RULES = MatchRules(threshold=95)
SWEEP_THRESHOLDS = range(70, 101, 5)
PRECISION_THRESHOLDS = range(50, 101)

_SCORES = ("name_score", "dob_match", "nationality_match", "pair_score")


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized match keys for customer records and watchlist entries."""

    def select_match_keys(
        df: DataFrame, origin: str, id_col: str, name_col: str
    ) -> DataFrame:
        return df.withColumns(keys.match_keys(name_col)).select(
            lit(origin).alias("origin"), col(id_col).alias("record_id"), *MATCH_KEYS
        )

    feeds = read_feeds(spark, data_dir)
    customer_keys = [
        select_match_keys(feed, name, "customer_id", "full_name")
        for name, feed in feeds.items()
    ]
    watchlist = read_table(spark, data_dir, "watchlist")
    return union_all(
        [
            *customer_keys,
            select_match_keys(watchlist, "watchlist", "entity_id", "entity_name"),
        ]
    )


def score_given_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name score, match flags and boosted score for each analyst-reviewed pair."""
    return read_scored_reviews(spark, data_dir).select("review_id", *_SCORES)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all pairs that meet the minimum score for a boost, as an audit trail for the report."""
    screener, customers = load_screening_inputs(spark, data_dir)
    pairs = screener.pairs(customers.select(*RECORD_COLUMNS), screener.rules.boost_gate)
    return pairs.select(
        *RECORD_COLUMNS,
        *(f"pair.{name}" for name in ("entry_no", "entity_id", *_SCORES)),
    )


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each identity's best match regardless of threshold, as evidence for clearing it."""
    screener, customers = load_screening_inputs(spark, data_dir)
    # Repartition explicitly: AQE coalesces partitions by size, which understates their compute cost.
    identity_counts = customers.groupBy(*IDENTITY_COLUMNS).agg(
        F.count("*").alias("record_count")
    )
    identities = identity_counts.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *IDENTITY_COLUMNS
    )
    best_match_cols = [
        "match.entry_no",
        "match.entity_id",
        match_score().alias("best_score"),
    ]
    return screener.closest(identities).select(
        *IDENTITY_COLUMNS, "record_count", *best_match_cols
    )


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleared records that scored just below the threshold; the report shows them as 0."""
    screener, customers = load_screening_inputs(spark, data_dir)
    return (
        screener.match(customers, screener.rules.boost_gate)
        .filter(col("match.pair_score") < screener.rules.threshold)
        .select(
            *RECORD_COLUMNS,
            "match.entry_no",
            "match.entity_id",
            "match.entity_name",
            match_score().alias("best_score"),
            "match.dob_match",
            "match.nationality_match",
        )
    )


def top_candidates(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the top `count` candidate entities per identity with a hit, for analyst review."""
    screener, customers = load_screening_inputs(spark, data_dir)
    return second_look.get_top_candidates(screener, customers, count)


def screen_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each category separately, so a higher score elsewhere cannot mask a sanctions hit."""
    screener, customers = load_screening_inputs(spark, data_dir)
    return second_look.find_hits_per_category(screener, customers).select(
        *RECORD_COLUMNS,
        "list_category",
        "match.entry_no",
        "match.entity_id",
        match_score(),
    )


def screen_extended_watchlist(
    spark: SparkSession, data_dir: str, broadcast_entries: int = BROADCAST_ENTRIES
) -> DataFrame:
    """Find all hits against the large extended watchlist at a strict threshold."""
    entries = read_table(spark, data_dir, "extended_watchlist")
    screener = Screener(entries, STRICT_RULES, broadcast_entries=broadcast_entries)
    hits = screener.hits(read_customers(spark, data_dir))
    return hits.select(*RECORD_COLUMNS, "match.entry_no", *match_columns())


def approx_screening(
    spark: SparkSession, data_dir: str, broadcast_entries: int = BROADCAST_ENTRIES
) -> DataFrame:
    """Pre-screen each identity against the extended watchlist, allowing a few false negatives.

    Every returned hit is verified with its exact score, and identical names are never missed.
    Candidates come from MinHash LSH banding, and results are the same whether the watchlist is
    broadcast or joined.
    """
    entries = read_table(spark, data_dir, "extended_watchlist")
    screener = Screener(entries, broadcast_entries=broadcast_entries, approximate=True)
    hits = screener.hits(read_customers(spark, data_dir))
    return hits.select(
        *IDENTITY_COLUMNS, "match.entry_no", "match.entity_id", match_score()
    ).distinct()


def screen_accent_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose result changes when accented characters are folded instead of dropped."""
    records = read_customers(spark, data_dir).select(*RECORD_COLUMNS)
    return second_look.find_accent_sensitive_records(
        records, read_table(spark, data_dir, "watchlist")
    )


def screen_repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose result changes when dates of birth are normalized to ISO format."""
    records = read_customers(spark, data_dir).select(*RECORD_COLUMNS)
    return second_look.find_date_sensitive_records(
        records, read_table(spark, data_dir, "watchlist")
    )


def screen_partial_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleared records that differ from an entry only by missing or extra name tokens."""
    screener, customers = load_screening_inputs(spark, data_dir)
    watchlist = read_table(spark, data_dir, "watchlist")
    pairs = second_look.find_partial_name_pairs(
        customers.select(*RECORD_COLUMNS), watchlist
    )
    return screener.match(pairs).filter(col("match").isNull()).select(pairs.columns)


def screen_across_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match Cyrillic, Greek or ideographic names to their transliterations in other scripts."""
    records = read_customers(spark, data_dir).select(*RECORD_COLUMNS)
    return cross_script.screen_across_scripts(
        records, read_table(spark, data_dir, "watchlist")
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each core watchlist entry has a match in the extended watchlist."""
    extended_watchlist = repartition_small_table(
        read_table(spark, data_dir, "extended_watchlist")
    )
    return second_look.compute_list_coverage(
        read_table(spark, data_dir, "watchlist"), extended_watchlist
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count hits per feed at each threshold to estimate the review workload."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return tuning.sweep_thresholds(
        read_customers(spark, data_dir), watchlist, thresholds
    )


def boost_switch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the date-of-birth and nationality boosts each affect the hits."""
    return tuning.measure_boost_impact(*load_screening_inputs(spark, data_dir))


def threshold_precision(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = PRECISION_THRESHOLDS
) -> DataFrame:
    """Measure precision and recall at each threshold against analyst verdicts."""
    return tuning.evaluate_thresholds(
        filter_decided_reviews(read_reviews(spark, data_dir)), thresholds
    )
