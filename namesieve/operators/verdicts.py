"""Apply analyst verdicts to screening hits and mine spelling variants from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    count_if,
    get,
    least,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS, key_tokens, name_key
from namesieve.functions.scoring import prevent_pushdown
from namesieve.operators.keyed import get_latest_per_key, lookup
from namesieve.operators.screening import Screener
from namesieve.sources.storage import materialize

TRUE_MATCH = "TRUE_MATCH"
FALSE_POSITIVE = "FALSE_POSITIVE"


def filter_decided_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to true-match and false-positive reviews, and add a boolean `is_match` column."""
    decided = reviews.filter(col("verdict").isin(TRUE_MATCH, FALSE_POSITIVE))
    return decided.withColumn("is_match", col("verdict") == TRUE_MATCH)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest decided review for each customer-entity pair."""
    decided = filter_decided_reviews(reviews).filter(col("customer_id").isNotNull())
    keys = [*CUSTOMER_KEY_COLUMNS, "entity_id"]
    order_by = ["reviewed_at", "review_id"]
    return get_latest_per_key(
        decided.select(*keys, *order_by, "is_match"), keys, order_by
    )


def with_disposition(hits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `disposition` ('confirmed', 'suppressed' or 'open') and the `review_id` that set it.

    A verdict applies only to the reviewed entity, so a hit on a different entity stays open.
    """
    verdicts = get_latest_verdicts(reviews).withColumnRenamed(
        "entity_id", "matched_entity_id"
    )
    is_match = col("is_match")
    disposition = (
        when(is_match, "confirmed").when(~is_match, "suppressed").otherwise("open")
    )
    return lookup(hits, verdicts, [*CUSTOMER_KEY_COLUMNS, "matched_entity_id"]).select(
        *hits.columns, disposition.alias("disposition"), "review_id"
    )


def find_missed_true_matches(
    screener: Screener, customers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return confirmed pairs whose customer is in `customers` but has no hit on the entity.

    `finding` is 'other_entity' if any of the customer's records hits another entity, else 'no_hit'.
    Only customers with a confirmed match are screened.
    """
    confirmed = materialize(
        get_latest_verdicts(reviews).filter("is_match"), "confirmed"
    )
    records = lookup(customers, confirmed, CUSTOMER_KEY_COLUMNS, "left_semi")
    match_results = (
        screener.match(records)
        .select(*CUSTOMER_KEY_COLUMNS, "match.entity_id")
        .distinct()
    )
    match_results = materialize(match_results, "outcomes")
    finding = when(count("entity_id") > 0, "other_entity").otherwise("no_hit")
    findings = match_results.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        finding.alias("finding")
    )
    missed = confirmed.join(
        match_results, [*CUSTOMER_KEY_COLUMNS, "entity_id"], "left_anti"
    )
    return lookup(missed, findings, CUSTOMER_KEY_COLUMNS, "inner").select(
        *CUSTOMER_KEY_COLUMNS, "entity_id", "review_id", "reviewed_at", "finding"
    )


def find_disputed_pairs(reviews: DataFrame) -> DataFrame:
    """Return customer-entity pairs with conflicting verdicts, along with their latest verdict."""
    sort_key = struct("reviewed_at", "review_id")
    return (
        filter_decided_reviews(reviews)
        .filter(col("customer_id").isNotNull())
        .groupBy(*CUSTOMER_KEY_COLUMNS, "entity_id")
        .agg(
            *_verdict_counts(),
            max_by("verdict", sort_key).alias("standing_verdict"),
            F.max(sort_key)["review_id"].alias("review_id"),
        )
        .filter(least("true_matches", "false_positives") > 0)
    )


def _verdict_counts() -> list[Column]:
    return [
        count_if("is_match").alias("true_matches"),
        count_if(~col("is_match")).alias("false_positives"),
    ]


def mine_spelling_variants(decided_reviews: DataFrame) -> DataFrame:
    """Return token pairs that are the only difference between names and are mostly confirmed."""
    customer_tokens = col("own")
    entity_tokens = col("listed")
    customer_only = array_except(customer_tokens, entity_tokens)
    entity_only = array_except(entity_tokens, customer_tokens)
    variant = sort_array(concat(customer_only, entity_only))
    true_matches = col("true_matches")
    false_positives = col("false_positives")
    return (
        decided_reviews.withColumn(
            "own", prevent_pushdown(key_tokens(name_key("full_name")))
        )
        .withColumn("listed", prevent_pushdown(key_tokens(name_key("entity_name"))))
        .filter(
            (size(customer_tokens) > 1)
            & (size(customer_only) == 1)
            & (size(entity_only) == 1)
        )
        .groupBy(get(variant, 0).alias("token_a"), get(variant, 1).alias("token_b"))
        .agg(*_verdict_counts())
        .filter(true_matches > false_positives)
        .withColumn("confidence", true_matches / (true_matches + false_positives))
    )
