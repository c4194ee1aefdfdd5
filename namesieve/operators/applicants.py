"""Screen online applicants, whose names may be in any script, and evaluate screening accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from namesieve.functions.keys import IDENTITY_COLUMNS
from namesieve.functions.scripts import detect_scripts
from namesieve.operators.cross_script import IdeographDictionary, screen_across_scripts
from namesieve.operators.keyed import get_latest_per_key, lookup
from namesieve.operators.screening import MATCH_COLUMNS, Screener
from namesieve.operators.verdicts import filter_decided_reviews
from namesieve.rules import STANDARD_RULES, MatchRules


def screen_applicants(
    applicants: DataFrame,
    watchlist: DataFrame,
    dictionary: IdeographDictionary | None = None,
    rules: MatchRules = STANDARD_RULES,
) -> DataFrame:
    """Return one row per `applicant_id` with its `script`, the six match columns and `route`.

    Each name is screened by two routes, 'as_written' and 'across_scripts'. The higher-scoring hit
    is kept, with ties going to 'as_written'. `route` is null if there is no hit.
    """
    identities = applicants.select("applicant_id", *IDENTITY_COLUMNS)
    hit = struct(*MATCH_COLUMNS, lit("across_scripts").alias("route")).alias("hit")
    cross_script_hits = screen_across_scripts(
        identities, watchlist, rules, dictionary
    ).select("applicant_id", hit)
    route = when(isnotnull("matched_entity_id"), "as_written").alias("route")
    better_hit = when(col("hit.match_score") > col("match_score"), col("hit"))
    return (
        Screener(watchlist, rules)
        .screen(identities)
        .join(cross_script_hits, "applicant_id", "left")
        .withColumn("hit", better_hit.otherwise(struct(*MATCH_COLUMNS, route)))
        .select(
            *identities.columns, detect_scripts("full_name").alias("script"), "hit.*"
        )
    )


def accuracy_by_script(screened: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the pairs analysts `confirmed` or `cleared` per script, and the hits among each.

    Uses each pair's latest decided review. `recall` and `precision` are null when their
    denominator is zero.
    """
    pair_keys = ["applicant_id", "entity_id"]
    order_by = ["reviewed_at", "review_id"]
    latest_reviews = get_latest_per_key(
        filter_decided_reviews(reviews).select(*pair_keys, *order_by, "is_match"),
        pair_keys,
        order_by,
    )
    outcomes = screened.select("applicant_id", "script", "matched_entity_id")
    is_match = col("is_match")
    is_hit = col("entity_id") == col("matched_entity_id")
    total_hits = col("confirmed_hits") + col("cleared_hits")
    return (
        lookup(latest_reviews, outcomes, ["applicant_id"], "inner")
        .groupBy("script")
        .agg(
            count_if(is_match).alias("confirmed"),
            count_if(is_match & is_hit).alias("confirmed_hits"),
            count_if(~is_match).alias("cleared"),
            count_if(~is_match & is_hit).alias("cleared_hits"),
        )
        .withColumn("recall", try_divide("confirmed_hits", "confirmed"))
        .withColumn("precision", try_divide("confirmed_hits", total_hits))
    )
