"""What-if analysis of screening settings. Each analysis evaluates all settings in one pass."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from namesieve.operators.keyed import explode_literals, create_literal_row, total
from namesieve.operators.reconcile import percentage
from namesieve.operators.screening import (
    Screener,
    score_candidate,
    select_best_candidate,
    score_given_pairs,
)
from namesieve.rules import MatchRules


def sweep_thresholds(
    records: DataFrame, watchlist: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count hits, and hits that depend on the boost, per source system and threshold.

    The gap between the boost gate and the threshold exceeds the boost, so scores computed at the
    lowest threshold determine the hits at every threshold.
    """
    rules = MatchRules(min(thresholds))
    pairs = transform("contenders", lambda candidate: score_candidate(candidate, rules))
    best_score = array_max(pairs["pair_score"])
    best_name_score = coalesce(array_max("contenders.name_score"), lit(0))
    histogram = (
        Screener(watchlist, rules)
        .with_contenders(records, rules.threshold)
        .withColumns({"best_score": best_score, "best_name_score": best_name_score})
        .groupBy("source_system", "best_score", "best_name_score")
        .agg(count("*").alias("records"))
    )
    is_hit = col("best_score") >= col("threshold")
    is_boosted_hit = is_hit & (col("best_name_score") < col("threshold"))
    return (
        histogram.withColumn("threshold", explode_literals(thresholds))
        .groupBy("threshold", "source_system")
        .agg(
            total("records").alias("total"),
            total(when(is_hit, col("records"))).alias("hits"),
            total(when(is_boosted_hit, col("records"))).alias("boosted_hits"),
        )
        .withColumn("hit_pct", percentage("hits", "total"))
    )


def measure_boost_impact(screener: Screener, records: DataFrame) -> DataFrame:
    """Compare hits under each combination of the two boost flags with the both-enabled baseline.

    The screener must have both flags enabled, so that its candidates cover every combination.
    """
    baseline_rules = screener.rules
    if not (baseline_rules.match_on_dob and baseline_rules.match_on_nationality):
        raise ValueError("The screener must match on both birth date and nationality.")
    variants = {
        f"match_{index}": replace(
            baseline_rules, match_on_dob=dob, match_on_nationality=nationality
        )
        for index, (dob, nationality) in enumerate(product((True, False), repeat=2))
    }

    def aggregate_impact(match_col: str, rules: MatchRules) -> Column:
        entry_changed = col(f"{match_col}.entry_no") != col("match_0.entry_no")
        return struct(
            lit(rules.match_on_dob).alias("match_on_dob"),
            lit(rules.match_on_nationality).alias("match_on_nationality"),
            count(match_col).alias("hits"),
            total(f"{match_col}.pair_score").alias("score_sum"),
            (count("match_0") - count(match_col)).alias("lost_hits"),
            count_if(entry_changed).alias("changed_winners"),
        )

    matches = {
        match_col: select_best_candidate(rules, rules.threshold)
        for match_col, rules in variants.items()
    }
    return (
        screener.with_contenders(records, baseline_rules.threshold)
        .withColumns(matches)
        .agg(
            array(*(aggregate_impact(*variant) for variant in variants.items())).alias(
                "impacts"
            )
        )
        .select(inline("impacts"))
    )


def evaluate_thresholds(
    labeled_pairs: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute precision and recall at each threshold on reviewed pairs labeled with `is_match`."""
    scored = score_given_pairs(labeled_pairs, MatchRules(min(thresholds)))
    histogram = (
        scored.groupBy("pair_score", "is_match")
        .agg(count("*").alias("reviews"))
        .unionByName(
            create_literal_row(labeled_pairs.sparkSession, reviews=0),
            allowMissingColumns=True,
        )
    )
    is_hit = coalesce(col("pair_score") >= col("threshold"), lit(False))
    is_match = col("is_match")
    outcomes = {
        "true_hits": is_hit & is_match,
        "false_hits": is_hit & ~is_match,
        "missed": ~is_hit & is_match,
        "cleared": ~is_hit & ~is_match,
    }
    counts = [
        total(when(condition, col("reviews"))).alias(name)
        for name, condition in outcomes.items()
    ]
    true_hits = col("true_hits")
    return (
        histogram.withColumn("threshold", explode_literals(thresholds))
        .groupBy("threshold")
        .agg(*counts)
        .withColumn(
            "hit_precision", try_divide(true_hits, true_hits + col("false_hits"))
        )
        .withColumn("hit_recall", try_divide(true_hits, true_hits + col("missed")))
    )
