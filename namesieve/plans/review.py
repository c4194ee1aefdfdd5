"""Jobs that prepare screening hits for review by analysts and risk managers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesieve.operators import hit_analysis, verdicts
from namesieve.operators.ingest import RECORD_COLUMNS
from namesieve.operators.screening import match_score
from namesieve.plans.inputs import (
    read_hits,
    read_matches,
    read_reconciled,
    load_screening_inputs,
)
from namesieve.rules import STANDARD_RULES
from namesieve.sources.tables import read_table


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits into one case per person across all feeds, ranked for review."""
    return hit_analysis.build_alert_cases(read_hits(spark, data_dir))


def suppress_cleared_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hits that analysts have cleared or confirmed so that only open hits are queued."""
    entity_id_col = col("match.entity_id").alias("matched_entity_id")
    hits = read_hits(spark, data_dir).select(
        *RECORD_COLUMNS, entity_id_col, match_score()
    )
    return verdicts.with_disposition(hits, read_table(spark, data_dir, "match_reviews"))


def missed_true_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find analyst-confirmed matches that the current run does not report."""
    screener, customers = load_screening_inputs(spark, data_dir)
    reviews = read_table(spark, data_dir, "match_reviews")
    return verdicts.find_missed_true_matches(screener, customers, reviews)


def find_disputed_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer-entity pairs that were both confirmed and cleared and need another review."""
    return verdicts.find_disputed_pairs(read_table(spark, data_dir, "match_reviews"))


def count_hits_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and customers matched to each watchlist entity."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return hit_analysis.summarize_hits_by_entity(read_hits(spark, data_dir), watchlist)


def hit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the loan amounts and credit limits of hits by feed and category, with subtotals."""
    return hit_analysis.exposure(read_hits(spark, data_dir))


def hits_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates and exposure by nationality, with each country's region and risk tier."""
    countries = read_table(spark, data_dir, "country_codes")
    return hit_analysis.summarize_hits_by_country(
        read_matches(spark, data_dir), countries
    )


def summarize_hit_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hits by evidence, showing which rely on the score boost or on missing values."""
    return hit_analysis.summarize_hits_by_evidence(
        read_hits(spark, data_dir), STANDARD_RULES.threshold
    )


def conflicting_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose records have conflicting screening outcomes within a run."""
    return hit_analysis.find_conflicting_outcomes(read_matches(spark, data_dir))


def sample_for_review(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 10% of hits and 1% of non-hits from each feed for manual review."""
    population = read_reconciled(spark, data_dir).select(
        *RECORD_COLUMNS, "screening_status", "match_score"
    )
    return hit_analysis.stratified_sample(population, seed=seed)
