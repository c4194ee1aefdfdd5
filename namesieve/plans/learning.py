"""Machine learning and data mining jobs over analyst verdicts and customer records."""

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesieve.functions.dates import timestamp_literal
from namesieve.operators import anomalies, learning, name_tokens, risk_factors, verdicts
from namesieve.operators.ingest import RECORD_COLUMNS
from namesieve.operators.screening import match_score
from namesieve.plans.inputs import (
    RUN_DATE,
    open_store,
    read_customers,
    read_hits,
    read_reviews,
    load_screening_inputs,
)
from namesieve.rules import STANDARD_RULES
from namesieve.session import run_concurrently
from namesieve.sources.storage import new_temp_path
from namesieve.sources.tables import read_table

# Reviews before this timestamp form the match model's training set; the rest are the holdout set.
TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _train_and_save_model(reviews: DataFrame, base_dir: str, cutoff: datetime) -> str:
    """Train a model on reviews before `cutoff`, save it to a unique path and return that path."""
    model_path = f"{base_dir}/models/match-{cutoff:%Y%m%d}-{uuid.uuid4().hex}"
    training_reviews = reviews.filter(col("reviewed_at") < timestamp_literal(cutoff))
    learning.train_match_model(
        verdicts.filter_decided_reviews(training_reviews), model_path
    )
    return model_path


def match_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a match classifier on verdicts before `cutoff` and score the holdout reviews."""
    reviews = read_reviews(spark, data_dir)
    model_path = _train_and_save_model(
        reviews, work_dir or new_temp_path(spark, "classifier"), cutoff
    )
    holdout_reviews = reviews.filter(col("reviewed_at") >= timestamp_literal(cutoff))
    scored = learning.with_match_probability(holdout_reviews, model_path)
    return scored.select("review_id", "verdict", "probability")


def prioritize_hits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Write a run's hits and their true-match probabilities to the `review_queue` table."""
    store = open_store(spark, work_dir, "review-queue")
    tasks = [
        lambda: _train_and_save_model(
            read_reviews(spark, data_dir), store.folder, cutoff
        ),
        lambda: read_hits(spark, data_dir),
    ]
    model_path, hits = run_concurrently(spark, tasks)
    pairs = hits.select(
        *RECORD_COLUMNS,
        col("match.entity_id").alias("matched_entity_id"),
        match_score(),
        "match.entity_name",
        col("match.dob_key").alias("entity_dob"),
        col("match.nationality_key").alias("entity_nationality"),
    )
    scored = learning.with_match_probability(pairs, model_path)
    queue = scored.select(
        *RECORD_COLUMNS, "matched_entity_id", "match_score", "probability"
    )
    return store.replace("review_queue", queue)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate pair scores to match probabilities using isotonic regression on verdicts."""
    return learning.calibrate_scores(
        verdicts.filter_decided_reviews(read_reviews(spark, data_dir))
    )


def linkage_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Fellegi-Sunter record linkage weights for each field without using verdicts."""
    return learning.estimate_linkage_weights(
        read_reviews(spark, data_dir), STANDARD_RULES.threshold
    )


def token_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore hits with IDF weights, so rare shared tokens count more than common ones."""
    screener, customers = load_screening_inputs(spark, data_dir)
    return name_tokens.compute_token_weighted_scores(
        screener.hits(customers), customers
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a dictionary of spelling variants from analyst-confirmed matches."""
    return verdicts.mine_spelling_variants(
        verdicts.filter_decided_reviews(read_reviews(spark, data_dir))
    )


def suspect_records(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Flag fabricated, garbled or placeholder identities that pass rule-based validation."""
    records = read_customers(spark, data_dir).select(*RECORD_COLUMNS)
    return anomalies.find_suspect_records(records, as_of)


def risk_factor_map(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Rank combinations of product, country, age and amount by confirmed match rate."""
    return risk_factors.rank_risk_factors(
        read_customers(spark, data_dir, with_amount=True),
        read_table(spark, data_dir, "match_reviews"),
        read_table(spark, data_dir, "country_codes"),
        as_of,
    )
