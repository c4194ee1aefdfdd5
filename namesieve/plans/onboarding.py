"""Watchlist screening and identity fraud risk jobs for online applications."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesieve.functions.dates import timestamp_literal
from namesieve.functions.keys import IDENTITY_COLUMNS
from namesieve.operators import applicants, identity_risk
from namesieve.operators.cross_script import IdeographDictionary, read_dictionary
from namesieve.plans.learning import TRAINING_CUTOFF
from namesieve.sources.storage import new_temp_path
from namesieve.sources.tables import read_table, repartition_small_table


def _read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, "applicants")).select(
        "applicant_id", *IDENTITY_COLUMNS
    )


def _load_ideograph_dictionary(
    spark: SparkSession, data_dir: str
) -> IdeographDictionary:
    return read_dictionary(read_table(spark, data_dir, "ideograph_readings"))


def screen_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each applicant's best watchlist hit, matching names across writing scripts."""
    watchlist = read_table(spark, data_dir, "watchlist")
    dictionary = _load_ideograph_dictionary(spark, data_dir)
    return applicants.screen_applicants(
        _read_applicants(spark, data_dir), watchlist, dictionary
    )


def applicant_screening_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure applicant screening precision and recall per script against analyst verdicts."""
    reviews = read_table(spark, data_dir, "script_reviews")
    return applicants.accuracy_by_script(screen_applicants(spark, data_dir), reviews)


def applicant_identity_risk(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on identity checks before `cutoff`, then score and explain each applicant's fraud risk.

    `later_outcome` is the label for applicants first checked at or after the cutoff. It is held
    out from training, so it can be used to evaluate the risk scores.
    """
    checks = read_table(spark, data_dir, "identity_checks")
    training_labels = identity_risk.get_latest_outcomes(
        checks.filter(col("checked_at") < timestamp_literal(cutoff))
    )
    holdout_labels = identity_risk.get_latest_outcomes(checks).join(
        training_labels, "applicant_id", "left_anti"
    )
    primary_readings = {
        char: readings[0]
        for char, readings in _load_ideograph_dictionary(spark, data_dir).items()
    }
    features = identity_risk.with_identity_features(
        _read_applicants(spark, data_dir), primary_readings
    )

    base_dir = work_dir or new_temp_path(spark, "identity-risk")
    model_path = f"{base_dir}/models/identity-{cutoff:%Y%m%d}-{uuid.uuid4().hex}"
    identity_risk.train_identity_model(
        features.join(training_labels, "applicant_id"), model_path
    )
    scored = identity_risk.with_identity_risk(features, model_path)
    return scored.join(
        holdout_labels.withColumnRenamed("outcome", "later_outcome"),
        "applicant_id",
        "left",
    )
