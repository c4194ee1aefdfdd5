"""Record linkage models for matching customers to watchlist entities."""

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    least,
    levenshtein,
    lit,
    regexp_extract_all,
    regexp_substr,
    sort_array,
)

from namesieve.functions.keys import key_tokens, name_key, nationality_key
from namesieve.functions.text import empty_to_null, strip
from namesieve.operators.keyed import explode_literals, create_literal_row, union_all
from namesieve.operators.screening import score_given_pairs
from namesieve.sources.storage import checkpoint

EM_ITERATIONS = 100


def _pair_features() -> list[Column]:
    """Build features in [0, 1] from a scored pair's names, birth dates and nationalities."""
    score = col("name_score")
    tokens, entity_tokens = (
        key_tokens(name_key(name)) for name in ("full_name", "entity_name")
    )
    shared_token_count = array_size(array_intersect(tokens, entity_tokens))
    dob, entity_dob = (empty_to_null(strip(column)) for column in ("dob", "entity_dob"))
    nationality, entity_nationality = (
        empty_to_null(nationality_key(column))
        for column in ("nationality", "entity_nationality")
    )

    def extract_sorted_digits(date_col: Column) -> Column:
        return sort_array(regexp_extract_all(date_col, lit("[1-9]"), 0))

    def extract_year(date_col: Column) -> Column:
        return regexp_substr(date_col, lit("[0-9]{4}"))

    features = [
        score / 100,
        score >= 70,
        score == 100,
        score.isNull(),
        shared_token_count >= 3,
        shared_token_count == least(array_size(tokens), array_size(entity_tokens)),
        (dob == entity_dob).isNull(),
        dob == entity_dob,
        # Catches different date formats and transposed day and month.
        extract_sorted_digits(dob) == extract_sorted_digits(entity_dob),
        extract_year(dob) == extract_year(entity_dob),
        levenshtein(dob, entity_dob, 1) == 1,
        (nationality == entity_nationality).isNull(),
        nationality == entity_nationality,
    ]
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


def train_match_model(labeled_pairs: DataFrame, path: str) -> None:
    """Fit a logistic regression to reviewed pairs labeled with `is_match`, and save it to `path`.

    Reviews with identical features are aggregated into one weighted row, so fitting costs the same
    at any scale. A weak prior for both classes keeps the fit well-defined, and yields a probability
    of 0.5 when there are no reviews.
    """
    features = _pair_features()
    examples = (
        score_given_pairs(labeled_pairs)
        .groupBy(array(*features).alias("features"), "is_match")
        .agg(count("*").alias("weight"))
    )
    prior = create_literal_row(
        labeled_pairs.sparkSession, features=[0.0] * len(features), weight=0.01
    )
    training = union_all(
        [examples, prior.withColumn("is_match", explode_literals([False, True]))]
    ).select(
        array_to_vector("features").alias("features"),
        col("is_match").cast("double").alias("label"),
        "weight",
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.005, tol=1e-5)
    estimator.fit(checkpoint(training)).save(path)


def with_match_probability(pairs: DataFrame, path: str) -> DataFrame:
    """Add the saved model's `probability` to pairs in the `score_given_pairs` input schema."""
    features = array_to_vector(array(*_pair_features()))
    featurized = score_given_pairs(pairs).select(
        *pairs.columns, features.alias("features")
    )
    predictions = LogisticRegressionModel.load(path).transform(featurized)
    return predictions.select(
        *pairs.columns, vector_to_array("probability")[1].alias("probability")
    )


def calibrate_scores(labeled_pairs: DataFrame) -> DataFrame:
    """Estimate the true match rate for each pair score, smoothed by isotonic regression."""
    score_counts = checkpoint(
        score_given_pairs(labeled_pairs)
        .filter(col("pair_score").isNotNull())
        .groupBy("pair_score")
        .agg(
            count("*").alias("review_count"), count_if("is_match").alias("true_matches")
        )
    )
    if score_counts.isEmpty():
        return score_counts.withColumn("probability", lit(None).cast("double"))
    training = score_counts.withColumns(
        {
            "features": col("pair_score").cast("double"),
            "label": col("true_matches") / col("review_count"),
        }
    )
    model = IsotonicRegression(
        weightCol="review_count", predictionCol="probability"
    ).fit(training)
    return model.transform(training).select(*score_counts.columns, "probability")


def estimate_linkage_weights(pairs: DataFrame, name_score_threshold: int) -> DataFrame:
    """Estimate each field's agreement rate in matches (m) and non-matches (u), without labels.

    Fits the Fellegi-Sunter (1969) model by expectation maximisation. The three fields have eight
    possible agreement patterns, so Spark counts each pattern and the fit uses only those counts.
    """
    agreements = {
        "name": col("name_score") >= name_score_threshold,
        "dob": col("dob_match"),
        "nationality": col("nationality_match"),
    }
    scored = score_given_pairs(pairs).filter(col("name_score").isNotNull())
    pattern_counts = sorted(scored.groupBy(*agreements.values()).count().collect())
    spark = pairs.sparkSession
    if not pattern_counts:
        schema = "field string, m_probability double, u_probability double, match_share double"
        return spark.createDataFrame([], schema)
    m_probs, u_probs, match_share = _fit_mixture(np.array(pattern_counts, float))
    return union_all(
        [
            create_literal_row(
                spark,
                field=field,
                m_probability=m,
                u_probability=u,
                match_share=match_share,
            )
            for field, m, u in zip(agreements, m_probs, u_probs, strict=True)
        ]
    )


def _fit_mixture(pattern_counts: np.ndarray) -> tuple[list[float], list[float], float]:
    patterns = pattern_counts[:, :-1]
    counts = pattern_counts[:, -1]
    m = np.full(patterns.shape[1], 0.9)
    u = np.full(patterns.shape[1], 0.1)
    match_share = 0.5
    for _ in range(EM_ITERATIONS):
        p_match = match_share * np.where(patterns, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_share) * np.where(patterns, u, 1 - u).prod(axis=1)
        matches, non_matches = (
            counts * np.array([p_match, p_non_match]) / (p_match + p_non_match)
        )
        m = matches @ patterns / matches.sum()
        u = non_matches @ patterns / non_matches.sum()
        match_share = float(matches.sum() / counts.sum())
    return m.tolist(), u.tolist(), match_share
