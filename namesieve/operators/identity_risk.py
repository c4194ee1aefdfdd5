"""Train a classifier on checked applications to detect invented, garbled or placeholder identities.

The model is a multinomial logistic regression over each application's features. The labelled data
need not cover every kind of invalid name, because one feature is the name's character-level
surprisal relative to all applicants, labelled or not.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    when,
)

from namesieve.functions.scripts import detect_scripts
from namesieve.functions.text import strip
from namesieve.operators.anomalies import normalized_full_name, score_spellings
from namesieve.operators.keyed import (
    explode_literals,
    get_latest_per_key,
    lookup,
    create_literal_row,
    union_all,
)
from namesieve.sources.storage import checkpoint, materialize

OUTCOMES = ("GENUINE", "INVENTED", "GARBLED", "PLACEHOLDER")

# Character class patterns and the symbol that replaces each match in a name's shape.
_CHAR_CLASS_PATTERNS = (
    (r"[a-z]+", "a"),
    (r"[\p{IsLatin}&&[^a]]", "é"),
    (r"\p{IsCyrillic}+", "б"),
    (r"\p{IsGreek}+", "γ"),
    (r"\p{IsHan}+", "字"),
    (r"[0-9]+", "9"),
    (r"(?U)\s+", " "),
    (r"""[^\p{L}\p{M}9 ,.'"・-]+""", "#"),
)
_SURPRISAL_BUCKETS = 20
_NUM_HASH_FEATURES = 2**15


def with_identity_features(
    applicants: DataFrame, transliterations: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a `traits` column of feature tokens derived only from `full_name` and `dob`.

    Features cover the name's words, letter bigrams, character class transitions, repeated
    characters and cumulative surprisal buckets, plus the birth date. Nulls are treated as empty
    strings. `transliterations` maps ideographs to their Latin readings.
    """
    normalized = materialize(
        applicants.withColumn("name", normalized_full_name()), "applicants"
    )
    names = (
        normalized.select("name")
        .dropna()
        .distinct()
        .withColumn("script", detect_scripts("name"))
    )
    scores = score_spellings(materialize(names, "names"), transliterations).select(
        "name", "strength"
    )

    padded_name = shape = lower(concat_ws("", lit(" "), strip("full_name"), lit(" ")))
    for pattern, symbol in _CHAR_CLASS_PATTERNS:
        shape = regexp_replace(shape, pattern, symbol)
    surprisal_bucket = floor(coalesce("strength", lit(0)) * _SURPRISAL_BUCKETS)
    features = {
        "word": regexp_extract_all(padded_name, lit(r"(\p{L}+)")),
        "pair": regexp_extract_all(padded_name, lit(r"(?=(\p{L}{2}))")),
        "shape": regexp_extract_all(shape, lit("(?=(..))")),
        "stuck": array(padded_name.rlike(r"(\S{1,2})\1\1")),
        "mixed": array(shape.rlike("[aé][бγ字]|[бγ字][aéбγ字]")),
        "stray": array(shape.rlike(r"\p{L}[9#]|[9#]\p{L}")),
        "surprise": sequence(lit(0), surprisal_bucket),
        "dob": array(strip("dob")),
    }
    tokens = concat(
        *(_prefix_values(prefix, values) for prefix, values in features.items())
    )
    return lookup(normalized, scores, ["name"]).select(
        *applicants.columns, tokens.alias("traits")
    )


def get_latest_outcomes(checks: DataFrame) -> DataFrame:
    """Return each applicant's latest `outcome`, ignoring checks without a recognized outcome."""
    order_by = ["checked_at", "check_id"]
    completed = checks.filter(col("outcome").isin(*OUTCOMES))
    return get_latest_per_key(completed, ["applicant_id"], order_by).select(
        "applicant_id", "outcome"
    )


def train_identity_model(labelled: DataFrame, model_path: str) -> None:
    """Fit the model on all rows with `traits` and an `outcome`, and save it to `model_path`.

    A weak prior per outcome keeps the fit well-defined and gives a risk of 0.5 for empty input.
    """
    examples = labelled.select("traits", "outcome", lit(1.0).alias("weight"))
    prior_weight = (
        when(col("outcome") == OUTCOMES[0], len(OUTCOMES) - 1).otherwise(1) / 100
    )
    prior = (
        create_literal_row(labelled.sparkSession, traits=["prior"])
        .withColumn("outcome", explode_literals(OUTCOMES))
        .withColumn("weight", prior_weight)
    )
    label = array_position(lit(list(OUTCOMES)), col("outcome")) - 1
    training = _hash_features(union_all([examples, prior])).select(
        "features", "weight", label.alias("label")
    )
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=0.0005,
        standardization=False,
        maxIter=40,
    )
    estimator.fit(checkpoint(training)).save(model_path)


def with_identity_risk(featurized: DataFrame, model_path: str) -> DataFrame:
    """Replace `traits` with `risk` (the probability of not being genuine) and `likely_outcome`."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _hash_features(featurized)
    )
    return predictions.select(
        *featurized.drop("traits").columns,
        (1 - vector_to_array("probability")[0]).alias("risk"),
        get(lit(list(OUTCOMES)), col("prediction").cast("int")).alias("likely_outcome"),
    )


def _prefix_values(prefix: str, values: Column) -> Column:
    return transform(
        values, lambda value: concat_ws(":", lit(prefix), value.cast("string"))
    )


def _hash_features(featurized: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(numFeatures=_NUM_HASH_FEATURES, binary=True)
    return (
        hashing_tf.setInputCol("traits").setOutputCol("features").transform(featurized)
    )
