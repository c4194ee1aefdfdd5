"""Detect identities that pass rule-based validation but are outliers among the customers.

There is no hard-coded list of placeholders. Each signal derives its baseline from the data and
produces a `strength` score, normalized so that values above 1 are anomalous.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log10,
    log2,
    median,
    percentile,
    regexp_count,
    sequence,
    split,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    when,
)

from namesieve.functions.dates import is_past_date
from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS, name_key
from namesieve.functions.scripts import (
    romanize,
    detect_scripts,
    get_standard_transliterations,
)
from namesieve.functions.text import fold_accents, has_letter
from namesieve.operators.keyed import lookup, union_all
from namesieve.sources.storage import materialize

# A name is garbled if its surprisal is more than this many IQRs above the upper quartile.
SURPRISAL_IQR_MULTIPLIER = 3
# A name shape or script combination is rare if it occurs in less than this fraction of names.
RARE_SHAPE_FRACTION = 0.002
# A value is a placeholder if its person count exceeds this multiple of the 99.5th percentile.
OVERUSE_FACTOR = 3
# Person counts up to this value may be a single person with several IDs and mistyped birth dates.
MAX_RECORDS_PER_PERSON = 25
# Weight of the global quartiles, as a pseudo-count of names, when smoothing per-script quartiles.
QUARTILE_PRIOR_WEIGHT = 10

_SMOOTHING = 0.1
_ASSUMED_ALPHABET_SIZE = 30


def find_suspect_records(customers: DataFrame, as_of: date) -> DataFrame:
    """Return records with a valid name and birth date that trigger an anomaly signal.

    `reasons` lists the triggered signals, and `suspicion` is their maximum strength:

    - `garbled_name`: letter sequences that are improbable among the other romanized names;
    - `odd_name_shape`: a rare word count, digits, repeated characters, or a word too long for its
      script;
    - `mixed_scripts`: a rare combination of scripts;
    - `placeholder_name`: a name with unusually many birth dates, even though its words are rare;
    - `placeholder_dob`: a birth date shared by unusually many customers.
    """
    valid = customers.filter(has_letter("full_name") & is_past_date("dob", as_of))
    records = materialize(valid.withColumn("name", normalized_full_name()), "records")
    names = records.groupBy("name").agg(count_distinct("dob").alias("people"))
    names = materialize(names.withColumn("script", detect_scripts("name")), "names")
    dob_counts = records.groupBy("dob").agg(
        count_distinct(*CUSTOMER_KEY_COLUMNS).alias("people")
    )

    name_signals = {
        "garbled_name": score_spellings(names),
        "odd_name_shape": _score_name_shapes(names),
        "mixed_scripts": _score_mixed_scripts(names),
        "placeholder_name": _find_placeholder_names(names),
    }
    by_name = union_all(
        [_flag_anomalies(df, "name", reason) for reason, df in name_signals.items()]
    )
    by_name = (
        by_name.groupBy("name").pivot("reason", list(name_signals)).max("strength")
    )
    by_date = _flag_anomalies(_score_overuse(dob_counts), "dob", "placeholder_dob")
    by_date = by_date.select("dob", col("strength").alias("placeholder_dob"))

    signals = [*name_signals, "placeholder_dob"]
    reasons = concat_ws(",", *(when(isnotnull(signal), signal) for signal in signals))
    return (
        lookup(lookup(records, by_name, ["name"]), by_date, ["dob"])
        .withColumns({"reasons": reasons, "suspicion": greatest(*signals)})
        .filter(col("suspicion").isNotNull())
        .select(*customers.columns, "reasons", "suspicion")
    )


def normalized_full_name() -> Column:
    """Normalize `full_name` for scoring by removing accents and sorting its words."""
    return name_key(translate(fold_accents("full_name"), "_", " "))


def _flag_anomalies(scores: DataFrame, key: str, reason: str) -> DataFrame:
    strength = F.round("strength", 3).alias("strength")
    return scores.select(key, lit(reason).alias("reason"), strength).filter(
        col("strength") > 1
    )


def _score_overuse(value_counts: DataFrame) -> DataFrame:
    baseline = value_counts.select(percentile("people", 0.995)).scalar()
    threshold = greatest(OVERUSE_FACTOR * baseline, lit(MAX_RECORDS_PER_PERSON))
    return value_counts.withColumn("strength", col("people") / threshold)


def _find_placeholder_names(names: DataFrame) -> DataFrame:
    """Find overused names, excluding common ones whose words are all at least as frequent."""
    word = explode(split("name", " "))
    word_counts = names.select(word.alias("word")).groupBy("word").count()
    overused = (
        _score_overuse(names).filter(col("strength") > 1).withColumn("word", word)
    )
    return lookup(overused, word_counts, ["word"]).filter(col("count") < col("people"))


def _with_quartiles(names: DataFrame, metric: str) -> DataFrame:
    """Add the per-script `lower` and `upper` quartiles of `metric` to each name.

    Scripts with fewer names are shrunk further toward the global quartiles. No name is excluded.
    """
    quartiles = percentile(metric, [0.25, 0.75])
    pooled = names.select(quartiles).scalar()
    weight = col("count") / (col("count") + QUARTILE_PRIOR_WEIGHT)
    smoothed = [
        (weight * col("quartiles")[i] + (1 - weight) * pooled[i]).alias(name)
        for i, name in enumerate(("lower", "upper"))
    ]
    script_stats = names.groupBy("script").agg(
        count("*").alias("count"), quartiles.alias("quartiles")
    )
    # Safe to broadcast: four scripts give at most 16 combinations.
    return names.join(broadcast(script_stats.select("script", *smoothed)), "script")


def _score_rarity(names: DataFrame, feature: Column) -> DataFrame:
    """Score feature rarity on a log scale, adding 1 for each tenfold drop in frequency."""
    featurized = names.withColumn("trait", feature)
    total_count = names.select(count("*")).scalar()
    strength = 1 + log10(RARE_SHAPE_FRACTION * total_count / col("count"))
    counts = featurized.groupBy("trait").count()
    return lookup(featurized, counts, ["trait"]).withColumn("strength", strength)


def _score_name_shapes(names: DataFrame) -> DataFrame:
    name = col("name")
    max_word_length = array_max(transform(split("name", " "), F.length))
    # Compare word lengths within each script, since an ideograph represents a whole syllable.
    with_lengths = names.withColumn("longest", max_word_length)
    median_lengths = with_lengths.groupBy("script").agg(
        median("longest").alias("usual")
    )
    shape = struct(
        regexp_count(name, lit(" ")),
        name.rlike("[0-9]"),
        name.rlike(r"(\S)\1\1"),
        col("longest") > 2 * col("usual"),
    )
    return _score_rarity(with_lengths.join(broadcast(median_lengths), "script"), shape)


def _score_mixed_scripts(names: DataFrame) -> DataFrame:
    has_mixed_word = exists(
        split("name", " "), lambda word: detect_scripts(word).contains("+")
    )
    is_mixed = col("script").contains("+")
    return _score_rarity(names, struct("script", is_mixed & has_mixed_word)).filter(
        is_mixed
    )


def score_spellings(
    names: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Score names by their mean surprisal under a leave-one-out character trigram model.

    Names are romanized first, so rare scripts are scored on as much data as common ones.
    `overrides` take precedence over the standard transliterations. Returns a `strength` for each
    distinct `name` and `script`.
    """
    romanized = romanize(
        col("name"),
        get_standard_transliterations(names, "name") | dict(overrides or {}),
    )
    trigram = expr("substring('  ' || word || ' ', place, 3)").alias("triple")
    trigrams = (
        names.withColumn("word", explode(split(romanized, " ")))
        .withColumn("place", explode(sequence(lit(1), F.length("word") + 1)))
        .select("name", "script", trigram)
    )
    trigrams = lookup(
        trigrams,
        materialize(_build_trigram_model(trigrams), "letter-model"),
        ["triple"],
    )
    # Rounding to 0.01 bits reduces cardinality, which keeps exact quartiles cheap.
    surprisal = F.round(avg("bits"), 2).alias("surprise")
    scored = materialize(
        trigrams.groupBy("name", "script").agg(surprisal), "rated-names"
    )

    threshold = col("upper") + SURPRISAL_IQR_MULTIPLIER * (col("upper") - col("lower"))
    strength = try_divide("surprise", threshold)
    return _with_quartiles(scored, "surprise").withColumn("strength", strength)


def _build_trigram_model(trigrams: DataFrame) -> DataFrame:
    """Compute the leave-one-out surprisal (`bits`) of the last letter of each trigram (`triple`).

    The estimate backs off toward the bigram probability when the two-letter context is rare.
    """
    model = trigram_counts = materialize(trigrams.groupBy("triple").count(), "triples")
    for name, start, length in (("context", 1, 2), ("pair", 2, 2), ("single", 2, 1)):
        ngram = substring("triple", start, length).alias(name)
        totals = trigram_counts.groupBy(ngram).agg(
            (F.sum("count") - 1).alias(f"{name}_count")
        )
        model = lookup(model.select("*", ngram), totals, [name])
    prior = _SMOOTHING * _ASSUMED_ALPHABET_SIZE
    bigram_prob = (col("pair_count") + _SMOOTHING) / (col("single_count") + prior)
    trigram_prob = (col("count") - 1 + prior * bigram_prob) / (
        col("context_count") + prior
    )
    return model.select("triple", (-log2(trigram_prob)).alias("bits"))
