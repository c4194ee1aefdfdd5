"""Build reports on a screening run for analysts and risk managers.

`matches` are records from `Screener.match`, and `hits` are records from `Screener.hits`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    grouping_id,
    lit,
    min_by,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS
from namesieve.functions.text import empty_to_null
from namesieve.operators.keyed import safe_sum_amounts, create_literal_row, total
from namesieve.operators.ordering import with_row_number
from namesieve.operators.reconcile import is_hit, percentage
from namesieve.operators.screening import match_score
from namesieve.sources.storage import materialize


def build_alert_cases(hits: DataFrame) -> DataFrame:
    """Build one case per person across all feeds, ranked by score and then by record count."""
    person_keys = ["name_key", "dob", "nationality"]
    entity_id = col("match.entity_id").alias("matched_entity_id")
    cases = (
        hits.groupBy(
            *person_keys,
            entity_id,
            "match.category",
            match_score(),
            *CUSTOMER_KEY_COLUMNS,
        )
        .agg(count("*").alias("records"))
        .groupBy(*person_keys, "matched_entity_id", "category", "match_score")
        .agg(
            F.sum("records").alias("record_count"),
            count("customer_id").alias("customer_count"),
            array_join(sort_array(collect_set("source_system")), ",").alias("sources"),
        )
    )
    priority_order = [-col("match_score"), -col("record_count"), *person_keys]
    return with_row_number(cases, priority_order, "queue_position")


def summarize_hits_by_entity(hits: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count the matching records, customers and source systems for each watchlist entity."""
    hit_stats = (
        hits.groupBy("match.entity_id", *CUSTOMER_KEY_COLUMNS)
        .agg(count("*").alias("records"), F.max("match.pair_score").alias("score"))
        .groupBy("entity_id")
        .agg(
            F.sum("records").alias("hit_count"),
            count("customer_id").alias("customer_count"),
            size(collect_set("source_system")).cast("bigint").alias("source_count"),
            F.max("score").alias("max_score"),
        )
    )
    entities = watchlist.groupBy("entity_id").agg(count("*").alias("entry_count"))
    count_columns = ["hit_count", "customer_count", "source_count"]
    return entities.join(hit_stats, "entity_id", "left").fillna(0, count_columns)


def exposure(hits: DataFrame) -> DataFrame:
    """Sum hit amounts by source and category, with subtotals and a grand total."""
    levels = lit(["source_category", "source", "category", "total"])
    # Add a zero-weight row so the cube produces a grand total even for empty input.
    return (
        hits.select("source_system", "match.category", "amount", lit(1).alias("weight"))
        .unionByName(
            create_literal_row(hits.sparkSession, weight=0), allowMissingColumns=True
        )
        .cube("source_system", "category")
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            total("weight").alias("hit_count"),
            safe_sum_amounts("amount").alias("exposure"),
            (total("weight") - count("amount")).alias("missing_amounts"),
        )
        .filter((col("hit_count") > 0) | (col("level") == "total"))
        .select(
            "level",
            "source_system",
            "category",
            "hit_count",
            "exposure",
            "missing_amounts",
        )
    )


def summarize_hits_by_country(matches: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute hit rate and exposure by customer country. Unknown nationalities form one group."""
    has_match = col("match").isNotNull()
    by_nationality = matches.groupBy("nationality").agg(
        count("*").alias("total"),
        count_if(has_match).alias("hits"),
        F.sum(when(has_match, col("amount").cast("decimal(20,0)"))).alias("amount"),
    )
    return (
        by_nationality.join(
            countries, col("nationality") == col("country_code"), "left"
        )
        .groupBy("country_code", "country_name", "world_region", "risk_tier")
        .agg(
            F.sum("total").alias("total"),
            F.sum("hits").alias("hits"),
            percentage(F.sum("hits"), F.sum("total")).alias("hit_pct"),
            safe_sum_amounts("amount").alias("hit_exposure"),
        )
    )


def summarize_hits_by_evidence(hits: DataFrame, threshold: int) -> DataFrame:
    """Group hits by birth date and nationality agreement to show which rely on missing values."""
    return hits.groupBy(
        "source_system",
        _classify_agreement("dob_key").alias("dob_evidence"),
        _classify_agreement("nationality_key").alias("nationality_evidence"),
    ).agg(
        count("*").alias("hit_count"),
        count_if(col("match.name_score") < threshold).alias("needed_boost"),
        avg("match.pair_score").alias("mean_score"),
    )


def _classify_agreement(key: str) -> Column:
    record_value = empty_to_null(key)
    watchlist_value = empty_to_null(f"match.{key}")
    return (
        when(record_value == watchlist_value, "agree")
        .when(record_value != watchlist_value, "differ")
        .when(coalesce(record_value, watchlist_value).isNull(), "both_missing")
        .otherwise("one_missing")
    )


def find_conflicting_outcomes(matches: DataFrame) -> DataFrame:
    """Find customers with both hits and non-hits, or with hits on different entities."""
    has_match = col("entity_id").isNotNull()
    record_count = col("records")
    return (
        matches.filter(col("customer_id").isNotNull())
        .groupBy(*CUSTOMER_KEY_COLUMNS, "match.entity_id")
        .agg(count("*").alias("records"), F.max(match_score()).alias("score"))
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            count("*").alias("outcomes"),
            total(when(has_match, record_count)).alias("hit_rows"),
            total(when(~has_match, record_count)).alias("no_hit_rows"),
            count("entity_id").alias("entity_count"),
            min_by("entity_id", struct(-col("score"), "entity_id")).alias(
                "top_entity_id"
            ),
            F.max("score").alias("top_score"),
        )
        .filter(col("outcomes") > 1)
        .drop("outcomes")
    )


def stratified_sample(
    labelled: DataFrame,
    hits_one_in: int = 10,
    non_hits_one_in: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample an exact fraction, rounded up, of the distinct rows per source system and status.

    Rows are selected in hash order, so the sample is deterministic and independent of input
    partitioning. Row counts per hash bucket determine which buckets contribute to the sample, and
    only those buckets are sorted.
    """
    stratum_keys = ["source_system", "screening_status"]
    columns = labelled.columns
    row_hash = xxhash64(lit(seed), *columns)
    population = materialize(labelled.distinct(), "members").withColumn(
        "range", shiftright(row_hash, 48)
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    one_in = when(is_hit(), hits_one_in).otherwise(non_hits_one_in)
    preceding_count = F.sum("count").over(stratum_window.orderBy("range")) - col(
        "count"
    )
    # Safe to broadcast: each feed has two strata, each with at most 2**16 buckets.
    buckets = (
        population.groupBy(*stratum_keys, "range")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("to_draw", ceil(col("stratum_size") / one_in) - preceding_count)
        .filter(col("to_draw") > 0)
    )
    bucket_window = Window.partitionBy(*stratum_keys, "range").orderBy(
        row_hash, *columns
    )
    return (
        population.join(broadcast(buckets), [*stratum_keys, "range"])
        .withColumn("draw", row_number().over(bucket_window))
        .filter(col("draw") <= col("to_draw"))
        .select(*columns, "stratum_size")
    )
