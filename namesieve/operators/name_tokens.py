"""Name token frequencies and frequency-weighted scores for hits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    ln,
    when,
)

from namesieve.functions.keys import key_tokens, name_key
from namesieve.operators.keyed import lookup
from namesieve.sources.storage import materialize


def _count_tokens(df: DataFrame, key: Column, count_column: str) -> DataFrame:
    tokens = df.select(explode(key_tokens(key)).alias("token"))
    return tokens.groupBy("token").agg(count("*").alias(count_column))


def find_frequent_tokens(
    customers: DataFrame, watchlist: DataFrame, max_inverse_frequency: int = 500
) -> DataFrame:
    """Return the frequent customer name tokens with their customer and watchlist counts.

    A token is frequent if it occurs in at least one in `max_inverse_frequency` records.
    """
    total_records = customers.select(count("*")).scalar()
    frequent_tokens = _count_tokens(
        customers, name_key("full_name"), "record_count"
    ).filter(col("record_count") * max_inverse_frequency >= total_records)
    watchlist_counts = _count_tokens(watchlist, name_key("entity_name"), "entry_count")
    return frequent_tokens.join(watchlist_counts, "token", "left").fillna(
        0, ["entry_count"]
    )


def compute_token_weighted_scores(hits: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the weighted Jaccard similarity of each hit name's tokens and its best match's.

    A token's weight is its smoothed inverse document frequency over the distinct customer names.
    """
    names = materialize(
        customers.select(name_key("full_name").alias("key")).distinct(), "names"
    )
    total_names = names.select(count_if(col("key") != "")).scalar()
    frequencies = _count_tokens(names, col("key"), "frequency")

    pair_columns = ["name_key", "entry_no", "entity_id", "hit_count"]
    customer_tokens = key_tokens("name_key")
    watchlist_tokens = key_tokens("listed_key")
    tokens = (
        hits.withColumn("listed_key", col("match.name_key"))
        .groupBy("name_key", "match.entry_no", "match.entity_id", "listed_key")
        .agg(count("*").alias("hit_count"))
        .withColumn("shared", array_intersect(customer_tokens, watchlist_tokens))
        .withColumn(
            "token", explode_outer(array_union(customer_tokens, watchlist_tokens))
        )
        .select(
            *pair_columns,
            "token",
            array_contains("shared", col("token")).alias("is_shared")
        )
    )
    idf = ln((total_names + 1) / (coalesce("frequency", lit(0)) + 1)) + 1
    similarity = F.sum(when(col("is_shared"), col("weight"))) / F.sum("weight")
    return (
        lookup(tokens, frequencies, ["token"])
        .withColumn("weight", idf)
        .groupBy(*pair_columns)
        .agg(coalesce(similarity, lit(0.0)).alias("weighted_score"))
    )
