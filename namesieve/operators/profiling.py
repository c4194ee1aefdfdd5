"""Data profiling: duplicates, frequent values, outliers and distinct counts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS, name_key
from namesieve.functions.scoring import prevent_pushdown
from namesieve.operators.keyed import (
    explode_literals,
    lookup,
    create_literal_row,
    union_all,
    total,
)
from namesieve.operators.ordering import SlicedWindow

# An amount is an outlier if it lies more than this many interquartile ranges beyond a quartile.
OUTLIER_IQR_MULTIPLIER = 3
# 2**14 HyperLogLog registers give the distinct counts a standard error below one percent.
_SKETCH_BITS = 14


def profile_uniqueness(feed: DataFrame, source_system: str) -> DataFrame:
    """Return one row of statistics on a raw feed's duplicate rows and duplicate customer ids."""
    has_id = col("customer_id").isNotNull()
    record_count = col("records")
    return (
        feed.groupBy(*feed.columns)
        .agg(count("*").alias("copies"))
        .groupBy("customer_id")
        .agg(F.sum("copies").alias("records"), count("*").alias("variants"))
        .agg(
            lit(source_system).alias("source_system"),
            total(record_count).alias("row_count"),
            total("variants").alias("distinct_rows"),
            total(when(~has_id, record_count)).alias("null_ids"),
            count("customer_id").alias("distinct_ids"),
            count_if(has_id & (record_count > 1)).alias("repeated_ids"),
            coalesce(F.max(when(has_id, record_count)), lit(0)).alias(
                "max_rows_per_id"
            ),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, exact distinct count, lengths and mode of each string column."""
    value = col("value")
    row_count = col("rows")
    length = F.length("value")
    non_null_count = when(value.isNotNull(), row_count)
    return (
        union_all(
            [_unpivot_text_columns(table, source) for source, table in tables.items()]
        )
        .groupBy("source", "column_name", "value")
        .agg(F.sum("weight").alias("rows"))
        .groupBy("source", "column_name")
        .agg(
            total(when(value.isNull(), row_count)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            try_divide(F.sum(length * row_count), F.sum(non_null_count)).alias(
                "mean_length"
            ),
            F.min(when(value.isNotNull(), struct(-row_count, value)))["value"].alias(
                "top_value"
            ),
            coalesce(F.max(non_null_count), lit(0)).alias("top_count"),
        )
    )


def _unpivot_text_columns(table: DataFrame, source: str) -> DataFrame:
    """Unpivot the string columns. A zero-weight null row preserves an empty table's columns."""
    columns = [name for name, dtype in table.dtypes if dtype == "string"]
    return (
        table.select(*columns, lit(1).alias("weight"))
        .unionByName(
            create_literal_row(table.sparkSession, weight=0), allowMissingColumns=True
        )
        .unpivot("weight", columns, "column_name", "value")
        .withColumn("source", lit(source))
    )


def find_amount_outliers(customers: DataFrame) -> DataFrame:
    """Return the records whose amount is an IQR outlier, using exact quartiles per feed."""
    amounts = customers.filter(col("amount").isNotNull()).select(
        *CUSTOMER_KEY_COLUMNS, "amount"
    )
    q1 = col("q1").cast("decimal(20,0)")
    q3 = col("q3").cast("decimal(20,0)")
    margin = OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    amount = col("amount")
    side = when(amount < q1 - margin, "low").when(amount > q3 + margin, "high")
    # The quartiles are one row per feed, so they are safe to broadcast.
    return (
        lookup(
            amounts, broadcast(_compute_quartiles(amounts)), ["source_system"], "inner"
        )
        .withColumn("side", side)
        .filter(col("side").isNotNull())
    )


def _compute_quartiles(amounts: DataFrame) -> DataFrame:
    window = SlicedWindow(["source_system"], ["amount"])
    counts = window.slice(amounts.groupBy("source_system", "amount").count())
    feed_sizes = counts.groupBy("source_system").agg(F.sum("count").alias("size"))

    def compute_quartile(quartile: int) -> Column:
        reaches_quartile = 4 * col("position") >= quartile * col("size")
        return F.min(when(reaches_quartile, col("amount"))).alias(f"q{quartile}")

    return (
        window.with_running_total(counts, col("count"), "position")
        .join(broadcast(feed_sizes), "source_system")
        .groupBy("source_system")
        .agg(compute_quartile(1), compute_quartile(3))
    )


def estimate_distinct_counts(customers: DataFrame, sources: Iterable[str]) -> DataFrame:
    """Estimate the distinct customers, names and identities per source and overall ('all').

    Each task emits one HyperLogLog sketch per source, so only sketches are shuffled, not records.
    """
    has_name = col("name_key") != ""
    # The hash skips nulls, so a flag distinguishes a null birth date from a null nationality.
    identity_hash = xxhash64("name_key", "dob", isnull("dob"), "nationality")
    sketch_keys = {
        "customers": when(
            col("customer_id").isNotNull(), xxhash64(*CUSTOMER_KEY_COLUMNS)
        ),
        "names": when(has_name, xxhash64("name_key")),
        "identities": when(has_name, identity_hash),
    }
    sketches = [
        hll_sketch_agg(key, _SKETCH_BITS).alias(name)
        for name, key in sketch_keys.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_keys
    ]
    placeholder = create_literal_row(customers.sparkSession, weight=0)
    return (
        customers.withColumn("name_key", prevent_pushdown(name_key("full_name")))
        .withColumn("weight", lit(1))
        .unionByName(
            placeholder.withColumn("source_system", explode_literals(sources)),
            allowMissingColumns=True,
        )
        .groupBy("source_system")
        .agg(F.sum("weight").alias("row_count"), *sketches)
        .withColumn("source_system", explode(array("source_system", lit("all"))))
        .groupBy("source_system")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )
