"""Rank customer segments by their rate of confirmed watchlist matches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    months_between,
    sqrt,
    struct,
    try_divide,
    when,
)

from namesieve.functions.dates import date_literal, is_past_date, parse_iso_date
from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS
from namesieve.operators.ordering import with_row_number
from namesieve.operators.verdicts import get_latest_verdicts
from namesieve.sources.storage import checkpoint

FACTORS = ("product", "country", "age_band", "amount_band")
UNKNOWN = "unknown"
# Age and amount band labels, keyed by inclusive lower bound.
AGE_BANDS = {0: "under 30", 30: "30-44", 45: "45-59", 60: "60 and over"}
AMOUNT_BANDS = {
    1: "under 10k",
    10_000: "10k-100k",
    100_000: "100k-500k",
    500_000: "500k and over",
}

_Z_95 = 1.96


def rank_risk_factors(
    customers: DataFrame, reviews: DataFrame, countries: DataFrame, as_of: date
) -> DataFrame:
    """Rank every observed combination of factor values by risk.

    A null factor means any value. `lift` is the segment's confirmed match rate divided by the
    overall rate. Segments are ranked by `assured_lift`, the lift at the lower bound of the rate's
    95% Wilson interval, so that small segments do not rank first by chance. `customers` is the
    sample size.
    """
    base_counts = checkpoint(
        _build_customer_profiles(customers, reviews, countries, as_of)
        .groupBy(*FACTORS)
        .agg(count("*").alias("customers"), count_if("is_match").alias("confirmed"))
    )
    overall_rate = base_counts.select(
        try_divide(F.sum("confirmed"), F.sum("customers"))
    ).scalar()
    sample_size = col("customers")
    rate = col("match_rate")
    risk_tiers = countries.select(col("country_code").alias("country"), "risk_tier")
    segments = (
        base_counts.cube(*FACTORS)
        .agg(
            F.sum("customers").alias("customers"), F.sum("confirmed").alias("confirmed")
        )
        .filter(coalesce(*FACTORS).isNotNull())
        .join(risk_tiers, "country", "left")
        .select(*FACTORS, "risk_tier", "customers", "confirmed")
        .withColumn("match_rate", col("confirmed") / sample_size)
        .withColumn("lift", try_divide(rate, overall_rate))
        .withColumn(
            "assured_lift",
            try_divide(_wilson_lower_bound(rate, sample_size), overall_rate),
        )
    )
    order_by = [desc_nulls_last("assured_lift"), desc("customers"), *FACTORS]
    return with_row_number(segments, order_by, "risk_rank")


def _build_customer_profiles(
    customers: DataFrame, reviews: DataFrame, countries: DataFrame, as_of: date
) -> DataFrame:
    """Build one profile row per customer from their record with the largest amount."""
    max_amount_records = (
        customers.filter(col("customer_id").isNotNull())
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(F.max(struct("amount", "dob", "nationality")).alias("record"))
        .select(*CUSTOMER_KEY_COLUMNS, "record.*")
    )
    confirmed = (
        get_latest_verdicts(reviews)
        .filter("is_match")
        .select(*CUSTOMER_KEY_COLUMNS, "is_match")
    )
    birth_date = when(is_past_date("dob", as_of), parse_iso_date("dob"))
    return (
        max_amount_records.join(
            confirmed.distinct(), list(CUSTOMER_KEY_COLUMNS), "left"
        )
        .join(countries, col("nationality") == col("country_code"), "left")
        .select(
            col("source_system").alias("product"),
            coalesce("country_code", lit(UNKNOWN)).alias("country"),
            _bucketize(
                months_between(date_literal(as_of), birth_date) / 12, AGE_BANDS
            ).alias("age_band"),
            _bucketize(col("amount"), AMOUNT_BANDS).alias("amount_band"),
            "is_match",
        )
    )


def _bucketize(value: Column, bands: dict[int, str]) -> Column:
    cases = [
        when(value >= lower_bound, label)
        for lower_bound, label in reversed(bands.items())
    ]
    return coalesce(*cases, lit(UNKNOWN))


def _wilson_lower_bound(rate: Column, sample_size: Column) -> Column:
    z_sq_over_n = _Z_95**2 / sample_size
    margin = _Z_95 * sqrt((rate * (1 - rate) + z_sq_over_n / 4) / sample_size)
    return when(
        rate > 0, (rate + z_sq_over_n / 2 - margin) / (1 + z_sq_over_n)
    ).otherwise(0.0)
