"""Data-quality metrics: completeness, accuracy, consistency and timeliness.

Every metric returns rows of `source`, `rule`, `checked`, `passed` and `ratio`. A rule is a boolean
column: true passes, false fails, and null means that the rule does not apply to the row.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from namesieve.functions.dates import is_past_date, timestamp_literal
from namesieve.functions.keys import (
    CUSTOMER_KEY_COLUMNS,
    IDENTITY_COLUMNS,
    name_key,
    nationality_key,
)
from namesieve.functions.scoring import prevent_pushdown
from namesieve.functions.text import empty_to_null, has_letter, is_filled, strip
from namesieve.operators.ingest import FEED_LAYOUTS, Layouts, normalize_feed
from namesieve.operators.keyed import (
    explode_literals,
    create_literal_row,
    union_all,
    total,
)
from namesieve.operators.updates import deduplicate_updates, is_late

LIST_CATEGORIES = ("PEP", "Sanctions", "Adverse Media")
REFRESH_PERIOD = timedelta(days=30)


def with_pass_ratio(counts: DataFrame) -> DataFrame:
    """Add `ratio`, the fraction of checked values that passed; null if none was checked."""
    return counts.withColumn("ratio", try_divide("passed", "checked"))


def _rule_counts_struct(rule: str, checked: Column, passed: Column) -> Column:
    return struct(
        lit(rule).alias("rule"), checked.alias("checked"), passed.alias("passed")
    )


def tallies(rules: Mapping[str, Column]) -> Column:
    """Aggregate the rules into `tallies`, an array of `rule`, `checked` and `passed` structs."""
    rule_counts = [
        _rule_counts_struct(name, count(rule), count_if(rule))
        for name, rule in rules.items()
    ]
    return array(*rule_counts).alias("tallies")


def measure(table: DataFrame, source: str, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate the rules in a single pass, returning one row per rule even for an empty table."""
    counts = table.agg(tallies(rules))
    return with_pass_ratio(
        counts.select(lit(source).alias("source"), inline("tallies"))
    )


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Measure the fraction of values that are neither null nor blank, per table and column."""
    table_metrics = [
        measure(table, source, {column: is_filled(column) for column in table.columns})
        for source, table in tables.items()
    ]
    return union_all(table_metrics)


def _with_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    join_condition = nationality_key("nationality") == col("country_code")
    return df.join(countries.select("country_code"), join_condition, "left")


def _check_if_filled(column: str, check: Column) -> Column:
    return when(is_filled(column), check)


def _identity_rules(name: str, as_of: date) -> dict[str, Column]:
    return {
        "name_has_letter": _check_if_filled(name, has_letter(name)),
        "dob_valid": _check_if_filled("dob", is_past_date(strip("dob"), as_of)),
        "nationality_known": _check_if_filled(
            "nationality", col("country_code").isNotNull()
        ),
    }


def measure_feed_accuracy(
    feeds: Mapping[str, DataFrame],
    countries: DataFrame,
    as_of: date,
    layouts: Layouts = FEED_LAYOUTS,
) -> DataFrame:
    """Measure the pass rate of each feed's populated values on format, range and country checks."""
    rules = {
        **_identity_rules("full_name", as_of),
        "amount_positive": col("amount") > 0,
    }

    def measure_feed(source: str) -> DataFrame:
        records = normalize_feed(feeds[source], source, layouts[source])
        return measure(_with_country(records, countries), source, rules)

    return union_all([measure_feed(source) for source in feeds])


def measure_watchlist_accuracy(
    watchlist: DataFrame, source: str, countries: DataFrame, as_of: date
) -> DataFrame:
    """Like `measure_feed_accuracy`, but check the listing date and category instead of the amount."""
    rules = {
        **_identity_rules("entity_name", as_of),
        "listed_date_valid": _check_if_filled(
            "listed_date", is_past_date(strip("listed_date"), as_of)
        ),
        "category_known": _check_if_filled(
            "category", strip("category").isin(*LIST_CATEGORIES)
        ),
    }
    return measure(_with_country(watchlist, countries), source, rules)


def _normalize_for_comparison(customers: DataFrame) -> DataFrame:
    normalized = customers.withColumn(
        "full_name", prevent_pushdown(name_key("full_name"))
    )
    return normalized.select(
        *CUSTOMER_KEY_COLUMNS,
        *(empty_to_null(field).alias(field) for field in IDENTITY_COLUMNS)
    )


def _has_one_value(column: str) -> Column:
    return equal_null(F.min(column), F.max(column)).alias(column)


def measure_feed_consistency(customers: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Measure, per feed, the fraction of multi-row customers whose rows agree on an identity field.

    Names are compared by their normalized keys, and missing values do not count as conflicts.
    """
    duplicate_customers = (
        _normalize_for_comparison(customers.filter(col("customer_id").isNotNull()))
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(count("*").alias("records"), *map(_has_one_value, IDENTITY_COLUMNS))
        .filter(col("records") > 1)
    )
    placeholders = create_literal_row(
        customers.sparkSession, source_system=explode_literals(sources)
    )
    return with_pass_ratio(
        duplicate_customers.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(col("source_system").alias("source"))
        .agg(tallies({field: col(field) for field in IDENTITY_COLUMNS}))
        .select("source", inline("tallies"))
    )


def measure_cross_feed_consistency(customers: DataFrame) -> DataFrame:
    """Measure the fraction of people in multiple feeds who have a consistent nationality.

    People are identified by name and birth date.
    """
    cross_feed_people = (
        _normalize_for_comparison(customers)
        .dropna(subset=["full_name", "dob"])
        .groupBy("full_name", "dob")
        .agg(_has_one_value("source_system"), _has_one_value("nationality"))
        .filter(~col("source_system"))
    )
    return measure(
        cross_feed_people, "all", {"nationality_across_feeds": col("nationality")}
    )


def timeliness(updates: DataFrame, as_of: datetime) -> DataFrame:
    """Measure the fractions of on-time updates and recently refreshed customers per source."""
    received = updates.filter(col("received_at") <= timestamp_literal(as_of))
    is_fresh = col("last_change") >= timestamp_literal(as_of - REFRESH_PERIOD)
    rule_counts = array(
        _rule_counts_struct("received_within_24h", F.sum("updates"), F.sum("prompt")),
        _rule_counts_struct("refreshed_within_30d", count("*"), count_if(is_fresh)),
    )
    return with_pass_ratio(
        deduplicate_updates(
            received, *CUSTOMER_KEY_COLUMNS, "changed_at", "received_at"
        )
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            count("*").alias("updates"),
            count_if(~is_late()).alias("prompt"),
            F.max("changed_at").alias("last_change"),
        )
        .groupBy(col("source_system").alias("source"))
        .agg(rule_counts.alias("tallies"))
        .select("source", inline("tallies"))
    )


def build_scorecard(
    counts: DataFrame, sources: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Sum rule counts into one row per source and metric. `counts` needs a `metric` column."""
    placeholders = (
        create_literal_row(counts.sparkSession, checked=0, passed=0)
        .withColumn("source", explode_literals(sources))
        .withColumn("metric", explode_literals(metrics))
    )
    return with_pass_ratio(
        union_all(
            [
                placeholders,
                counts.filter(col("source").isin(*sources)).select(
                    placeholders.columns
                ),
            ]
        )
        .groupBy(col("source").alias("source_system"), "metric")
        .agg(total("checked").alias("checked"), total("passed").alias("passed"))
    )


def with_fault_reasons(
    customers: DataFrame, countries: DataFrame, as_of: date
) -> DataFrame:
    """Add `reasons`: a unified record's failed checks, comma-separated. Nulls count as failures."""
    checks = {
        "id": is_filled("customer_id"),
        "name": has_letter("full_name"),
        "dob": is_past_date("dob", as_of),
        "nationality": col("country_code").isNotNull(),
        "amount": col("amount") > 0,
    }
    failed_checks = [
        when(is_valid, None).otherwise(reason) for reason, is_valid in checks.items()
    ]
    reasons = prevent_pushdown(concat_ws(",", *failed_checks)).alias("reasons")
    return _with_country(customers, countries).select(*customers.columns, reasons)
