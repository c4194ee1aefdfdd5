"""Data quality and profiling jobs for the screening inputs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesieve.operators import monitoring, name_tokens, profiling, quality
from namesieve.operators.ingest import FEED_LAYOUTS, unify
from namesieve.operators.keyed import union_all
from namesieve.plans.inputs import (
    RUN_DATE,
    RUN_TIME,
    open_store,
    read_customers,
    read_feeds,
)
from namesieve.scorecard import refresh_scorecard
from namesieve.session import run_concurrently
from namesieve.sources.storage import new_temp_path
from namesieve.sources.tables import read_table

DELAY_PERCENTILES = (50, 90, 95, 99)


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fill rate of every column in the feeds and the watchlist."""
    watchlist = read_table(spark, data_dir, "watchlist").drop("entry_no")
    return quality.completeness({**read_feeds(spark, data_dir), "watchlist": watchlist})


def dq_accuracy(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Measure the share of values that pass format, range or country code validation."""
    countries = read_table(spark, data_dir, "country_codes")
    watchlist = read_table(spark, data_dir, "watchlist")
    feed_accuracy = quality.measure_feed_accuracy(
        read_feeds(spark, data_dir), countries, as_of
    )
    return union_all(
        [
            feed_accuracy,
            quality.measure_watchlist_accuracy(
                watchlist, "watchlist", countries, as_of
            ),
        ]
    )


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of customers with consistent identity fields within and across feeds."""
    customers = read_customers(spark, data_dir)
    feed_consistency = quality.measure_feed_consistency(customers, list(FEED_LAYOUTS))
    return union_all(
        [feed_consistency, quality.measure_cross_feed_consistency(customers)]
    )


def dq_timeliness(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Measure the arrival latency of updates and the freshness of customer records."""
    return quality.timeliness(read_table(spark, data_dir, "feed_updates"), as_of)


def dq_dashboard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh the scorecard of the four quality metrics per feed and record it in the history."""
    return refresh_scorecard(
        read_feeds(spark, data_dir),
        read_table(spark, data_dir, "feed_updates"),
        read_table(spark, data_dir, "country_codes"),
        work_dir or new_temp_path(spark, "quality"),
        run_date,
    )


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplicate rows and duplicate customer IDs in each feed."""
    feeds = read_feeds(spark, data_dir)
    return union_all(
        [profiling.profile_uniqueness(feed, name) for name, feed in feeds.items()]
    )


def dq_row_quarantine(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Split records into the `clean` and `quarantine` tables and return the quarantined rows."""
    store = open_store(spark, work_dir, "validation")
    customers = unify(read_feeds(spark, data_dir), with_amount=True)
    countries = read_table(spark, data_dir, "country_codes")
    validated = quality.with_fault_reasons(customers, countries, as_of)
    is_clean = col("reasons") == ""
    write_tasks = [
        lambda: store.replace("quarantine", validated.filter(~is_clean)),
        lambda: store.replace("clean", validated.filter(is_clean).drop("reasons")),
    ]
    return run_concurrently(spark, write_tasks)[0]


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column to detect placeholder values and skew."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return profiling.profile_columns(
        {**read_feeds(spark, data_dir), "watchlist": watchlist}
    )


def dq_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loan amounts and credit limits that are outliers within their feed."""
    return profiling.find_amount_outliers(
        unify(read_feeds(spark, data_dir), with_amount=True)
    )


def dq_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when daily identity field completeness drops well below the preceding week's level."""
    return monitoring.compute_daily_completeness_alerts(
        read_table(spark, data_dir, "feed_updates")
    )


def dq_nationality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each feed's nationality distribution."""
    return monitoring.compute_nationality_drift(
        read_table(spark, data_dir, "feed_updates")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of customers, names and identities per feed and overall."""
    return profiling.estimate_distinct_counts(
        read_customers(spark, data_dir), FEED_LAYOUTS
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = DELAY_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of update arrival delay for each feed."""
    return monitoring.estimate_delay_quantiles(
        read_table(spark, data_dir, "feed_updates"), percentiles
    )


def frequent_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customer name tokens, which cause most false positives."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return name_tokens.find_frequent_tokens(
        unify(read_feeds(spark, data_dir)), watchlist
    )
