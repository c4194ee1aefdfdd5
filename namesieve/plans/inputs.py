"""Input readers and defaults shared by most jobs."""

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.ingest import FEED_LAYOUTS, unify
from namesieve.operators.reconcile import reconcile
from namesieve.operators.screening import Screener, score_given_pairs
from namesieve.rules import STANDARD_RULES, MatchRules
from namesieve.session import run_concurrently
from namesieve.sources.storage import new_temp_path
from namesieve.sources.tables import TableStore, read_table, repartition_small_table

# Default as-of timestamp for job reports.
RUN_TIME = datetime(2024, 2, 1, tzinfo=timezone.utc)
RUN_DATE = RUN_TIME.date()


def open_store(spark: SparkSession, work_dir: str | None, job_name: str) -> TableStore:
    """Open a job's table store in `work_dir`, or in a new shared directory if none is given."""
    return TableStore(spark, work_dir or new_temp_path(spark, job_name))


def _read_each_feed(
    spark: SparkSession, read_feed: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    feeds = run_concurrently(spark, [partial(read_feed, name) for name in FEED_LAYOUTS])
    return dict(zip(FEED_LAYOUTS, feeds, strict=True))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three raw product feeds, keyed by feed name."""
    return _read_each_feed(spark, lambda name: read_table(spark, data_dir, name))


def read_customers(
    spark: SparkSession, data_dir: str, *, with_amount: bool = False
) -> DataFrame:
    """Read the unified customer records, repartitioned to parallelise name processing."""
    feeds = _read_each_feed(
        spark, lambda name: repartition_small_table(read_table(spark, data_dir, name))
    )
    return unify(feeds, with_amount=with_amount)


def load_screening_inputs(
    spark: SparkSession,
    data_dir: str,
    rules: MatchRules = STANDARD_RULES,
    *,
    with_amount: bool = False,
) -> tuple[Screener, DataFrame]:
    """Build the watchlist screener and read the unified customer records concurrently."""
    load_tasks = [
        lambda: Screener(read_table(spark, data_dir, "watchlist"), rules),
        lambda: read_customers(spark, data_dir, with_amount=with_amount),
    ]
    screener, customers = run_concurrently(spark, load_tasks)
    return screener, customers


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer record with its amount, match keys and `match` (null for non-hits)."""
    screener, customers = load_screening_inputs(spark, data_dir, with_amount=True)
    return screener.match(customers)


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the records from `read_matches` that are hits."""
    screener, customers = load_screening_inputs(spark, data_dir, with_amount=True)
    return screener.hits(customers)


def read_reconciled(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Screen every customer record, and add its status and reconciliation timestamp."""
    screener, customers = load_screening_inputs(spark, data_dir)
    return reconcile(screener.screen(customers), screener.rules.threshold, run_time)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst-reviewed pairs, repartitioned to parallelise name processing."""
    return repartition_small_table(read_table(spark, data_dir, "match_reviews"))


def read_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and score the analyst-reviewed pairs."""
    return score_given_pairs(read_reviews(spark, data_dir))
