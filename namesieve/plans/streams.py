"""Streaming jobs that each replay a stored table and run until all its rows are processed.

When restarted with the same `work_dir`, a job resumes and processes only newly added rows.
"""

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.ingest import FEED_LAYOUTS, Layouts
from namesieve.operators.screening import Screener
from namesieve.plans.inputs import read_customers
from namesieve.sources.storage import new_temp_path
from namesieve.sources.tables import read_table
from namesieve.streaming import customers
from namesieve.streaming.deliveries import DeliveryScreening
from namesieve.streaming.job import StreamJob
from namesieve.streaming.replay import replay
from namesieve.streaming.watchlist import WatchlistAlerts

# Sort columns that define the arrival order of each table's rows.
_ARRIVAL = {
    "feed_updates": ("received_at", "update_id"),
    "watchlist_updates": ("change_id",),
    "feed_files": ("delivered_at", "file_id"),
}


def _replay_and_process(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    df = read_table(job.spark, data_dir, table)
    return job.catch_up(replay(df, _ARRIVAL[table], job.folder))


def _screener(spark: SparkSession, data_dir: str) -> Screener:
    return Screener(read_table(spark, data_dir, "watchlist"))


def stream_screening(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Screen new and changed customers as their updates arrive."""
    job_dir = work_dir or new_temp_path(spark, "update-screening")
    job = customers.UpdateScreening(spark, job_dir, _screener(spark, data_dir))
    return _replay_and_process(job, data_dir, "feed_updates")


def stream_daily_hits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain daily screening totals per feed, accounting for late-arriving updates."""
    job_dir = work_dir or new_temp_path(spark, "daily-hits")
    job = customers.DailyHits(spark, job_dir, _screener(spark, data_dir))
    return _replay_and_process(job, data_dir, "feed_updates")


def stream_customer_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each updated customer's current identity and screening status."""
    job_dir = work_dir or new_temp_path(spark, "customer-status")
    job = customers.CustomerStatus(spark, job_dir, _screener(spark, data_dir))
    return _replay_and_process(job, data_dir, "feed_updates")


def stream_status_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an event when a customer becomes a hit, is cleared or matches a different entity."""
    job_dir = work_dir or new_temp_path(spark, "status-changes")
    job = customers.StatusChanges(spark, job_dir, _screener(spark, data_dir))
    return _replay_and_process(job, data_dir, "feed_updates")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor volume, duplicates, delays and missing identity fields in 24-hour sliding windows."""
    job = customers.QualityMonitor(
        spark, work_dir or new_temp_path(spark, "quality-monitor")
    )
    return _replay_and_process(job, data_dir, "feed_updates")


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Screen each new or amended watchlist entry against all customers as it is published."""
    job_dir = work_dir or new_temp_path(spark, "watchlist-alerts")
    job = WatchlistAlerts(spark, job_dir, read_customers(spark, data_dir))
    return _replay_and_process(job, data_dir, "watchlist_updates")


def stream_delivered_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    layouts: Layouts = FEED_LAYOUTS,
) -> DataFrame:
    """Validate and screen CSV files on arrival, and summarize the latest delivery per file name."""
    job_dir = work_dir or new_temp_path(spark, "delivery-screening")
    lines_path = f"{data_dir}/feed_lines.parquet"
    job = DeliveryScreening(
        spark, job_dir, _screener(spark, data_dir), lines_path, layouts
    )
    return _replay_and_process(job, data_dir, "feed_files")
