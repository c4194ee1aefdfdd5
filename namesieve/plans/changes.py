"""Jobs for incremental merges, rescreening, change history and backfills.

When rerun in the same `work_dir`, the merge and rescreen jobs load their existing table and apply
only changes newer than those already merged.
"""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS
from namesieve.operators import rescreening, updates
from namesieve.operators.ingest import RECORD_COLUMNS
from namesieve.operators.reconcile import reconcile, report_checksums
from namesieve.operators.screening import Screener, match_score
from namesieve.plans.inputs import RUN_TIME, open_store, read_customers, read_matches
from namesieve.rules import STANDARD_RULES
from namesieve.run import backfill
from namesieve.session import run_concurrently
from namesieve.sources.merged import MergedTable
from namesieve.sources.reports import read_report, write_report
from namesieve.sources.storage import new_temp_path
from namesieve.sources.tables import read_table, repartition_small_table

# As-of timestamp of the initial feed and watchlist snapshots, before any updates.
SNAPSHOT_TIME = datetime(2023, 11, 1, tzinfo=timezone.utc)
BACKFILL_DATES = tuple(date(year, 1, 1) for year in range(2021, 2025))

# Merge keys for each change feed, and the columns that order changes within a key.
_BY_CUSTOMER = (CUSTOMER_KEY_COLUMNS, updates.UPDATE_ORDER)
_BY_ENTRY = (["entry_no"], updates.LIST_CHANGE_ORDER)


def _reconcile_and_write_report(
    screened: DataFrame, output_dir: str, run_time: datetime
) -> str:
    return write_report(
        reconcile(screened, STANDARD_RULES.threshold, run_time), output_dir, run_time
    )


def merge_feed_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the unified customers, then merge in account openings, updates and closures."""
    table = MergedTable(
        open_store(spark, work_dir, "customers"), "customers", *_BY_CUSTOMER
    )
    existing = table.open(lambda: read_customers(spark, data_dir, with_amount=True))
    return table.merge(
        updates.with_record_count(
            read_table(spark, data_dir, "feed_updates"), existing
        ),
        lambda new_changes: updates.merge_customers(
            existing, updates.deciding_updates(new_changes)
        ),
        fixed=[updates.COPIES_COLUMN],
    )


def merge_watchlist_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the watchlist, then merge in additions, amendments and delistings."""
    table = MergedTable(
        open_store(spark, work_dir, "watchlist"), "watchlist", *_BY_ENTRY
    )
    existing = table.open(lambda: read_table(spark, data_dir, "watchlist"))
    return table.merge(
        read_table(spark, data_dir, "watchlist_updates"),
        lambda new_changes: updates.merge_watchlist(
            existing, updates.get_latest_changes(new_changes)
        ),
    )


def customer_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each customer's identity for point-in-time queries."""
    history = updates.build_identity_history(
        read_table(spark, data_dir, "feed_updates")
    )
    return open_store(spark, work_dir, "history").replace("customer_history", history)


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each watchlist entry with its validity period."""
    changes = read_table(spark, data_dir, "watchlist_updates")
    return updates.build_watchlist_history(
        read_table(spark, data_dir, "watchlist"), changes
    )


def rescreen_changed_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a run's results, then update them by screening only the customers that changed."""
    table = MergedTable(
        open_store(spark, work_dir, "results"), "screened", *_BY_CUSTOMER
    )
    screener = Screener(read_table(spark, data_dir, "watchlist"))
    existing = table.open(lambda: screener.screen(read_customers(spark, data_dir)))
    return table.merge(
        updates.with_record_count(
            read_table(spark, data_dir, "feed_updates"), existing
        ),
        lambda new_changes: rescreening.rescreen_updated(
            existing, new_changes, screener
        ),
        fixed=[updates.COPIES_COLUMN],
    )


def rescreen_after_list_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a run's results, rescreen for watchlist updates, and return the changed results."""
    table = MergedTable(open_store(spark, work_dir, "results"), "results", *_BY_ENTRY)
    result_cols = [
        rescreening.extract_match_result().alias(name)
        for name in ("first_result", "result")
    ]
    existing = table.open(
        lambda: read_matches(spark, data_dir).select(*RECORD_COLUMNS, *result_cols)
    )
    watchlist, applied_changes = (
        read_table(spark, data_dir, "watchlist"),
        table.merged_changes(),
    )
    if applied_changes is not None:
        watchlist = updates.merge_watchlist(
            watchlist, updates.get_latest_changes(applied_changes)
        )
    updated = table.merge(
        read_table(spark, data_dir, "watchlist_updates"),
        lambda new_changes: rescreening.rescreen_for_list_changes(
            existing, watchlist, new_changes
        ),
    )
    return rescreening.find_changed_results(
        updated.withColumn("previous", updated["first_result"])
    )


def report_diff(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write reports before and after all updates, and return customers whose result changed."""
    output_dir = work_dir or new_temp_path(spark, "reports")
    customers = read_customers(spark, data_dir)
    watchlist = read_table(spark, data_dir, "watchlist")

    def build_old_report() -> DataFrame:
        screened = Screener(watchlist).screen(customers)
        return read_report(
            spark, _reconcile_and_write_report(screened, output_dir, SNAPSHOT_TIME)
        )

    def build_new_report() -> DataFrame:
        watchlist_changes = updates.get_latest_changes(
            read_table(spark, data_dir, "watchlist_updates")
        )
        customer_changes = updates.deciding_updates(
            read_table(spark, data_dir, "feed_updates")
        )
        screener = Screener(updates.merge_watchlist(watchlist, watchlist_changes))
        screened = screener.screen(updates.merge_customers(customers, customer_changes))
        return read_report(
            spark, _reconcile_and_write_report(screened, output_dir, RUN_TIME)
        )

    return rescreening.compare_reports(
        *run_concurrently(spark, [build_old_report, build_new_report])
    )


def backfill_reports(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Backfill missing reports from the entries listed as of each date, and return checksums."""
    customers = read_customers(spark, data_dir)
    watchlist = read_table(spark, data_dir, "watchlist")
    paths = backfill(
        customers, watchlist, work_dir or new_temp_path(spark, "reports"), run_dates
    )
    reports = read_report(spark, list(paths.values()))
    run_date = substring_index("recon_timestamp", " ", 1).cast("date").alias("run_date")
    return reports.groupBy(run_date, "source_system").agg(*report_checksums())


def screen_at_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each customer update against the watchlist as of its change time, for auditing."""
    table_names = ("feed_updates", "watchlist", "watchlist_updates")
    inputs = [
        repartition_small_table(read_table(spark, data_dir, name))
        for name in table_names
    ]
    matches = rescreening.screen_as_of_change(*inputs)
    return matches.select(
        "update_id",
        *CUSTOMER_KEY_COLUMNS,
        "changed_at",
        "match.entry_no",
        "match.list_change_id",
        matches["match.entity_id"].alias("matched_entity_id"),
        "match.category",
        match_score(),
    )
