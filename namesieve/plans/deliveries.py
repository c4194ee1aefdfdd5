"""Jobs that ingest and monitor the CSV files delivered by branches."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from namesieve.ledger import DeliveryLedger
from namesieve.operators import deliveries
from namesieve.operators.ingest import FEED_LAYOUTS, Layouts
from namesieve.operators.reconcile import REPORT_COLUMNS, with_recon_timestamp
from namesieve.operators.screening import Screener
from namesieve.plans.inputs import RUN_TIME, open_store
from namesieve.session import run_concurrently
from namesieve.sources.reports import write_report
from namesieve.sources.storage import materialize, new_temp_path
from namesieve.sources.tables import read_table, repartition_small_table

# Range of business days on which a delivery is expected from every feed.
FIRST_BUSINESS_DAY = date(2023, 11, 1)
LAST_BUSINESS_DAY = date(2024, 1, 30)


def _read_files_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = repartition_small_table(read_table(spark, data_dir, "feed_lines"))
    return read_table(spark, data_dir, "feed_files"), lines


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    layouts: Layouts = FEED_LAYOUTS,
) -> DataFrame:
    """Parse each file by its header, write `accepted` and `quarantine`, and return their union."""
    store = open_store(spark, work_dir, "records")
    files, lines = _read_files_and_lines(spark, data_dir)
    parsed = materialize(deliveries.parse_records(files, lines, layouts), "parsed")
    write_tasks = [
        lambda: store.replace("accepted", deliveries.accepted_records(parsed)),
        lambda: store.replace("quarantine", deliveries.rejected_records(parsed)),
    ]
    accepted, rejected = run_concurrently(spark, write_tasks)
    return accepted.unionByName(rejected.drop("line_text"), allowMissingColumns=True)


def screen_delivered_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    layouts: Layouts = FEED_LAYOUTS,
) -> DataFrame:
    """Validate and screen unprocessed files, and report on all files not superseded by a resend."""
    output_dir = work_dir or new_temp_path(spark, "deliveries")
    screener = Screener(read_table(spark, data_dir, "watchlist"))
    ledger = DeliveryLedger(spark, output_dir, screener, layouts)
    ledger.catch_up(*_read_files_and_lines(spark, data_dir))
    reconciled = with_recon_timestamp(ledger.screened_records(), run_time)
    write_report(reconciled, output_dir, run_time)
    return reconciled.select("file_id", "line_no", *REPORT_COLUMNS)


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Reconcile each file's declared row count with the records received, accepted and rejected."""
    return deliveries.reconcile_deliveries(
        *_read_files_and_lines(spark, data_dir), layouts
    )


def delivery_schema_drift(
    spark: SparkSession, data_dir: str, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Detect schema drift by comparing each feed's delivered headers with the expected header."""
    return deliveries.detect_schema_drift(
        read_table(spark, data_dir, "feed_files"), layouts
    )


def delivery_timeliness(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_BUSINESS_DAY,
    last_day: date = LAST_BUSINESS_DAY,
) -> DataFrame:
    """Report whether files were on time, late or missing for each feed and business day."""
    files = read_table(spark, data_dir, "feed_files")
    return deliveries.compute_daily_timeliness(files, first_day, last_day)
