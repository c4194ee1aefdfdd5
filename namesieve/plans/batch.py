"""Jobs for the batch pipeline and its stages: staging, screening, reporting and summaries."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, length, lit

from namesieve.operators.ingest import FEED_LAYOUTS, unify
from namesieve.operators.keyed import create_literal_row, union_all, total
from namesieve.operators.ordering import with_row_number
from namesieve.operators.reconcile import (
    count_hits_by,
    report_checksums,
    compute_status_totals,
)
from namesieve.plans.inputs import (
    RUN_TIME,
    open_store,
    read_feeds,
    read_reconciled,
    load_screening_inputs,
)
from namesieve.rules import STANDARD_RULES, MatchRules
from namesieve.run import ScreeningRun, run_screening, store_by_status
from namesieve.session import run_concurrently
from namesieve.settings import run_from_settings
from namesieve.sources.csv_files import (
    POSITION_COLUMN,
    read_csv_records,
    write_crlf_csv,
    write_csv,
)
from namesieve.sources.reports import (
    publish_report,
    read_report,
    report_name,
    write_report,
)
from namesieve.sources.staging import WATCHLIST, Source, stage_sources
from namesieve.sources.storage import new_temp_path
from namesieve.sources.tables import read_table

# Feeds expected by staging. `auto_loan` has no table in the data directory.
CONFIGURED_FEEDS = (*FEED_LAYOUTS, "auto_loan")


def _run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str, **settings
) -> ScreeningRun:
    feeds = {
        name: Source(f"{data_dir}/{name}.parquet", "parquet") for name in FEED_LAYOUTS
    }
    watchlist = Source(f"{data_dir}/{WATCHLIST}.parquet", "parquet")
    return run_screening(spark, feeds, watchlist, output_dir, **settings)


def screening_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: MatchRules = STANDARD_RULES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stage, screen and label every record, write and publish the report, and return its rows."""
    output_dir = work_dir or new_temp_path(spark, "screening-report")
    publish_dir = f"{output_dir}/published"
    run = _run_pipeline(
        spark,
        data_dir,
        output_dir,
        publish_to=publish_dir,
        rules=rules,
        run_time=run_time,
    )
    run.log_summary()
    return run.report()


def configured_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run config-driven screening on four source formats, and number the published records."""
    output_dir = work_dir or new_temp_path(spark, "configured-run")
    delivery_options = {"lines": f"{data_dir}/feed_lines.parquet", "feed": "auto_loan"}
    settings = {
        "feeds": {
            **_export_feeds(spark, data_dir),
            "auto_loan": {
                "location": f"{data_dir}/feed_files.parquet",
                "format": "deliveries",
                "options": delivery_options,
                "columns": {"address": "address", "amount": "loan_amount"},
            },
        },
        "watchlist": {
            "location": f"{data_dir}/{WATCHLIST}.parquet",
            "format": "parquet",
        },
        "output": output_dir,
        "run_time": RUN_TIME,
        "ordered": True,
        "publish_to": f"{output_dir}/published",
        "publish_prefix": "compliance/daily",
    }
    publication = run_from_settings(spark, settings).publication
    published = read_csv_records(spark, publication.path, in_order=True)
    records = with_row_number(published, [POSITION_COLUMN], "position", is_sorted=True)
    object_key = lit(publication.object_key).cast("string").alias("object_key")
    return records.select("position", object_key, "csv_record")


def _export_feeds(spark: SparkSession, data_dir: str) -> dict[str, dict]:
    """Export each feed in its source system's format, and return the settings to read it."""
    export_dir = new_temp_path(spark, "exports")
    table_name = f"credit_card_{uuid.uuid4().hex}"
    housing_loans, student_loans, credit_cards = read_feeds(spark, data_dir).values()
    write_tasks = [
        lambda: write_crlf_csv(housing_loans, f"{export_dir}/loans", sep=";"),
        lambda: student_loans.write.json(f"{export_dir}/students"),
        lambda: credit_cards.write.saveAsTable(
            table_name, format="parquet", path=f"{export_dir}/cards"
        ),
    ]
    run_concurrently(spark, write_tasks)
    return {
        "housing_loan": {
            "location": f"{export_dir}/loans",
            "format": "csv",
            "options": {"sep": ";"},
        },
        "student_loan": {"location": f"{export_dir}/students", "format": "json"},
        "credit_card": {"location": table_name, "format": "table"},
    }


def stage_row_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the rows after each pipeline stage to detect dropped or duplicated records."""
    output_dir = work_dir or new_temp_path(spark, "control-totals")
    return _run_pipeline(
        spark, data_dir, output_dir, run_time=RUN_TIME
    ).control_totals()


def stage_feeds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the feeds and the watchlist from CSV exports, and profile each staged table."""
    store = open_store(spark, work_dir, "staging")
    export_dir = new_temp_path(spark, "exports")

    def export_table(name: str) -> None:
        write_csv(read_table(spark, data_dir, name), f"{export_dir}/{name}")

    run_concurrently(
        spark, [partial(export_table, name) for name in (*FEED_LAYOUTS, WATCHLIST)]
    )
    feeds = {name: Source(f"{export_dir}/{name}") for name in CONFIGURED_FEEDS}
    staged = stage_sources(store, feeds, Source(f"{export_dir}/{WATCHLIST}"))
    skipped = [
        create_literal_row(
            spark,
            table_name=name,
            status="skipped",
            row_count=0,
            null_values=0,
            text_length=0,
        )
        for name in feeds
        if name not in staged
    ]
    return union_all(
        [
            *(_profile_staged_table(name, table) for name, table in staged.items()),
            *skipped,
        ]
    )


def _profile_staged_table(name: str, table: DataFrame) -> DataFrame:
    null_counts = [count_if(isnull(column)) for column in table.columns]
    text_lengths = [
        total(length(column)) for column, dtype in table.dtypes if dtype == "string"
    ]
    return table.agg(
        lit(name).alias("table_name"),
        lit("loaded").alias("status"),
        count("*").alias("row_count"),
        sum(null_counts).alias("null_values"),
        sum(text_lengths).alias("text_length"),
    )


def unify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three product feeds into one customer schema and cleanse the identity fields."""
    return unify(read_feeds(spark, data_dir))


def screen_customers(
    spark: SparkSession, data_dir: str, rules: MatchRules = STANDARD_RULES
) -> DataFrame:
    """Return every customer record with its best watchlist match, if it meets the threshold."""
    screener, customers = load_screening_inputs(spark, data_dir, rules)
    return screener.screen(customers)


def reconcile_screening(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add a status and timestamp to screened records, and store hits and non-hits separately."""
    store = open_store(spark, work_dir, "reconciliation")
    return store_by_status(store, read_reconciled(spark, data_dir))


def report_csv_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the CSV report, then read it back and return the raw text of each record."""
    output_dir = work_dir or new_temp_path(spark, "report")
    path = write_report(read_reconciled(spark, data_dir), output_dir, RUN_TIME)
    report_name_col = lit(report_name(RUN_TIME)).alias("report_name")
    return read_csv_records(spark, path).select(report_name_col, "csv_record")


def report_publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    destinations: dict[str, str] | None = None,
) -> DataFrame:
    """Publish the report to each destination, and checksum the copy served to consumers.

    The default destinations test failover: one is a writable directory and one is unreachable.
    """
    output_dir = work_dir or new_temp_path(spark, "report")
    default_destinations = {
        "primary": f"{output_dir}/published",
        "unreachable": "unreachable://archive",
    }
    write_report(read_reconciled(spark, data_dir), output_dir, RUN_TIME)

    def publish(name: str, destination: str) -> DataFrame:
        publication = publish_report(spark, output_dir, RUN_TIME, destination)
        return read_report(spark, publication.path).agg(
            lit(name).alias("destination"),
            lit(publication.published).alias("published"),
            lit(publication.object_key).cast("string").alias("object_key"),
            lit("destination" if publication.published else "local").alias(
                "served_from"
            ),
            *report_checksums(),
            lit(publication.reason).cast("string").alias("reason"),
        )

    publish_tasks = [
        partial(publish, *item)
        for item in (destinations or default_destinations).items()
    ]
    return union_all(run_concurrently(spark, publish_tasks))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a run: records screened, hits, non-hits and their percentages."""
    return compute_status_totals(read_reconciled(spark, data_dir))


def hits_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a run's hits per source system."""
    return count_hits_by(read_reconciled(spark, data_dir), "source_system")


def hits_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a run's hits per category of the best-matching watchlist entry."""
    return count_hits_by(read_reconciled(spark, data_dir), "category")
