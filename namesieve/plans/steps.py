"""Individual batch pipeline steps, exposed as jobs for tracing a record through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from namesieve.functions.keys import name_key
from namesieve.operators import ingest, reconcile, screening
from namesieve.operators.ingest import FEED_LAYOUTS, RECORD_COLUMNS, UNIFIED_COLUMNS
from namesieve.plans.batch import reconcile_screening, screen_customers, unify_sources
from namesieve.plans.inputs import (
    RUN_TIME,
    open_store,
    read_hits,
    read_reconciled,
    read_scored_reviews,
)
from namesieve.rules import STANDARD_RULES
from namesieve.sources.reports import read_report, write_report
from namesieve.sources.staging import Source, read_watchlist
from namesieve.sources.storage import new_temp_path
from namesieve.sources.tables import read_table


def replace_customers_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one feed to the `customers` table, then overwrite it with all feeds in a new schema."""
    store = open_store(spark, work_dir, "customers")
    store.replace("customers", read_table(spark, data_dir, "housing_loan"))
    return store.replace("customers", unify_sources(spark, data_dir))


def scan_source_table(
    spark: SparkSession, data_dir: str, feed: str = "credit_card"
) -> DataFrame:
    """Read all rows of one source system's table."""
    return Source(f"{data_dir}/{feed}.parquet", "parquet").read(spark)


def scan_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all watchlist entries, ordered by `entry_no`."""
    source = Source(f"{data_dir}/watchlist.parquet", "parquet")
    return read_watchlist(spark, source).orderBy("entry_no")


def round_trip_report_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the CSV report and read it back as typed rows."""
    output_dir = work_dir or new_temp_path(spark, "report")
    return read_report(
        spark, write_report(read_reconciled(spark, data_dir), output_dir, RUN_TIME)
    )


def _read_normalized_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    normalized = ingest.normalize_feed(
        read_table(spark, data_dir, feed), feed, FEED_LAYOUTS[feed]
    )
    return normalized.select(*UNIFIED_COLUMNS)


def normalize_housing_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the housing loan feed to the unified schema."""
    return _read_normalized_feed(spark, data_dir, "housing_loan")


def normalize_student_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the student loan feed to the unified schema, using the university as the address."""
    return _read_normalized_feed(spark, data_dir, "student_loan")


def normalize_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the credit card feed to the unified schema."""
    return _read_normalized_feed(spark, data_dir, "credit_card")


def cleanse_identity(
    spark: SparkSession, data_dir: str, feed: str = "credit_card"
) -> DataFrame:
    """Cleanse the name, date of birth and nationality columns of one feed."""
    return ingest.cleanse_identity(read_table(spark, data_dir, feed))


def compute_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct customer name with its name key and record count."""
    by_name = unify_sources(spark, data_dir).groupBy("full_name")
    return by_name.agg(
        name_key("full_name").alias("name_key"), count("*").alias("record_count")
    )


def score_name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name similarity score of each reviewed pair."""
    scored = read_scored_reviews(spark, data_dir)
    return scored.select("review_id", "full_name", "entity_name", "name_score")


def check_dob_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the dates of birth match for each reviewed pair."""
    scored = read_scored_reviews(spark, data_dir)
    return scored.select("review_id", "dob", "entity_dob", "dob_match")


def check_nationality_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the nationalities match for each reviewed pair."""
    scored = read_scored_reviews(spark, data_dir)
    return scored.select(
        "review_id", "nationality", "entity_nationality", "nationality_match"
    )


def compute_boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of each reviewed pair before and after the boost."""
    return read_scored_reviews(spark, data_dir).select(
        "review_id", "name_score", "pair_score"
    )


def match_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer record to its best watchlist match if the score meets the threshold."""
    hits = read_hits(spark, data_dir)
    return hits.select(*RECORD_COLUMNS, "match.entry_no", *screening.match_columns())


def filter_matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screened records that have a matched entity."""
    return screening.filter_matched_records(screen_customers(spark, data_dir))


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the screened records HIT or NO HIT."""
    return reconcile.with_screening_status(
        screen_customers(spark, data_dir), STANDARD_RULES.threshold
    )


def add_run_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run timestamp to the unified records."""
    return reconcile.with_recon_timestamp(unify_sources(spark, data_dir), RUN_TIME)


def split_by_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the stored hits and non-hits separately and union them with a `result_set` label."""
    hits, no_hits = reconcile.split_by_status(
        reconcile_screening(spark, data_dir, work_dir)
    )
    return hits.withColumn("result_set", lit("hits")).unionByName(
        no_hits.withColumn("result_set", lit("no_hits"))
    )


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns from the reconciled records without writing any output."""
    return reconcile.select_report_columns(read_reconciled(spark, data_dir))
