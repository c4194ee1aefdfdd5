"""Label screened records, build the report and summarise a run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from namesieve.functions.dates import to_naive_utc
from namesieve.operators.keyed import total
from namesieve.rules import HIT, NO_HIT

# The report's columns, in the order that downstream consumers expect.
REPORT_COLUMNS = (
    "customer_id",
    "source_system",
    "full_name",
    "dob",
    "nationality",
    "screening_status",
    "matched_entity_name",
    "match_score",
    "category",
    "dob_match",
    "nationality_match",
    "recon_timestamp",
)


def status_label(condition: Column) -> Column:
    """Return 'HIT' where `condition` is true, otherwise 'NO HIT'."""
    return when(condition, HIT).otherwise(NO_HIT)


def is_hit() -> Column:
    """Return whether a labelled record is a hit."""
    return col("screening_status") == HIT


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if `denominator` is 0."""
    return try_divide(numerator, denominator) * 100


def with_screening_status(screened: DataFrame, threshold: int) -> DataFrame:
    """Add `screening_status`, based only on the match score."""
    return screened.withColumn(
        "screening_status", status_label(col("match_score") >= threshold)
    )


def with_recon_timestamp(records: DataFrame, run_time: datetime) -> DataFrame:
    """Add `recon_timestamp`: the run time as a UTC string, regardless of the session time zone."""
    return records.withColumn(
        "recon_timestamp", lit(f"{to_naive_utc(run_time):%Y-%m-%d %H:%M:%S} UTC")
    )


def reconcile(screened: DataFrame, threshold: int, run_time: datetime) -> DataFrame:
    """Add the screening status and reconciliation timestamp to the screened records."""
    return with_recon_timestamp(with_screening_status(screened, threshold), run_time)


def split_by_status(reconciled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the records into hits and non-hits."""
    return reconciled.filter(is_hit()), reconciled.filter(~is_hit())


def select_report_columns(reconciled: DataFrame) -> DataFrame:
    """Select the report columns that are present, in report order."""
    available = set(reconciled.columns)
    return reconciled.select([name for name in REPORT_COLUMNS if name in available])


def report_checksums() -> list[Column]:
    """Return aggregate expressions for comparing two copies of a report."""
    return [
        count("*").alias("row_count"),
        count_if(is_hit()).alias("hit_count"),
        total("match_score").alias("score_sum"),
    ]


def aggregate_record_counts(labelled: DataFrame) -> DataFrame:
    """Count `records` per status, source and category. All summaries derive from these counts."""
    groups = labelled.groupBy("screening_status", "source_system", "category")
    return groups.agg(count("*").alias("records"))


def _record_weight(labelled: DataFrame) -> Column:
    return col("records") if "records" in labelled.columns else lit(1)


def compute_status_totals(labelled: DataFrame) -> DataFrame:
    """Return one row with the total, hit and non-hit counts and their percentages.

    Accepts labelled records or the output of `aggregate_record_counts`.
    """
    weight = _record_weight(labelled)
    counts = labelled.agg(
        total(weight).alias("total"),
        total(when(is_hit(), weight)).alias("hits"),
        total(when(~is_hit(), weight)).alias("no_hits"),
    )
    return counts.withColumns(
        {
            "hit_pct": percentage("hits", "total"),
            "no_hit_pct": percentage("no_hits", "total"),
        }
    )


def count_hits_by(labelled: DataFrame, column: str) -> DataFrame:
    """Return the `hit_count` for each non-null value of `column` that has hits."""
    hits = labelled.filter(is_hit() & col(column).isNotNull())
    return hits.groupBy(column).agg(total(_record_weight(labelled)).alias("hit_count"))
