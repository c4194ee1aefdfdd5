"""Persistent ledger of screened deliveries and their results."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from namesieve.operators import deliveries
from namesieve.operators.ingest import (
    FEED_LAYOUTS,
    RECORD_COLUMNS,
    Layouts,
    cleanse_identity,
)
from namesieve.operators.reconcile import with_screening_status, is_hit
from namesieve.operators.screening import Screener
from namesieve.session import run_concurrently
from namesieve.sources.storage import ScratchStore
from namesieve.sources.tables import BatchTable

logger = logging.getLogger(__name__)

_MAX_FEEDS_IN_WARNING = 20


class DeliveryLedger:
    """Validates and screens deliveries in batches, either in scheduled runs or from a stream.

    Maintains the tables `screened`, `quarantine`, `skipped` (file counts for feeds with no layout)
    and `deliveries`. A batch is committed to `deliveries` only after the other tables are written,
    and reads only see committed deliveries. If several deliveries share a file name, the latest
    supersedes the others, regardless of processing order.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        screener: Screener,
        layouts: Layouts = FEED_LAYOUTS,
    ):
        self._spark = spark
        self._screener = screener
        self._layouts = layouts
        self._scratch = ScratchStore(base_path)
        self._screened = BatchTable(spark, f"{base_path}/screened")
        self._quarantine = BatchTable(spark, f"{base_path}/quarantine")
        self._skipped = BatchTable(spark, f"{base_path}/skipped")
        self._deliveries = BatchTable(spark, f"{base_path}/deliveries")

    def catch_up(self, files_df: DataFrame, lines_df: DataFrame) -> None:
        """Process all files that have not been committed yet as the next batch."""
        last_batch_id = self._deliveries.last_batch_id()
        if last_batch_id is not None:
            files_df = files_df.join(self._deliveries.read(), "file_id", "left_anti")
        self.handle(
            0 if last_batch_id is None else last_batch_id + 1, files_df, lines_df
        )

    def handle(self, batch_id: int, files_df: DataFrame, lines_df: DataFrame) -> None:
        """Parse and screen one batch of files. Reprocessing a batch is idempotent."""
        has_layout = deliveries.has_layout(self._layouts)
        mapped_df = files_df.filter(has_layout)
        skipped_df = files_df.filter(~has_layout)
        parsed_df = deliveries.parse_records(mapped_df, lines_df, self._layouts)
        parsed_df = self._scratch.hold(parsed_df, "parsed")
        accepted_df = deliveries.accepted_records(parsed_df).withColumnRenamed(
            "feed", "source_system"
        )
        records_df = cleanse_identity(accepted_df).select(
            "file_id", "line_no", *RECORD_COLUMNS
        )
        screened_df = with_screening_status(
            self._screener.screen(records_df), self._screener.rules.threshold
        )
        write_tasks = [
            lambda: self._screened.write(batch_id, screened_df),
            lambda: self._quarantine.write(
                batch_id, deliveries.rejected_records(parsed_df)
            ),
            lambda: _warn_skipped_feeds(
                self._skipped.write(batch_id, skipped_df.groupBy("feed").count())
            ),
        ]
        run_concurrently(self._spark, write_tasks)
        processed_df = mapped_df.select("file_name", "file_id", "feed", "delivered_at")
        self._deliveries.write(batch_id, processed_df)

    def screened_records(self) -> DataFrame:
        """Return the screened records from the latest delivery of each file."""
        return self._of_current_files(self._screened)

    def quarantined_records(self) -> DataFrame:
        """Return the rejected records from the latest delivery of each file, with text and reason."""
        return self._of_current_files(self._quarantine)

    def file_summary(self) -> DataFrame:
        """Return one row per file name, with the record and hit counts of its latest delivery."""
        screened_by_file = self._screened.read().groupBy("batch_id", "file_id")
        accepted_df = screened_by_file.agg(
            count("*").alias("accepted"),
            count_if(is_hit()).alias("hit_count"),
            F.sum("match_score").alias("score_sum"),
        )
        quarantined_by_file = self._quarantine.read().groupBy("batch_id", "file_id")
        rejected_df = quarantined_by_file.agg(count("*").alias("rejected"))
        metric_cols = ["accepted", "rejected", "hit_count", "score_sum"]
        return (
            self._current_files()
            .join(accepted_df, ["batch_id", "file_id"], "left")
            .join(rejected_df, ["batch_id", "file_id"], "left")
            .select(
                "file_name", "file_id", col("feed").alias("source_system"), *metric_cols
            )
            .fillna(0, metric_cols)
        )

    def _current_files(self) -> DataFrame:
        return deliveries.get_latest_deliveries(self._deliveries.read())

    def _of_current_files(self, table: BatchTable) -> DataFrame:
        current_df = table.read().join(
            self._current_files(), ["batch_id", "file_id"], "left_semi"
        )
        return current_df.drop("batch_id")


def _warn_skipped_feeds(skipped_df: DataFrame) -> None:
    feeds = [row.feed for row in skipped_df.take(_MAX_FEEDS_IN_WARNING)]
    if len(feeds) == _MAX_FEEDS_IN_WARNING and (
        num_omitted := skipped_df.count() - len(feeds)
    ):
        feeds.append(f"and {num_omitted} more in the table skipped")
    if feeds:
        logger.warning(
            "Skipping the files of feeds with no column mapping: %s", ", ".join(feeds)
        )
