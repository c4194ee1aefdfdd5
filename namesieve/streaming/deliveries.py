"""Streaming job that screens delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from namesieve.ledger import DeliveryLedger
from namesieve.operators.ingest import FEED_LAYOUTS, Layouts
from namesieve.operators.screening import Screener
from namesieve.sources.tables import repartition_small_table
from namesieve.streaming.job import StreamJob


class DeliveryScreening(StreamJob):
    """Records each delivery in a `DeliveryLedger` as it arrives.

    The stream has one row per file, signalling that all its records are in the Parquet table at
    `lines_path`. This lets even a large file be processed in a single batch across many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        screener: Screener,
        lines_path: str,
        layouts: Layouts = FEED_LAYOUTS,
    ):
        super().__init__(spark, folder)
        self.ledger = DeliveryLedger(spark, folder, screener, layouts)
        self._lines_path = lines_path

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Filter on the file ID range so the scan can skip records from other batches.
        min_file_id, max_file_id = batch.agg(F.min("file_id"), F.max("file_id")).first()
        lines = repartition_small_table(self.spark.read.parquet(self._lines_path))
        in_range = col("file_id").between(lit(min_file_id), lit(max_file_id))
        self.ledger.handle(batch_id, batch, lines.filter(in_range))

    def result(self) -> DataFrame:
        return self.ledger.file_summary()
