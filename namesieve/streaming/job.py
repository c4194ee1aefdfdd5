"""Base class for streaming jobs with checkpointing, idempotent writes and persisted results."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from namesieve.session import STATE_SETTINGS
from namesieve.sources.storage import ScratchStore
from namesieve.sources.tables import BatchTable, UpsertTable


class StreamJob(ABC):
    """A streaming job that persists its results in tables under `folder`.

    Spark checkpoints the offsets and state, and replays an interrupted batch on restart. Writes
    are keyed by batch ID, so a replay neither loses nor duplicates rows.

    No job sets a watermark: changes must be applied and duplicates dropped no matter how late they
    arrive. State therefore grows without bound, and is stored in RocksDB unless the session
    configures another state store.
    """

    output_mode = "append"
    # Number of batches between upsert table compactions. Must not change once a job has started.
    compaction_period = 10

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.scratch = ScratchStore(folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last written batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, with a trigger such as `processingTime="1 minute"`."""
        for name, value in STATE_SETTINGS.items():
            self.spark.conf.set(name, self.spark.conf.get(name, value))
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def table(self, name: str) -> BatchTable:
        """Return the named batch table in the job's folder."""
        return BatchTable(self.spark, f"{self.folder}/{name}")

    def upsert_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        """Return the named upsert table in the job's folder, with one row per key."""
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", keys, self.compaction_period
        )
