"""Read Parquet input tables and manage versioned, batch and upsert tables."""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from namesieve.functions.dates import date_literal
from namesieve.operators.keyed import get_latest_per_key, lookup, union_all
from namesieve.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    is_complete,
    list_partition_numbers,
    get_file_size,
)

_SMALL_TABLE_MAX_FILES = 16
_MIN_TASK_BYTES = 512 * 2**10
_MAX_REPARTITION_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_table(table: DataFrame) -> DataFrame:
    """Repartition a Parquet table made of a few small files to increase parallelism.

    Name processing costs far more per row than reading. Large tables already have enough input
    splits and are never shuffled.
    """
    spark = table.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = table.inputFiles()
    if len(files) >= min(cores, _SMALL_TABLE_MAX_FILES):
        return table
    total_bytes = sum(get_file_size(spark, unquote(file)) for file in files)
    num_partitions = min(cores, total_bytes // _MIN_TASK_BYTES)
    if (
        num_partitions <= len(files)
        or total_bytes > cores * _MAX_REPARTITION_BYTES_PER_CORE
    ):
        return table
    return table.repartition(num_partitions, "_metadata.row_index")


def overwrite_run_date_partition(df: DataFrame, path: str, run_date: date) -> DataFrame:
    """Overwrite one `run_date` partition of a history table and return its rows."""
    partition_path = f"{path}/run_date={run_date}"
    df.write.mode("overwrite").parquet(partition_path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(partition_path)
    return stored_df.select(date_literal(run_date).alias("run_date"), "*")


class TableStore:
    """A directory of named, versioned tables that are replaced atomically.

    Each replacement is written to a new `<name>/version=<n>` directory and becomes visible once
    committed. An interrupted write therefore leaves either the old or the new version, and a table
    can be rewritten from its own rows. Old versions are never deleted; see `superseded`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's rows and schema, and return the stored table."""
        version = self.next_version(name)
        writer = df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by)
        writer.parquet(self._path(name, version))
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version. An empty partitioned table requires `schema`."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location(name))

    def location(self, name: str) -> str:
        """Return the path of the latest committed version."""
        return self._path(name, self.version(name))

    def superseded(self, name: str) -> list[str]:
        """Return the paths of older versions, which a retention policy may delete."""
        current = self.version(name)
        return [
            self._path(name, version)
            for version in self._versions(name)
            if version < current
        ]

    def next_version(self, name: str) -> int:
        """Return the version number for the next write."""
        return max(self._versions(name), default=0) + 1

    def version(self, name: str) -> int:
        """Return the latest committed version number."""
        for version in reversed(self._versions(name)):
            if is_complete(self.spark, self._path(name, version)):
                return version
        raise FileNotFoundError(f"There is no table {name} in {self.folder}.")

    def _versions(self, name: str) -> list[int]:
        return list_partition_numbers(self.spark, f"{self.folder}/{name}", "version")

    def _path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/version={version}"


class BatchTable:
    """A table written incrementally, with one `batch_id=<n>` partition per batch.

    A batch becomes visible once committed, and rewriting it overwrites its partition. A job can
    therefore replay its last batch after a restart without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._schema: StructType | None = None

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and return the stored rows."""
        df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._path(batch_id)
        )
        self._schema = df.schema
        return self.spark.read.schema(self._schema).parquet(self._path(batch_id))

    def last_batch_id(self) -> int | None:
        """Return the latest committed batch ID, if any. Only the next batch can be incomplete."""
        batch_ids = reversed(
            list_partition_numbers(self.spark, self.folder, "batch_id")
        )
        return next(
            (n for n in batch_ids if is_complete(self.spark, self._path(n))), None
        )

    def read(self) -> DataFrame:
        """Read all committed batches, including the `batch_id` column."""
        last_id = self.last_batch_id()
        if last_id is None:
            raise FileNotFoundError(f"No batch has been written to {self.folder}.")
        schema = self._schema or self.spark.read.parquet(self._path(last_id)).schema
        return (
            self.spark.read.schema(schema)
            .parquet(self.folder)
            .filter(col("batch_id") <= last_id)
        )

    def batch(self, batch_id: int) -> DataFrame | None:
        """Read one batch, or return None if it has not been committed."""
        path = self._path(batch_id)
        return self.spark.read.parquet(path) if is_complete(self.spark, path) else None

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"


class UpsertTable(BatchTable):
    """A merge-on-read batch table in which each batch upserts rows by key.

    Every `period`-th batch is compacted with the earlier ones into a full snapshot. A read
    therefore scans at most `period` batches regardless of the table's age, and a retention policy
    may delete older batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], period: int
    ):
        super().__init__(spark, folder)
        self._keys, self._period = list(keys), period

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        if batch_id and batch_id % self._period == 0:
            batches = [
                self._rows_up_to(batch_id - 1),
                df.withColumn("batch_id", lit(batch_id)),
            ]
            df = self._standing(union_all(batches))
        return super().write(batch_id, df)

    def latest(self) -> DataFrame:
        """Return the most recently written row for each key."""
        last_id = self.last_batch_id()
        if last_id is None:
            raise FileNotFoundError(f"No batch has been written to {self.folder}.")
        return self._standing(self._rows_up_to(last_id))

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return the latest rows for `keys` before `batch_id`, which cannot be the first batch."""
        return self._standing(
            lookup(self._rows_up_to(batch_id - 1), keys, self._keys, "left_semi")
        )

    def _rows_up_to(self, last_id: int) -> DataFrame:
        paths = [
            self._path(n) for n in range(last_id - last_id % self._period, last_id + 1)
        ]
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.option("basePath", self.folder).parquet(*paths)

    def _standing(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._keys, ["batch_id"]).select(
            df.drop("batch_id").columns
        )
