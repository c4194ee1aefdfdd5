"""Shared storage for intermediate results, so that jobs tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Write options for directories checked by `is_complete`. Some clusters disable the _SUCCESS marker.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Half the default row group size, so two open writers buffer no more than one normally does.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(64 * 2**20)}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="namesieve-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str, apart_by: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, this allows column pruning and gives join planning accurate size estimates.
    `apart_by` names a boolean partition column, so filters on it benefit from partition pruning.
    """
    path = new_temp_path(rows.sparkSession, prefix)
    if apart_by:
        with _unsorted_writes(rows.sparkSession):
            rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).partitionBy(
                apart_by
            ).parquet(path)
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Allow two concurrent partition writers per task. Spark sorts only once it opens a third."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(3, int(previous_limit)))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


class ScratchStore:
    """Scratch storage for intermediate results of repeated steps, such as streaming micro-batches.

    Results go in a unique subdirectory of the job directory. Reusing a name overwrites its result.
    """

    def __init__(self, job_dir: str):
        self._folder = f"{job_dir}/scratch-{uuid.uuid4().hex}"

    def hold(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize a DataFrame as Parquet. The result is valid until `name` is reused."""
        rows.write.mode("overwrite").parquet(f"{self._folder}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(
            f"{self._folder}/{name}"
        )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob matches anything, on any file system Spark supports."""
    file_system, pattern = _get_fs_and_path(spark, path)
    return bool(file_system.globStatus(pattern))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a committed write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_partition_numbers(
    spark: SparkSession, directory: str, column: str
) -> list[int]:
    """List the values of the `<column>=<number>` partition directories in ascending order."""
    file_system, pattern = _get_fs_and_path(spark, f"{directory}/{column}=*")
    names = (
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )
    return sorted(int(name.removeprefix(f"{column}=")) for name in names)
