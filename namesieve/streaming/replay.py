"""Replay a stored table as a stream: a full backfill first, then only new rows on each restart."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from namesieve.sources.tables import BatchTable

_ORIGIN = "_origin"


def replay(
    table: DataFrame, arrival_columns: Sequence[str], folder: str, num_batches: int = 2
) -> DataFrame:
    """Return a file stream that reads a Parquet table's new rows in about `num_batches` batches.

    Each call appends any rows not yet landed to the `landing` table in `folder`, range-partitioned
    by `arrival_columns`. Landed files are immutable, so a restarted job can find the files its
    checkpoint references. Read order is not guaranteed, and no job depends on it.
    """
    spark = table.sparkSession
    landing = BatchTable(table.sparkSession, f"{folder}/landing")
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    df = table.withColumn(_ORIGIN, xxhash64(*metadata_columns))
    last_batch_id = landing.last_batch_id()
    if last_batch_id is not None:
        df = _find_new_rows(df, landing.read().drop("batch_id"))
    num_files = max(
        num_batches, spark.sparkContext.defaultParallelism, len(table.inputFiles())
    )
    if last_batch_id is None or not df.isEmpty():
        batch_id = 0 if last_batch_id is None else last_batch_id + 1
        num_files = len(
            landing.write(
                batch_id, df.repartitionByRange(num_files, *arrival_columns)
            ).inputFiles()
        )
    options = {
        "maxFilesPerTrigger": math.ceil(num_files / num_batches),
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(table.schema).options(**options).parquet(landing.folder)
    )


def _find_new_rows(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Return rows from new source files, excluding rows already landed from since-removed files.

    Comparing files is enough for an append-only table. After a rewrite or compaction, new rows are
    identified by value, using a multiset difference to preserve duplicates.
    """

    def anti_join_on_origin(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.select(_ORIGIN).distinct(), _ORIGIN, "left_anti")

    added = anti_join_on_origin(source, landed)
    removed = anti_join_on_origin(landed, source)
    if removed.isEmpty():
        return added
    new_rows = added.drop(_ORIGIN).exceptAll(removed.drop(_ORIGIN))
    # These files are only partially landed, so clear the origin to compare them again on restart.
    return new_rows.withColumn(_ORIGIN, lit(None).cast("bigint"))
