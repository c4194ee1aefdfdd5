"""Write, read and publish a run's CSV report."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, initcap, lit
from pyspark.sql.types import BooleanType, IntegerType

from namesieve.functions.dates import to_naive_utc
from namesieve.functions.keys import IDENTITY_COLUMNS
from namesieve.operators.reconcile import select_report_columns
from namesieve.sources.csv_files import (
    read_csv,
    read_written_csv,
    format_csv_record,
    write_csv,
)
from namesieve.sources.storage import qualify_path

log = logging.getLogger(__name__)

PUBLISH_PREFIX = "reports"

_REPORT_TYPES = {
    "match_score": IntegerType(),
    "dob_match": BooleanType(),
    "nationality_match": BooleanType(),
}


@dataclass(frozen=True)
class Publication:
    """The result of publishing: the destination path, or the local path and a failure `reason`."""

    path: str
    object_key: str | None = None
    reason: str | None = None

    @property
    def published(self) -> bool:
        """Whether the report was published successfully."""
        return self.reason is None


def report_name(run_time: datetime) -> str:
    """Build the report name from the run's UTC timestamp."""
    return f"recon_report_{to_naive_utc(run_time):%Y%m%d_%H%M%S}"


def report_path(folder: str, run_time: datetime) -> str:
    """Return the path of the run's report under `folder`."""
    return posixpath.join(folder, report_name(run_time))


def write_report(
    reconciled: DataFrame,
    folder: str,
    run_time: datetime,
    source_order: Sequence[str] = (),
) -> str:
    """Write the run's report, formatting booleans as True/False, and return its path.

    With `source_order`, records are sorted deterministically across files: by source, then by ID,
    name, birth date and nationality, then by full record text. Each task sorts and writes one range
    partition. A rerun overwrites its own report without affecting other reports in `folder`.
    """
    df = select_report_columns(reconciled)
    bool_columns = [name for name, dtype in df.dtypes if dtype == "boolean"]
    df = df.withColumns(
        {name: initcap(col(name).cast("string")) for name in bool_columns}
    )
    if source_order:
        # The record text is only a tiebreaker. Partitioning on it would compute it twice per row.
        *keys, record_text = _stable_sort_keys(df.columns, source_order)
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys, record_text)
    path = report_path(folder, run_time)
    write_csv(df, path, "overwrite")
    return path


def _stable_sort_keys(columns: list[str], source_order: Sequence[str]) -> list[Column]:
    source_rank = array_position(lit(list(source_order)), col("source_system"))
    identity_keys = (
        coalesce(name, lit(""))
        for name in ("customer_id", *IDENTITY_COLUMNS)
        if name in columns
    )
    return [source_rank, *identity_keys, format_csv_record(columns)]


def read_report(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one or more reports with typed score and flag columns. Empty fields become null."""
    return read_written_csv(spark, path, _REPORT_TYPES)


def publish_report(
    spark: SparkSession,
    folder: str,
    run_time: datetime,
    destination: str,
    prefix: str = PUBLISH_PREFIX,
    keep_order: bool = False,
) -> Publication:
    """Copy a run's report from `folder` to `<destination>/<prefix>/<report name>` in parallel.

    The destination can be on any file system Spark can write to. A failed write logs a warning
    instead of raising, and the result points to the local copy. `keep_order` preserves record order
    at the cost of a shuffle.
    """
    path = report_path(folder, run_time)
    object_key = report_path(prefix.strip("/"), run_time)
    target = posixpath.join(destination, object_key)
    if keep_order:
        records = read_csv(spark, path, in_order=True)
    else:
        records = read_written_csv(spark, path)
    try:
        if qualify_path(spark, target) != qualify_path(spark, path):
            write_csv(records, target, "overwrite")
    except (Py4JJavaError, PySparkException) as error:
        cause = error.java_exception if isinstance(error, Py4JJavaError) else error
        reason = str(cause).partition("\n")[0] or type(error).__name__
        log.warning(
            "Could not publish to %s (%s). The report stays at %s", target, reason, path
        )
        return Publication(path, reason=reason)
    return Publication(target, object_key)
