"""Read and write RFC 4180 CSV files with a header, as used by source systems and report consumers.

In multiline mode, Spark's CSV reader processes each file in a single task and normalizes line
breaks inside quotes. This module reads files as lines instead, so they remain splittable. A line
continues the previous record if an odd number of quotes precedes it, so the only state shared
between tasks is one quote count per split.

Ordered reads require a shuffle anyway. They send each file's lines to the partition matching the
file's index, which avoids both the quote count and the sampling pass of a range sort.
"""

import csv
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    from_csv,
    input_file_name,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from namesieve.functions.scoring import prevent_pushdown
from namesieve.session import run_concurrently
from namesieve.sources.storage import SUCCESS_MARKER_OPTIONS

RECORDS_PER_FILE = 500_000
# Sort key that orders records by file name, then by position within the file.
POSITION_COLUMN = "_place"

_BYTE_ORDER_MARK = "\ufeff"
_LINE_BITS = 33
_READ_OPTIONS = {"quote": '"', "escape": '"', "sep": ",", "mode": "FAILFAST"}
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The writer quotes a first field that starts with the comment character ('#' by default).
    "comment": '"',
    "maxRecordsPerFile": str(RECORDS_PER_FILE),
    **SUCCESS_MARKER_OPTIONS,
}


class _Split(NamedTuple):
    number: int
    first_of_file: int
    starts_quoted: bool
    whole_file: str | None = None


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as a directory of CSV files.

    Only fields containing a comma, quote or line break are quoted. Nulls and empty strings are
    written as empty fields.
    """
    rows.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def write_crlf_csv(rows: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV files like `write_csv`, but with CRLF record terminators.

    Bypasses Spark's CSV writer, which would also convert line breaks inside values to CRLF.
    """
    record = format_csv_record(rows.columns, sep)
    header = when(_line_index_in_partition() == 0, sep.join(rows.columns))
    rows.select(concat_ws("\r\n", header, record)).write.text(path, lineSep="\r\n")


def format_csv_record(columns: list[str], sep: str = ",") -> Column:
    """Return an expression that serializes the columns as one CSV record."""

    def format_field(name: str) -> Column:
        text = coalesce(col(name).cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'["\r\n]') | text.contains(sep), quoted).otherwise(text)

    return concat_ws(sep, *map(format_field, columns))


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, DataType] | None = None,
    options: Mapping[str, str] | None = None,
    *,
    with_place: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Read CSV files that share a header. Columns not in `column_types` are read as strings.

    The schema is not inferred, so 'NA' and leading zeros are preserved and only empty fields are
    null. Records may end in LF or CRLF, and quoted text is kept verbatim. `options` takes Spark
    reader options, such as `sep` or an ASCII-compatible `encoding`. A malformed record, unclosed
    quote or mismatched header fails the read. If there is no header, the schema comes from
    `column_types`.

    With `in_order`, rows are ordered by file name, then by position within the file. Each file
    becomes one partition, so file sizes should be bounded, as they are for `write_csv` output.
    """
    csv_options = {**_READ_OPTIONS, **(options or {})}
    csv_options["sep"] = csv_options.pop("delimiter", csv_options["sep"])
    encoding = csv_options.pop("encoding", None)
    header, records = _read_records(
        spark, path, csv_options["quote"], encoding, in_order
    )
    names = next(
        csv.reader(
            [header], delimiter=csv_options["sep"], quotechar=csv_options["quote"]
        )
    )
    schema = _build_schema(names or column_types or (), column_types or {})
    if not schema:
        return records.select([POSITION_COLUMN] * with_place)
    fields = prevent_pushdown(from_csv("csv_record", schema.toDDL(), csv_options))
    return records.withColumn("fields", fields).select(
        "fields.*", *[POSITION_COLUMN] * with_place
    )


def read_written_csv(
    spark: SparkSession,
    path: str | list[str],
    column_types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Read `write_csv` output with Spark's native CSV reader, entirely in the JVM.

    These files have a bounded size and LF record terminators, so the native reader is lossless.
    """
    options = {
        **_READ_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "enforceSchema": "false",
    }
    names = spark.read.options(**options).csv(path).columns
    return spark.read.options(**options).csv(
        path, schema=_build_schema(names, column_types or {})
    )


def _build_schema(
    names: Iterable[str], column_types: Mapping[str, DataType]
) -> StructType:
    return StructType(
        [StructField(name, column_types.get(name, StringType())) for name in names]
    )


def read_csv_records(
    spark: SparkSession, path: str, *, in_order: bool = False
) -> DataFrame:
    """Return each record's raw text (`csv_record`) and position (`_place`), excluding headers.

    See `read_csv` for `in_order`.
    """
    return _read_records(spark, path, '"', None, in_order)[1]


def _read_records(
    spark: SparkSession, path: str, quote: str, encoding: str | None, in_order: bool
) -> tuple[str, DataFrame]:
    line = decode(col("value").cast("binary"), encoding) if encoding else col("value")
    file = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    lines = spark.read.text(path, lineSep="\n").select(
        file.alias("file"),
        block_start.alias("start"),
        xxhash64(file, block_start).alias("split"),
        line.alias("line"),
    )
    if in_order:
        files = sorted(lines.inputFiles())
        header, lines = _read_header(lines), _partition_by_file(lines, files)
        splits = {
            i: _Split(i, i, False, whole_file=file) for i, file in enumerate(files)
        }
    else:
        header, splits = _scan_header_and_splits(lines, quote)

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, chunks in groupby(
            _slice_batches_by_split(batches), lambda chunk: chunk["split"][0].as_py()
        ):
            yield from _assemble_records(
                (chunk["line"] for chunk in chunks), splits[key], header, quote
            )

    schema = f"{POSITION_COLUMN} bigint, csv_record string, begins boolean, ends boolean, file bigint"
    fragments = lines.select("split", "line").mapInArrow(assemble_partition, schema)
    records = fragments.filter("begins AND ends").select(POSITION_COLUMN, "csv_record")
    if any(split.starts_quoted for split in splits.values()):
        records = records.union(
            _merge_boundary_records(fragments.filter("NOT (begins AND ends)"))
        )
    text = col("csv_record")
    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return header, records.filter(~text.isin("", "\r")).withColumn(
        "csv_record", without_cr
    )


def _line_index_in_partition() -> Column:
    return monotonically_increasing_id() % 2**_LINE_BITS


def _scan_header_and_splits(
    lines: DataFrame, quote: str
) -> tuple[str, dict[int, _Split]]:
    """Return the header and each split's initial quote state.

    The driver holds one entry per split, as it does for Spark's own scan planning.
    """
    quotes_per_line = octet_length("line") - octet_length(replace("line", lit(quote)))
    counts = lines.groupBy("file", "start", "split").agg(F.sum(quotes_per_line))
    count_rows, header = run_concurrently(
        lines.sparkSession, [counts.collect, lambda: _read_header(lines)]
    )
    splits = {}
    for file, rows in groupby(sorted(count_rows), lambda row: row.file):
        first_split, is_quoted = len(splits), False
        for *_, split_key, quote_count in rows:
            splits[split_key] = _Split(len(splits), first_split, is_quoted)
            is_quoted ^= bool(quote_count % 2)
        if is_quoted:
            raise ValueError(f"A quote is never closed in {file}.")
    return header, splits


def _partition_by_file(lines: DataFrame, files: list[str]) -> DataFrame:
    """Repartition by file in line order, using the file's index as `split` and partition ID."""
    paths = pa.array(files, pa.string())
    indices = np.arange(len(files), dtype=np.int32)
    file_lookup = lines.sparkSession.createDataFrame(
        pa.table({"path": paths, "split": indices})
    )
    return (
        lines.select(
            input_file_name().alias("path"),
            "start",
            _line_index_in_partition().alias("n"),
            "line",
        )
        .join(broadcast(file_lookup), "path", "left")
        .drop("path")
        .repartitionById(max(1, len(files)), "split")
        .sortWithinPartitions("start", "n")
    )


def _read_header(lines: DataFrame) -> str:
    first_row = lines.filter("start = 0").first()
    return _clean_header(first_row.line) if first_row else ""


def _clean_header(line: str) -> str:
    return line.removeprefix(_BYTE_ORDER_MARK).removesuffix("\r")


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        yield from (
            batch[i:j] for i, j in zip([0, *bounds], [*bounds, len(batch)], strict=True)
        )


def _assemble_records(
    line_chunks: Iterator[pa.Array], split: _Split, header: str, quote: str
) -> Iterator[pa.RecordBatch]:
    """Assemble one split's lines into records. The first and last records may be partial."""
    first_position = position = split.number << _LINE_BITS

    def build_batch(
        lines: pa.Array, end_offsets: np.ndarray, complete: bool
    ) -> pa.RecordBatch:
        records = pc.binary_join(
            pa.ListArray.from_arrays(np.r_[0, end_offsets], lines), "\n"
        )
        positions = position + np.arange(len(end_offsets))
        begins = positions >= first_position + split.starts_quoted
        constants = {"ends": complete, "file": split.first_of_file}
        const_cols = {
            name: np.full(len(end_offsets), value) for name, value in constants.items()
        }
        return pa.record_batch(
            {
                POSITION_COLUMN: positions,
                "csv_record": records,
                "begins": begins,
                **const_cols,
            }
        )

    buffer = pa.array([], pa.string())
    is_quoted = split.starts_quoted
    expect_header = split.number == split.first_of_file
    for lines in line_chunks:
        if expect_header:
            if (actual_header := _clean_header(lines[0].as_py())) != header:
                raise ValueError(f"The header {actual_header!r} is not {header!r}.")
            lines, expect_header = lines[1:], False
        quotes_per_line = pc.count_substring(lines, quote).to_numpy()
        end_offsets = (
            len(buffer)
            + 1
            + np.flatnonzero(np.cumsum(quotes_per_line) % 2 == is_quoted)
        )
        buffer = pa.concat_arrays([buffer, lines.cast(pa.string())])
        yield build_batch(buffer, end_offsets, complete=True)
        buffer, position = buffer[end_offsets.max(initial=0) :], position + len(
            end_offsets
        )
        is_quoted ^= bool(quotes_per_line.sum() % 2)
    if is_quoted and split.whole_file:
        raise ValueError(f"A quote is never closed in {split.whole_file}.")
    if len(buffer):
        yield build_batch(buffer, np.array([len(buffer)]), complete=False)


def _merge_boundary_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span split boundaries. Each split has at most two such fragments."""
    window = Window.partitionBy("file").orderBy(POSITION_COLUMN)
    record_start = F.max(when(col("begins"), col(POSITION_COLUMN))).over(window)
    sorted_fragments = sort_array(collect_list(struct(POSITION_COLUMN, "csv_record")))
    return (
        fragments.withColumn("record", record_start)
        .groupBy("record")
        .agg(array_join(sorted_fragments["csv_record"], "\n"))
    )
