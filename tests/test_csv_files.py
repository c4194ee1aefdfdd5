"""Test that CSV reads are lossless regardless of input splits. All values are synthetic."""

import csv
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from namesieve.sources.csv_files import (
    POSITION_COLUMN,
    read_csv,
    read_csv_records,
    write_crlf_csv,
)
from tests import made_up
from tests.support import (
    row_multiset,
    collect_rows,
    count_input_rows,
    spark_settings,
    stages_run,
)

VALUES = [
    None,
    "NA",
    "007",
    " a ",
    "#x",
    'q"q',
    '"',
    "a,b;c",
    "b\\",
    "A\r\nB",
    "\n\n",
    "\r",
    "é𠀀",
]
_rng = random.Random(5)
ROWS = [(str(row_id), *_rng.choices(VALUES, k=2)) for row_id in range(400)]
ROWS.insert(200, ("long", 'a "line"\r\n' * 500, None))
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


def write(path, rows, encoding="utf-8", **dialect):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows([("id", "a", "b c"), *rows])
    return str(path)


@pytest.mark.parametrize(("end", "sep"), [("\r\n", ";"), ("\n", ",")])
def test_parallel_read_of_single_file_preserves_values_and_order(
    spark, tmp_path, end, sep
):
    path = write(
        tmp_path / "feed.csv", ROWS, "utf-8-sig", lineterminator=end, delimiter=sep
    )
    with spark_settings(spark, SMALL_SPLITS):
        df = read_csv(spark, path, options={"sep": sep}, with_place=True)
        assert df.select(spark_partition_id()).distinct().count() > 8
        assert (
            collect_rows(df.orderBy(POSITION_COLUMN).select("id", "a", "b c")) == ROWS
        )


def test_records_preserve_raw_text_and_filename_order(spark, tmp_path):
    (tmp_path / "b.csv").write_bytes(b'h\n"x\r\n""y"""\n\nlast')
    (tmp_path / "a.csv").write_bytes(b"h\r\nfirst\r\n")
    (tmp_path / "c.csv").write_bytes(b"")
    records_df = (
        read_csv_records(spark, str(tmp_path))
        .orderBy(POSITION_COLUMN)
        .select("csv_record")
    )
    assert collect_rows(records_df) == [("first",), ('"x\r\n""y"""',), ("last",)]


def test_ordered_read_scans_mixed_size_files_once_in_filename_order(spark, tmp_path):
    input_dir = tmp_path / "100% é+ feed"
    input_dir.mkdir()
    rows_by_file = {
        "a 1.csv": ROWS[:3],
        "b.csv": [],
        "c.csv": ROWS[3:300],
        "d.csv": ROWS[300:] * 2,
    }
    for name, rows in rows_by_file.items():
        write(input_dir / name, rows)
    (input_dir / "bb.csv").write_bytes(b"")
    num_lines = sum(file.read_bytes().count(b"\n") for file in input_dir.iterdir())
    with spark_settings(spark, SMALL_SPLITS), stages_run(spark) as stages:
        assert (
            collect_rows(read_csv(spark, str(input_dir), in_order=True))
            == ROWS + ROWS[300:]
        )
    assert num_lines <= count_input_rows(stages) < 1.1 * num_lines


def test_ordered_read_handles_directory_without_records(spark, tmp_path):
    assert read_csv_records(spark, str(tmp_path), in_order=True).count() == 0
    write(tmp_path / "a.csv", [])
    df = read_csv(spark, str(tmp_path), in_order=True)
    assert (df.columns, df.count()) == (["id", "a", "b c"], 0)


def test_ordered_read_fails_on_unclosed_quote_or_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    for text, error in (
        ("name,id\nx,1\n", "header"),
        ('id,name\n1,"x\n2,y\n', "never closed"),
    ):
        (tmp_path / "b.csv").write_text(text)
        with pytest.raises(PythonException, match=error):
            read_csv(spark, str(tmp_path), in_order=True).collect()


def test_read_supports_custom_encoding(spark, tmp_path):
    path = write(tmp_path / "feed.csv", [("1", "Müller", "é")], "latin-1")
    df = read_csv(spark, path, options={"encoding": "ISO-8859-1"})
    assert collect_rows(df) == [("1", "Müller", "é")]


def test_read_fails_on_unclosed_quote_or_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("name,id\nx,1\n")
    with pytest.raises(PythonException, match="header"):
        read_csv(spark, str(tmp_path)).collect()
    (tmp_path / "b.csv").write_text('id,name\n1,"x\n2,y\n')
    with pytest.raises(ValueError, match="never closed"):
        read_csv(spark, str(tmp_path))


def test_crlf_round_trip_preserves_values(spark, tmp_path):
    df = made_up.frame(spark, "id a b", ROWS).repartition(3)
    write_crlf_csv(df, f"{tmp_path}/out", ";")
    assert row_multiset(
        read_csv(spark, f"{tmp_path}/out", options={"sep": ";"})
    ) == row_multiset(df)
