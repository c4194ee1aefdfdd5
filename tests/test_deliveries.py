"""Test ingestion of delivered files using synthetic, intentionally malformed records."""

import pytest
from pyspark.sql.functions import col

from namesieve import Screener
from namesieve.ledger import DeliveryLedger
from namesieve.operators.deliveries import parse_records
from namesieve.plans import deliveries, streams_sql
from namesieve.sources.tables import BatchTable, TableStore, read_table
from tests import made_up
from tests.support import assert_same_rows, collect_rows, run_sql

RECORDS = {
    "NA,007": ("ok", "NA", 7),
    '" a, ""b""\n\\",-5': ("ok", ' a, "b"\n\\', -5),
    '"",""': ("ok", None, None),
    ",": ("ok", None, None),
    "a,9223372036854775807": ("ok", "a", 2**63 - 1),
    '"' + 'long ""text"", ' * 20_000 + '",1': ("ok", 'long "text", ' * 20_000, 1),
    "a,9223372036854775808": ("bad_amount", None, None),
    "a,1.0": ("bad_amount", None, None),
    'a,"1\n"': ("bad_amount", None, None),
    "a, 1": ("bad_amount", None, None),
    "a": ("malformed", None, None),
    "a,1,": ("malformed", None, None),
    "," * 50_000: ("malformed", None, None),
    'a"b,1': ("malformed", None, None),
    '"a"b,1': ("malformed", None, None),
    '"a,1': ("malformed", None, None),
    "a\nb,1": ("malformed", None, None),
    "a,1\r": ("malformed", None, None),
}


def test_records_are_parsed_strictly_without_truncation(spark):
    header = "\ufefffull_name,loan_amount"
    files_df = made_up.frame(
        spark, "file_id:long feed header_line", [(1, "housing_loan", header)]
    )
    lines = [(1, line_no, text) for line_no, text in enumerate([*RECORDS, ""])]
    parsed_df = parse_records(
        files_df, made_up.frame(spark, made_up.COLUMNS["feed_lines"], lines)
    )
    actual = collect_rows(
        parsed_df.select("line_text", "status", "full_name", "amount")
    )
    assert {row[0]: row[1:] for row in actual} == RECORDS


def test_rejected_records_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    result_df = deliveries.csv_scan(spark, odd_dir, str(tmp_path))
    quarantine_df = TableStore(spark, str(tmp_path)).read("quarantine")
    lines_df = read_table(spark, odd_dir, "feed_lines")
    matched_df = quarantine_df.join(lines_df, lines_df.columns)
    assert matched_df.count() == result_df.filter("status <> 'ok'").count() > 0


def test_interrupted_incremental_runs_match_single_run(
    spark, odd_dir, tmp_path, monkeypatch, caplog
):
    files_df, lines_df = (
        read_table(spark, odd_dir, name) for name in ("feed_files", "feed_lines")
    )
    screener = Screener(read_table(spark, odd_dir, "watchlist"))

    def ingest(available_files_df):
        ledger = DeliveryLedger(spark, str(tmp_path), screener)
        ledger.catch_up(available_files_df, lines_df)
        return ledger

    original_write = BatchTable.write

    def fail_before_batch_commit(table, batch_id, df):
        if table.folder.endswith("deliveries"):
            raise InterruptedError
        return original_write(table, batch_id, df)

    ingest(files_df.filter(col("file_id") > 25))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", fail_before_batch_commit)
        ingest(files_df.filter(col("file_id") > 10))
    ingest(files_df)
    ledger = ingest(files_df)

    expected = run_sql(odd_dir, streams_sql.STREAM_DELIVERED_FILES)
    assert_same_rows(ledger.file_summary().toArrow(), expected)
    assert ledger.screened_records().count() == sum(expected["accepted"].to_pylist())
    assert ledger.quarantined_records().count() == sum(expected["rejected"].to_pylist())
    assert "auto_loan" in caplog.text
