import io
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from namesieve.llm.queries import warc_round_trip
from namesieve.llm.queries_sql import WARC_ROUND_TRIP
from namesieve.llm.tables import BROADCAST_THRESHOLD_CONF
from namesieve.llm.warc import DICTIONARY_MAGIC, read_warc, write_warc
from tests.llm.corpus import generate_prose
from tests.support import assert_same_rows, row_multiset, run_sql, spark_settings

SCHEMA = "page_id long, url string, html string"
HTML_TEMPLATE = (
    "<html><head><title>{}</title></head><body><nav>"
    + generate_prose(80, 0)
    + "</nav>{}</body></html>"
)
PAGES = [
    *(
        (n, f"https://example.org/{n}", HTML_TEMPLATE.format(n, generate_prose(30, n)))
        for n in range(60)
    ),
    *((n, "https://example.org/copy", "é" * 50) for n in range(99, 69, -1)),
    (100, None, None),
    (101, "", ""),
    (102, "https://example.org/a b\r\nWARC-Type: revisit", "x" * 99),
    (103, "https://example.org/é", "x" * 99),
    (
        104,
        "https://example.org/inner",
        "\r\n\r\nWARC/1.1\r\n\r\nP*M\x18\x00\x00\x00\x00",
    ),
    (105, "https://example.org/long", generate_prose(300_000, 1)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('warc')}/archives"
    write_warc(
        spark.createDataFrame(PAGES, SCHEMA).coalesce(2), path, archive_bytes=50_000
    )
    return path


def test_round_trip_preserves_payloads(spark, folder):
    records = {row.page_id: row for row in read_warc(spark, folder).collect()}
    assert len(records) == len(PAGES)
    for page_id, _, html in PAGES:
        record = records[page_id]
        assert record.refers_to == (70 if 70 < page_id < 100 else None)
        assert record.record_type == ("revisit" if record.refers_to else "response")
        assert records[record.refers_to or page_id].payload == (html or "").encode()
    assert (
        records[100].url == "about:blank"
        and records[103].url == "https://example.org/%C3%A9"
    )


def test_record_decompresses_at_offset_with_archive_dictionary(spark, folder):
    record = read_warc(spark, folder).filter("page_id = 7").first()
    archive = Path(record.archive.removeprefix("file:")).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", archive)
    assert magic == DICTIONARY_MAGIC
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + dictionary_size])
    )
    raw_record = decompressor.decompress(
        archive[record.offset : record.offset + record.frame_bytes]
    )
    assert raw_record.startswith(b"WARC/1.1\r\n") and raw_record.endswith(
        PAGES[7][2].encode() + b"\r\n\r\n"
    )
    assert record.frame_bytes < 0.6 * len(zstandard.compress(raw_record))
    assert (
        raw_record
        in decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).readall()
    )


def test_read_raises_on_truncated_archive(spark, folder, tmp_path):
    (tmp_path / "cut").write_bytes(
        next(Path(folder).glob("*.warc.zst")).read_bytes()[:-20]
    )
    with pytest.raises(PythonException, match="ends inside the record"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(n, "u", "x" * 100) for n in (1, 1, 2, 2, None)], SCHEMA
    )
    conflicting_df = pages.withColumns(
        {name: lit(1) for name in ("digest", "size", "refers_to")}
    )
    with spark_settings(spark, {BROADCAST_THRESHOLD_CONF: "0"}):
        write_warc(conflicting_df, f"{tmp_path}/odd")
    result_df = read_warc(spark, f"{tmp_path}/odd").select("page_id", "refers_to")
    assert row_multiset(result_df) == Counter(
        [(1, None), (1, None), (2, 1), (2, 1), (None, None)]
    )
    write_warc(pages.limit(0), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").count() == 0


def test_warc_round_trip_matches_reference_sql(spark, small_dir, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    for data_dir in (small_dir, str(tmp_path)):
        actual = warc_round_trip(spark, data_dir).toArrow()
        assert_same_rows(actual, run_sql(data_dir, WARC_ROUND_TRIP))
