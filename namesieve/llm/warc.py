"""Parallel reader and writer for Zstandard-compressed WARC archives (`.warc.zst`).

An archive starts with a skippable frame that holds a compression dictionary, trained on a sample of
the records. Each record is a separate frame, which allows random access by offset, while the
dictionary captures the headers and markup that records share.
"""

import posixpath
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, substring
from pyspark.sql.pandas.types import from_arrow_schema

from namesieve.llm.tables import bounded_sample, materialize_for_join
from namesieve.operators.keyed import lookup

# Constants defined by the WARC 1.1 standard and its Zstandard extension.
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A50
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"

_FRAME_HEADER_BYTES = struct.calcsize("<II")
_SAMPLED_BYTES_PER_RECORD = 16 * 2**10
_MIN_DICTIONARY_SAMPLES = 32
_READ_CHUNK_BYTES = 16 * 2**10
_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "declared_bytes": pa.int64(),
        "declared_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
    }
)


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 110 * 2**10,
    sample_size: int = 1_000,
    level: int = 6,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`) to archives in a new directory.

    The payload is the UTF-8 encoded html. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id is a response, and the others are revisits of it.
    The dictionary is trained on at most `sample_size` records. An archive rolls over once it
    reaches `archive_bytes`; records are never split, regardless of size.

    Archives are written through Spark's file writer, so any file system works and a failed task
    leaves no partial output. Files are named `part-*.warc.zst`.

    A null html becomes an empty payload and a null url becomes `about:blank`. A row with a null id
    is always a response. Duplicate rows are each written, with the same record type. Empty input
    produces no records. Other columns are ignored.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce("html", lit("")).cast("binary")
    captures_df = pages_df.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
        length(payload).alias("size"),
    )
    dictionary = _train_dictionary(
        captures_df, date, dictionary_bytes, sample_size, level
    )
    header = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        archive = bytearray(header)
        for capture in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            archive += compressor.compress(_serialize_record(date, **capture))
            if len(archive) >= archive_bytes:
                yield pa.record_batch({"archive": [archive]})
                archive = bytearray(header)
        if len(archive) > len(header):
            yield pa.record_batch({"archive": [archive]})

    revisits_df = materialize_for_join(
        _find_revisits(captures_df, min_revisit_bytes), "revisits", lit(10)
    )
    archives_df = captures_df.join(
        revisits_df, ["page_id", "digest"], "left"
    ).mapInArrow(build_archives, "archive binary")
    # The text writer appends a separator to each row. Use an empty skippable frame, which
    # Zstandard readers ignore.
    separator = struct.pack("<II", _SKIPPABLE_MAGIC, 0).decode("ascii")
    writer = archives_df.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=separator)
    _rename_archives(pages_df.sparkSession, output_dir)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records from a directory of archives written by `write_warc`.

    Each row has `page_id`, `url`, `record_type`, the page that it `refers_to`, its `payload` (null
    for a revisit), the payload's `declared_bytes` and `declared_digest`, and its location:
    `archive`, `offset` and `frame_bytes`. A corrupt record fails the job.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            rows = (
                {
                    **_parse_record(record),
                    "archive": file["path"],
                    "offset": offset,
                    "frame_bytes": size,
                }
                for offset, size, record in _iter_frames(file["content"])
            )
            while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)

    files_df = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    return files_df.mapInArrow(parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    """Rename `.txt` files to `.warc.zst`. This costs one extra rename per file after the commit."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    file_system = hadoop_path(output_dir).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
    for status in file_system.listStatus(hadoop_path(output_dir)):
        stem, suffix = posixpath.splitext(status.getPath().getName())
        if suffix == ".txt":
            file_system.rename(
                status.getPath(), hadoop_path(output_dir, f"{stem}.warc.zst")
            )


def _find_revisits(captures_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Find pages that duplicate a lower-id page's payload. Only ids and digests are shuffled."""
    eligible_df = captures_df.where(col("size") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    id_ranges_df = eligible_df.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    originals_df = id_ranges_df.where(col("last") > col("refers_to")).drop("last")
    duplicates_df = lookup(eligible_df, originals_df, ["digest"], "inner")
    return duplicates_df.where(col("page_id") > col("refers_to")).distinct()


def _train_dictionary(
    captures_df: DataFrame, date: str, size: int, sample_size: int, level: int
) -> bytes:
    prefix = substring("payload", 1, _SAMPLED_BYTES_PER_RECORD)
    sample_df = bounded_sample(
        captures_df.withColumn("payload", prefix), "page_id", sample_size
    )
    samples = sorted(
        _serialize_record(date, **row.asDict()) for row in sample_df.collect()
    )
    samples.append(
        _serialize_record(date, page_id=0, url=None, payload=b"", digest="", size=0)
    )
    # The trainer fails on too few samples but accepts duplicates, so repeat them as needed.
    samples *= -(-_MIN_DICTIONARY_SAMPLES // len(samples))
    return zstandard.train_dictionary(size, samples, k=512, d=8, level=level).as_bytes()


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    size: int,
    refers_to: int | None = None,
) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    ).encode() + _BLANK_LINE
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, refers_to, digest),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    """Return a deterministic record id that task retries and revisit records can recompute."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _iter_frames(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each record."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(archive):
        start = position
        magic, size = struct.unpack_from("<II", archive, start)
        if magic & ~0xF == _SKIPPABLE_MAGIC:
            position += _FRAME_HEADER_BYTES + size
            if magic == DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(
                    archive[position - size : position]
                )
                decompressor = zstandard.ZstdDecompressor(dictionary)
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not (chunk := archive[position : position + _READ_CHUNK_BYTES]):
                raise ValueError(
                    f"The archive ends inside the record at offset {start}."
                )
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        yield start, position - start, b"".join(parts)


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    ids = {
        name: int(fields[name])
        for name in ("Page-ID", "Refers-To-Page-ID")
        if name in fields
    }
    return {
        "page_id": ids.get("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": ids.get("Refers-To-Page-ID"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "declared_bytes": int(http_headers["Content-Length"]),
        "declared_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields and body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
