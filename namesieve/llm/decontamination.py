"""Benchmark decontamination: find and remove documents that overlap a benchmark, using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array for each, and
binary-searches it for every suffix of the benchmark. Words are compared exactly, never by hash, and
the corpus is not shuffled.

A word is a sequence of digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

from collections.abc import Callable, Iterable, Iterator
from posixpath import basename
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from namesieve.llm.arrays import counts_to_offsets, concat_ranges
from namesieve.llm.suffix_array import build_suffix_array, find_maximal_matches
from namesieve.llm.texts import (
    ALPHANUMERIC_TABLE,
    Words,
    map_text_chunks,
    sanitize_text,
)
from namesieve.operators.keyed import total
from namesieve.sources.storage import materialize

_SHARD_BYTES = 5 * 2**19
_BYTES_PER_ITEM = 64
_MATCH_FIELDS = ("start", "length", "item_id", "item_start")
_MATCHES_SCHEMA = (
    "array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)
_BLOCK_SCHEMA = (
    "item_ids array<string>, item_offsets array<bigint>, vocabulary array<string>, "
    "probe array<int>, shortest array<int>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add `n_words` and the `matches` against benchmark items (`item_id`, `text`) to every row.

    A match is a maximal sequence of words shared by the document and an item. It is reported if it
    has at least `window` words or covers a whole item. Its fields are `start` in the document,
    `length`, `item_id` as a string, and `item_start`. Offsets are zero-based and, like lengths,
    measured in words. All matches are returned sorted, including overlapping or equal-length ones.

    The executors tokenise the benchmark in blocks of about `block_bytes`. The corpus is read once:
    each shard builds one suffix array and probes it with each block in turn.

    Null and empty texts have no words in either input. An item with a null ID is reported with that
    ID, and duplicate items match once. Rows are processed independently and never truncated, so
    duplicate rows and null IDs are preserved. Existing `n_words` and `matches` are overwritten.
    """
    load_blocks = _shared(_build_benchmark_blocks(benchmark_df, window, block_bytes))
    result = map_text_chunks(
        lambda texts: _search_shard(texts, load_blocks()),
        f"n_words bigint, matches {_MATCHES_SCHEMA}",
        _SHARD_BYTES,
    )
    return docs_df.withColumn("matches", result).withColumns(
        {"matches": sort_array("matches.matches"), "n_words": col("matches.n_words")}
    )


def remove_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Return the original rows for which `find_contamination` finds no match."""
    wrapped_df = docs_df.select("text", struct(docs_df["*"]).alias("row"))
    contamination_df = find_contamination(wrapped_df, benchmark_df, window)
    return contamination_df.filter(size("matches") == 0).select("row.*")


def count_matched_words(matches: Column) -> Column:
    """Count the words in a document that are covered by at least one match."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        num_new_words = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + num_new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("bigint")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]


def get_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return each matched item's longest match across all shards, taking the earliest on ties."""
    matches_df = contamination_df.select("doc_id", inline("matches"))
    position_cols = ("doc_id", "start", "item_start")
    longest_match = min_by(
        struct("length", *position_cols), struct(-col("length"), *position_cols)
    )
    return (
        matches_df.groupBy("item_id")
        .agg(longest_match.alias("match"))
        .select("item_id", "match.*")
    )


def _build_benchmark_blocks(
    benchmark_df: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Hash-partition distinct items into materialized blocks of one row each. Items are never split."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items_df.agg(total(octet_length("text") + _BYTES_PER_ITEM)).first()[0]
    num_blocks = max(1, -(-total_bytes // block_bytes))
    bucketed_df = items_df.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
    )
    items_by_block = bucketed_df.repartition(num_blocks, "block").groupBy("block")
    blocks_df = items_by_block.applyInArrow(
        lambda block: _build_probe(block, window), _BLOCK_SCHEMA
    )
    return materialize(blocks_df, "benchmark-blocks")


def _shared(blocks_df: DataFrame) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Return a loader that any task can call to iterate over the materialized blocks.

    A single block is broadcast. Multiple blocks are downloaded to each executor's disk by Spark,
    which supports file systems that Python cannot access. Their files must therefore exist for the
    lifetime of the session.
    """
    sc = blocks_df.sparkSession.sparkContext
    if blocks_df.count() <= 1:
        broadcast_blocks = sc.broadcast(
            [block for block in blocks_df.toArrow().to_batches() if len(block)]
        )
        return lambda: broadcast_blocks.value
    paths = [unquote(path) for path in blocks_df.inputFiles()]
    for path in paths:
        sc.addFile(path)

    def read_blocks() -> Iterator[pa.RecordBatch]:
        for path in paths:
            with pq.ParquetFile(SparkFiles.get(basename(path))) as file:
                yield from file.iter_batches(batch_size=1, use_threads=False)

    return read_blocks


def _encode_words(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    words = Words(pc.ascii_lower(texts), ALPHANUMERIC_TABLE)
    encoded = words.strings().dictionary_encode()
    return words, encoded.dictionary, encoded.indices.to_numpy()


def _build_probe(items: pa.Table, window: int) -> pa.Table:
    """Concatenate the items' word IDs, terminating each item with -1, and mark valid match starts."""
    words, vocabulary, word_ids = _encode_words(items["text"].combine_chunks())
    item_lengths = np.repeat(words.counts, words.counts + 1)
    positions = concat_ranges(0, words.counts + 1)
    min_lengths = np.minimum(item_lengths, window)
    columns = {
        "item_ids": items["item_id"].combine_chunks(),
        "item_offsets": counts_to_offsets(words.counts + 1),
        "vocabulary": vocabulary.cast(items["text"].type),
        "probe": np.insert(word_ids, words.offsets[1:], -1),
        "shortest": (min_lengths * (positions + min_lengths <= item_lengths)).astype(
            np.int32
        ),
    }
    list_arrays = [
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in columns.values()
    ]
    return pa.table(list_arrays, list(columns))


def _search_shard(texts: pa.Array, blocks: Iterable[pa.RecordBatch]) -> pa.Array:
    words, shard_vocabulary, word_ids = _encode_words(texts)
    # End each document with a unique sentinel so that matches cannot cross document boundaries.
    symbols = np.insert(
        word_ids, words.offsets[1:], len(shard_vocabulary) + np.arange(len(texts))
    )
    suffixes = build_suffix_array(symbols)
    match_chunks = [np.zeros((3, 0), np.int64)]
    item_id_chunks = [pa.array([], pa.string())]
    for block in blocks:
        item_ids, item_offsets, vocabulary, probe, min_lengths = (
            c.flatten() for c in block.columns
        )
        shard_word_ids = np.append(
            pc.index_in(vocabulary, shard_vocabulary).fill_null(-1).to_numpy(), -1
        )
        item_offsets = item_offsets.to_numpy()
        probe = shard_word_ids[probe.to_numpy()]
        for probe_pos, shard_pos, length in find_maximal_matches(
            symbols, suffixes, probe, min_lengths.to_numpy()
        ):
            item_idx = np.searchsorted(item_offsets, probe_pos, "right") - 1
            match_chunks.append(
                np.stack(
                    [
                        shard_pos,
                        np.full(len(probe_pos), length),
                        probe_pos - item_offsets[item_idx],
                    ]
                )
            )
            item_id_chunks.append(item_ids.take(item_idx).cast(pa.string()))
    matches = np.concatenate(match_chunks, axis=1)
    order = np.argsort(matches[0])
    shard_pos, length, item_start = matches[:, order]

    text_offsets = counts_to_offsets(words.counts + 1)
    text_idx = np.searchsorted(text_offsets, shard_pos, "right") - 1
    fields = [
        shard_pos - text_offsets[text_idx],
        length,
        pa.concat_arrays(item_id_chunks).take(order),
        item_start,
    ]
    matches_by_text = pa.ListArray.from_arrays(
        np.searchsorted(shard_pos, text_offsets),
        pa.StructArray.from_arrays(fields, _MATCH_FIELDS),
    )
    return pa.StructArray.from_arrays(
        [words.counts, matches_by_text], ["n_words", "matches"]
    )
