"""Utilities for Arrow text arrays: bounded chunking and word splitting without Python strings."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from namesieve.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_bounded_slices,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from namesieve.llm.workers import frugal

CHUNK_BYTES = 2**20
_CHUNK_BYTES_PER_ROW = 2**10

# Lookup tables marking which byte values can be part of a word.
NON_SPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def sanitize_text(column: str = "text") -> Column:
    """Coerce a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def chunk_rows(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, small enough for their working arrays to fit the CPU cache."""
    sizes = pc.binary_length(texts).to_numpy()
    return iter_bounded_slices(
        sizes, max_bytes, max(1, max_bytes // _CHUNK_BYTES_PER_ROW)
    )


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` in chunks, giving one value per row. No other column leaves the JVM.

    The UDF is marked non-deterministic only to stop the optimizer from copying it into a filter,
    which would evaluate it twice.
    """

    @frugal
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_rows(texts, chunk_bytes):
                yield func(texts[rows])

    return arrow_udf(process_chunks, return_type).asNondeterministic()(sanitize_text())


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def classify_bytes(data: bytes, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.translate(table), np.uint8)


class Words:
    """The words of an array of texts, indexed consecutively across all texts.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` has `counts[t]` words from index `offsets[t]`.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NON_SPACE_TABLE):
        self.data, byte_offsets = to_utf8_buffer(texts)
        self._inside = classify_bytes(self.data, word_byte_table).view(bool)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[byte_offsets] = True
        self.starts = np.flatnonzero(self._inside & is_boundary[:-1])
        self.ends = np.flatnonzero(self._inside & is_boundary[1:]) + 1
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks. Reads 8 bytes at a time."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return mix64(
                (blocks[start] << excess_bits)
                + remaining.astype(np.uint64) * GOLDEN_RATIO_64
            )

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offset = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_block(self.starts[word_idx] + offset, lengths[word_idx] - offset),
        )
        return hashes
