"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from namesieve.llm.arrays import counts_to_offsets, concat_ranges
from namesieve.llm.texts import chunk_rows, sanitize_text, to_utf8_buffer
from namesieve.llm.workers import frugal, group_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WORDS_PER_RUN = 200


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Only documents longer than `capacity` are split. The first piece holds the remainder and the
    rest are full. Each output row has `doc_id`, a zero-based `piece` index, a token offset
    (`start`), a `length`, and `ids` packed as little-endian unsigned 32-bit integers.

    The tokenizer file is read on the driver and broadcast to the executors. It defaults to
    `$TOKENIZER_DIR/byte_bpe_50k.json`. A null or empty text produces only `eos_id`.
    Duplicate rows and rows with a null id are processed normally. Other columns are ignored.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    config_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    @frugal
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for group in group_batches(batches):
            encoder = encoder or WordEncoder(config_broadcast.value)
            chunks = [
                batch[rows] for batch in group for rows in chunk_rows(batch["text"])
            ]
            encoded = encoder.encode([chunk["text"] for chunk in chunks])
            for chunk, (ids, offsets) in zip(chunks, encoded, strict=True):
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    texts_df = docs_df.select(
        docs_df["doc_id"].cast("bigint"), sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_idx = concat_ranges(0, counts)
    end = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(end - start)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        end - start,
        packed,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


class WordEncoder:
    """Tokenizer wrapper that encodes each distinct word in a batch only once.

    A byte-level tokenizer never merges whitespace with a preceding visible character, so splitting
    a text there does not change its token ids. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(config_json)
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )

    def encode(
        self, chunks: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and the text boundary offsets for each chunk."""
        if self._token_bytes is None:
            yield from map(self._encode_whole, chunks)
            return
        chunk_words, chunk_offsets = zip(*map(_split_into_words, chunks), strict=True)
        distinct = pa.concat_arrays(
            [words.dictionary for words in chunk_words]
        ).dictionary_encode()
        ids, offsets = self._encode_words(distinct.dictionary)
        indices = distinct.indices.to_numpy()
        for words, text_offsets in zip(chunk_words, chunk_offsets, strict=True):
            word_ids = indices[words.indices.to_numpy()]
            indices = indices[len(words.dictionary) :]
            starts = offsets[word_ids]
            token_counts = offsets[word_ids + 1] - starts
            yield ids[concat_ranges(starts, token_counts)], counts_to_offsets(
                token_counts
            )[text_offsets]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenated where safe, and recover boundaries from token byte lengths."""
        data, offsets = to_utf8_buffer(words)
        can_concat = _safe_split_mask(data)[offsets]
        can_concat[::_WORDS_PER_RUN] = False
        ids, _ = self._encode_whole(_to_string_array(data, offsets[~can_concat]))
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text])[0].ids, np.uint32) for text in texts.to_pylist()]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), counts_to_offsets(
            list(map(len, ids))
        )


def _safe_split_mask(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a visible character."""
    data = np.frombuffer(text, np.uint8)
    is_safe = np.zeros(len(text) + 1, bool)
    ends_visible = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_safe[1:-1] = ends_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_safe


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words, including leading whitespace, and the index of each text's first word."""
    data, offsets = to_utf8_buffer(texts)
    is_boundary = _safe_split_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_string_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's length in bytes. A byte-level vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    alters_text = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or any(
            token.get("lstrip")
            or token.get("rstrip")
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_all_bytes = splits_words and all(
        byte in model["vocab"] for byte in ByteLevel.alphabet()
    )
    return has_all_bytes and not alters_text
