"""Text metrics used by the quality rules. Each maps an array of texts to one count per text.

Words are delimited by ASCII whitespace. Blank lines are not counted.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesieve.llm.arrays import dense_ids, segment_sums
from namesieve.llm.texts import NON_SPACE_TABLE, Words, classify_bytes, to_utf8_buffer

Measure = Callable[[pa.Array], np.ndarray]

# In UTF-8, each non-ASCII character has exactly one of these bytes.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_NON_SPACE_ASCII_BYTES = bytes(byte for byte in range(128) if NON_SPACE_TABLE[byte])


def _make_byte_counter(target_bytes: bytes) -> Measure:
    table = bytes(byte in target_bytes for byte in range(256))

    def count_bytes(texts: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffer(texts)
        return segment_sums(classify_bytes(data, table), offsets)

    return count_bytes


def _make_regex_counter(pattern: str) -> Measure:
    return (
        lambda texts: pc.count_substring_regex(texts, pattern)
        .to_numpy()
        .astype(np.int64)
    )


def _split_nonblank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines and the index of the text each belongs to."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    return (
        lines.filter(is_nonblank),
        pc.list_parent_indices(lines_per_text).filter(is_nonblank).to_numpy(),
    )


def _sum_over_lines(
    line_metric: Callable[[pa.Array, np.ndarray], np.ndarray | pa.Array],
) -> Measure:
    def sum_per_text(texts: pa.Array) -> np.ndarray:
        lines, owners = _split_nonblank_lines(texts)
        return np.bincount(
            owners, np.asarray(line_metric(lines, owners)), len(texts)
        ).astype(np.int64)

    return sum_per_text


def _make_line_counter(pattern: str) -> Measure:
    return _sum_over_lines(lambda lines, _: pc.match_substring_regex(lines, pattern))


def _is_duplicate_line(lines: pa.Array, owners: np.ndarray) -> np.ndarray:
    _, first_indices = np.unique(
        owners * len(lines) + dense_ids(lines), return_index=True
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def _duplicate_line_bytes(lines: pa.Array, owners: np.ndarray) -> np.ndarray:
    return _is_duplicate_line(lines, owners) * pc.binary_length(lines).to_numpy()


def _count_repeated_trigram_words(texts: pa.Array) -> np.ndarray:
    """Count the words covered by a trigram that occurs at least twice in the same text."""
    words = Words(texts)
    ids = dense_ids(words.strings())
    owners = words.owners()
    starts = np.flatnonzero(owners[:-2] == owners[2:])
    vocab_size = ids.max(initial=0) + 1
    bigrams = dense_ids(
        (owners[starts] * vocab_size + ids[starts]) * vocab_size + ids[starts + 1]
    )
    trigrams = dense_ids(bigrams * vocab_size + ids[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(words), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_covered, words.offsets)


MEASURES: dict[str, Measure] = {
    "n_bytes": lambda texts: pc.binary_length(texts).to_numpy().astype(np.int64),
    "n_words": lambda texts: Words(texts).counts,
    "word_chars": _make_byte_counter(_NON_SPACE_ASCII_BYTES + _UTF8_LEAD_BYTES),
    "n_letters": _make_byte_counter(string.ascii_letters.encode() + _UTF8_LEAD_BYTES),
    "n_capitals": _make_byte_counter(string.ascii_uppercase.encode()),
    "n_symbols": _make_byte_counter(b"#*$%&|<>"),
    "n_replacements": _make_regex_counter("�"),
    "n_fillers": _make_regex_counter("(?i)lorem ipsum"),
    "n_repeat_words": _count_repeated_trigram_words,
    "n_lines": _sum_over_lines(lambda _, owners: np.ones(len(owners))),
    "n_dup_lines": _sum_over_lines(_is_duplicate_line),
    "dup_line_bytes": _sum_over_lines(_duplicate_line_bytes),
    "n_bullet_lines": _make_line_counter(r"^\s*[-*•‣◦]\s"),
    "n_ellipsis_lines": _make_line_counter(r"(?:\.\.\.|…)\s*$"),
}
