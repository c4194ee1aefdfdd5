"""Utilities for text spans, represented as arrays of structs with `kind`, `start` and `end`.

Positions are zero-based code point offsets, and `end` is exclusive.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from namesieve.llm.workers import frugal


def drop_overlapping_spans(
    candidates: Iterable[tuple], existing: Iterable[tuple]
) -> list[tuple]:
    """Drop candidates that overlap an existing span. All spans are (kind, start, end, ...)."""
    max_end_at = _build_max_end_lookup(existing)
    return [span for span in candidates if max_end_at(span[2] - 1) <= span[1]]


def drop_contained_spans(
    candidates: Iterable[tuple], existing: Iterable[tuple]
) -> list[tuple]:
    """Drop candidates that are fully contained in an existing span."""
    max_end_at = _build_max_end_lookup(existing)
    return [span for span in candidates if max_end_at(span[1]) < span[2]]


def _build_max_end_lookup(spans: Iterable[tuple]) -> Callable[[int], int]:
    """Build a lookup from a position to the maximum end of the spans starting at or before it."""
    intervals = sorted(span[1:3] for span in spans)
    starts = [start for start, _ in intervals]
    max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
    return lambda position: max_ends[bisect_right(starts, position)]


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a `<kind>` placeholder in a single pass over the text.

    Overlapping spans share the first span's placeholder. Returns null if either input is null.
    """

    @frugal
    def redact_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            yield pa.array(
                map(_redact_text, texts.to_pylist(), span_lists.to_pylist()),
                pa.string(),
            )

    return arrow_udf(redact_batches, "string")(text, spans)


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or spans is None:
        return None
    parts, end = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])
