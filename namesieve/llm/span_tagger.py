"""Character-level sequence tagger, trained on labelled spans and applied to texts of any length."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    regexp_instr,
    struct,
    substring,
    transform,
    xxhash64,
)

from namesieve.llm import lstm_crf
from namesieve.llm.arrays import counts_to_offsets, concat_ranges
from namesieve.llm.texts import sanitize_text, to_utf8_buffer
from namesieve.sources.storage import materialize

EXCERPT_LENGTH = 96
WINDOW = 384
WINDOW_OVERLAP = 48
_WINDOWS_PER_BLOCK = 384
_SPANS_PER_DOCUMENT = 16
_PAD_SYMBOL = ord("\n")

# One symbol per code point. Digits, uppercase letters and non-ASCII each map to a single symbol.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BYTE_TO_SYMBOL = bytes.maketrans(
    b"0123456789" + bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(0xC0, 0x100)),
    b"0" * 10 + b"A" * 26 + b"\x7f" * 64,
)


class Example(NamedTuple):
    """A training excerpt and its (kind, start, end) spans, which may extend past either end."""

    text: str
    spans: Sequence[tuple[str, int, int]]


class Candidate(NamedTuple):
    """A decoded span, scored relative to predicting no span."""

    kind: str
    start: int
    end: int
    score: float


class SpanTagger(NamedTuple):
    """A trained tagger, consisting of the span kinds and the LSTM-CRF weights (about 10 kB)."""

    kinds: Sequence[str]
    weights: lstm_crf.Weights

    def find(
        self, texts: pa.Array, min_score: float = 3.0
    ) -> dict[int, list[Candidate]]:
        """Return the spans with log-odds of at least `min_score`, keyed by text index.

        Each text is covered by overlapping windows that are decoded independently. A span entirely
        within a window's outer margin is left to the adjacent window, which has more context.
        """
        symbols = _encode_symbols(texts)
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        counts = np.maximum(
            -(-(lengths - WINDOW_OVERLAP) // (WINDOW - WINDOW_OVERLAP)), 1
        )
        text_indices = np.repeat(np.arange(len(texts)), counts)
        offsets = concat_ranges(0, counts)
        offsets *= WINDOW - WINDOW_OVERLAP
        remaining = lengths[text_indices] - offsets
        windows = _windows(
            symbols,
            counts_to_offsets(lengths)[text_indices] + offsets,
            remaining,
            WINDOW,
        )

        spans_by_text = defaultdict(list)
        for window, kind, start, end, score in self._decode(windows, min_score):
            lower = WINDOW_OVERLAP // 2 if offsets[window] else 0
            upper = (
                WINDOW - WINDOW_OVERLAP // 2
                if remaining[window] > WINDOW
                else remaining[window]
            )
            if end > lower and start < upper:
                span = offsets[window] + [start, min(end, remaining[window])]
                spans_by_text[int(text_indices[window])].append(
                    Candidate(kind, *span.tolist(), score)
                )
        return {
            idx: resolve_overlaps(candidates)
            for idx, candidates in spans_by_text.items()
        }

    def _decode(self, windows: np.ndarray, min_score: float) -> Iterable[tuple]:
        """Yield (window, kind, start, end, score) per span, skipping windows below `min_score`."""
        window_indices, tables = [], []
        for start in range(0, len(windows), _WINDOWS_PER_BLOCK):
            block = np.ascontiguousarray(windows[start : start + _WINDOWS_PER_BLOCK].T)
            table = lstm_crf.viterbi_table(self.weights, block)
            selected = np.flatnonzero(table[-1].max(axis=0) >= min_score)
            window_indices.extend(start + selected)
            tables.append(table[..., selected])
        tags, margins = lstm_crf.decode_best_paths(
            self.weights, np.concatenate(tables, axis=2)
        )
        for window, path, margin in zip(window_indices, tags.T, margins.T, strict=True):
            is_continuation = (path[1:] > 0) & (path[1:] % 2 == 0)
            starts = np.flatnonzero((path > 0) & np.r_[True, ~is_continuation])
            ends = np.flatnonzero((path > 0) & np.r_[~is_continuation, True]) + 1
            for start, end in zip(starts, ends, strict=True):
                # Include the next step, which holds the cost of the transition out of the span.
                if (score := float(margin[start : end + 1].sum())) >= min_score:
                    yield window, self.kinds[(path[start] - 1) // 2], start, end, score


def resolve_overlaps(candidates: Iterable[Candidate]) -> list[Candidate]:
    """Select the best non-overlapping spans from the candidates of all windows of a text.

    Overlapping candidates of the same kind are first merged into one span. The non-overlapping
    subset with the highest total score is then selected (weighted interval scheduling).
    """
    merged: list[Candidate] = []
    for span in sorted(candidates):
        if merged and merged[-1].kind == span.kind and span.start < merged[-1].end:
            previous = merged.pop()
            end = max(previous.end, span.end)
            score = max(previous.score, span.score)
            span = previous._replace(end=end, score=score)
        merged.append(span)

    merged.sort(key=lambda span: span.end)
    predecessors = np.searchsorted(
        [span.end for span in merged], [span.start for span in merged], "right"
    )
    best_scores = [0.0]
    for span, predecessor in zip(merged, predecessors, strict=True):
        best_scores.append(max(best_scores[-1], best_scores[predecessor] + span.score))
    selected, count = [], len(merged)
    while count:
        if best_scores[count] > best_scores[count - 1]:
            selected.append(merged[count - 1])
            count = predecessors[count - 1]
        else:
            count -= 1
    return selected[::-1]


def sample_examples(labelled_df: DataFrame, max_examples: int) -> list[Example]:
    """Sample up to `max_examples` distinct excerpts from documents with `text` and `spans`.

    The sample is stratified by anchor: a span, the document's first digit, or a random position.
    The three strata are equal in size, provided each has enough excerpts.
    """
    text_hash = xxhash64("text")
    anchors = array(
        F.slice("spans.start", 1, _SPANS_PER_DOCUMENT).cast("array<int>"),
        array_remove(array(regexp_instr("text", lit("[0-9]")) - 1), -1),
        array(pmod(text_hash, length("text") + 1).cast("int")),
    )
    left_context = pmod(xxhash64("text", "anchor"), lit(EXCERPT_LENGTH * 3 // 4))
    start = greatest(col("anchor") - left_context, lit(0)).cast("int")

    def to_relative_span(span: Column) -> Column:
        return struct(
            span["kind"], span["start"] - col("start"), span["end"] - col("start")
        )

    def overlaps_excerpt(span: Column) -> Column:
        return (span["end"] > col("start")) & (
            span["start"] < col("start") + EXCERPT_LENGTH
        )

    excerpts_df = (
        labelled_df.select(sanitize_text().alias("text"), "spans")
        .select("*", posexplode(anchors).alias("sort", "anchors"))
        .withColumn("anchor", explode("anchors"))
        .withColumn("start", start)
        .select(
            "sort",
            substring("text", col("start") + 1, EXCERPT_LENGTH).alias("text"),
            transform(F.filter("spans", overlaps_excerpt), to_relative_span).alias(
                "spans"
            ),
        )
    )
    randomized_df = materialize(excerpts_df.distinct(), "excerpts").orderBy(
        text_hash, "spans"
    )
    return [
        Example(row.text, [tuple(span) for span in row.spans or ()])
        for stratum in range(3)
        for row in randomized_df.filter(col("sort") == stratum).take(max_examples // 3)
    ]


def train_tagger(
    examples: Sequence[Example],
    kinds: Sequence[str],
    steps: int = 500,
    hidden_size: int = 12,
    embedding_dim: int = 6,
    seed: int = 0,
) -> SpanTagger:
    """Train on each example's first `EXCERPT_LENGTH` characters, ignoring spans not in `kinds`."""
    texts = pa.array([example.text for example in examples], pa.string())
    lengths = pc.utf8_length(texts).to_numpy()
    symbols = _windows(
        _encode_symbols(texts), counts_to_offsets(lengths)[:-1], lengths, EXCERPT_LENGTH
    )
    tags = np.zeros(symbols.shape, np.int64)
    for row, example in zip(tags, examples, strict=True):
        for kind, start, end in example.spans:
            if kind in kinds:
                row[max(start, 0) : end] = 2 * kinds.index(kind) + 2
                row[max(start, 0) : max(start + 1, 0)] -= 1
    rng = np.random.default_rng(seed)
    weights = lstm_crf.init_weights(len(kinds), hidden_size, embedding_dim, rng)
    return SpanTagger(kinds, lstm_crf.train(weights, symbols.T, tags.T, steps, rng))


def _encode_symbols(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        to_utf8_buffer(texts)[0].translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES),
        np.uint8,
    )


def _windows(
    symbols: np.ndarray, starts: np.ndarray, remaining: np.ndarray, width: int
) -> np.ndarray:
    """Return `width` symbols from each start, padding beyond its text's `remaining` length."""
    padded = np.concatenate([symbols, np.zeros(width, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    windows[np.arange(width) >= remaining[:, None]] = _PAD_SYMBOL
    return windows
