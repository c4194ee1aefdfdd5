"""Secret detection in text, covering strict pattern matches and hard-to-guess credentials.

When a value appears in a credential context, its guess cost distinguishes a real secret from a
placeholder or a common word. The dictionary of common words is learned from the corpus.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from namesieve.llm.guess_cost import MAX_WORD_LENGTH, GuessModel, rank_words
from namesieve.llm.spans import drop_contained_spans
from namesieve.llm.tables import materialize_for_join
from namesieve.llm.texts import (
    ALPHANUMERIC_TABLE,
    Words,
    chunk_rows,
    map_text_chunks,
    sanitize_text,
)
from namesieve.llm.workers import frugal, group_batches
from namesieve.operators.keyed import lookup, union_all
from namesieve.operators.ordering import with_row_number

# Regex and minimum value length for each kind of secret. A span covers the whole match.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
CREDENTIAL = "credential"
KINDS = (*PATTERNS, CREDENTIAL)

# Credential contexts: an assignment or sentence, a CLI option, an HTTP header and a URL.
_CREDENTIAL_NAME_PATTERN = r"pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|secret)[_ -]?key"
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))"""
CONTEXT_PATTERNS = (
    rf"""(?i:{_CREDENTIAL_NAME_PATTERN})["']?(?:[ \t]*(?::=|=>|[:=])[ \t]*| is:? ){_CREDENTIAL_VALUE_PATTERN}""",
    rf"--(?i:{_CREDENTIAL_NAME_PATTERN}) {_CREDENTIAL_VALUE_PATTERN}",
    r"(?:Bearer|Authorization: Basic) ([A-Za-z0-9+/_.~=-]*[A-Za-z0-9=])",
    r"://[^\s:/@]+:([^\s/@]+)@",
)
# Variables, templates, calls and lookups, which only reference a secret.
_PLACEHOLDER_PATTERN = (
    r"\$\{?[A-Z_]+\}?$|\$\{|\{\{|<[^>]*>$|%\w+%$|[a-z_.]+[(\[]\w*[)\]]*$"
)
_WORD_PATTERN = re.compile(r"([0-9A-Za-z\x80-\U0010ffff]+)")

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "log10_guesses": pa.float64(),
    "segments": pa.string(),
}
_SPANS_SCHEMA = "array<struct<kind:string, start:int, end:int, log10_guesses:double, segments:string>>"


def find_secrets(
    docs_df: DataFrame, words: Sequence[str] = (), min_cost: float = 8.0
) -> DataFrame:
    """Add a `spans` column of detected secrets, sorted by start and then by kind in `KINDS` order.

    The leftmost non-overlapping matches of each pattern are kept if their value meets the minimum
    length. Any value in a credential context that they do not cover is added as a `credential` if
    it takes at least 10 ** `min_cost` guesses. Each span has `kind`, `start`, `end`, its value's
    `log10_guesses`, and the kinds of `segments` in the minimum-cost segmentation. `words` is the
    attacker's dictionary, most likely first; see `get_most_common_words`.

    Null or empty text has no spans. Texts and values are never truncated. Rows are processed
    independently, so duplicate rows and nulls in other columns are preserved. An existing `spans`
    column is overwritten.
    """
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(rank_words(words))
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _ in PATTERNS.values()), *CONTEXT_PATTERNS]
    )

    def scan_chunk(texts: pa.Array) -> pa.Array:
        model = GuessModel(broadcast_ranks.value)
        spans_by_row = [[]] * len(texts)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            spans_by_row[row_idx] = _find_secret_spans(
                texts[row_idx].as_py(), model, min_cost
            )
        return pa.array(spans_by_row, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs_df.withColumn("spans", map_text_chunks(scan_chunk, _SPANS_SCHEMA))


def get_most_common_words(docs_df: DataFrame, size: int = 50_000) -> list[str]:
    """Return the `size` most frequent alphabetic words in the corpus, breaking ties alphabetically.

    Duplication must not make a secret look like a common word. Exact duplicates therefore count
    once, and each text's own credential words are excluded, which also covers near-duplicates.
    """

    @frugal
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_batches(batches):
            text_arrays = (
                pc.ascii_lower(_strip_credentials(batch["text"])) for batch in group
            )
            chunks = (
                texts[rows] for texts in text_arrays for rows in chunk_rows(texts)
            )
            counts = [
                Words(chunk, ALPHANUMERIC_TABLE).strings().value_counts()
                for chunk in chunks
            ]
            table = pa.Table.from_struct_array(pa.chunked_array(counts))
            sums = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            words = sums["values"].cast(pa.string())
            yield from pa.table(
                {"word": words, "count": sums["counts_sum"]}
            ).to_batches()

    partial_counts_df = _deduplicate_texts(docs_df).mapInArrow(
        count_words, "word string, count bigint"
    )
    totals_df = partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    # A word that occurs only once or twice may itself be a secret.
    common_df = totals_df.filter(
        (col("count") > 2) & col("word").rlike(rf"^\pL{{2,{MAX_WORD_LENGTH}}}$")
    )
    # Use a distributed sort, since a top-k would send `size` words per partition to a single node.
    ranked_df = with_row_number(common_df, [desc("count"), "word"], "rank").filter(
        col("rank") <= size
    )
    return [word for _, word in sorted(ranked_df.select("rank", "word").collect())]


def _deduplicate_texts(docs_df: DataFrame) -> DataFrame:
    """Return distinct `text` values. Only texts with a duplicate hash are shuffled for comparison."""
    texts_df = docs_df.select(
        sanitize_text().alias("text"), xxhash64("text").alias("key")
    )
    counts_df = texts_df.groupBy("key").count()
    dup_keys_df = materialize_for_join(
        counts_df.filter(col("count") > 1).select("key"), "repeated-texts"
    )
    unique_df, duplicates_df = (
        lookup(texts_df, dup_keys_df, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    return union_all(
        [unique_df.select("text"), duplicates_df.select("text").distinct()]
    )


def _strip_credentials(texts: pa.Array) -> pa.Array:
    """Remove from each text all occurrences of the words that appear in its credentials."""

    def strip_text(text: str) -> str:
        matches = (
            match
            for pattern in CONTEXT_PATTERNS
            for match in re.finditer(pattern, text, re.ASCII)
        )
        secret_words = {
            word.lower()
            for match in matches
            for word in _WORD_PATTERN.findall(match[match.lastindex])
        }
        return "".join(
            part
            for part in _WORD_PATTERN.split(text)
            if part.lower() not in secret_words
        )

    has_credentials = pc.match_substring_regex(texts, "|".join(CONTEXT_PATTERNS))
    stripped_texts = pa.array(
        map(strip_text, texts.filter(has_credentials).to_pylist()), texts.type
    )
    return pc.replace_with_mask(texts, has_credentials, stripped_texts)


def _find_secret_spans(text: str, model: GuessModel, min_cost: float) -> list[tuple]:
    def score_span(kind: str, start: int, end: int, value: str) -> tuple:
        segments = model.segments(value)
        return (
            kind,
            start,
            end,
            sum(s.cost for s in segments),
            "+".join(s.kind for s in segments),
        )

    spans = [
        score_span(kind, *match.span(), match[1])
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    context_spans = {
        (CREDENTIAL, *match.span(match.lastindex), match[match.lastindex])
        for pattern in CONTEXT_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
        if not re.match(_PLACEHOLDER_PATTERN, match[match.lastindex])
    }
    candidates = [
        score_span(*span) for span in drop_contained_spans(context_spans, spans)
    ]
    spans += [span for span in candidates if span[3] >= min_cost]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
