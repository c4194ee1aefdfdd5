"""Personal data (PII) detection with strict regex patterns and a character-level tagger.

The patterns miss a card number with a wrong digit, a phone number without a country code, or an
address written as `ann [at] example [dot] org`. The tagger, a bidirectional LSTM with CRF
transitions, reads every character and detects those too. Detection requires no shuffle.
"""

import string
from collections.abc import Callable
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from namesieve.llm.span_tagger import (
    EXCERPT_LENGTH,
    Example,
    SpanTagger,
    sample_examples,
    train_tagger,
)
from namesieve.llm.spans import drop_overlapping_spans
from namesieve.llm.texts import map_text_chunks

# A match can only start where a run of its first character class starts, or where the previous
# match ended. Anchoring there gives the same matches but keeps the search linear on very long words.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

# Templates for synthetic training values: 9 is a digit, N a number below 256, X a hex digit
# and W a word. Templates under `None` are hard negatives that the tagger must not tag.
SYNTHETIC_FORMATS = {
    "email": "W@W.com|W.W@W.org|W_W99@W.W.net|W [at] W [dot] com|W.W(at)W(dot)org|W[at]W.net",
    "ip": "N.N.N.N|N[.]N[.]N[.]N",
    "card": "9999999999999999|9999 9999 9999 9999|9999-9999-9999-9999|9999 999999 99999",
    "phone": "+9 (999) 999-9999|+99 99 9999 9999|+99999999999|(999) 999-9999|999-999-9999",
    None: "9|99|999|9999|(9999)|999999|9.9|9.99.9|9999-99-99|99/99/9999|99.99.9999|99:99|99:99:99"
    "|9999-9999|99-999|9,999,999|$999.99|99%|+99|99 99|@W|at W|[W]|(W)|[99]|W_W|W-W|W.W|www.W.com"
    "|https://W.org/W|W=XXXXXXXXXXXXXXXXXX|XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX",
}

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, min_score: float = 3.0, min_length: int = 7
) -> DataFrame:
    """Add a `spans` column of detected PII, each with `kind`, `start`, `end` and `by_pattern`.

    Pattern spans are the leftmost non-overlapping matches of each kind that pass validation, and
    are always kept. A tagger span is added if it overlaps no pattern span and reaches `min_score`
    (its log-odds against no span) and `min_length`. Spans are sorted by kind, in `KINDS` order, and
    then by start.

    Null and empty texts have no spans. Texts are never truncated. Rows are processed independently,
    so duplicate rows and nulls in other columns are preserved. An existing `spans` is replaced.
    """

    def find_spans(texts: pa.Array) -> list[list[tuple]]:
        spans = _find_pattern_spans(texts, strict=True)
        for row_idx, tagger_spans in tagger.find(texts, min_score).items():
            candidates = (
                span for span in tagger_spans if span.end - span.start >= min_length
            )
            spans[row_idx] += [
                (*span[:3], False)
                for span in drop_overlapping_spans(candidates, spans[row_idx])
            ]
            spans[row_idx].sort(key=lambda span: (KINDS.index(span[0]), span[1]))
        return spans

    return docs.withColumn("spans", _span_column(find_spans))


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Add pattern matches, without the Luhn check, as weak-label `spans` for unannotated text."""
    return docs.withColumn(
        "spans", _span_column(lambda texts: _find_pattern_spans(texts, strict=False))
    )


def fit_personal_data_tagger(
    labelled_docs: DataFrame,
    max_examples: int = 3_000,
    made_up: int = 9_000,
    steps: int = 500,
) -> SpanTagger:
    """Train on at most `max_examples` short excerpts of documents with `text` and `spans`.

    These are augmented with `made_up` synthetic examples, each containing a value in one of the
    `SYNTHETIC_FORMATS`, so the tagger also learns formats missing from the labels. With empty input
    it trains on synthetic examples only. Training is deterministic.
    """
    examples = sample_examples(labelled_docs, max_examples)
    rng = Random(0)
    negative_texts = [example.text for example in examples if not example.spans]
    synthetic_examples = [
        _generate_synthetic_example(rng, negative_texts) for _ in range(made_up)
    ]
    return train_tagger(examples + synthetic_examples, KINDS, steps)


def _span_column(find_spans: Callable[[pa.Array], list[list[tuple]]]) -> Column:
    return map_text_chunks(
        lambda texts: pa.array(find_spans(texts), pa.list_(_SPAN_TYPE)), _SPANS_SCHEMA
    )


def _find_pattern_spans(texts: pa.Array, strict: bool) -> list[list[tuple]]:
    spans = [[] for _ in range(len(texts))]
    has_at_sign, has_digit = (
        pc.match_substring_regex(texts, prefilter) for prefilter in ("@", "[0-9]")
    )
    for kind, pattern in PATTERNS.items():
        for row_idx in pc.indices_nonzero(
            has_at_sign if kind == "email" else has_digit
        ).to_pylist():
            matches = regex.finditer(pattern, texts[row_idx].as_py())
            spans[row_idx] += [
                (kind, *m.span(), True)
                for m in matches
                if _is_valid_match(kind, m[0], strict)
            ]
    return spans


def _is_valid_match(kind: str, value: str, strict: bool) -> bool:
    if kind == "ip":
        return all(octet.lstrip("0").zfill(4) <= "0255" for octet in value.split("."))
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and (luhn_sum % 10 == 0 or not strict)
    return kind == "email" or 8 <= len(digits) <= 15


def _generate_synthetic_example(rng: Random, negative_texts: list[str]) -> Example:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))

    def random_text() -> str:
        words = (
            rng.choice([random_word(), random_word(), random_word().title()])
            for _ in range(EXCERPT_LENGTH // 5)
        )
        return " ".join(
            word + rng.choice(["", "", "", ",", ".", ":"]) for word in words
        )

    generators = {
        "9": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "X": lambda: f"{rng.randrange(16):x}",
        "W": random_word,
    }
    kind = rng.choice([*KINDS, None, None, None])
    template = rng.choice(SYNTHETIC_FORMATS[kind].split("|"))
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    text = (
        rng.choice(negative_texts)
        if negative_texts and rng.random() < 0.7
        else random_text()
    )
    start = text.rfind(" ", 0, rng.randrange(EXCERPT_LENGTH - len(value))) + 1
    suffix = rng.choice([" ", " ", " ", ", ", ". ", "\n"]) + text[start:] * (
        rng.random() < 0.9
    )
    return Example(text[:start] + value + suffix, [(kind, start, start + len(value))])
