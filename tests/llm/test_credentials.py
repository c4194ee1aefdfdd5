"""Tests for secret detection. All keys and passwords are fake."""

import hashlib
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from namesieve.llm.credentials import CREDENTIAL, get_most_common_words, find_secrets
from namesieve.llm.guess_cost import CHARACTER_COST, GuessModel, rank_words
from namesieve.llm.queries import secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    make_docs_df,
    generate_prose,
    table,
)
from tests.support import collect_rows

MODEL = GuessModel(rank_words(["harbour"]))
ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = [
    ("assign", ASSIGN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in KINDS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, common_words=()):
    spans_per_doc = collect_ordered(
        find_secrets(make_docs_df(spark, texts), common_words), "spans"
    )
    return [[tuple(span.values())[:3] for span in spans] for spans in spans_per_doc]


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("ruobrah", ["word"]),
        ("Harbour14.03.1987", ["word", "date"]),
        ("xk9xk9xk9xk9", ["repeat"]),
        ("qwertyuiop", ["walk"]),
        ("lmnopqrs", ["walk"]),
        ("r7#Lq2vdragon", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_segments_values_into_common_password_patterns(value, kinds):
    assert [segment.kind for segment in MODEL.segments(value)] == kinds


@settings(deadline=None)
@given(st.lists(st.sampled_from("pass word 1999 12 asdf aa Z İ".split()), max_size=6))
def test_segmentation_minimizes_guess_cost(parts):
    value = "".join(parts)
    patterns = list(MODEL.patterns(value))

    @cache
    def min_cost(start):
        costs = [s.cost + min_cost(s.end) for s in patterns if s.start == start]
        return (
            min([CHARACTER_COST + min_cost(start + 1), *costs])
            if start < len(value)
            else 0
        )

    assert MODEL.cost(value) == pytest.approx(min_cost(0))
    assert "".join(value[s.start : s.end] for s in MODEL.segments(value)) == value


def test_pattern_spans_match_regex_reference(spark):
    parts = [
        "token",
        "API_Key",
        "to\u212aen",
        "ſecret",
        *'=: "é',
        "AKIA",
        "Q7Q7Q7",
        "0af9" * 4,
    ]
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=20)) for _ in range(800))]
    actual = [
        [span for span in spans if span[0] != CREDENTIAL]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]


def test_flags_only_hard_to_guess_values_as_credentials(spark):
    secret = "r7Lq2v-Zm4kT"
    templates = [
        "pwd: {}",
        "The passphrase is {}.",
        "db://ann:{}@host",
        "Bearer {}",
        "--token '{}'",
    ]
    non_secrets = [
        "changeme",
        "xxxxxxxxxxxxxxxx",
        "qwerty123456",
        "${DB_PASSWORD}",
        "vorlquihanber",
    ]
    texts = [
        template.format(value)
        for template in templates
        for value in (secret, *non_secrets)
    ]
    for text, spans in zip(
        texts, collect_spans(spark, texts, ["vorlquihanber"]), strict=True
    ):
        assert [text[start:end] for _, start, end in spans] == [secret] * (
            secret in text
        ), text


def test_dictionary_ranks_corpus_words_by_frequency(spark):
    docs = make_docs_df(
        spark, ["Été b, B. b once 77 77 77", "zu zu zu zu ab AB ab Été Été", None]
    )
    assert get_most_common_words(docs) == ["zu", "ab", "Été"]
    assert get_most_common_words(docs, size=1) == ["zu"]


@pytest.mark.parametrize("ending", ["", " Copy {}."])
def test_detects_alphabetic_secret_in_every_duplicate(spark, ending):
    # This is a fake credential.
    secret = "xkqzvbnwtrpl"
    duplicates = [
        f"pwd: {secret}\nType {secret} to log in.{ending.format(n)}" for n in range(200)
    ]
    clean_texts = [f"The thoroughfare {n} is closed" for n in range(3)]
    texts = [
        *duplicates,
        *[f"Who typed {secret}?"] * 50,
        *clean_texts,
        "pwd: thoroughfare",
    ]
    actual = collect_spans(
        spark, texts, get_most_common_words(make_docs_df(spark, texts))
    )
    assert actual == [[(CREDENTIAL, 5, 17)]] * 200 + [[]] * 54


def test_long_texts_and_values_are_not_truncated(spark):
    text = (
        f"{generate_prose(50_000, 0)} token={random.Random(0).randbytes(5_000).hex()}"
    )
    assert collect_spans(spark, [text]) == [reference_spans(text)]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = table(spark, [(None, "secret=password")] * 2).withColumn("spans", lit(1))
    assert (
        collect_rows(find_secrets(docs).select("spans.segments")) == [(["word"],)] * 2
    )
    empty = table(spark, [])
    assert find_secrets(empty, get_most_common_words(empty)).count() == 0


def test_secret_scan_reports_pattern_spans_counts_and_hash(spark, medium_dir):
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{medium_dir}/documents.parquet")["doc_id", "text"]
        )
    )
    rows = secret_scan(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = ",".join(
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        )
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert list(row[1:4]) == [
            expected.count(kind) for kind in ("assign", "access", "hex")
        ]
