"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from namesieve.llm import lstm_crf
from namesieve.llm.personal_data import (
    find_personal_data,
    fit_personal_data_tagger,
    label_by_patterns,
)
from namesieve.llm.queries import personal_data_scan
from namesieve.llm.span_tagger import (
    WINDOW,
    Candidate,
    resolve_overlaps,
    sample_examples,
    train_tagger,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    make_docs_df,
    generate_prose,
    table,
)
from tests.support import collect_rows


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.sub(r"\D", "", value)]

    def is_luhn_valid(value):
        weighted = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(d - 9 * (d > 9) for d in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, tagger):
    spans_by_doc = collect_ordered(
        find_personal_data(make_docs_df(spark, texts), tagger), "spans"
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_by_doc]


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        generate_prose(60, seed) + " ann@example.org" * (seed % 2)
        for seed in range(200)
    ]
    return fit_personal_data_tagger(
        label_by_patterns(make_docs_df(spark, [*texts, *EDGE_CASE_TEXTS]))
    )


def make_small_network(seed):
    rng = np.random.default_rng(seed)
    initial_weights = lstm_crf.init_weights(2, 3, 2, rng)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }
    return weights, rng.integers(4, size=(4, 6))


def test_gradients_match_finite_differences():
    weights, symbols = make_small_network(0)
    tags = np.array([[0, 1, 2, 0], [3, 4, 1, 0]] * 3).T
    loss, gradients = lstm_crf.loss_and_gradients(weights, symbols, tags)
    for name, values in weights.items():
        delta = 1e-7 * np.random.default_rng(1).normal(size=values.shape)
        perturbed_loss, _ = lstm_crf.loss_and_gradients(
            {**weights, name: values + delta}, symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_returns_most_likely_path_and_log_odds(seed):
    weights, symbols = make_small_network(seed)
    tags, margins = lstm_crf.decode_best_paths(
        weights, lstm_crf.viterbi_table(weights, symbols)
    )

    def path_loss(path):
        return lstm_crf.loss_and_gradients(
            weights, symbols[:, :1], np.array(path)[:, None]
        )[0]

    assert tuple(tags[:, 0]) == min(np.ndindex(5, 5, 5, 5), key=path_loss)
    assert margins[:, 0].sum() == pytest.approx(
        path_loss([0] * 4) - path_loss(tags[:, 0])
    )


def test_resolve_overlaps_selects_highest_scoring_span_set():
    partial_spans = [Candidate("card", 0, 12, 30), Candidate("card", 8, 19, 50)]
    conflicting_spans = [Candidate("phone", 15, 30, 70), Candidate("ip", 25, 40, 30)]
    assert resolve_overlaps(partial_spans + conflicting_spans) == [
        ("card", 0, 19, 50),
        ("ip", 25, 40, 30),
    ]


def test_pattern_spans_match_reference_regex_search(spark, tagger):
    parts = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1",
        "25",
        "256",
        "0",
        "+",
        " ",
        "-",
        "é",
        "4111",
        "1.2.3",
    ]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(parts, 25)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "0001.2.3.00255"]
    texts += ["𠀀 4111 1111 1111 1111, 4111111111111112"]
    actual = [
        [span[:3] for span in spans if span[3]]
        for spans in collect_spans(spark, texts, tagger)
    ]
    assert actual == [reference_spans(text) for text in texts]


def test_tagger_detects_spans_missed_by_patterns_without_false_positives(spark, tagger):
    expected_kinds = {
        "(204) 555-0182": "phone",
        "4111 1111 1111 1112": "card",
        "tora [at] example [dot] com": "email",
        "203[.]0[.]113[.]25": "ip",
        **dict.fromkeys(
            ["2021-03-14", "1,250,000", "3.11.2", "12:30", "5d41402abc4b2a76b9719d91"]
        ),
    }
    prefix = generate_prose(30, 900) + " "
    actual = collect_spans(
        spark,
        [f"{prefix}{value} {generate_prose(30, 901)}" for value in expected_kinds],
        tagger,
    )
    assert actual == [
        [(kind, len(prefix), len(prefix + value), False)] * bool(kind)
        for value, kind in expected_kinds.items()
    ]
    assert not any(
        collect_spans(
            spark, [generate_prose(400, seed) for seed in range(1000, 1100)], tagger
        )
    )


def test_detects_span_once_across_window_boundaries(tagger):
    prefix = "é " + generate_prose(200, 7)
    starts = range(WINDOW - 80, WINDOW + 10)
    texts = [
        f"{prefix[: start - 1]} 204-555-0182 {generate_prose(80, 8)}"
        for start in starts
    ]
    predictions = tagger.find(pa.array(texts))
    assert [[span[:3] for span in predictions[row]] for row in range(len(texts))] == [
        [("phone", start, start + 12)] for start in starts
    ]


def test_tagger_learns_new_entity_type_from_labelled_spans(spark):
    def make_badge_example(seed):
        prefix = generate_prose(5 + seed % 9, seed) + " "
        return f"{prefix}QX/{seed:04} {generate_prose(9, -seed)}", [
            ("badge", len(prefix), len(prefix) + 7)
        ]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    labelled_df = spark.createDataFrame(
        [*map(make_badge_example, range(150)), (None, None)], schema
    )
    badge_tagger = train_tagger(sample_examples(labelled_df, 300), ["badge"], steps=120)
    held_out = [make_badge_example(seed) for seed in range(500, 520)]
    predictions = badge_tagger.find(pa.array([text for text, _ in held_out]))
    assert [[span[:3] for span in predictions[row]] for row in range(20)] == [
        s for _, s in held_out
    ]


def test_detects_span_after_very_long_words_and_numbers(spark, tagger):
    prefix = "x" * 400_000 + " " + "1" * 400_000 + ".1.1.1 and "
    spans = collect_spans(spark, [prefix + "ann@example.org"], tagger)[0]
    assert [span for span in spans if span[3]] == [
        ("email", len(prefix), len(prefix) + 15, True)
    ]


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(
    spark, tagger
):
    docs = table(spark, [(None, "10.0.0.1")] * 2).withColumn("spans", lit(1))
    assert (
        collect_rows(find_personal_data(docs, tagger).select("spans.kind"))
        == [(["ip"],)] * 2
    )
    empty_df = table(spark, [])
    minimal_tagger = fit_personal_data_tagger(
        label_by_patterns(empty_df), made_up=10, steps=1
    )
    assert find_personal_data(empty_df, minimal_tagger).count() == 0


def test_personal_data_scan_hashes_pattern_spans_and_ignores_plain_prose(
    spark, small_dir
):
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{small_dir}/documents.parquet")["doc_id", "text"]
        )
    )
    rows = personal_data_scan(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
