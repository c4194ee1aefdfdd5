import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from namesieve.llm.quality_rules import (
    RULES,
    RuleProfile,
    apply_quality_rules,
    order_rules,
    profile_rules,
    run_cascade,
)
from namesieve.llm.queries import quality_cascade
from namesieve.llm.text_measures import MEASURES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    make_docs_df,
    generate_prose,
    table,
    words,
)
from tests.support import row_multiset, collect_rows

GOOD = generate_prose(90, 0)
# Synthetic texts, each deliberately corrupted to violate one rule.
BAD = {
    "too_few_words": generate_prose(49, 1),
    "repeated_phrases": f"{GOOD} {GOOD}",
    "repeated_lines": GOOD + f"\n{'x' * 14} {'y' * 14}\n".join(words(60, 2)),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
    "long_words": " ".join(word * 4 for word in words(60, 3)),
    "symbols": GOOD + " #" + "& ".join(words(12, 4)),
    "few_letters": " ".join(f"a{number}" for number in range(1000, 1060)),
    "shouting": GOOD.upper(),
    "bullet_list": "\n".join(f"• {generate_prose(8, seed)}" for seed in range(10)),
    "teasers": "\n".join(f"{generate_prose(8, seed)}…" for seed in range(10)),
    "broken_encoding": f"{GOOD} caf� na�ve",
    "filler_text": f"{GOOD} Lorem ipsum",
}


def reference_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab  \n\n\r\x0b\x1c #𠀀", max_size=40), min_size=1, max_size=5))
def test_measures_match_reference_counts(texts):
    expected = [reference_counts(text) for text in texts]
    for name in expected[0]:
        actual = MEASURES[name](pa.array(["skipped", *texts])[1:])
        assert actual.tolist() == [counts[name] for counts in expected], name


def test_each_rule_rejects_text_that_violates_it(spark):
    texts = [*BAD.values(), GOOD, generate_prose(50, 1), generate_prose(150_000, 5)]
    result_df = apply_quality_rules(make_docs_df(spark, texts))
    assert collect_ordered(result_df, "rejected_by") == [*BAD, None, None, None]
    assert list(BAD) == list(RULES)


def test_profile_counts_failures_and_times_every_measure(spark):
    profile = profile_rules(
        make_docs_df(spark, [GOOD, BAD["symbols"], BAD["symbols"]]), RULES, 100
    )
    assert profile.failures == {frozenset(): 1, frozenset(["symbols"]): 2}
    assert profile.seconds["n_symbols"] > 0 and profile.seconds["n_repeat_words"] > 0


def test_orders_rules_by_marginal_rejections_per_marginal_cost():
    rules = {
        name: RULES[name]
        for name in ("shouting", "filler_text", "symbols", "too_few_words")
    }
    seconds = {
        "n_words": 1,
        "n_symbols": 1,
        "n_fillers": 4,
        "n_capitals": 5,
        "n_letters": 5,
    }
    failures = {
        ("too_few_words", "symbols"): 20,
        ("filler_text",): 12,
        ("shouting",): 40,
    }
    profile = RuleProfile(
        seconds, {frozenset(names): n for names, n in failures.items()}
    )
    assert order_rules(rules, profile) == [
        "too_few_words",
        "shouting",
        "filler_text",
        "symbols",
    ]
    assert order_rules(rules, profile, free=["n_fillers"])[0] == "filler_text"
    assert order_rules(rules, RuleProfile({}, {})) == list(rules)


def test_cascade_short_circuits_for_rejected_texts(monkeypatch):
    measured_texts = []
    measure = MEASURES["n_fillers"]
    monkeypatch.setitem(
        MEASURES,
        "n_fillers",
        lambda t: measured_texts.extend(t.to_pylist()) or measure(t),
    )
    cascade = {name: RULES[name] for name in ("too_few_words", "filler_text")}
    run_cascade(pa.array(["short", GOOD, ""]), cascade, report=())
    assert measured_texts == [GOOD]


def test_handles_edge_case_texts_duplicate_rows_column_conflicts_and_empty_input(spark):
    docs = table(
        spark, [(None, GOOD), (None, GOOD), *((1, text) for text in EDGE_CASE_TEXTS)]
    )
    docs = docs.withColumns(
        {name: lit("x") for name in ("kept", "rejected_by", "n_words")}
    )
    result_df = apply_quality_rules(docs, report=["n_words"])
    assert row_multiset(result_df["doc_id", "kept"]) == {
        (None, True): 2,
        (1, False): len(EDGE_CASE_TEXTS),
    }
    assert apply_quality_rules(table(spark, [])).count() == 0


def test_quality_cascade_matches_reference_counts_and_labels(spark, medium_dir):
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{medium_dir}/documents.parquet")["doc_id", "text"]
        )
    )
    labels = dict(
        collect_rows(
            spark.read.parquet(f"{medium_dir}/labels.parquet")["doc_id", "quality"]
        )
    )
    rows = quality_cascade(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert reference_counts(texts[row.doc_id]).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (labels.get(row.doc_id, row.kept) and not row.base_failed)
