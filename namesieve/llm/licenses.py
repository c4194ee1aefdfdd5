"""Rule-based licence detection using only native Spark expressions.

Text is split into sentences, each is normalised and labelled with the ID of the known licence
sentence it matches, and ordered rules are matched against the sequence of IDs (German,
Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification", 2010). The
whole scan is one projection: no shuffle, and no Python on the executors.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from namesieve.functions.text import has_letter
from namesieve.llm.license_rules import (
    NORMALIZATION_RULES,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenseRule,
)
from namesieve.llm.texts import sanitize_text

UNKNOWN = "unknown"
_NON_LEGAL_ID = "-"

# Notices are often line-wrapped inside comments, so a line break ends a sentence only before a
# blank line, a list item, or a word that typically starts a licence sentence.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?:[vV]|[vV]er|Inc|Ltd|Co|No)\.)\s"
    r"|\n(?=[\t\r #*/;!-]{0,40}+(?:\n|[0-9][.)] |(?:Copyright|SPDX|Licen[cs]ed|Licen[cs]e:"
    r"|Released|Distributed|Permission|Redistribution|Neither|All |This )))"
)


def scan_licenses(
    docs_df: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Return one row per input row, with `doc_id` and the licences declared in its text.

    - `sentence_ids`: the IDs of its legal sentences, in text order. A sentence that contains a
      legal stem but matches no pattern is `unknown`.
    - `licenses`: the distinct licences of all matching rules, in rule order.
    - `terms`: the most restrictive terms among them, or null if no licence is found.

    Null or empty text yields two empty arrays. There is no length limit. Rows are processed
    independently, so duplicate rows and null IDs are preserved. Other columns are ignored. If
    several patterns or rules match a sentence, the first takes precedence.
    """
    raw_sentences = when(
        _has_stem(col("text"), stems), split("text", _SENTENCE_END_PATTERN)
    )
    sentences = F.filter(raw_sentences, has_letter)
    normalized = transform(
        sentences, lambda text: when(_has_stem(text, stems), _normalize_sentence(text))
    )
    sentence_ids = transform(
        normalized, lambda sentence: _classify_sentence(sentence, sentence_patterns)
    )
    matched_df = (
        docs_df.select("doc_id", sanitize_text().alias("text"))
        .select("doc_id", _prevent_inlining(sentence_ids).alias("ids"))
        .withColumn("rules", _prevent_inlining(_match_rules(col("ids"), rules)))
    )

    def lookup_rule_values(values: list) -> Column:
        return transform(
            "rules", lambda rule_idx: get(lit(values), rule_idx.cast("int"))
        )

    empty_array = array().cast("array<string>")
    strictest_idx = array_max(
        lookup_rule_values([TERMS.index(rule.terms) for rule in rules])
    )
    licenses = array_distinct(lookup_rule_values([rule.license for rule in rules]))
    return matched_df.select(
        "doc_id",
        coalesce(licenses, empty_array).alias("licenses"),
        get(lit(list(TERMS)), strictest_idx).alias("terms"),
        coalesce(array_remove("ids", _NON_LEGAL_ID), empty_array).alias("sentence_ids"),
    )


def _prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a generator so that the optimizer does not inline it at each use."""
    return explode_outer(array(expr))


def _has_stem(text: Column, stems: Sequence[str]) -> Column:
    """Check for any stem using substring searches, several times faster than one combined regex."""
    return exists(
        array(lower(text)),
        lambda lowercased: reduce(
            operator.or_, (lowercased.contains(stem) for stem in stems)
        ),
    )


def _normalize_sentence(sentence: Column) -> Column:
    """Normalise to lowercase words separated by single spaces, keeping dots only in version numbers."""
    without_dots = regexp_replace(lower(sentence), r"\.(?![0-9])", " ")
    words = trim(regexp_replace(without_dots, r"[^\p{L}0-9.©]+", " "))
    return reduce(
        lambda text, rule: regexp_replace(text, *rule), NORMALIZATION_RULES, words
    )


def _classify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    sentence_id = when(sentence.isNull(), _NON_LEGAL_ID)
    for name, pattern in sentence_patterns.items():
        sentence_id = sentence_id.when(sentence.rlike(pattern), name)
    return sentence_id.otherwise(UNKNOWN)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indices of matching rules. Each rule in turn replaces its sentences with its index."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule_idx, rule in enumerate(rules):
        pattern_parts = (
            f"(?:<(?:{token.removesuffix('?')})>){'?' * token.endswith('?')}"
            for token in rule.sentences.split()
        )
        sequence = regexp_replace(sequence, "".join(pattern_parts), f"[{rule_idx:04}]")
    return sort_array(
        array_distinct(regexp_extract_all(sequence, lit(r"\[([0-9]+)\]")))
    )
