"""Heuristic quality rules, run as a cascade that short-circuits at a document's first failure.

The cost and the selectivity of each rule are estimated on a sample. Rules are then ordered greedily
by rejections per second, given the rules before them (Babu et al., "Adaptive Ordering of Pipelined
Stream Filters", 2004). The order affects only how much work is done, not which documents are kept.
"""

import inspect
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from namesieve.llm.text_measures import MEASURES
from namesieve.llm.texts import chunk_rows, map_text_chunks, sanitize_text

# A rule receives the measures matching its parameter names and returns a mask of texts to reject.
Rule = Callable[..., np.ndarray]

# Thresholds follow Rae et al., 2021, relaxed for languages with long words and for short pages.
RULES: dict[str, Rule] = {
    "too_few_words": lambda n_words: n_words < 50,
    "repeated_phrases": lambda n_repeat_words, n_words: 100 * n_repeat_words
    > 50 * n_words,
    "repeated_lines": lambda dup_line_bytes, n_bytes: 100 * dup_line_bytes
    > 40 * n_bytes,
    "short_words": lambda word_chars, n_words: word_chars < 3 * n_words,
    "long_words": lambda word_chars, n_words: word_chars > 15 * n_words,
    "symbols": lambda n_symbols, n_words: 100 * n_symbols > 10 * n_words,
    "few_letters": lambda n_letters, word_chars: 100 * n_letters < 60 * word_chars,
    "shouting": lambda n_capitals, n_letters: 100 * n_capitals > 50 * n_letters,
    "bullet_list": lambda n_bullet_lines, n_lines: 100 * n_bullet_lines > 90 * n_lines,
    "teasers": lambda n_ellipsis_lines, n_lines: 100 * n_ellipsis_lines > 30 * n_lines,
    "broken_encoding": lambda n_replacements, n_words: 100 * n_replacements > n_words,
    "filler_text": lambda n_fillers: n_fillers > 0,
}


class RuleProfile(NamedTuple):
    """Sample statistics: CPU seconds per measure and document counts per set of failed rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the measures named in `report` to every row.

    `rejected_by` is the first rule of the cascade that the text fails, and null if it is kept.
    Rule order depends on timings, so it may vary between runs for a text that fails several rules.

    A null or empty text has all measures 0 and fails `too_few_words`. There is no limit on text
    length. Rows are evaluated independently, so duplicate rows and nulls in other columns are
    preserved. Existing columns with the output names are replaced. Tied rules keep their order.
    """
    order = order_rules(rules, profile_rules(docs, rules, sample_size), free=report)
    cascade = {name: rules[name] for name in order}
    fields = ["rejected_by string", *(f"{name} bigint" for name in report)]
    cascade_expr = map_text_chunks(
        lambda texts: run_cascade(texts, cascade, report), ", ".join(fields)
    )
    result_struct = col("kept")
    output_columns = {name: result_struct[name] for name in (*report, "rejected_by")}
    return docs.withColumn("kept", cascade_expr).withColumns(
        {**output_columns, "kept": result_struct["rejected_by"].isNull()}
    )


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule], sample_size: int
) -> RuleProfile:
    """Run every rule on about `sample_size` documents, timing the measures on the executors."""
    measure_names = sorted(
        {name for rule in rules.values() for name in _required_measures(rule)}
    )

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seconds, failures = Counter(), Counter()
        for texts in (
            b["text"][rows] for b in batches for rows in chunk_rows(b["text"])
        ):
            values = {}
            for name in measure_names:
                start = time.thread_time()
                values[name] = MEASURES[name](texts)
                seconds[name] += time.thread_time() - start
            failed = {
                n: rule(*map(values.get, _required_measures(rule)))
                for n, rule in rules.items()
            }
            failures.update(
                tuple(n for n in rules if failed[n][i]) for i in range(len(texts))
            )
        rows = [(name, None, elapsed) for name, elapsed in seconds.items()]
        rows += [(None, names, float(count)) for names, count in failures.items()]
        fields = {
            "measure": pa.string(),
            "failed": pa.list_(pa.string()),
            "amount": pa.float64(),
        }
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    partition_stats = sample.select(sanitize_text().alias("text")).mapInArrow(
        profile_partition, "measure string, failed array<string>, amount double"
    )
    totals = partition_stats.groupBy("measure", "failed").sum("amount").collect()
    return RuleProfile(
        {measure: amount for measure, _, amount in totals if measure},
        {
            frozenset(failed): int(amount)
            for measure, failed, amount in totals
            if not measure
        },
    )


def order_rules(
    rules: Mapping[str, Rule], profile: RuleProfile, free: Sequence[str] = ()
) -> list[str]:
    """Return rule names ordered greedily by rejections per second on the remaining sample.

    A measure has zero cost if it is in `free` or was already computed for an earlier rule.
    """
    order, computed, remaining = [], set(free), dict(profile.failures)

    def rejections_per_second(name: str) -> float:
        num_rejected = sum(
            count for failed, count in remaining.items() if name in failed
        )
        cost = sum(
            profile.seconds.get(m, 0)
            for m in _required_measures(rules[name])
            if m not in computed
        )
        # Smooth by 0.5 so that rules with no rejections are still ranked by cost.
        return (num_rejected + 0.5) / (cost + 1e-9)

    while len(order) < len(rules):
        best = max(
            (name for name in rules if name not in order), key=rejections_per_second
        )
        order.append(best)
        computed.update(_required_measures(rules[best]))
        remaining = {
            failed: count for failed, count in remaining.items() if best not in failed
        }
    return order


def run_cascade(
    texts: pa.Array, cascade: Mapping[str, Rule], report: Sequence[str]
) -> pa.Array:
    """Apply the rules in order, computing unreported measures only for texts not yet rejected."""
    reported = {name: MEASURES[name](texts) for name in report}
    rejected_by = np.full(len(texts), None, object)
    active_idx, values = np.arange(len(texts)), dict(reported)
    for name, rule in cascade.items():
        if not len(active_idx):
            break
        for measure in _required_measures(rule):
            if measure not in values:
                values[measure] = MEASURES[measure](texts.take(active_idx))
        failed = rule(*map(values.get, _required_measures(rule)))
        rejected_by[active_idx[failed]] = name
        active_idx, values = active_idx[~failed], {
            m: value[~failed] for m, value in values.items()
        }
    columns = [pa.array(rejected_by, pa.string())]
    columns += [pa.array(value, pa.int64()) for value in reported.values()]
    return pa.StructArray.from_arrays(columns, ["rejected_by", *report])


def _required_measures(rule: Rule) -> list[str]:
    return list(inspect.signature(rule).parameters)
