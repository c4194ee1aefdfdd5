"""Test that approximation and sampling jobs stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from namesieve.operators.hit_analysis import stratified_sample
from namesieve.operators.list_search import BROADCAST_ENTRIES
from namesieve.plans import inputs_sql, matching, quality, review
from namesieve.plans.inputs import read_customers, read_reconciled
from tests.brute_force import name_key
from tests.support import row_multiset, collect_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("broadcast_entries", [BROADCAST_ENTRIES, 0])
def test_approx_screening_has_no_false_positives_and_high_recall(
    spark, data_dir, broadcast_entries
):
    pairs = inputs_sql.pairs(inputs_sql.CUSTOMERS, "extended_watchlist")
    columns = "full_name, dob, nationality, entry_no, entity_id, pair_score, name_key = entity_key"
    true_pairs = collect_rows(
        run_sql(data_dir, f"SELECT {columns} FROM {pairs} WHERE pair_score >= 85")
    )
    exact_matches = {pair[:3] for pair in true_pairs if pair[-1]}
    fuzzy_matches = {pair[:3] for pair in true_pairs} - exact_matches

    actual = collect_rows(matching.approx_screening(spark, data_dir, broadcast_entries))
    identities = {row[:3] for row in actual}
    assert len(identities) == len(actual)
    assert set(actual) <= {pair[:-1] for pair in true_pairs}
    assert exact_matches <= identities
    assert len(fuzzy_matches - identities) <= math.ceil(len(fuzzy_matches) / 10)


def test_approx_screening_broadcast_and_join_results_match(spark, data_dir):
    broadcast_df, joined_df = (
        matching.approx_screening(spark, data_dir, limit) for limit in (10**6, 0)
    )
    assert row_multiset(broadcast_df) == row_multiset(joined_df)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    distinct_values = defaultdict(lambda: (set(), set(), set()))
    row_counts = Counter()
    for customer_id, source, name, *attributes, _ in collect_rows(
        read_customers(spark, data_dir)
    ):
        for group in (source, "all"):
            customers, names, identities = distinct_values[group]
            row_counts[group] += 1
            if customer_id is not None:
                customers.add((source, customer_id))
            if key := name_key(name or ""):
                names.add(key)
                identities.add((key, *attributes))

    actual = collect_rows(quality.approx_distinct_counts(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == row_counts
    for group, _, *estimates in actual:
        assert estimates == pytest.approx(
            [len(values) for values in distinct_values[group]], rel=0.05, abs=2
        )


def test_distinct_counts_of_empty_feeds_are_zero(spark, empty_dir):
    counts_df = quality.approx_distinct_counts(spark, empty_dir).drop("source_system")
    assert row_multiset(counts_df) == {(0, 0, 0, 0): 4}


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT source_system, list_sort(list((epoch_us(received_at) - epoch_us(changed_at)) / 1e6))
        FROM (SELECT DISTINCT * FROM feed_updates) GROUP BY ALL"""
    delays = dict(collect_rows(run_sql(data_dir, sql)))
    actual = collect_rows(quality.approx_delay_quantiles(spark, data_dir))
    assert len(actual) == 4 * len(delays)
    for source, percentile, count, estimate in actual:
        assert count == len(delays[source])
        min_rank = max(1, math.floor((percentile / 100 - 0.005) * count))
        max_rank = min(count, math.ceil((percentile / 100 + 0.005) * count) + 1)
        assert delays[source][min_rank - 1] <= estimate <= delays[source][max_rank - 1]


def test_sample_is_subset_of_population_with_exact_stratum_sizes(spark, data_dir):
    sample_df = review.sample_for_review(spark, data_dir)
    population = set(
        collect_rows(read_reconciled(spark, data_dir).select(sample_df.columns[:-1]))
    )
    stratum_sizes = Counter((row[1], row[5]) for row in population)
    sampled = collect_rows(sample_df)
    assert (
        len(set(sampled)) == len(sampled)
        and {row[:-1] for row in sampled} <= population
    )
    assert Counter((row[1], row[5], row[7]) for row in sampled) == {
        (source, status, size): math.ceil(size / (10 if status == "HIT" else 100))
        for (source, status), size in stratum_sizes.items()
    }


def test_sample_is_uniform_and_deterministic(spark):
    population_df = spark.range(5000).withColumns(
        {"source_system": lit("credit_card"), "screening_status": lit("HIT")}
    )
    sampled = row_multiset(stratified_sample(population_df))
    assert 0.42 < sum(row[0] < 2500 for row in sampled) / 500 < 0.58
    assert (
        row_multiset(
            stratified_sample(population_df.union(population_df).repartition(7))
        )
        == sampled
    )
    assert row_multiset(stratified_sample(population_df, seed=1)) != sampled
