"""Results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from namesieve import Screener
from namesieve.operators import hit_analysis, resolution
from namesieve.plans import resolution_sql, review_sql
from namesieve.plans.inputs import read_customers
from namesieve.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def flaky_customers(spark, odd_dir):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 10)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("task lost")
            yield batch.slice(10)

    customers = read_customers(spark, odd_dir)
    return customers.mapInArrow(fail_on_first_attempt, customers.schema)


def test_queue_positions_are_unaffected_by_task_retries(
    spark, odd_dir, flaky_customers
):
    hits = Screener(read_table(spark, odd_dir, "watchlist")).hits(flaky_customers)
    cases = hit_analysis.build_alert_cases(hits)
    assert_same_rows(cases.toArrow(), run_sql(odd_dir, review_sql.ALERT_CASES))


def test_customer_clusters_are_unaffected_by_task_retries(odd_dir, flaky_customers):
    clusters = resolution.cluster_customers(flaky_customers)
    assert_same_rows(
        clusters.toArrow(), run_sql(odd_dir, resolution_sql.CUSTOMER_CLUSTERS)
    )
