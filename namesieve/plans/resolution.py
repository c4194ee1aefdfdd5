"""Entity resolution and link analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import resolution
from namesieve.plans.inputs import (
    open_store,
    read_customers,
    read_matches,
    load_screening_inputs,
)
from namesieve.sources.tables import read_table


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers with different name spellings within and across feeds."""
    return resolution.find_duplicate_identities(read_customers(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that refer to the same person across all feeds."""
    return resolution.cluster_customers(read_customers(spark, data_dir))


def build_single_customer_view(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the `customer_clusters` and `master_records` tables and return the master records."""
    store = open_store(spark, work_dir, "persons")
    screener, customers = load_screening_inputs(spark, data_dir, with_amount=True)
    clusters = store.replace(
        "customer_clusters", resolution.cluster_customers(customers)
    )
    master_records = resolution.master_records(screener.match(customers), clusters)
    return store.replace("master_records", master_records)


def cluster_watchlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster aliases and duplicate entries in the extended watchlist by person."""
    return resolution.cluster_entries(read_table(spark, data_dir, "extended_watchlist"))


def compute_hit_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indirect risk: customers linked to a hit through shared addresses or identities."""
    return resolution.compute_proximity_to_hits(read_matches(spark, data_dir))
