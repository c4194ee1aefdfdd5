"""Entity resolution and link analysis for records, customers and watchlist entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    struct,
    to_json,
    when,
)

from namesieve.functions.keys import (
    CUSTOMER_KEY_COLUMNS,
    IDENTITY_COLUMNS,
    address_key,
    customer_label,
    name_key,
    split_customer_label,
)
from namesieve.functions.scoring import prevent_pushdown
from namesieve.functions.text import strip
from namesieve.operators.graph import connected_components, compute_seed_distances
from namesieve.operators.ingest import FEED_LAYOUTS, Layouts
from namesieve.operators.keyed import safe_sum_amounts, lookup, union_all
from namesieve.operators.name_join import self_join_within_blocks
from namesieve.operators.reconcile import status_label
from namesieve.operators.screening import match_score
from namesieve.rules import BOOST, STANDARD_RULES
from namesieve.sources.storage import materialize

# The minimum name score that reaches the standard threshold with the matching-attribute boost.
SAME_PERSON_SCORE = STANDARD_RULES.threshold - BOOST


def _identity_struct() -> Column:
    """Build a struct of the blocking key (`block`: birth date, nationality) and name key (`name`).

    The struct is null if any of the three values is null or empty.
    """
    is_complete = (
        (col("name_key") != "") & (col("dob") != "") & (col("nationality") != "")
    )
    block = struct("dob", "nationality").alias("block")
    return when(is_complete, struct(block, col("name_key").alias("name"))).alias(
        "identity"
    )


def _with_identity(customers: DataFrame) -> DataFrame:
    keyed = customers.withColumn("name_key", prevent_pushdown(name_key("full_name")))
    return keyed.select(*CUSTOMER_KEY_COLUMNS, _identity_struct()).select(
        *CUSTOMER_KEY_COLUMNS, "identity.*"
    )


def find_duplicate_identities(customers: DataFrame) -> DataFrame:
    """Return pairs of similar names sharing a birth date and nationality, with record counts."""
    complete_identities = _with_identity(customers).filter(col("name").isNotNull())
    identity_counts = materialize(
        complete_identities.groupBy("block", "name").count(), "identities"
    )
    return self_join_within_blocks(identity_counts, SAME_PERSON_SCORE).select(
        "block.*",
        col("name").alias("name_key_a"),
        col("other_name").alias("name_key_b"),
        "name_score",
        col("count").alias("records_a"),
        col("other_count").alias("records_b"),
    )


def _find_group_anchors(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's minimum node as `anchor`, and whether the group has multiple members."""
    is_shared = (count("*") > 1).alias("is_shared")
    return members.groupBy(*group_cols).agg(F.min("node").alias("anchor"), is_shared)


def _build_anchor_edges(
    members: DataFrame, group_cols: list[str], anchors: DataFrame
) -> DataFrame:
    """Link each `node` to its group's `anchor`, connecting the group without all-pairs edges."""
    linked = lookup(members, anchors.filter("is_shared"), group_cols, "inner")
    return linked.selectExpr("node AS a", "anchor AS b")


def _build_same_person_edges(members: DataFrame) -> DataFrame:
    """Build edges that connect nodes with equal or similar names within a block."""
    anchors = materialize(_find_group_anchors(members, ["block", "name"]), "anchors")
    exact_edges = _build_anchor_edges(members, ["block", "name"], anchors)
    fuzzy_pairs = self_join_within_blocks(anchors.drop("is_shared"), SAME_PERSON_SCORE)
    return union_all(
        [exact_edges, fuzzy_pairs.selectExpr("anchor AS a", "other_anchor AS b")]
    )


def _assign_clusters(
    nodes: DataFrame, edges: DataFrame, distinct_col: str, count_col: str
) -> DataFrame:
    """Add each node's `cluster`, `cluster_size` and the cluster's distinct count of `distinct_col`.

    Most nodes have no edges. They become singleton clusters and skip the aggregation.
    """
    components = connected_components(edges)
    cluster_stats = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(
            count("*").alias("cluster_size"),
            count_distinct(distinct_col).alias(count_col),
        )
    )
    return (
        nodes.join(lookup(components, cluster_stats, ["component"]), "node", "left")
        .withColumn("cluster", coalesce("component", "node"))
        .fillna(1, ["cluster_size", count_col])
    )


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by equal or similar identities."""
    identities = _with_identity(customers.filter(col("customer_id").isNotNull()))
    members = identities.select(
        customer_label().alias("node"), "block", "name"
    ).distinct()
    members = materialize(members, "members")
    edges = _build_same_person_edges(members.filter(col("name").isNotNull()))
    nodes = (
        members.select("node")
        .dropna()
        .distinct()
        .select("*", *split_customer_label("node"))
    )
    return _assign_clusters(nodes, edges, "source_system", "source_count").select(
        *CUSTOMER_KEY_COLUMNS,
        col("cluster").alias("cluster_id"),
        "cluster_size",
        "source_count"
    )


def cluster_entries(watchlist: DataFrame) -> DataFrame:
    """Cluster entries transitively linked as aliases, or by similar names with equal birth dates."""
    entries = watchlist.withColumnRenamed("entry_no", "node")
    identities = entries.select(
        "node",
        strip("dob").alias("block"),
        prevent_pushdown(name_key("entity_name")).alias("name"),
    ).filter((col("block") != "") & (col("name") != ""))
    alias_edges = _build_anchor_edges(
        entries, ["entity_id"], _find_group_anchors(entries, ["entity_id"])
    )
    edges = union_all([alias_edges, _build_same_person_edges(identities)])
    nodes = entries.select("node", "entity_id")
    return _assign_clusters(nodes, edges, "entity_id", "entity_count").select(
        col("node").alias("entry_no"),
        "entity_id",
        col("cluster").alias("cluster_entry_no"),
        "cluster_size",
        "entity_count",
    )


def master_records(matches: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build one record per cluster with its most frequent identity values, total amount and status.

    A cluster is a hit if any of its records is, even if the selected name alone would not be.
    """
    records = matches.filter(col("customer_id").isNotNull()).select(
        *CUSTOMER_KEY_COLUMNS,
        *IDENTITY_COLUMNS,
        "amount",
        isnotnull("match").alias("is_hit"),
        match_score()
    )
    records = lookup(
        records,
        clusters.select(*CUSTOMER_KEY_COLUMNS, "cluster_id"),
        CUSTOMER_KEY_COLUMNS,
        "inner",
    )
    records = materialize(records.drop(*CUSTOMER_KEY_COLUMNS), "clustered-records")

    def most_frequent(field: str) -> Column:
        sort_key = when(col("field") == field, struct(-col("count"), "value"))
        return F.min(sort_key)["value"].alias(field)

    identities = (
        records.unpivot("cluster_id", list(IDENTITY_COLUMNS), "field", "value")
        .filter(col("value") != "")
        .groupBy("cluster_id", "field", "value")
        .count()
        .groupBy("cluster_id")
        .agg(*map(most_frequent, IDENTITY_COLUMNS))
    )
    outcomes = records.groupBy("cluster_id").agg(
        count("*").alias("record_count"),
        safe_sum_amounts("amount").alias("total_amount"),
        count_if("is_hit").alias("hit_rows"),
        F.max("match_score").alias("best_score"),
        status_label(bool_or("is_hit")).alias("screening_status"),
    )
    return outcomes.join(identities, "cluster_id", "left").select(
        *identities.columns, *outcomes.drop("cluster_id").columns
    )


def compute_proximity_to_hits(
    matches: DataFrame, layouts: Layouts = FEED_LAYOUTS
) -> DataFrame:
    """Return customers reachable from a hit via shared identities or home addresses, with hops."""
    home_address_feeds = [
        feed for feed, layout in layouts.items() if layout.address_is_home
    ]
    home_address_key = when(
        col("source_system").isin(home_address_feeds), address_key("address")
    )
    # Address keys contain no braces, so they cannot collide with JSON-serialized identities.
    records = matches.filter(col("customer_id").isNotNull()).select(
        customer_label().alias("node"),
        array(to_json(_identity_struct()), home_address_key).alias("ties"),
        isnotnull("match").alias("is_hit"),
    )
    records = materialize(records, "tied-records")
    seeds = records.filter("is_hit").select("node").distinct()
    link_keys = records.select("node", explode("ties").alias("tie")).dropna()
    return compute_seed_distances(seeds, link_keys).select(
        *split_customer_label("node"), "hops", col("seed").alias("nearest_hit")
    )
