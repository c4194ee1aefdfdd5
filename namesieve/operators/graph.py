"""Compute connected components and shortest distances using iterative joins.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor loss to that executor's tasks. A node's neighbours are always aggregated with
`min`, never collected.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from namesieve.operators.keyed import lookup
from namesieve.sources.storage import materialize, new_temp_path
from namesieve.sources.tables import BatchTable

# Each task buffers Arrow batches of edges until it reaches either of these limits.
_BATCHES_PER_CHUNK = 50
_CHUNK_BYTES = 8 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with the smallest node in its `component`.

    Each iteration merges every node into the lowest-ranked node reachable within one task's edges,
    then drops edges internal to the merged groups. Ranks are rehashed on every iteration, so even a
    path graph shrinks by a constant factor each time (Lacki et al., "Connected Components at Scale
    via Local Contractions", 2018). Self-loops are ignored.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    edges = edges.select("a", "b").filter(col("a") != col("b"))
    edges = materialize(edges.distinct(), "edges")
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        ranks = {f"{end}_rank": xxhash64(end, lit(len(root_mappings))) for end in "ab"}
        schema = f"node {node_type}, leader {node_type}, rank bigint"
        local_roots = edges.withColumns(ranks).mapInArrow(_find_local_roots, schema)
        min_rank_root = min_by("leader", struct("rank", "leader")).alias("leader")
        roots = materialize(local_roots.groupBy("node").agg(min_rank_root), "leaders")
        root_mappings.append(roots)
        contracted = _map_to_roots(_map_to_roots(edges, "a", roots), "b", roots)
        canonical_edges = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(
            canonical_edges.filter(col("a") != col("b")).distinct(), "edges"
        )

    # Resolve the mappings in reverse order, since later iterations are smaller.
    final_roots = root_mappings.pop()
    for roots in reversed(root_mappings):
        final_roots = materialize(
            _map_to_roots(roots, "leader", final_roots), "leaders"
        )
    component_ids = final_roots.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(final_roots, component_ids, ["leader"]).select("node", "component")


def _map_to_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmapped nodes unchanged."""
    joined = lookup(rows, roots.toDF(column, "_leader"), [column])
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if (
            len(chunk) >= _BATCHES_PER_CHUNK
            or sum(b.nbytes for b in chunk) >= _CHUNK_BYTES
        ):
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find on each chunk of edges, using the lowest-ranked node as the root.

    Nodes are dictionary-encoded in Arrow because Python strings would use far more memory.
    """
    for chunk in _chunk_batches(batches):
        endpoints = pa.concat_arrays(
            [edges[end] for end in "ab" for edges in chunk]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [edges[f"{end}_rank"] for end in "ab" for edges in chunk]
        )
        order = np.argsort(ranks)
        a, b = np.argsort(order)[codes].reshape(2, -1)
        parent = np.arange(len(ranks))
        while (parent[a] != parent[b]).any():
            lower = np.minimum(parent[a], parent[b])
            higher = np.maximum(parent[a], parent[b])
            np.minimum.at(parent, higher, lower)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(order)
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(parent), "rank": ranks[order[parent]]}
        )


def compute_seed_distances(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable `node` with its distance in `hops` and its smallest nearest `seed`.

    `seeds` must have distinct `node` values. Nodes are neighbours if they share a `tie` in `edges`.
    The breadth-first search runs on the bipartite graph of nodes and ties, so a tie shared by a
    million nodes costs a million rows rather than one row per pair.
    """
    spark = seeds.sparkSession
    edges = materialize(edges.distinct(), "ties")
    shared_ties = edges.groupBy("tie").count().filter(col("count") > 1)
    edges = materialize(lookup(edges, shared_ties, ["tie"], "left_semi"), "shared-ties")

    visited = BatchTable(spark, new_temp_path(spark, "distances"))
    node_frontier = visited.write(0, seeds.select("node", col("node").alias("seed")))
    tie_frontier = edges.limit(0)
    for hops in count(1):
        if node_frontier.isEmpty():
            break
        # Materialize both frontiers so that Spark stops shuffling the edges once they are small.
        tie_frontier = materialize(
            _expand_frontier(node_frontier, edges, "node", "tie", tie_frontier),
            "crossed-ties",
        )
        node_frontier = visited.write(
            hops, _expand_frontier(tie_frontier, edges, "tie", "node", node_frontier)
        )
    return visited.read().select("node", col("batch_id").alias("hops"), "seed")


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, start: str, end: str, previous: DataFrame
) -> DataFrame:
    """Propagate the smallest `seed` to the frontier's unvisited neighbours.

    Any visited neighbour must be in the `previous` frontier, so only that needs to be excluded.
    """
    neighbours = (
        edges.join(frontier, start).groupBy(end).agg(F.min("seed").alias("seed"))
    )
    return neighbours.join(previous.select(end), end, "left_anti")
