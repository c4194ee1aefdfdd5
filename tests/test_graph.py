import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa

from namesieve.operators import graph
from tests import made_up
from tests.support import row_multiset, collect_rows, spark_settings


def test_connected_components_merges_chains_and_hubs_across_tasks(spark, monkeypatch):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [
        *pairwise(range(300)),
        *pairwise(chain),
        *((2500, n) for n in range(2000, 2500)),
    ]
    edges += [(5000, 5001), (5001, 5000), (6000, 6000)]
    expected = {n: n // 1000 * 1000 for edge in edges for n in edge if n != 6000}

    monkeypatch.setattr(graph, "_BATCHES_PER_CHUNK", 1)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        edges_df = made_up.frame(spark, "a:long b:long", rng.sample(edges, len(edges)))
        actual = row_multiset(graph.connected_components(edges_df))
    assert actual == dict.fromkeys(expected.items(), 1)


def test_task_memory_is_bounded_for_large_edge_counts():
    def make_batch(start):
        ids = np.arange(start, start + 10_000)
        a, b = (
            pa.array([f"{endpoint * 40}:{n}" for n in ids.tolist()])
            for endpoint in "ab"
        )
        return pa.record_batch(
            {"a": a, "b": b, "a_rank": 2 * ids, "b_rank": 2 * ids + 1}
        )

    batches = [make_batch(start) for start in range(0, 500_000, 10_000)]
    num_nodes = 0
    peak_arrow_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for local_roots in graph._find_local_roots(iter(batches)):
            assert not (local_roots["rank"].to_numpy() % 2).any()
            num_nodes += len(local_roots)
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
        peak_python_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert num_nodes == 1_000_000 and peak_arrow_bytes + peak_python_bytes < 80 * 2**20


def test_seed_distances_use_shortest_path_and_break_ties_by_smallest_seed(spark):
    groups = ["az", "zm", "my", "yb", "mn", "no", "op", "pn", "uv", "q"]
    links = [(node, group) for group in groups for node in group]
    seeds_df = made_up.frame(spark, "node", list(zip("abs")))
    distances_df = graph.compute_seed_distances(
        seeds_df, made_up.frame(spark, "node tie", links + links)
    )
    assert sorted(collect_rows(distances_df)) == [
        ("a", 0, "a"),
        ("b", 0, "b"),
        ("m", 2, "a"),
        ("n", 3, "a"),
        ("o", 4, "a"),
        ("p", 4, "a"),
        ("s", 0, "s"),
        ("y", 1, "b"),
        ("z", 1, "a"),
    ]
