import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from namesieve.llm import minhash
from namesieve.llm.near_duplicates import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from namesieve.llm.queries import jaccard_join
from namesieve.llm.tables import BROADCAST_THRESHOLD_CONF
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, generate_prose, table, words
from tests.support import row_multiset, collect_rows, spark_settings


def reference_clusters(texts, threshold=0.8):
    """Compute each document's cluster ID and near-duplicate count by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").lower().encode().split()
        shingles[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return sorted((doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts)


def apply_random_edits(original, num_edits, seed):
    edited, rng = list(original), random.Random(seed)
    for word in words(num_edits, seed):
        edited[rng.randrange(len(edited))] = word
    return " ".join(edited)


def corpus():
    chain_words = words(200, 1)
    boundary_words = words(14, 2)
    shared_prefix = generate_prose(60, 3)
    return [
        *(
            apply_random_edits(words(120, 0), seed % 4, seed)
            for seed in range(100, 190)
        ),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 120, 6)),
        *(" ".join(boundary_words[:size]) for size in (14, 12, 11)),
        *(f"{shared_prefix} {generate_prose(30, seed)}" for seed in range(200, 230)),
        *(
            apply_random_edits(words(60_000, 4), num_edits, 5)
            for num_edits in (0, 300, 4_000)
        ),
        *("Two words", "two\nWORDS", "two"),
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.mark.parametrize(
    ("settings", "broadcast"),
    [
        (JoinSettings(), "2000000"),
        (JoinSettings(slice_signatures=16, slice_texts=9, slice_bytes=50_000), "0"),
        (JoinSettings(threshold=0.45), "2000000"),
    ],
)
def test_clusters_and_degrees_match_brute_force(spark, settings, broadcast):
    texts = corpus()
    with spark_settings(spark, {BROADCAST_THRESHOLD_CONF: broadcast}):
        actual = sorted(
            collect_rows(
                cluster_near_duplicates(make_docs_df(spark, texts), settings).drop(
                    "n_rows"
                )
            )
        )
    assert actual == reference_clusters(dict(enumerate(texts)), settings.threshold)


def test_min_signature_matches_is_where_posterior_crosses_tolerance():
    grid = np.linspace(0, 1, 200_001)

    def posterior(num_matches):
        density = grid**num_matches * (1 - grid) ** (64 - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = minhash.min_signature_matches(64, 0.8, 1e-6)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    originals = [words(104, seed) for seed in range(2_000)]
    texts = [" ".join(tokens[:size]) for size in (104, 84, 34) for tokens in originals]
    signatures = minhash.signatures(pa.array(texts), 5, 160)
    pruner = minhash.BayesianPruner(signatures, JoinSettings().needed_agreements())
    original_indices = np.arange(2_000)
    assert len(pruner.survivors(original_indices, original_indices + 2_000)[0]) == 2_000
    assert len(pruner.survivors(original_indices, original_indices + 4_000)[0]) == 0


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    text = generate_prose(40, 0)
    other_text = generate_prose(40, 1)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, other_text),
        (3, other_text),
        (4, None),
        (5, None),
    ]
    docs = table(
        spark, [*rows, (None, text), (None, text), (6, "one text"), (6, "or another")]
    )
    docs = docs.withColumns(
        {name: lit(7) for name in ("class_id", "first", "row", "node")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id")) == {
        (1,): 1,
        (3,): 1,
        (4,): 1,
        (5,): 1,
        (6,): 1,
        (None,): 2,
    }
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_jaccard_join_matches_brute_force(spark, medium_dir):
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{medium_dir}/documents.parquet")["doc_id", "text"]
        )
    )
    assert sorted(collect_rows(jaccard_join(spark, medium_dir))) == reference_clusters(
        texts
    )
