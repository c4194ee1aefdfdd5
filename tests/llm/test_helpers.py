import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit

from namesieve.llm.spans import redact
from namesieve.llm.tables import (
    BROADCAST_THRESHOLD_CONF,
    bounded_sample,
    materialize_for_join,
)
from namesieve.llm.texts import Words, chunk_rows
from namesieve.llm.tiles import map_groups, iter_tile_pairs, assign_tiles
from tests.support import get_physical_plan, collect_rows, spark_settings

TEXTS = st.lists(st.text("ab \n\té𠀀\x00", max_size=40), max_size=6)


@given(TEXTS)
def test_tokenization_matches_whitespace_split(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    flattened = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flattened
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(flattened))
        == len(set(zip(flattened, hashes, strict=True)))
    )


def test_chunks_are_bounded_and_never_split_a_text():
    texts = pa.array(["a" * size for size in (3000, 3000, 9000, 1, 1, 1, 1, 1)])
    assert [len(texts[rows]) for rows in chunk_rows(texts, 4096)] == [1, 1, 1, 4, 1]


def test_tiling_generates_each_within_group_pair_exactly_once(spark):
    def generate_pairs(batch, offsets):
        ids = batch["id"].to_numpy()
        for a, b in iter_tile_pairs(batch, offsets):
            low, high = np.sort([ids[a], ids[b]], axis=0)
            max_tile_size = np.full(len(a), np.diff(offsets).max())
            yield pa.record_batch({"a": low, "b": high, "n": max_tile_size})

    group = least(col("id") % 6, lit(2))
    members = spark.range(120).withColumns(
        {"g": group, "slices": (1 + 4 * group).cast("int")}
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_rows(
            map_groups(
                assign_tiles(members, "g", "id"),
                "tile",
                ["side"],
                generate_pairs,
                "a long, b long, n long",
            )
        )
    expected = [
        (a, b) for a, b in combinations(range(120), 2) if min(a % 6, 2) == min(b % 6, 2)
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert max(row[2] for row in actual) < 40


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 500, 1, num_partitions), "id", 20)
        for num_partitions in (1, 7)
    ]
    assert sorted(collect_rows(samples[0])) == sorted(collect_rows(samples[1]))
    assert samples[0].count() == 20
    assert bounded_sample(spark.range(20), "id", 20).count() == 20


def test_broadcasts_join_side_only_within_threshold(spark):
    settings = {
        BROADCAST_THRESHOLD_CONF: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, settings):
        join_sides = [
            materialize_for_join(spark.range(count), "ids") for count in (10, 11)
        ]
        plans = [
            get_physical_plan(spark.range(99).join(side, "id")) for side in join_sides
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_redaction_masks_overlapping_spans_once(spark):
    spans = [("b", 8, 10), ("a", 2, 6), ("c", 4, 7)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    df = spark.createDataFrame(
        [("é123456789𠀀", spans), ("plain", []), (None, [])], schema
    )
    masked = df.select(redact(col("text"), col("spans")))
    assert collect_rows(masked) == [("é1<a>7<b>𠀀",), ("plain",), (None,)]
