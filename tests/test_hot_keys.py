"""Test that operators return complete results and distribute work under key skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, struct, to_json, when, xxhash64

from namesieve.operators.keyed import safe_sum_amounts, get_latest_per_key, lookup
from namesieve.operators.ordering import SlicedWindow, with_row_number
from tests import made_up
from tests.support import row_multiset, get_final_plan, collect_rows, spark_settings


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, "a", "z"]
    rows = [
        (rng.choice(keys), position, rng.choice([None, 1, 5]))
        for position in range(900)
    ]
    return made_up.frame(
        spark, "key place:long value:long", rng.sample(rows, len(rows))
    )


def test_sliced_window_matches_native_window(spark, skewed):
    window = SlicedWindow(["key"], ["place"])
    native_window = Window.partitionBy("key").orderBy("place")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = window.slice(skewed)
    assert df.filter("key = 'hot'").select("_slice").distinct().count() > 2

    df = window.with_running_total(df, col("place"), "total")
    df = window.with_next(
        window.with_previous(df, ["value"], "before"), ["value"], "after"
    )
    actual_df = df.select("place", "total", to_json("before"), to_json("after"))
    assert row_multiset(actual_df) == row_multiset(
        skewed.select(
            "place",
            F.sum("place").over(native_window),
            to_json(lag(struct("value")).over(native_window)),
            to_json(lead(struct("value")).over(native_window)),
        )
    )


def test_rows_are_numbered_across_slices(spark, skewed):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(skewed, [desc("place")], "number")
    assert dict(collect_rows(numbered_df.select("place", "number"))) == {
        n: 900 - n for n in range(900)
    }


def test_lookup_against_unmaterialized_aggregate_uses_skew_join(spark):
    key = when(col("id") < 150_000, 0).otherwise(col("id")).alias("key")
    df = spark.range(200_000, numPartitions=8).select(key, xxhash64("id").alias("load"))
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with spark_settings(spark, skew_join_settings):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        plan = get_final_plan(joined_df.agg(F.max("load"), F.max("count")))
    assert "skew=true" in plan


def test_latest_per_key_uses_partial_aggregation(skewed):
    latest_df = get_latest_per_key(skewed, ["key"], ["place"])
    assert row_multiset(latest_df.drop("value")) == row_multiset(
        skewed.groupBy("key").max("place")
    )
    assert "partial_max_by" in get_final_plan(latest_df)


def test_safe_sum_amounts_handles_overflow(spark):
    max_long = 2**63 - 1
    groups = {
        "fits": [max_long, max_long, -max_long],
        "over": [max_long, 1],
        "no": [None],
    }
    rows = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    amounts_df = made_up.frame(spark, "key amount:long", rows)
    totals_df = amounts_df.groupBy("key").agg(safe_sum_amounts("amount"))
    assert dict(collect_rows(totals_df)) == {"fits": max_long, "over": None, "no": 0}
