from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, concat, lit, sha2, spark_partition_id

from namesieve.plans import quality
from namesieve.plans.inputs import read_customers
from namesieve.sources.storage import get_checkpoint_dir
from namesieve.sources.tables import TableStore, UpsertTable, repartition_small_table
from tests import made_up
from tests.support import row_multiset, collect_rows, spark_settings


def inject_write_failure(df):
    """Return a DataFrame that fails partway through a write, simulating a killed job."""
    return df.selectExpr("if(id < 5, id, raise_error('stop')) AS id")


def test_replace_allows_schema_change_and_reading_from_same_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    original_df = store.replace("t", spark.range(2))
    store.replace("t", original_df.select(concat(lit("n"), "id").alias("label")))
    assert row_multiset(store.read("t")) == {("n0",): 1, ("n1",): 1}
    assert store.superseded("t") == [f"{tmp_path}/t/version=1"]


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    with pytest.raises(Exception, match="stop"):
        store.replace("t", inject_write_failure(spark.range(10)))
    assert store.read("t").count() == 3
    assert store.replace("t", spark.range(10)).count() == 10
    with pytest.raises(FileNotFoundError):
        store.read("other")


def test_table_store_works_with_success_markers_disabled(spark, tmp_path):
    with spark_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        assert (
            TableStore(spark, str(tmp_path)).replace("t", spark.range(3)).count() == 3
        )


def test_upsert_is_idempotent_and_ignores_incomplete_batches(spark, tmp_path):
    def make_batch(*rows):
        return made_up.frame(spark, "key value", rows)

    table = UpsertTable(spark, str(tmp_path), ["key"], period=10)
    table.write(0, make_batch(("a", "old"), ("b", "old")))
    table.write(1, make_batch(("a", "new")))
    table.write(1, make_batch(("a", "new")))
    incomplete_batch_dir = tmp_path / "batch_id=2"
    incomplete_batch_dir.mkdir()
    (incomplete_batch_dir / "part-0.parquet").write_text("half a file")

    reopened = UpsertTable(spark, str(tmp_path), ["key"], period=10)
    assert reopened.read().count() == 3
    assert dict(collect_rows(reopened.latest())) == {"a": "new", "b": "old"}


def test_upsert_table_reads_from_latest_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], period=3)
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7]:
        rows = [("every", batch_id), (f"only {batch_id}", batch_id)]
        table.write(batch_id, made_up.frame(spark, "key value:int", rows))
    assert dict(collect_rows(table.latest())) == {
        "every": 7,
        **{f"only {n}": n for n in range(8)},
    }
    partitions_read = {Path(file).parent.name for file in table.latest().inputFiles()}
    assert partitions_read == {"batch_id=6", "batch_id=7"}
    assert collect_rows(table.before(6, made_up.frame(spark, "key", [("every",)]))) == [
        ("every", 5)
    ]


def test_repartitions_only_tables_with_few_files(spark, tmp_path):
    df = spark.range(60_000).select(sha2(col("id").cast("string"), 256).alias("text"))
    df.coalesce(1).write.parquet(f"{tmp_path}/one file")
    df.repartition(20).write.parquet(f"{tmp_path}/many")
    many_files_df = spark.read.parquet(f"{tmp_path}/many")
    assert repartition_small_table(many_files_df) is many_files_df
    repartitioned_df = repartition_small_table(
        spark.read.parquet(f"{tmp_path}/one file")
    )
    assert repartitioned_df.columns == ["text"] and repartitioned_df.count() == 60_000
    assert repartitioned_df.select(spark_partition_id()).distinct().count() > 1


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scorecard_overwrites_only_its_run_date_partition(spark, odd_dir, tmp_path):
    run_dates = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 2, 1)]
    for run_date in run_dates:
        quality.dq_dashboard(spark, odd_dir, str(tmp_path), run_date=run_date)
    history = spark.read.parquet(f"{tmp_path}/scorecards")
    assert row_multiset(history.select("run_date")) == {
        (run_date,): 12 for run_date in run_dates
    }
    assert len(list(Path(tmp_path, "rule_counts").glob("run_date=*"))) == 2


def test_clean_and_quarantined_records_are_disjoint_and_cover_input(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        quality.dq_row_quarantine(spark, odd_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    clean = row_multiset(store.read("clean"))
    quarantined = row_multiset(store.read("quarantine").drop("reasons"))
    assert clean and not clean.keys() & quarantined.keys()
    assert clean + quarantined == row_multiset(
        read_customers(spark, odd_dir, with_amount=True)
    )
