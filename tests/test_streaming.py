"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast
from pyspark.errors import StreamingQueryException

from namesieve import Screener
from namesieve.plans import streams, streams_sql
from namesieve.plans.catalog import JOBS, get_result_sql
from namesieve.plans.inputs import read_customers
from namesieve.session import STATE_SETTINGS
from namesieve.sources.tables import read_table
from namesieve.streaming import customers
from namesieve.streaming.deliveries import DeliveryScreening
from namesieve.streaming.replay import replay
from namesieve.streaming.watchlist import WatchlistAlerts
from tests import made_up
from tests.support import IncrementalDataset, assert_same_rows, row_multiset, run_sql

STREAMS = {
    customers.UpdateScreening: ("feed_updates", streams_sql.STREAM_SCREENING),
    customers.DailyHits: ("feed_updates", streams_sql.STREAM_DAILY_HITS),
    customers.CustomerStatus: ("feed_updates", streams_sql.STREAM_CUSTOMER_STATUS),
    customers.StatusChanges: ("feed_updates", streams_sql.STREAM_STATUS_CHANGES),
    customers.QualityMonitor: ("feed_updates", streams_sql.STREAM_QUALITY_MONITOR),
    WatchlistAlerts: ("watchlist_updates", streams_sql.STREAM_WATCHLIST_ALERTS),
    DeliveryScreening: ("feed_files", streams_sql.STREAM_DELIVERED_FILES),
}


def make_job(job_class, spark, data_dir, work_dir):
    if job_class is customers.QualityMonitor:
        return job_class(spark, work_dir)
    if job_class is WatchlistAlerts:
        return job_class(spark, work_dir, read_customers(spark, data_dir))
    screener = Screener(read_table(spark, data_dir, "watchlist"))
    if job_class is DeliveryScreening:
        return job_class(spark, work_dir, screener, f"{data_dir}/feed_lines.parquet")
    return job_class(spark, work_dir, screener)


@pytest.mark.parametrize("kind", STREAMS)
def test_result_is_unaffected_by_out_of_order_input_and_restart(
    spark, odd_dir, tmp_path, kind
):
    table, sql = STREAMS[kind]
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")
    shuffled_indices = random.Random(9).sample(range(len(rows)), len(rows))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_input_file(part):
        pq.write_table(
            rows.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
        )

    def read_stream():
        reader = spark.readStream.schema(read_table(spark, odd_dir, table).schema)
        return reader.option("maxFilesPerTrigger", 1).parquet(str(landing_dir))

    write_input_file(0)
    write_input_file(1)
    failing_job = make_job(kind, spark, odd_dir, str(tmp_path))
    write_batch = failing_job.write_batch

    def fail_after_writing_second_batch(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped")

    failing_job.write_batch = fail_after_writing_second_batch
    with pytest.raises(StreamingQueryException, match="stopped"):
        failing_job.catch_up(read_stream())

    write_input_file(2)
    result = make_job(kind, spark, odd_dir, str(tmp_path)).catch_up(read_stream())
    assert_same_rows(result.toArrow(), run_sql(odd_dir, sql))


def test_stream_screening_gives_same_result_without_broadcast(spark, odd_dir, tmp_path):
    screener = Screener(read_table(spark, odd_dir, "watchlist"), broadcast_entries=0)
    updates = replay(
        read_table(spark, odd_dir, "feed_updates"), ["received_at"], str(tmp_path)
    )
    result = customers.UpdateScreening(spark, str(tmp_path), screener).catch_up(updates)
    assert_same_rows(result.toArrow(), run_sql(odd_dir, streams_sql.STREAM_SCREENING))


def test_screener_with_small_watchlist_accepts_streaming_dataframe(
    spark, odd_dir, tmp_path
):
    screener = Screener(read_table(spark, odd_dir, "watchlist"))
    updates = read_table(spark, odd_dir, "feed_updates")
    screened = screener.screen(replay(updates, ["received_at"], str(tmp_path)))
    writer = screened.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
    writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert row_multiset(spark.read.parquet(f"{tmp_path}/out")) == row_multiset(
        screener.screen(updates)
    )


def test_replay_uses_multiple_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    counts = [
        streams.stream_screening(spark, odd_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert counts[0] == counts[1]
    assert len(list((tmp_path / "screened").glob("batch_id=*"))) > 1


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_restarted_job_reads_new_source_files(spark, odd_dir, tmp_path, name):
    table = next(
        table for table, sql in STREAMS.values() if sql == get_result_sql(name)
    )
    dataset = IncrementalDataset(odd_dir, tmp_path / "data", table)
    JOBS[name](spark, dataset.path, f"{tmp_path}/job")
    dataset.add_a_file()
    result = JOBS[name](spark, dataset.path, f"{tmp_path}/job")
    assert_same_rows(result.toArrow(), run_sql(odd_dir, get_result_sql(name)))


def test_rewriting_source_table_does_not_drop_or_duplicate_messages(
    spark, odd_dir, tmp_path
):
    dataset = IncrementalDataset(odd_dir, tmp_path / "data", "feed_updates")
    for _ in range(3):
        result = streams.stream_quality_monitor(spark, dataset.path, f"{tmp_path}/job")
        dataset.rewrite_the_file()
    assert_same_rows(
        result.toArrow(), run_sql(odd_dir, streams_sql.STREAM_QUALITY_MONITOR)
    )


def test_default_session_stores_state_on_disk_and_destroys_broadcasts(
    spark, odd_dir, tmp_path, monkeypatch
):
    default_session = spark.newSession()
    destroy_calls = []
    destroy = Broadcast.destroy
    for name in STATE_SETTINGS:
        default_session.conf.unset(name)
    monkeypatch.setattr(
        Broadcast, "destroy", lambda broadcast: destroy_calls.append(destroy(broadcast))
    )
    streams.stream_watchlist_alerts(default_session, odd_dir, str(tmp_path))
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert len(destroy_calls) == len(list(tmp_path.glob("alerts/batch_id=*"))) > 1


def test_rows_read_per_batch_do_not_grow_with_history(spark, odd_dir, tmp_path):
    job = make_job(customers.StatusChanges, spark, odd_dir, f"{tmp_path}/job")
    context = spark.sparkContext._jsc.sc()
    period = job.compaction_period
    tracker = spark.sparkContext.statusTracker()

    def measure_batch_rows_read(day):
        received_at = datetime(2024, 1, 1) + timedelta(days=day)
        payload = ("CHANGE", ["Mae Tora", "Nobody"][day % 2], None, None, None, None)
        # Every tenth update arrives 36 hours late.
        event_times = [
            received_at - timedelta(hours=36 * (n % 10 == 0)) for n in range(50)
        ]
        rows = [
            (50 * day + n, "cards", str(n), *payload, ts, received_at)
            for n, ts in enumerate(event_times)
        ]
        data_dir = made_up.write_tables(tmp_path / str(day), feed_updates=rows)
        spark.sparkContext.setJobGroup(f"{tmp_path}/{day}", "one batch")
        job.write_batch(read_table(spark, data_dir, "feed_updates"), day)
        context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        job_infos = map(
            tracker.getJobInfo, tracker.getJobIdsForGroup(f"{tmp_path}/{day}")
        )
        stage_ids = {
            n
            for job_info in job_infos
            for n in job_info.stageIds
            if tracker.getStageInfo(n)
        }
        return sum(
            context.statusStore().lastStageAttempt(n).inputRecords() for n in stage_ids
        )

    rows_read = [measure_batch_rows_read(day) for day in range(period + 6)]
    assert (
        0 < rows_read[-1] <= rows_read[-1 - period]
        and rows_read[-2] <= rows_read[-2 - period]
    )
    assert job.result().count() == 50 * len(rows_read)
    assert len(list(tmp_path.glob("job/scratch-*/*"))) == 3
