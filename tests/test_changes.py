from datetime import date

import pytest

from namesieve import Screener
from namesieve.operators import rescreening, updates
from namesieve.plans import changes, changes_sql
from namesieve.plans.catalog import JOBS, get_result_sql
from namesieve.sources.tables import read_table
from tests import made_up
from tests.support import (
    IncrementalDataset,
    assert_same_rows,
    row_multiset,
    count_input_rows,
    run_sql,
    stages_run,
)


def test_applying_feed_updates_is_idempotent(spark, odd_dir):
    feed_updates_df = read_table(spark, odd_dir, "feed_updates")
    merged_df = changes.merge_feed_updates(spark, odd_dir)
    latest_df = updates.deciding_updates(feed_updates_df)
    assert row_multiset(updates.merge_customers(merged_df, latest_df)) == row_multiset(
        merged_df
    )

    screened_df = changes.rescreen_changed_customers(spark, odd_dir)
    screener = Screener(read_table(spark, odd_dir, "watchlist"))
    assert row_multiset(
        rescreening.rescreen_updated(screened_df, feed_updates_df, screener)
    ) == row_multiset(screened_df)


def test_applying_watchlist_updates_is_idempotent(spark, odd_dir):
    merged_df = changes.merge_watchlist_updates(spark, odd_dir)
    latest_df = updates.get_latest_changes(
        read_table(spark, odd_dir, "watchlist_updates")
    )
    assert row_multiset(updates.merge_watchlist(merged_df, latest_df)) == row_multiset(
        merged_df
    )


@pytest.mark.parametrize(
    "name",
    [
        "stage_feeds",
        "reconcile_screening",
        "customer_history",
        "rescreen_after_list_changes",
    ],
)
def test_rerun_in_same_directory_is_idempotent(spark, odd_dir, tmp_path, name):
    first, second = (
        row_multiset(JOBS[name](spark, odd_dir, str(tmp_path))) for _ in range(2)
    )
    assert first == second


def test_backfill_reprocesses_incomplete_dates_and_skips_completed(
    spark, odd_dir, tmp_path
):
    changes.backfill_reports(spark, odd_dir, str(tmp_path), [date(2022, 1, 1)])
    completed_files = sorted((tmp_path / "recon_report_20220101_000000").iterdir())
    incomplete_dir = tmp_path / "recon_report_20230101_000000"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-of-a-stopped-run.csv").write_text("half a rec")

    totals_df = changes.backfill_reports(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        totals_df.toArrow(), run_sql(odd_dir, changes_sql.BACKFILL_REPORTS)
    )
    assert (
        sorted((tmp_path / "recon_report_20220101_000000").iterdir()) == completed_files
    )


# All people in this watchlist are fictional.
DATED_WATCHLIST = [
    (1, "E1", "Tora Lind", None, None, "PEP", "2022-06-01"),
    (2, "E2", "Tora Linde", "1", "NO", None, None),
    (3, "E3", "Ulla Brevik", None, None, "PEP", "2025-01-01"),
    (4, "E4", None, None, None, "PEP", "soon"),
]


def test_backfill_avoids_redundant_scans_and_sorts(spark, tmp_path):
    names = [None, "", "Tora Lind", "Ulla Brevik", "Oz Li"]
    cards = [
        (str(n % 70) if n % 9 else None, names[n % 5], *[None] * 4) for n in range(1000)
    ]
    data_dir = made_up.write_tables(
        tmp_path, watchlist=DATED_WATCHLIST, credit_card=cards
    )
    with stages_run(spark) as stages:
        totals = changes.backfill_reports(spark, data_dir).toArrow()
    assert_same_rows(totals, run_sql(data_dir, changes_sql.BACKFILL_REPORTS))

    num_dates = len(changes.BACKFILL_DATES)
    # One scan for screening, then two per date: one to write the report and one to aggregate it.
    assert count_input_rows(stages) // len(cards) == 1 + 2 * num_dates
    assert (
        sum(stage.inputRecords() == len(DATED_WATCHLIST) for stage in stages)
        == 2 + num_dates
    )
    # Tasks must not sort their records before writing.
    write_stages = [stage for stage in stages if stage.outputRecords() == len(cards)]
    assert [stage.peakExecutionMemory() for stage in write_stages] == [0] * (
        1 + num_dates
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "names", [[], [None, "Oz Li"], ["Tora Lind", "Tora Lind"]], ids=str
)
def test_backfill_handles_no_hits_or_only_hits(spark, tmp_path, names):
    cards = [(None, name, *[None] * 4) for name in names]
    data_dir = made_up.write_tables(
        tmp_path, watchlist=DATED_WATCHLIST, credit_card=cards
    )
    totals = changes.backfill_reports(spark, data_dir).toArrow()
    assert_same_rows(totals, run_sql(data_dir, changes_sql.BACKFILL_REPORTS))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("merge_feed_updates", "feed_updates"),
        ("rescreen_changed_customers", "feed_updates"),
        ("merge_watchlist_updates", "watchlist_updates"),
        ("rescreen_after_list_changes", "watchlist_updates"),
    ],
)
def test_incremental_run_merges_only_newer_updates(
    spark, odd_dir, tmp_path, monkeypatch, name, table
):
    dataset = IncrementalDataset(odd_dir, tmp_path / "data", table)
    JOBS[name](spark, dataset.path, f"{tmp_path}/job")
    dataset.add_a_file()
    (tmp_path / "data" / f"{table}.parquet" / "first.parquet").unlink()
    for full_load_reader in ("read_customers", "read_matches"):
        monkeypatch.delattr(changes, full_load_reader)

    for _ in range(2):
        result_df = JOBS[name](spark, dataset.path, f"{tmp_path}/job")
        assert_same_rows(result_df.toArrow(), run_sql(odd_dir, get_result_sql(name)))
    assert len(list(tmp_path.glob("job/*/version=*"))) == 3
