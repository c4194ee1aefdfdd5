"""End-to-end tests from CSV input to the published report. All personal data is synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from namesieve import MatchRules, cli
from namesieve.operators.reconcile import REPORT_COLUMNS, reconcile, split_by_status
from namesieve.plans import batch
from namesieve.plans.catalog import JOBS
from namesieve.run import run_screening
from namesieve.sources import reports
from namesieve.sources.reports import publish_report, write_report
from namesieve.sources.staging import Source, read_watchlist
from tests import made_up
from tests.support import (
    row_multiset,
    get_final_plan,
    get_physical_plan,
    collect_rows,
    spark_settings,
)

RUN_TIME = datetime(2024, 3, 1, 2, 30, 5, tzinfo=timezone(timedelta(hours=5)))
REPORT_NAME = "recon_report_20240229_213005"
RUN_TIMESTAMP = "2024-02-29 21:30:05 UTC"

FILES = {
    "housing_loan": "customer_id,full_name,dob,nationality,address,loan_amount\n"
    '007,"Lind, ""Tora""",1980-02-01,NA,"1 Main St\nNorth",100\n'
    "#2,Oz\\Li,,,,\n",
    "student_loan": "\ufefffull_name,customer_id,dob,nationality\r\nUlla Brevik,S1,1990,bs\r\n",
    "watchlist": "entity_id,entity_name,dob,nationality,category,listed_date\n"
    "W9,Tora Lind,1980-02-01,GA, PEP,2020-01-01\n"
    "W1,Lind Tora,1980-02-01,NA,Sanctions,2020-01-01\n"
    "W5,Ulla Mae Brevik,1991,BS,Sanctions,2020-01-01\n",
}
RECORDS = [
    f"#2,housing_loan,Oz\\Li,,,NO HIT,,0,,False,False,{RUN_TIMESTAMP}",
    f'007,housing_loan,"Lind, ""Tora""",1980-02-01,NA,HIT,Tora Lind,100, PEP,True,False,{RUN_TIMESTAMP}',
    f"S1,student_loan,Ulla Brevik,1990,BS,HIT,Ulla Mae Brevik,90,Sanctions,False,True,{RUN_TIMESTAMP}",
]


@pytest.fixture
def sources(tmp_path):
    for name, content in FILES.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    return {
        name: Source(str(tmp_path / f"{name}.csv")) for name in (*FILES, "credit_card")
    }


@pytest.fixture
def run(spark, sources, tmp_path):
    def run_pipeline(**settings):
        feeds = {name: sources[name] for name in made_up.FEEDS}
        settings = {"run_time": RUN_TIME, **settings}
        return run_screening(
            spark, feeds, sources["watchlist"], str(tmp_path / "out"), **settings
        )

    return run_pipeline


def read_report_records(report_dir):
    records = []
    for part in Path(report_dir).glob("*.csv"):
        header, *lines = part.read_bytes().decode().removesuffix("\n").split("\n")
        assert header == ",".join(REPORT_COLUMNS)
        records += lines
    return sorted(records)


def test_run_writes_publishes_and_summarizes_report(run, tmp_path, caplog):
    result = run(publish_to=(tmp_path / "shared").as_uri())
    assert read_report_records(tmp_path / "out" / REPORT_NAME) == RECORDS
    assert read_report_records(tmp_path / "shared" / "reports" / REPORT_NAME) == RECORDS
    assert result.publication.object_key == f"reports/{REPORT_NAME}"
    assert result.skipped_feeds == ("credit_card",) and "credit_card" in caplog.text
    assert collect_rows(result.totals()) == [(3, 2, 1, 2 / 3 * 100, 1 / 3 * 100)]
    assert dict(collect_rows(result.hits_by_source())) == {
        "housing_loan": 1,
        "student_loan": 1,
    }
    assert dict(collect_rows(result.hits_by_category())) == {" PEP": 1, "Sanctions": 1}

    hits_df, _ = split_by_status(result.reconciled)
    assert "PartitionFilters: [isnotnull(screening_status" in get_final_plan(hits_df)


def test_rerun_overwrites_partial_report_and_preserves_other_reports(run, tmp_path):
    other_report = run(run_time=datetime(2024, 1, 1)).report_path
    other_report_files = sorted(Path(other_report).iterdir())
    for output_dir in (tmp_path / "out", tmp_path / "shared" / "reports"):
        (output_dir / REPORT_NAME).mkdir(parents=True)
        (output_dir / REPORT_NAME / "part-of-a-stopped-run.csv").write_text(
            "half a rec"
        )

    result = run(publish_to=str(tmp_path / "shared"))
    assert (
        read_report_records(result.report_path)
        == read_report_records(result.publication.path)
        == RECORDS
    )
    assert sorted(Path(other_report).iterdir()) == other_report_files


def test_missing_feed_is_not_screened_from_stale_table(run, sources):
    run()
    sources["housing_loan"] = sources["credit_card"]
    assert collect_rows(run().report().select("customer_id")) == [("S1",)]


def test_missing_watchlist_fails_run(run, sources):
    sources["watchlist"] = sources["credit_card"]
    with pytest.raises(FileNotFoundError, match="watchlist"):
        run()


def test_malformed_source_file_fails_run(run, tmp_path):
    (tmp_path / "housing_loan.csv").write_text(FILES["housing_loan"] + "1,too,few\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        run()


def test_threshold_is_configurable(run):
    assert run(rules=MatchRules(threshold=95)).totals().first().hits == 1


def test_unwritable_destination_falls_back_to_local_copy(spark, run, tmp_path, caplog):
    run()
    for destination in ("s3a://no-connector-here", str(tmp_path / "watchlist.csv")):
        publication = publish_report(spark, f"{tmp_path}/out", RUN_TIME, destination)
        assert (
            not publication.published
            and publication.reason
            and publication.object_key is None
        )
        assert read_report_records(publication.path) == RECORDS
    assert "Could not publish" in caplog.text


def test_publishing_to_source_path_preserves_report(spark, run, tmp_path):
    path = run().report_path
    assert publish_report(
        spark, f"{tmp_path}/out", RUN_TIME, tmp_path.as_uri(), "out"
    ).published
    assert read_report_records(path) == RECORDS


def test_report_is_complete_at_primary_destination_and_local_fallback(spark, small_dir):
    scores = [
        row.match_score for row in batch.screen_customers(spark, small_dir).collect()
    ]
    totals = (len(scores), sum(score > 0 for score in scores), sum(scores))
    primary, unreachable = sorted(collect_rows(batch.report_publish(spark, small_dir)))
    key = "reports/recon_report_20240201_000000"
    assert primary == ("primary", True, key, "destination", *totals, None)
    assert (
        unreachable[:-1] == ("unreachable", False, None, "local", *totals)
        and unreachable[-1]
    )


def test_report_omits_columns_missing_from_input(spark, tmp_path):
    rows = [(92, "", "1"), (0, "", "2")]
    screened_df = made_up.frame(spark, "match_score:int note customer_id", rows)
    path = write_report(
        reconcile(screened_df, 85, RUN_TIME).coalesce(1), str(tmp_path), RUN_TIME
    )
    assert next(Path(path).glob("*.csv")).read_text().splitlines() == [
        "customer_id,screening_status,match_score,recon_timestamp",
        f"1,HIT,92,{RUN_TIMESTAMP}",
        f"2,NO HIT,0,{RUN_TIMESTAMP}",
    ]


def test_record_text_is_tiebreaker_but_not_shuffle_key(spark, tmp_path):
    scores = [
        (None, 90),
        ("", 100),
        ("7", 0),
        ("7", 95),
        (None, 0),
        ("7", 100),
        ("7", 0),
    ]
    rows = [
        (customer_id, source, score) for source in "ab" for customer_id, score in scores
    ]
    screened_df = made_up.frame(
        spark, "customer_id source_system match_score:int", rows
    )
    with (
        spark_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
        patch.object(reports, "write_csv", wraps=reports.write_csv) as write_csv_spy,
    ):
        parts = sorted(
            Path(write_report(screened_df, str(tmp_path), RUN_TIME, "ba")).glob("*.csv")
        )
    expected_order = [
        ("", 0),
        ("", 100),
        ("", 90),
        ("7", 0),
        ("7", 0),
        ("7", 100),
        ("7", 95),
    ]
    assert len(parts) > 1
    assert [line for part in parts for line in part.read_text().splitlines()[1:]] == [
        f"{customer_id},{source},{score}"
        for source in "ba"
        for customer_id, score in expected_order
    ]
    plan_nodes = get_physical_plan(write_csv_spy.call_args.args[0]).splitlines()
    assert [
        "concat_ws" in node for node in plan_nodes if "rangepartitioning" in node
    ] == [False]


def test_watchlist_table_without_entry_numbers_is_ordered_by_entity_id(spark):
    entries_df = made_up.frame(
        spark, "entity_id entity_name", [("B", "x"), ("A", "z"), ("A", "y")]
    )
    entries_df.createOrReplaceTempView("unnumbered_list")
    source = Source("unnumbered_list", "table")
    assert source.exists(spark) and not Source("no_such_list", "table").exists(spark)
    assert set(row_multiset(read_watchlist(spark, source))) == {
        (1, "A", "y"),
        (2, "A", "z"),
        (3, "B", "x"),
    }


def test_command_line(spark, sources, small_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    feed_args = [f"--feed={name}={sources[name].location}" for name in made_up.FEEDS]
    run_args = [f"--output={tmp_path}", f"--run-time={RUN_TIME.isoformat()}"]
    cli.main(
        [
            "screen",
            *feed_args,
            f"--watchlist={sources['watchlist'].location}",
            *run_args,
        ]
    )
    assert read_report_records(capsys.readouterr().out.strip()) == RECORDS

    cli.main(
        ["job", "dq_uniqueness", f"--data={small_dir}", f"--output={tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3

    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
