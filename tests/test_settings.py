"""Test pipeline runs configured by a settings file. All personal data is synthetic."""

import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from namesieve import cli
from namesieve.operators.ingest import FEED_LAYOUTS, FeedLayout
from namesieve.plans import batch, batch_sql, deliveries
from namesieve.settings import run_from_settings
from namesieve.sources.tables import TableStore
from tests import made_up
from tests.support import (
    assert_same_rows,
    collect_rows,
    count_input_rows,
    run_sql,
    spark_settings,
    stages_run,
)

CAR_FEED_CSV = "holder|no|born|land\nÉa|2||\nZo|2||\nLind, Tora|10|1980|na\n"
SETTINGS = """
output = "{0}/out"
publish_to = "{0}/shared"
publish_prefix = "compliance/daily/"
run_time = "2024-02-01T00:00:00Z"
ordered = true
rules = {{ threshold = 90 }}
watchlist = {{ location = "{0}/watchlist.parquet", format = "parquet" }}

[feeds.savings]
location = "{0}/savings.json"
format = "json"

[feeds.cars]
location = "{0}/cars.csv"
options = {{ sep = "|" }}
columns = {{ customer_id = "no", full_name = "holder", dob = "born", nationality = "land" }}
"""


def test_supports_per_source_format_and_column_mapping(
    spark, tmp_path, capsys, monkeypatch
):
    made_up.write_tables(
        tmp_path, watchlist=made_up.make_watchlist_rows([("Tora Lind", None, "NA")])
    )
    (tmp_path / "savings.json").write_text(
        '{"customer_id": "9", "full_name": "Oz Li"}\n{}\n'
    )
    (tmp_path / "cars.csv").write_text(CAR_FEED_CSV)
    (tmp_path / "run.toml").write_text(SETTINGS.format(tmp_path))
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cli.main(["run", f"{tmp_path}/run.toml"])

    published_dir = Path(capsys.readouterr().out.strip())
    assert (
        published_dir
        == tmp_path / "shared/compliance/daily/recon_report_20240201_000000"
    )
    parts = sorted(published_dir.glob("*.csv"))
    records = [line for part in parts for line in part.read_text().splitlines()[1:]]
    assert len(parts) > 1
    assert [record.partition("HIT")[0] for record in records] == [
        ",savings,,,,NO ",
        "9,savings,Oz Li,,,NO ",
        '10,cars,"Lind, Tora",1980,NA,',
        "2,cars,Zo,,,NO ",
        "2,cars,Éa,,,NO ",
    ]


def test_ordered_report_is_scanned_once_each_for_publishing_and_row_numbering(
    spark, tmp_path
):
    names = [None, "", "Tora Lind", 'Lind, "Tora"', "Oz Li"]
    cards = [
        (str(n % 700) if n % 9 else None, names[n % 5], *[None] * 4)
        for n in range(3000)
    ]
    cards.append(("1", "two\r\nlines", *[None] * 4))
    watchlist = made_up.make_watchlist_rows([("Tora Lind", None, "NA")])
    data_dir = made_up.write_tables(tmp_path, watchlist=watchlist, credit_card=cards)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with spark_settings(spark, no_coalesce_conf), stages_run(spark) as stages:
        records = batch.configured_run(spark, data_dir).toArrow()
    assert_same_rows(records, run_sql(data_dir, batch_sql.CONFIGURED_RUN))
    # Expected scans: export, staging, screening, summary, sort (two), publishing and row numbering.
    assert count_input_rows(stages) // len(cards) == 8


def test_unknown_setting_raises_error(spark):
    settings = {
        "feeds": {},
        "watchlist": {"location": "x"},
        "output": "x",
        "publish_too": "x",
    }
    with pytest.raises(TypeError, match="publish_too"):
        run_from_settings(spark, settings)


def test_full_summary_is_stored_and_log_reports_truncation(spark, tmp_path, caplog):
    names = [chr(0x4E00 + offset) * 4 for offset in range(60)]
    made_up.write_tables(
        tmp_path,
        watchlist=[
            (n, "E", name, None, None, f"list {n}", None)
            for n, name in enumerate(names)
        ],
        credit_card=[("1", name, None, None, None, None) for name in names],
    )
    cards, watchlist = (
        {"location": f"{tmp_path}/{name}.parquet", "format": "parquet"}
        for name in ("credit_card", "watchlist")
    )
    settings = {
        "feeds": {"credit_card": cards},
        "watchlist": watchlist,
        "output": str(tmp_path),
    }
    with caplog.at_level(logging.INFO, "namesieve"):
        run_from_settings(spark, settings).log_summary()
    assert "10 more values of category" in caplog.text
    assert TableStore(spark, f"{tmp_path}/tables").read("summary").count() == 60


def test_new_delivered_feed_requires_only_a_layout(spark, tmp_path, caplog):
    feeds = ["cars", *(f"unknown {i}" for i in range(25))]
    delivery_dates = date(2024, 1, 1), datetime(2024, 1, 2)
    data_dir = made_up.write_tables(
        tmp_path,
        watchlist=made_up.make_watchlist_rows([("Tora Lind", None, "NA")]),
        feed_files=[
            (n, feed, feed, *delivery_dates, 1, "holder,sum")
            for n, feed in enumerate(feeds)
        ],
        feed_lines=[(0, 1, "Tora Lind,70")],
    )
    layouts = {**FEED_LAYOUTS, "cars": FeedLayout(full_name="holder", amount="sum")}
    screened_df = deliveries.screen_delivered_files(spark, data_dir, layouts=layouts)
    assert collect_rows(screened_df.select("source_system", "match_score")) == [
        ("cars", 100)
    ]
    assert "and 5 more" in caplog.text
    reconciled_df = deliveries.delivery_reconciliation(spark, data_dir, layouts).filter(
        "file_id = 0"
    )
    assert reconciled_df.first().accepted_amount == 70
    assert (
        deliveries.delivery_schema_drift(spark, data_dir, layouts).first().extra_columns
        == ""
    )
