"""End-to-end batch pipeline from source systems to the published report, with backfill support."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from namesieve.functions.dates import start_of_day
from namesieve.operators.ingest import FEED_LAYOUTS, Layouts, normalize_feed, unify
from namesieve.operators.keyed import union_all
from namesieve.operators.reconcile import (
    count_hits_by,
    reconcile,
    select_report_columns,
    compute_status_totals,
    aggregate_record_counts,
)
from namesieve.operators.rescreening import (
    filter_listed_as_of,
    rescreen_against_subset,
    store_for_rescreening,
)
from namesieve.operators.screening import Screener, filter_matched_records
from namesieve.rules import STANDARD_RULES, MatchRules
from namesieve.session import run_concurrently
from namesieve.sources.reports import (
    PUBLISH_PREFIX,
    Publication,
    publish_report,
    read_report,
    report_path,
    write_report,
)
from namesieve.sources.staging import WATCHLIST, Source, stage_sources
from namesieve.sources.storage import is_complete
from namesieve.sources.tables import TableStore, repartition_small_table

log = logging.getLogger(__name__)

_MAX_LOGGED_GROUPS = 50


@dataclass(frozen=True)
class ScreeningRun:
    """The stored outputs and summary metrics of a screening run."""

    feeds: Mapping[str, DataFrame]
    skipped_feeds: tuple[str, ...]
    layouts: Layouts
    watchlist: DataFrame
    reconciled: DataFrame
    summary: DataFrame
    report_path: str
    publication: Publication | None

    def report(self) -> DataFrame:
        """Return the rows of the written report."""
        return select_report_columns(self.reconciled)

    def totals(self) -> DataFrame:
        """Return the record count, along with hit and non-hit counts and percentages."""
        return compute_status_totals(self.summary)

    def hits_by_source(self) -> DataFrame:
        """Count hits per source system."""
        return count_hits_by(self.summary, "source_system")

    def hits_by_category(self) -> DataFrame:
        """Count hits per watchlist category."""
        return count_hits_by(self.summary, "category")

    def log_summary(self) -> None:
        """Log the totals and the top groups by hit count. The `summary` table has all groups."""
        breakdowns = [self.hits_by_source(), self.hits_by_category()]
        top_groups = [
            df.orderBy(desc("hit_count")).limit(_MAX_LOGGED_GROUPS) for df in breakdowns
        ]
        actions = [df.collect for df in (self.totals(), *top_groups)]
        totals, *top_group_rows = run_concurrently(self.summary.sparkSession, actions)
        for row in chain(totals, *top_group_rows):
            log.info(
                ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            )
        for df, rows in zip(breakdowns, top_group_rows, strict=True):
            if len(rows) == _MAX_LOGGED_GROUPS and (
                omitted_count := df.count() - len(rows)
            ):
                log.info(
                    "%d more values of %s are in the table summary",
                    omitted_count,
                    df.columns[0],
                )

    def control_totals(self) -> DataFrame:
        """Count each stage's output rows to verify that no records were dropped or duplicated."""
        stages = {("loaded", name): feed for name, feed in self.feeds.items()}
        stages["loaded", WATCHLIST] = self.watchlist
        for name in self.feeds.keys() & self.layouts.keys():
            stages["ingested", name] = normalize_feed(
                self.feeds[name], name, self.layouts[name]
            )
        stages["combined", "all"] = unify(self.feeds, self.layouts)
        stages["screened", "all"] = self.reconciled
        stages["matched", "all"] = filter_matched_records(self.reconciled)
        stages["reported", "all"] = read_report(
            self.reconciled.sparkSession, self.report_path
        )
        return union_all([_count_rows(df, *labels) for labels, df in stages.items()])


def _count_rows(df: DataFrame, stage: str, source: str) -> DataFrame:
    return df.agg(
        lit(stage).alias("stage"),
        lit(source).alias("source"),
        count("*").alias("row_count"),
    )


def store_by_status(store: TableStore, reconciled: DataFrame) -> DataFrame:
    """Overwrite the `reconciled` table, partitioned by screening status."""
    stored = store.replace("reconciled", reconciled, partition_by=["screening_status"])
    return stored.select(reconciled.columns)


def run_screening(
    spark: SparkSession,
    feeds: Mapping[str, Source],
    watchlist: Source,
    output_dir: str,
    *,
    publish_to: str | None = None,
    publish_prefix: str = PUBLISH_PREFIX,
    ordered: bool = False,
    rules: MatchRules = STANDARD_RULES,
    run_time: datetime | None = None,
    layouts: Layouts = FEED_LAYOUTS,
) -> ScreeningRun:
    """Stage the sources, screen and label every record, then write and publish the report.

    The staged tables, `reconciled` and `summary` are written to `{output_dir}/tables`, and one
    report per run time is written to `output_dir`. If `ordered` is set, the report follows the
    order of `feeds`; see `write_report`. To recover an interrupted run, rerun it with the same
    `run_time`, which defaults to the current time.
    """
    run_time = run_time or datetime.now(timezone.utc)
    store = TableStore(spark, f"{output_dir}/tables")
    staged = stage_sources(store, feeds, watchlist, layouts)
    staged_watchlist = staged.pop(WATCHLIST)

    customers = unify(
        {name: repartition_small_table(feed) for name, feed in staged.items()}, layouts
    )
    screened = Screener(staged_watchlist, rules).screen(customers)
    reconciled = store_by_status(store, reconcile(screened, rules.threshold, run_time))

    def write_and_publish_report() -> tuple[str, Publication | None]:
        path = write_report(
            reconciled, output_dir, run_time, list(feeds) if ordered else ()
        )
        publish_args = (output_dir, run_time, publish_to, publish_prefix)
        return path, (
            publish_report(spark, *publish_args, keep_order=ordered)
            if publish_to
            else None
        )

    actions = [
        write_and_publish_report,
        lambda: store.replace("summary", aggregate_record_counts(reconciled)),
    ]
    (path, publication), summary = run_concurrently(spark, actions)
    return ScreeningRun(
        feeds=staged,
        skipped_feeds=tuple(
            name for name in feeds if name not in staged or name not in layouts
        ),
        layouts=layouts,
        watchlist=staged_watchlist,
        reconciled=reconciled,
        summary=summary,
        report_path=path,
        publication=publication,
    )


def backfill(
    customers: DataFrame,
    watchlist: DataFrame,
    output_dir: str,
    run_dates: Sequence[date],
    rules: MatchRules = STANDARD_RULES,
) -> dict[date, str]:
    """Write a report per run date using the entries listed as of that date, and return the paths.

    Completed reports are skipped, so an interrupted backfill can be resumed. All records are
    screened once against the full watchlist; only the hits are then rescreened for each date.
    """
    spark = customers.sparkSession
    paths = {day: report_path(output_dir, start_of_day(day)) for day in run_dates}
    pending_dates = [day for day, path in paths.items() if not is_complete(spark, path)]
    if not pending_dates:
        return paths
    screener = Screener(watchlist, rules)
    screened = store_for_rescreening(screener.screen(select_report_columns(customers)))

    def write_daily_report(day: date) -> None:
        as_of_screener = Screener(
            filter_listed_as_of(watchlist, day), rules, part_of=screener
        )
        rescreened = rescreen_against_subset(screened, as_of_screener)
        write_report(
            reconcile(rescreened, rules.threshold, start_of_day(day)),
            output_dir,
            start_of_day(day),
        )

    run_concurrently(spark, [partial(write_daily_report, day) for day in pending_dates])
    return paths
