"""Rescreen incrementally, or as of an earlier point in time, without a full screening run."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, lit, struct, when

from namesieve.functions.dates import date_literal, parse_iso_date
from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS, IDENTITY_COLUMNS
from namesieve.functions.text import strip
from namesieve.operators.ingest import RECORD_COLUMNS
from namesieve.operators.keyed import lookup, union_all
from namesieve.operators.reconcile import is_hit
from namesieve.operators.screening import (
    Screener,
    best_pair,
    match_score,
    pair_sort_key,
)
from namesieve.operators.updates import (
    ENTRY_COLUMNS,
    is_closure,
    get_latest_changes,
    deciding_updates,
    is_delisting,
    deduplicate_updates,
    build_watchlist_history,
    merge_customers,
    merge_watchlist,
)
from namesieve.rules import HIT, NO_HIT, STANDARD_RULES, MatchRules
from namesieve.sources.storage import checkpoint, materialize

ABSENT = "ABSENT"

_WAS_HIT_COLUMN = "_was_hit"


def rescreen_updated(
    screened: DataFrame, updates: DataFrame, screener: Screener
) -> DataFrame:
    """Screen only each customer's latest update and merge it into the screened records."""
    return merge_customers(screened, screener.screen(deciding_updates(updates)))


def extract_match_result(match_col: str = "match") -> Column:
    """Return a struct of the match fields used for change detection, or null for a non-hit."""
    result = struct(
        f"{match_col}.entry_no", f"{match_col}.pair_score", f"{match_col}.category"
    )
    return when(col(match_col).isNotNull(), result).alias("result")


def rescreen_for_list_changes(
    results: DataFrame,
    watchlist: DataFrame,
    changes: DataFrame,
    rules: MatchRules = STANDARD_RULES,
) -> DataFrame:
    """Update each record's `result`, computed against `watchlist`, to reflect `changes`.

    The old result is kept as `previous`. A record whose matched entry changed may now match any
    other entry, so it is rescreened against the full updated list. All other records only need to
    be screened against the changed entries.
    """
    latest_changes = materialize(get_latest_changes(changes), "list-changes")
    updated_watchlist = merge_watchlist(watchlist, latest_changes).select(
        *ENTRY_COLUMNS
    )
    changed_entries = latest_changes.filter(~is_delisting()).select(*ENTRY_COLUMNS)

    records = results.drop("previous").withColumnRenamed("result", "previous")
    previous = col("previous")
    columns = records.columns
    hits = records.filter(previous.isNotNull()).withColumn(
        "entry_no", previous["entry_no"]
    )
    affected_hits = lookup(hits, latest_changes, ["entry_no"], "left_semi").select(
        columns
    )
    unaffected_hits = lookup(hits, latest_changes, ["entry_no"], "left_anti").select(
        columns
    )

    delta_matches = Screener(changed_entries, rules).match(
        union_all([unaffected_hits, records.filter(previous.isNull())])
    )
    keep_previous = col("match").isNull() | (
        pair_sort_key(previous) < pair_sort_key(col("match"))
    )
    best = (
        when(previous.isNotNull() & keep_previous, previous)
        .otherwise(extract_match_result())
        .alias("result")
    )
    rescreened = Screener(updated_watchlist, rules).match(affected_hits)
    return union_all(
        [
            delta_matches.select(*columns, best),
            rescreened.select(*columns, extract_match_result()),
        ]
    )


def find_changed_results(results: DataFrame) -> DataFrame:
    """Return records whose `result` differs from `previous`: new, cleared and changed hits."""
    old, new = col("previous"), col("result")
    outcome = (
        when(old.isNull(), "new_hit").when(new.isNull(), "cleared").otherwise("changed")
    )

    def flatten_result(result_col: str, prefix: str) -> list[Column]:
        return [
            col(f"{result_col}.entry_no").alias(f"{prefix}_entry_no"),
            match_score(result_col).alias(f"{prefix}_score"),
            col(f"{result_col}.category").alias(f"{prefix}_category"),
        ]

    return results.filter(~old.eqNullSafe(new)).select(
        *RECORD_COLUMNS,
        outcome.alias("outcome"),
        *flatten_result("previous", "old"),
        *flatten_result("result", "new"),
    )


def compare_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return customers whose status or highest score differs between two reports."""
    runs = {"old": old_report, "new": new_report}
    combined = union_all(
        [report.withColumn("run", lit(run)) for run, report in runs.items()]
    )

    def max_for_run(run: str, value: Column) -> Column:
        return F.max(when(col("run") == run, value))

    def status_for_run(run: str) -> Column:
        has_hit = max_for_run(run, is_hit())
        return (
            when(has_hit, HIT)
            .when(~has_hit, NO_HIT)
            .otherwise(ABSENT)
            .alias(f"{run}_status")
        )

    scores = [
        max_for_run(run, col("match_score")).alias(f"{run}_score") for run in runs
    ]
    return (
        combined.filter(col("customer_id") != "")
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(*map(status_for_run, runs), *scores)
        .filter(
            ~(
                equal_null("old_status", "new_status")
                & equal_null("old_score", "new_score")
            )
        )
    )


def filter_listed_as_of(watchlist: DataFrame, as_of: date) -> DataFrame:
    """Keep entries listed on or before `as_of`, and those with a missing or invalid listing date."""
    listed_date = parse_iso_date(strip("listed_date"))
    return watchlist.filter(coalesce(listed_date <= date_literal(as_of), lit(True)))


def store_for_rescreening(screened: DataFrame) -> DataFrame:
    """Store records partitioned by hit status, so `rescreen_against_subset` reads each only once."""
    return materialize(_with_was_hit(screened), "screened", apart_by=_WAS_HIT_COLUMN)


def rescreen_against_subset(screened: DataFrame, screener: Screener) -> DataFrame:
    """Rescreen hits against a subset of the original watchlist. Non-hits cannot become hits."""
    flagged = _with_was_hit(screened)
    was_hit = col(_WAS_HIT_COLUMN)
    return union_all(
        [flagged.filter(~was_hit), screener.screen(flagged.filter(was_hit))]
    ).drop(_WAS_HIT_COLUMN)


def _with_was_hit(screened: DataFrame) -> DataFrame:
    if _WAS_HIT_COLUMN in screened.columns:
        return screened
    return screened.withColumn(_WAS_HIT_COLUMN, col("matched_entity_id").isNotNull())


def screen_as_of_change(
    updates: DataFrame,
    watchlist: DataFrame,
    changes: DataFrame,
    rules: MatchRules = STANDARD_RULES,
) -> DataFrame:
    """Return each non-closure update with its `match` in the watchlist as of `changed_at`.

    All versions of all entries are searched in one pass, then pairs are dropped if `changed_at`
    is outside the version's validity interval.
    """
    screener = Screener(checkpoint(build_watchlist_history(watchlist, changes)), rules)
    records = updates.filter(~is_closure())
    changed_at = col("changed_at")
    not_yet_valid = changed_at < col("pair.valid_from")
    expired = changed_at >= col("pair.valid_to")
    best_matches = (
        screener.pairs(records.select("update_id", "changed_at", *IDENTITY_COLUMNS))
        .filter(~coalesce(not_yet_valid | expired, lit(False)))
        .groupBy("update_id")
        .agg(best_pair())
    )
    return deduplicate_updates(records, *CUSTOMER_KEY_COLUMNS, "changed_at").join(
        best_matches, "update_id", "left"
    )
