"""Apply customer and watchlist changes, which may be duplicated, late or out of order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    lit,
    nvl2,
    sequence,
    struct,
    when,
)

from namesieve.functions.dates import seconds_between
from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS, IDENTITY_COLUMNS
from namesieve.operators.ingest import cleanse_identity
from namesieve.operators.keyed import get_latest_per_key, lookup, union_all
from namesieve.operators.ordering import SlicedWindow
from namesieve.sources.storage import checkpoint, materialize

UPDATE_ORDER = ("changed_at", "update_id")
LIST_CHANGE_ORDER = ("published_at", "change_id")
COPIES_COLUMN = "copies"
ENTRY_COLUMNS = (
    "entry_no",
    "entity_id",
    "entity_name",
    "dob",
    "nationality",
    "category",
    "listed_date",
)

# An update is late if it arrives more than this long after the change.
MAX_ON_TIME_DELAY = timedelta(hours=24)


def is_closure() -> Column:
    """Return whether a customer update is a closure."""
    return col("change_type") == "CLOSE"


def is_delisting() -> Column:
    """Return whether a watchlist change removes its entry."""
    return col("change_type") == "DELIST"


def delay_seconds() -> Column:
    """Return an update's arrival delay in seconds, which sender clock skew can make negative."""
    return seconds_between("changed_at", "received_at")


def is_late() -> Column:
    """Return whether an update took longer than `MAX_ON_TIME_DELAY` to arrive."""
    return delay_seconds() > int(MAX_ON_TIME_DELAY.total_seconds())


def deduplicate_updates(updates: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per `update_id` with only `columns`. Assumes duplicates are exact copies."""
    return updates.select("update_id", *columns).distinct()


def deciding_updates(updates: DataFrame) -> DataFrame:
    """Return each customer's latest update, cleansed, with its id as `last_update_id`."""
    latest = get_latest_per_key(
        updates.drop("received_at"), CUSTOMER_KEY_COLUMNS, UPDATE_ORDER
    )
    return cleanse_identity(latest).withColumnRenamed("update_id", "last_update_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each watchlist entry's latest change, with its id as `last_change_id`."""
    latest = get_latest_per_key(changes, ["entry_no"], LIST_CHANGE_ORDER)
    return latest.withColumnRenamed("change_id", "last_change_id")


def with_record_count(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's record count to each update as `copies`, or 1 for a new customer.

    Persisting this count means a customer closed in one merge and reopened in a later one gets the
    same number of records as if both updates had arrived in the same batch.
    """
    counts = customers.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        count("*").alias(COPIES_COLUMN)
    )
    return lookup(
        updates, counts.filter(col(COPIES_COLUMN) > 1), CUSTOMER_KEY_COLUMNS
    ).fillna(1, [COPIES_COLUMN])


def merge_customers(customers: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Merge the output of `deciding_updates` into the customer records, setting `last_update_id`.

    Updates are applied unconditionally. `MergedTable` is responsible for filtering out stale ones.
    """
    # Materializing gives Spark the updates' size, so a small batch avoids shuffling the records.
    latest_updates = materialize(latest_updates, "deciding-updates")
    return _apply_changes(
        customers, latest_updates, CUSTOMER_KEY_COLUMNS, is_closure(), "last_update_id"
    )


def merge_watchlist(watchlist: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the output of `get_latest_changes` into the watchlist, setting `last_change_id`."""
    return _apply_changes(
        watchlist, latest_changes, ["entry_no"], is_delisting(), "last_change_id"
    )


def _apply_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    is_delete: Column,
    change_id_col: str,
) -> DataFrame:
    """Update or delete all rows of each matched key, and insert one row (or `copies`) per new key.

    A full outer join would do this in one step, but Spark cannot split its skewed partitions.
    """
    if change_id_col not in target.columns:
        target = target.withColumn(change_id_col, lit(None).cast("bigint"))
    columns = target.columns
    value_cols = [column for column in columns if column not in keys]
    change = col("change")
    changes = source.select(
        *keys, struct(*value_cols, is_delete.alias("deletes")).alias("change")
    )
    merged_values = {name: nvl2(change, change[name], col(name)) for name in value_cols}
    retained = lookup(target, changes, keys).filter(
        change.isNull() | ~change["deletes"]
    )
    matched_keys = lookup(target.select(*keys), source, keys, "left_semi").distinct()
    inserts = source.filter(~is_delete).join(matched_keys, list(keys), "left_anti")
    if COPIES_COLUMN in inserts.columns:
        inserts = inserts.withColumn(
            COPIES_COLUMN, explode(sequence(lit(1), COPIES_COLUMN))
        )
    return union_all(
        [retained.withColumns(merged_values).select(columns), inserts.select(columns)]
    )


def build_identity_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's identity, one numbered version per change."""
    state_cols = ["is_closed", *IDENTITY_COLUMNS]
    states = deduplicate_updates(
        cleanse_identity(updates),
        *CUSTOMER_KEY_COLUMNS,
        "changed_at",
        is_closure().alias("is_closed"),
        *(when(~is_closure(), col(field)).alias(field) for field in IDENTITY_COLUMNS),
    )
    window = SlicedWindow(CUSTOMER_KEY_COLUMNS, UPDATE_ORDER)
    lagged = window.with_previous(window.slice(states), state_cols, "previous")
    has_changed = ~equal_null(struct(*state_cols), "previous")
    versions = checkpoint(lagged.filter(has_changed).drop("previous"))
    numbered = window.with_running_total(versions, lit(1), "version_no")
    return window.with_next(numbered, ["changed_at"], "next").select(
        *CUSTOMER_KEY_COLUMNS,
        col("version_no").cast("int"),
        *state_cols,
        col("update_id").alias("first_update_id"),
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
    )


def build_watchlist_history(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each entry, with the `list_change_id` that created it.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). Null is unbounded.
    """
    window = SlicedWindow(["entry_no"], LIST_CHANGE_ORDER)
    initial_versions = watchlist.select(*ENTRY_COLUMNS, lit("ADD").alias("change_type"))
    versions = window.slice(
        initial_versions.unionByName(changes.distinct(), allowMissingColumns=True)
    )
    return (
        window.with_next(versions, ["published_at"], "next")
        .filter(~is_delisting())
        .select(
            *ENTRY_COLUMNS,
            col("change_id").alias("list_change_id"),
            col("published_at").alias("valid_from"),
            col("next.published_at").alias("valid_to"),
        )
    )
