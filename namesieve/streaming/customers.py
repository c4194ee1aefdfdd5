"""Streaming jobs that process customer updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS, IDENTITY_COLUMNS
from namesieve.functions.text import is_filled
from namesieve.operators.ingest import RECORD_COLUMNS, cleanse_identity
from namesieve.operators.keyed import get_latest_per_key, lookup, union_all, total
from namesieve.operators.ordering import SlicedWindow
from namesieve.operators.reconcile import with_screening_status, percentage
from namesieve.operators.screening import Screener
from namesieve.operators.updates import UPDATE_ORDER, is_closure, is_late
from namesieve.session import run_concurrently
from namesieve.streaming.job import StreamJob

CLOSED = "CLOSED"


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["update_id"])


class UpdateScreening(StreamJob):
    """Screens deduplicated updates, excluding closures, and appends the results to `screened`."""

    def __init__(self, spark: SparkSession, folder: str, screener: Screener):
        super().__init__(spark, folder)
        self._screener = screener
        self._screened = self.table("screened")

    def transform(self, stream: DataFrame) -> DataFrame:
        records = cleanse_identity(stream.filter(~is_closure()))
        return _deduplicate_updates(
            records.select("update_id", "changed_at", *RECORD_COLUMNS)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        screened = with_screening_status(
            self._screener.screen(batch), self._screener.rules.threshold
        )
        self._screened.write(batch_id, screened)

    def result(self) -> DataFrame:
        return self._screened.read().drop("batch_id")


class DailyHits(StreamJob):
    """Maintains the `totals` table of screened update and hit counts by source and change date.

    Distinct customer counts are not additive, so `tallies` stores each batch's counts per hit
    customer. Totals for the dates affected by a batch are recomputed from these partial counts.
    """

    _DAY = ("change_date", "source_system")

    def __init__(self, spark: SparkSession, folder: str, screener: Screener):
        super().__init__(spark, folder)
        self._screener = screener
        self._tallies = self.table("tallies")
        self._totals = self.upsert_table("totals", self._DAY)

    def transform(self, stream: DataFrame) -> DataFrame:
        change_date = to_date("changed_at").alias("change_date")
        records = stream.filter(~is_closure()).select(
            "update_id", change_date, *RECORD_COLUMNS
        )
        return _deduplicate_updates(records)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        hit_customer = when(isnotnull("match"), col("customer_id")).alias(
            "hit_customer"
        )
        batch_counts = (
            self._screener.match(batch).groupBy(*self._DAY, hit_customer).count()
        )
        affected_keys = self._tallies.write(batch_id, batch_counts).select(*self._DAY)
        # Filter on the earliest affected date so the scan can skip files from older batches.
        min_date = affected_keys.select(F.min("change_date")).scalar()
        recent_counts = self._tallies.read().filter(col("change_date") >= min_date)
        totals = (
            lookup(recent_counts, affected_keys.distinct(), self._DAY, "left_semi")
            .groupBy(*self._DAY)
            .agg(
                total("count").alias("screened"),
                total(when(isnotnull("hit_customer"), col("count"))).alias("hits"),
                count_distinct("hit_customer").alias("hit_customers"),
            )
        )
        self._totals.write(
            batch_id, totals.withColumn("hit_pct", percentage("hits", "screened"))
        )

    def result(self) -> DataFrame:
        return self._totals.latest()


class CustomerStatus(StreamJob):
    """Maintains the `status` table with each customer's current identity and screening status.

    The state holds each customer's latest update by event time, so an out-of-order update cannot
    overwrite a newer one or reopen a closed customer. Each batch upserts only its own customers.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, screener: Screener):
        super().__init__(spark, folder)
        self._screener = screener
        self._status = self.upsert_table("status", CUSTOMER_KEY_COLUMNS)

    def transform(self, stream: DataFrame) -> DataFrame:
        updates = stream.select(
            *CUSTOMER_KEY_COLUMNS, *UPDATE_ORDER, "change_type", *IDENTITY_COLUMNS
        )
        return cleanse_identity(
            get_latest_per_key(updates, CUSTOMER_KEY_COLUMNS, UPDATE_ORDER)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        screened = with_screening_status(
            self._screener.screen(batch), self._screener.rules.threshold
        )
        status = when(is_closure(), CLOSED).otherwise(col("screening_status"))
        open_only_columns = (*IDENTITY_COLUMNS, "matched_entity_id", "match_score")
        current_status = screened.select(
            *CUSTOMER_KEY_COLUMNS,
            col("update_id").alias("last_update_id"),
            "changed_at",
            status.alias("screening_status"),
            *(
                when(~is_closure(), col(column)).alias(column)
                for column in open_only_columns
            ),
        )
        self._status.write(batch_id, current_status)

    def result(self) -> DataFrame:
        return self._status.latest()


class StatusChanges(StreamJob):
    """Maintains the `events` table of updates that change a customer's matched entity.

    A late update is inserted into the customer's timeline in event-time order, which can add,
    change or retract the next update's event. A row with a null transition is a tombstone.

    `last` stores each customer's latest entity. `history` stores the current and previous entity
    for every update, so a batch only needs to read it from its earliest change date onwards.
    """

    _UPDATE = (*CUSTOMER_KEY_COLUMNS, *UPDATE_ORDER, "entity_id")

    def __init__(self, spark: SparkSession, folder: str, screener: Screener):
        super().__init__(spark, folder)
        self._screener = screener
        self._history = self.table("history")
        self._last = self.upsert_table("last", CUSTOMER_KEY_COLUMNS)
        self._events = self.upsert_table("events", ["update_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_updates(
            stream.select(
                *CUSTOMER_KEY_COLUMNS, *UPDATE_ORDER, "change_type", *IDENTITY_COLUMNS
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        entity_id = when(~is_closure(), col("match.entity_id"))
        matched = self._screener.match(batch).withColumn("entity_id", entity_id)
        updates = self.scratch.hold(matched.select(*self._UPDATE), "arrived")
        updates = updates.withColumn(
            "held", lit(None).cast("struct<previous_entity_id: string>")
        )
        if batch_id:
            updates = updates.unionByName(
                self._surroundings(updates, batch_id), allowMissingColumns=True
            )

        window = SlicedWindow(CUSTOMER_KEY_COLUMNS, UPDATE_ORDER)
        timelines = window.slice(updates, partial(self.scratch.hold, name="timelines"))
        previous_entity = col("previous.entity_id")
        stored = col("held")
        revised = (
            window.with_previous(timelines, ["entity_id"], "previous")
            .filter(isnotnull("update_id"))
            .filter(
                stored.isNull()
                | ~stored["previous_entity_id"].eqNullSafe(previous_entity)
            )
            .select(
                *self._UPDATE,
                previous_entity.alias("previous_entity_id"),
                stored.isNotNull().alias("is_revision"),
                to_date("changed_at").alias("change_date"),
            )
        )
        revised = self._history.write(batch_id, revised)
        latest = get_latest_per_key(
            timelines.select(*self._UPDATE), CUSTOMER_KEY_COLUMNS, UPDATE_ORDER
        )
        writes = [
            lambda: self._last.write(
                batch_id, latest.select(*CUSTOMER_KEY_COLUMNS, "entity_id")
            ),
            lambda: self._events.write(batch_id, _build_status_events(revised)),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self._events.latest().filter(isnotnull("transition"))

    def _surroundings(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return each batch customer's stored updates that follow their earliest incoming update,
        plus a seed row with their prior entity. Its ordering columns are null, so it sorts first.
        """
        sort_key = struct(*UPDATE_ORDER)
        min_date = F.min(to_date("changed_at"))
        earliest = incoming.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
            F.min(sort_key).alias("earliest")
        )
        is_recent = col("change_date") >= lit(incoming.select(min_date).first()[0])
        recent = self._history.read().filter(is_recent & (col("batch_id") < batch_id))
        later_updates = lookup(recent, earliest, CUSTOMER_KEY_COLUMNS, "inner").filter(
            sort_key > col("earliest")
        )
        later_updates = self.scratch.hold(
            get_latest_per_key(later_updates, ["update_id"], ["batch_id"]), "later"
        )

        prior_entity = min_by("previous_entity_id", sort_key).alias("entity_id")
        out_of_order_seeds = later_updates.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
            prior_entity
        )
        in_order_customers = lookup(
            earliest, out_of_order_seeds, CUSTOMER_KEY_COLUMNS, "left_anti"
        )
        in_order_seeds = self._last.before(batch_id, in_order_customers)
        stored = later_updates.select(
            *self._UPDATE, struct("previous_entity_id").alias("held")
        )
        return stored.unionByName(
            union_all([out_of_order_seeds, in_order_seeds]), allowMissingColumns=True
        )


def _build_status_events(revised: DataFrame) -> DataFrame:
    old_entity = col("previous_entity_id")
    new_entity = col("entity_id")
    transition = (
        when(old_entity.eqNullSafe(new_entity), None)
        .when(old_entity.isNull(), "new_hit")
        .when(new_entity.isNull(), "cleared")
        .otherwise("other_entity")
    )
    return revised.filter(transition.isNotNull() | col("is_revision")).select(
        "update_id",
        *CUSTOMER_KEY_COLUMNS,
        "changed_at",
        transition.alias("transition"),
        old_entity,
        new_entity,
    )


class QualityMonitor(StreamJob):
    """Tracks volume, duplicates, lateness and completeness by arrival time in the `windows` table."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self._window = F.window("received_at", length, slide)
        self._windows = self.upsert_table("windows", ["window_start", "source_system"])

    def transform(self, stream: DataFrame) -> DataFrame:
        is_complete = is_closure() | least(*map(is_filled, IDENTITY_COLUMNS))
        messages = stream.select("received_at", "source_system")
        updates = _deduplicate_updates(
            stream.select(
                *messages.columns,
                "update_id",
                is_late().alias("is_late"),
                is_complete.alias("is_complete"),
            )
        )
        # The union has one row per message (null update_id) and one per distinct update (with its ID).
        return (
            updates.unionByName(messages, allowMissingColumns=True)
            .groupBy(self._window, "source_system")
            .agg(
                count_if(isnull("update_id")).alias("messages"),
                count("update_id").alias("updates"),
                count_if("is_late").alias("late_updates"),
                count_if(~col("is_complete")).alias("incomplete_updates"),
            )
            .select(col("window.start").alias("window_start"), "*")
            .drop("window")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._windows.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self._windows.latest()
