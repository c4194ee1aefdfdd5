"""Streaming job that raises alerts on watchlist changes."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.keys import CUSTOMER_KEY_COLUMNS, MATCH_KEYS
from namesieve.operators.keyed import lookup
from namesieve.operators.screening import Screener, with_match_keys
from namesieve.operators.updates import ENTRY_COLUMNS, is_delisting
from namesieve.rules import STANDARD_RULES, MatchRules
from namesieve.sources.tables import repartition_small_table
from namesieve.streaming.job import StreamJob


class WatchlistAlerts(StreamJob):
    """Screens all customers against each new or amended entry and appends to the `alerts` table.

    Customer match keys are computed once at startup. Each batch's entries are stored in `entries`
    and used as a standalone watchlist. Only distinct identities are screened against it, and hits
    are then joined back to customers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        rules: MatchRules = STANDARD_RULES,
    ):
        super().__init__(spark, folder)
        record_counts = (
            with_match_keys(customers)
            .groupBy(*MATCH_KEYS, *CUSTOMER_KEY_COLUMNS)
            .count()
        )
        self._holders = self.scratch.hold(record_counts, "holders")
        identities = self._holders.select(*MATCH_KEYS).distinct()
        self._identities = repartition_small_table(
            self.scratch.hold(identities, "identities")
        )
        self._rules = rules
        self._entries = self.table("entries")
        self._alerts = self.table("alerts")

    def transform(self, stream: DataFrame) -> DataFrame:
        entries = stream.filter(~is_delisting()).select("change_id", *ENTRY_COLUMNS)
        return entries.dropDuplicates(["change_id"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with closing(
            Screener(self._entries.write(batch_id, batch), self._rules)
        ) as screener:
            pairs = screener.pairs_of_keyed(self._identities)
            matches = pairs.select(
                *MATCH_KEYS, "pair.change_id", "pair.entity_id", "pair.pair_score"
            )
            hits = self.scratch.hold(matches, "hits")
        alerts = (
            lookup(self._holders, hits, MATCH_KEYS, "inner")
            .groupBy("change_id", *CUSTOMER_KEY_COLUMNS, "entity_id")
            .agg(
                F.sum("count").alias("record_count"),
                F.max("pair_score").alias("best_score"),
            )
        )
        self._alerts.write(batch_id, alerts)

    def result(self) -> DataFrame:
        return self._alerts.read().drop("batch_id")
