"""Idempotently merge change batches into a stored table, regardless of arrival order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nvl2, struct

from namesieve.operators.keyed import get_latest_per_key, union_all
from namesieve.sources.storage import materialize
from namesieve.sources.tables import BatchTable, TableStore


class MergedTable:
    """A `TableStore` table that tracks the latest merged change for each key.

    These changes, including delete tombstones, are stored alongside each table version, so a
    late-arriving change cannot overwrite newer data or restore a deleted row. They are written
    before the version is committed, so an interrupted merge leaves both in their previous state.
    """

    def __init__(
        self, store: TableStore, name: str, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._store, self._name = store, name
        self._keys = list(keys)
        self._order = list(order_by)
        self._merged = BatchTable(store.spark, f"{store.folder}/{name}_changes")

    def open(self, load_initial_rows: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, calling `load_initial_rows` to create it only if missing."""
        try:
            return self._store.read(self._name)
        except FileNotFoundError:
            return self._store.replace(self._name, load_initial_rows())

    def merged_changes(self) -> DataFrame | None:
        """Return the latest merged change per key, or None before the first merge."""
        return self._merged.batch(self._store.version(self._name))

    def merge(
        self,
        changes: DataFrame,
        apply_changes: Callable[[DataFrame], DataFrame],
        fixed: Sequence[str] = (),
    ) -> DataFrame:
        """Pass the latest change per key to `apply_changes` and store the resulting table.

        Changes no newer than the one already merged for their key are ignored. The `fixed` columns
        keep the values from the key's first merge.
        """
        latest = get_latest_per_key(changes, self._keys, self._order)
        previous = self.merged_changes()
        version = self._store.next_version(self._name)
        if previous is None:
            return self._store.replace(
                self._name, apply_changes(self._merged.write(version, latest))
            )

        existing = col("held")
        is_newer = struct(*self._order) > struct(
            *(f"held.{name}" for name in self._order)
        )
        latest = materialize(
            latest.join(
                previous.select(*self._keys, struct("*").alias("held")),
                self._keys,
                "left",
            )
            .filter(existing.isNull() | is_newer)
            .withColumns(
                {name: nvl2(existing, existing[name], col(name)) for name in fixed}
            )
            .drop("held"),
            "changes",
        )
        if latest.isEmpty():
            return self._store.read(self._name)
        self._merged.write(
            version, union_all([previous.join(latest, self._keys, "left_anti"), latest])
        )
        return self._store.replace(self._name, apply_changes(latest))
