"""Window functions for skewed keys, which may hold more rows than one task should sort.

A plain window sends all rows of a key to one task. Here the rows are first range-partitioned by
key and sort order into slices of about equal size, so a hot key spans many slices. Windows run
inside each slice, and a summary with one row per key and slice carries values across boundaries.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from namesieve.operators.keyed import lookup
from namesieve.sources.storage import checkpoint

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


class SlicedWindow:
    """A window partitioned by `keys` and sorted ascending by `order_by`.

    The sort order must be unique within each key. Pass the DataFrame through `slice` once. The
    other methods take that result, or any DataFrame derived from it by filtering and adding columns.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[Column | str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._in_slice = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order_by)
        self._over_slices = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)

    def slice(
        self, df: DataFrame, persist_fn: Callable[[DataFrame], DataFrame] = checkpoint
    ) -> DataFrame:
        """Range-partition and add slice ids. `persist_fn` pins the sampled bounds for later reads."""
        partitioned = df.repartitionByRange(*self._keys, *self._order)
        return persist_fn(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))

    def with_running_total(
        self, sliced: DataFrame, value: Column, name: str
    ) -> DataFrame:
        """Add the sum of `value` over the key's rows up to and including each row."""
        preceding_slices = self._over_slices.rowsBetween(Window.unboundedPreceding, -1)
        df = self._with_carried(
            sliced, F.sum(value), F.sum(_CARRY_COLUMN).over(preceding_slices)
        )
        running_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_total = F.sum(value).over(running_window) + coalesce(
            _CARRY_COLUMN, lit(0)
        )
        return df.withColumn(name, running_total).drop(_CARRY_COLUMN)

    def with_previous(
        self, sliced: DataFrame, columns: Sequence[str], name: str
    ) -> DataFrame:
        """Add a struct of `columns` from the key's previous row; null for its first row."""
        return self._with_neighbour(sliced, struct(*columns), name, max_by, lag)

    def with_next(
        self, sliced: DataFrame, columns: Sequence[str], name: str
    ) -> DataFrame:
        """Add a struct of `columns` from the key's next row; null for its last row."""
        return self._with_neighbour(sliced, struct(*columns), name, min_by, lead)

    def _with_neighbour(self, sliced, value, name, boundary_fn, offset_fn) -> DataFrame:
        boundary_value = boundary_fn(value, struct(*self._order))
        df = self._with_carried(
            sliced, boundary_value, offset_fn(_CARRY_COLUMN).over(self._over_slices)
        )
        neighbour = coalesce(offset_fn(value).over(self._in_slice), _CARRY_COLUMN)
        return df.withColumn(name, neighbour).drop(_CARRY_COLUMN)

    def _with_carried(
        self, sliced: DataFrame, slice_agg: Column, carry_expr: Column
    ) -> DataFrame:
        carry_values = (
            sliced.groupBy(_SLICE_COLUMN, *self._keys)
            .agg(slice_agg.alias(_CARRY_COLUMN))
            .withColumn(_CARRY_COLUMN, carry_expr)
            .filter(col(_CARRY_COLUMN).isNotNull())
        )
        # Only one key spans each boundary, so the broadcast has fewer rows than shuffle partitions.
        return lookup(sliced, broadcast(carry_values), [_SLICE_COLUMN, *self._keys])


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    *,
    is_sorted: bool = False
) -> DataFrame:
    """Add a global 1-based row number, using a parallel sort and an offset for each slice.

    Set `is_sorted` if the rows are already sorted by `order_by` within and across partitions.
    """
    id_columns = {
        _SLICE_COLUMN: spark_partition_id(),
        name: monotonically_increasing_id(),
    }
    with_ids = checkpoint(
        (df if is_sorted else df.orderBy(*order_by)).withColumns(id_columns)
    )
    # There is one row per shuffle partition, and the ids within each partition are consecutive.
    slice_stats = with_ids.groupBy(_SLICE_COLUMN).agg(
        count("*").alias("size"), F.min(name).alias("first")
    )
    slice_stats = slice_stats.toArrow().sort_by(_SLICE_COLUMN)
    sizes = slice_stats["size"].to_numpy()
    first_ids = slice_stats["first"].to_numpy()
    offsets = pa.table(
        {
            _SLICE_COLUMN: slice_stats[_SLICE_COLUMN],
            _CARRY_COLUMN: sizes.cumsum() - sizes - first_ids + 1,
        }
    )
    with_offsets = with_ids.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), _SLICE_COLUMN
    )
    return with_offsets.select(
        *df.columns, (col(name) + col(_CARRY_COLUMN)).alias(name)
    )
