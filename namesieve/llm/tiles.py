"""Process arbitrarily large groups by splitting them into tiles that bound the work per task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from namesieve.llm.arrays import iter_bounded_slices, concat_ranges, segment_sums
from namesieve.llm.workers import frugal

_PAIRS_PER_BLOCK = 2**15


def assign_tiles(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Assign each group's members to bounded tiles so that every pair is generated exactly once.

    The `slices` column gives the group's number of hash buckets. Each bucket gets a `tile` whose
    members all have `side` 0 and are paired with each other. Each pair of buckets gets a tile that
    pairs `side` 0 with `side` 1. Rows of a single-bucket group are not replicated.
    """
    bucket = pmod(xxhash64(member_col), col("slices"))
    other_bucket = col("other_slice")
    tile = struct(
        col(group_col).alias("group"),
        least(bucket, other_bucket).alias("low"),
        greatest(bucket, other_bucket).alias("high"),
    )
    return (
        df.withColumn("other_slice", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns({"tile": tile, "side": (bucket > other_bucket).cast("tinyint")})
        .drop("other_slice", "slices", group_col)
    )


def iter_tile_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs in small blocks. Each tile must be complete and sorted by `side`."""
    sizes = np.diff(offsets)
    row_indices = np.arange(len(batch))
    side = batch["side"].to_numpy()
    tile_ends = np.repeat(offsets[1:], sizes)
    is_diagonal = (
        batch["tile"].field("low").to_numpy() == batch["tile"].field("high").to_numpy()
    )
    cross_counts = np.repeat(segment_sums(side, offsets), sizes) * (side == 0)
    pair_counts = np.where(is_diagonal, tile_ends - row_indices - 1, cross_counts)
    for rows in iter_bounded_slices(pair_counts, _PAIRS_PER_BLOCK, len(batch)):
        counts = pair_counts[rows]
        yield np.repeat(row_indices[rows], counts), concat_ranges(
            tile_ends[rows] - counts, counts
        )


def map_groups(
    df: DataFrame,
    key_col: str,
    order_by: Iterable[Column | str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function to groups of bounded size, batching many groups into each call.

    `func` receives complete groups, each sorted by `order_by`, and their boundary offsets. This is
    far cheaper than `applyInArrow` for millions of tiny groups. `key_col` is a struct of integers.
    """

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_changes = [
            np.diff(field.to_numpy()) != 0 for field in batch[key_col].flatten()
        ]
        return np.flatnonzero(np.r_[True, np.any(key_changes, axis=0), True])

    @frugal
    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = find_group_offsets(batch)[:-1]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from func(batch, find_group_offsets(batch))

    partition_cols = [col(key_col)[name] for name in df.schema[key_col].dataType.names]
    sorted_df = df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, *order_by
    )
    return sorted_df.mapInArrow(process_groups, schema)
