"""Packing of tokenized pieces into training sequences with the sum-of-squares heuristic.

Open sequences are counted by gap (remaining capacity). Each piece is placed to minimize the sum of
the squared counts (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). This
keeps gaps of all sizes available, so most sequences end up exactly full. A new sequence is opened
only if no open one has room, since any gaps left at the end of the corpus are wasted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from namesieve.sources.storage import materialize

_GROUP_BITS = 32
_NEW_SEQUENCE_COST = 2**29
_MISSING_GAP_COST = 2**30


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_size: int = 50_000
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and a `length` up to capacity.

    Pieces are hash-partitioned into groups of about `group_size`, regardless of document or source.
    Each group streams through one packer, sorted by descending length and then id, so the result
    does not depend on input partitioning. Ties between placements go to the tightest fit.

    Every row is placed, including duplicates and rows with a null id. Empty input yields no
    sequences. Existing `sequence_id` and `offset` columns are replaced; others are preserved.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = max(1, -(-materialized.count() // group_size))
    group_id = pmod(xxhash64("doc_id", "piece", "length"), lit(num_groups))
    schema = (
        StructType(list(materialized.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, current_first_id = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            rows = zip(
                batch["sequence_id"].to_pylist(),
                batch["length"].to_pylist(),
                strict=True,
            )
            for row_idx, (first_id, length) in enumerate(rows):
                if first_id != current_first_id:
                    packer = SumOfSquaresPacker(capacity, first_id)
                    current_first_id = first_id
                placements[:, row_idx] = packer.place(length)
            packed = batch.drop_columns("sequence_id").append_column(
                "sequence_id", placements[0]
            )
            yield packed.append_column("offset", placements[1])

    # Until a piece is placed, `sequence_id` holds the first id in its group's id range.
    return (
        materialized.withColumn("sequence_id", shiftleft(group_id, _GROUP_BITS))
        .repartition(num_groups, "sequence_id")
        .sortWithinPartitions("sequence_id", desc("length"), "doc_id", "piece")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class SumOfSquaresPacker:
    """Bin packer that tracks one group's open sequences by remaining capacity."""

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity = capacity
        self._next_id = first_id
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence leaves or enters each gap size. Full
        # sequences are not counted, and opening a new one is the last resort.
        self._leaving = np.r_[
            np.full(capacity, _MISSING_GAP_COST), _NEW_SEQUENCE_COST
        ].astype(np.int32)
        self._entering = np.r_[0, np.ones(capacity)].astype(np.int32)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset within that sequence."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"A piece of {length} ids does not fit {self._capacity}.")
        cost_deltas = (
            self._leaving[length:] + self._entering[: self._capacity + 1 - length]
        )
        new_gap = int(cost_deltas.argmin())
        gap = new_gap + length
        if gap == self._capacity:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
        else:
            sequence_id = self._open[gap].pop()
            self._recount(gap)
        if new_gap:
            self._open[new_gap].append(sequence_id)
            self._recount(new_gap)
        return sequence_id, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._leaving[gap] = 1 - 2 * count if count else _MISSING_GAP_COST
        self._entering[gap] = 1 + 2 * count
