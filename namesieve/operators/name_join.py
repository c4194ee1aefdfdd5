"""Similarity joins between large sets of names, by shuffling on keys that similar names share.

The best join key depends on the minimum score, `floor`. At or above `STRICT_MIN_SCORE`, unedited
segments of a name are long enough to be selective. Below that they are two or three letters, which
most names share, and only the length is a safe key.

A name has many segments or bands, so it is not shuffled once per key. It is sent to the cells
(salted groups of bounded size) of its block, and its keys are generated there. A block is shuffled
by key only if it would need more cells per name than a name has keys, which bounds replication too.

Names that share a non-skewed length or block are equi-joined, and a letter-count filter drops most
pairs before scoring. A skewed key is never joined: it is salted into cells of bounded size, and
each cell is searched through an index. Neither path loses a match.

Each join returns `name`, `other_name` and `name_score`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from namesieve.functions import join_keys
from namesieve.functions.key_index import (
    KeyIndex,
    KeyGenerator,
    band_scheme,
    piece_scheme,
)
from namesieve.functions.lcs import NameIndex, EncodedNames
from namesieve.functions.scoring import prevent_pushdown, name_score
from namesieve.operators.keyed import lookup
from namesieve.rules import MAX_SCORE
from namesieve.sources.storage import checkpoint, materialize

STRICT_MIN_SCORE = 90

_NAMES_PER_SEARCH = 5_000


@dataclass(frozen=True)
class SkewLimits:
    """A key is skewed with more than `partners` names on both sides, or `cell_size` on either."""

    partners: int = 256
    cell_size: int = 20_000

    @property
    def indexed(self) -> int:
        """The number of names a cell may index by key. The index avoids most comparisons."""
        return 5 * self.cell_size

    @property
    def probing(self) -> int:
        """The number of probe-side names per indexed cell."""
        return 20 * self.cell_size


DEFAULT_SKEW_LIMITS = SkewLimits()


class _JoinKeyStrategy(NamedTuple):
    """How to generate one type of join key on each side, count it per left name, and index it.

    `scheme` configures each cell's index from the value of the column named by `setting`.
    """

    left: Callable[[DataFrame], DataFrame]
    right: Callable[[DataFrame], DataFrame]
    per_name: Column
    scheme: Callable[[int], tuple[KeyGenerator, KeyGenerator]]
    setting: str


def join_on_segments(
    left: DataFrame,
    right: DataFrame,
    limits: SkewLimits = DEFAULT_SKEW_LIMITS,
    margin: int | None = None,
) -> DataFrame:
    """Return every pair of names that share a `block` and score at least that block's `floor`.

    Both sides have the columns `block`, `floor` and `name`. `left` should be the larger: it gets
    a few keys per name, `right` several dozen. `margin` works as in `join_on_bands`.
    """
    num_segments = join_keys.segment_count(F.length("name"), col("floor"))
    strategy = _JoinKeyStrategy(
        _explode_segments,
        _explode_probes,
        greatest(num_segments, lit(1)),
        piece_scheme,
        "floor",
    )
    pairs = _find_pairs_in_cells(left, right, strategy, limits, margin)
    return (
        pairs.select("name", "other_name", "name_score").distinct()
        if margin is None
        else pairs
    )


def join_on_bands(
    left: DataFrame,
    right: DataFrame,
    limits: SkewLimits = DEFAULT_SKEW_LIMITS,
    margin: int | None = None,
) -> DataFrame:
    """Return, per `block`, all exact matches and most other pairs that score at least `floor`.

    Both sides have the columns `block`, `floor`, `banding` and `name`. The pairs keep their block.

    With a `margin`, the rows of `left` must be distinct and keep their extra columns, and `right`
    needs an `entry_no`. Pairs may then be duplicated. A pair may be omitted if it scores more than
    `margin` below its row's best in the block, or if an earlier entry there has the same score.
    """
    num_bands = lit([bands for bands, _ in join_keys.LSH_BAND_CONFIGS])[col("banding")]
    strategy = _JoinKeyStrategy(
        _explode_bands, _explode_bands, num_bands, band_scheme, "banding"
    )
    pairs = _find_pairs_in_cells(left, right, strategy, limits, margin)
    return pairs.distinct() if margin is None else pairs


def join_on_length(
    left: DataFrame,
    right: DataFrame,
    floor: int,
    margin: int = MAX_SCORE,
    limits: SkewLimits = DEFAULT_SKEW_LIMITS,
) -> DataFrame:
    """Return every pair of `name`s that scores at least `floor`, however low the threshold.

    Pairs that score more than `margin` below the best match of their left name may be omitted.
    """
    left, right = (
        _prepare_distinct_names(side, floor=lit(floor)) for side in (left, right)
    )
    return _find_pairs_by_key(
        _explode_candidate_length_keys(left),
        _with_length_key(right),
        limits,
        margin=margin,
    )


def self_join_within_blocks(
    names: DataFrame, floor: int, limits: SkewLimits = DEFAULT_SKEW_LIMITS
) -> DataFrame:
    """Return each pair in a `block` that scores at least `floor` once, with `name` < `other_name`.

    `names` has one row per `block` and `name`, and is read twice. All its columns are passed
    through, those of the matched name as `other_<column>`.
    """
    passthrough_columns = names.drop("block").columns
    block_sizes = (
        names.groupBy("block").agg(count("*").alias("size")).where(col("size") > 1)
    )
    members = checkpoint(
        _with_name_stats(lookup(names, block_sizes, ["block"], "inner"))
    )
    members = members.withColumn("floor", lit(floor))

    # Most blocks are small enough to join directly. Only the large ones are split by length.
    is_small = col("size") <= limits.partners
    small_blocks = members.where(is_small)
    large_blocks = members.where(~is_small)
    pairs = _join_and_score(small_blocks, small_blocks, ["block"]).select(
        _pair_columns(["block"], passthrough_columns)
    )
    if not large_blocks.isEmpty():
        left = _explode_candidate_length_keys(large_blocks).where(
            col("key") >= join_keys.length_class("length")
        )
        right = _with_length_key(large_blocks)
        pairs = pairs.union(
            _find_pairs_by_key(left, right, limits, ["block"], passthrough_columns)
        )
    unique_pairs = pairs.where(
        "(length(name), name) < (length(other_name), other_name)"
    )
    return _normalize_pair_order(unique_pairs, passthrough_columns)


def _normalize_pair_order(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_ordered = col("name") < col("other_name")
    column_pairs = [(column, f"other_{column}") for column in columns]
    swaps = column_pairs + [(right, left) for left, right in column_pairs]
    return pairs.withColumns(
        {a: when(is_ordered, col(a)).otherwise(col(b)) for a, b in swaps}
    )


def _with_name_stats(names: DataFrame) -> DataFrame:
    counts = join_keys.letter_counts("name")
    return names.withColumns(
        {"length": F.length("name"), "letters_0": counts[0], "letters_1": counts[1]}
    )


def _prepare_distinct_names(names: DataFrame, **columns: Column) -> DataFrame:
    return checkpoint(_with_name_stats(names.distinct()).withColumns(columns))


def _explode_range(upper_bound: Column) -> Column:
    return explode(sequence(lit(0), greatest(upper_bound, lit(0))))


def _explode_segments(names: DataFrame) -> DataFrame:
    """Return one row per segment of each name."""
    name = col("name")
    length = F.length("name")
    num_segments = col("pieces")
    return (
        names.withColumn("pieces", join_keys.segment_count(length, col("floor")))
        .withColumn("piece", _explode_range(num_segments - 1))
        .withColumn(
            "key",
            join_keys.segment_key(name, length, num_segments, col("piece"), lit(0)),
        )
    )


def _explode_probes(names: DataFrame) -> DataFrame:
    """Return one row per position where a name may contain an unedited segment of a match.

    Every match has an unedited segment preceded by exactly as many edits as segments. The numbers
    of deletions and insertions before a segment therefore determine both its index and its shift.
    """
    name = col("name")
    length = F.length("name")
    floor = col("floor")
    other_length = col("partner")
    num_segments = col("pieces")
    deletions = col("dropped")
    insertions = col("added")
    min_lcs = join_keys.min_lcs_length(length, other_length, floor)
    key = join_keys.segment_key(
        name, other_length, num_segments, deletions + insertions, insertions - deletions
    )
    return (
        names.withColumn("partner", explode(join_keys.candidate_lengths(length, floor)))
        .withColumn("pieces", join_keys.segment_count(other_length, floor))
        .withColumn(
            "dropped", _explode_range(when(num_segments > 0, other_length - min_lcs))
        )
        .withColumn("added", _explode_range(when(num_segments > 0, length - min_lcs)))
        .withColumn("key", key)
    )


def _explode_bands(names: DataFrame) -> DataFrame:
    """Return one row per LSH band of each name."""
    return names.withColumn("key", explode(join_keys.band_keys("name", "banding")))


def _with_length_key(names: DataFrame) -> DataFrame:
    return names.withColumn("key", join_keys.length_class("length"))


def _explode_candidate_length_keys(names: DataFrame) -> DataFrame:
    buckets = join_keys.candidate_length_buckets(col("length"), col("floor"))
    return names.withColumn("key", explode(buckets))


def _pair_columns(
    block_columns: Sequence[str], passthrough_columns: Sequence[str]
) -> list[str]:
    return [
        *block_columns,
        *passthrough_columns,
        *(f"other_{name}" for name in passthrough_columns),
        "name_score",
    ]


def _find_pairs_in_cells(
    left: DataFrame,
    right: DataFrame,
    strategy: _JoinKeyStrategy,
    limits: SkewLimits,
    margin: int | None,
) -> DataFrame:
    """Return pairs that share a block and key and score at least `floor`, once per shared cell."""
    setting_columns = sorted({"floor", strategy.setting})
    if margin is None:
        left = materialize(left.distinct(), "names")
        right = right.distinct()
    else:
        right = right.groupBy("block", "name", *setting_columns).agg(
            F.min("entry_no").alias("entry_no")
        )
    passthrough = left.drop("floor", "banding")
    left = left.select(*passthrough.columns, *setting_columns)
    right = materialize(right, "listed-names")
    combined = _assign_groups(left, right, strategy, limits)
    keys = ["group", *setting_columns]
    salt_grids = combined.groupBy(keys).agg(
        ceil(count_if("is_left") / limits.probing).alias("rows"),
        ceil(count_if(~col("is_left")) / limits.indexed).alias("columns"),
    )
    # Each group covers thousands of right-side names, so this table is small enough to broadcast.
    combined = combined.join(broadcast(materialize(salt_grids, "grids")), keys)
    columns = passthrough.columns
    scheme = strategy.scheme
    setting = strategy.setting

    def search_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches).combine_chunks()
        left_rows = cell.select(columns).filter(cell["is_left"])
        right_rows = cell.filter(pc.invert(cell["is_left"]))
        right_rows = right_rows if margin is None else right_rows.sort_by("entry_no")
        index = KeyIndex(
            *_extract_names_and_block_hashes(right_rows),
            *scheme(cell[setting][0].as_py()),
        )
        right_names = right_rows["name"].combine_chunks()
        for probes in left_rows.to_batches(_NAMES_PER_SEARCH):
            matches = index.search(
                *_extract_names_and_block_hashes(probes), cell["floor"][0].as_py()
            )
            left_indices, right_indices, scores = (
                matches if margin is None else _select_top_matches(matches, margin)
            )
            pairs = probes.take(left_indices).append_column(
                "other_name", right_names.take(right_indices)
            )
            yield pairs.append_column("name_score", pa.array(scores, pa.int32()))

    schema = (
        StructType([*passthrough.schema])
        .add("other_name", "string")
        .add("name_score", "integer")
    )
    return _group_by_salted_key(combined, keys, columns).applyInArrow(
        search_cell, schema
    )


def _assign_groups(
    left: DataFrame, right: DataFrame, strategy: _JoinKeyStrategy, limits: SkewLimits
) -> DataFrame:
    """Union both sides, adding `is_left` and a hash bucket `group`. Skewed blocks split by key."""
    is_skewed = count("*") > avg(strategy.per_name) * limits.indexed
    skewed_blocks = (
        right.groupBy("block").agg(is_skewed.alias("is_crowded")).where("is_crowded")
    )
    skewed_blocks = broadcast(
        materialize(skewed_blocks.select("block"), "crowded-blocks")
    )
    has_skew = not skewed_blocks.isEmpty()

    def prepare_side(names: DataFrame, with_keys: Callable, is_left: bool) -> DataFrame:
        names = names.dropna(subset="name").withColumn("is_left", lit(is_left))
        unsplit = names.withColumn("key", lit(0).cast("long"))
        if not has_skew:
            return unsplit
        split_by_key = with_keys(
            lookup(names, skewed_blocks, ["block"], "left_semi")
        ).select(unsplit.columns)
        return lookup(unsplit, skewed_blocks, ["block"], "left_anti").unionByName(
            split_by_key
        )

    left = prepare_side(left, strategy.left, True)
    right = prepare_side(right, strategy.right, False)
    group = pmod(xxhash64("block", "key"), lit(right.count() // limits.cell_size + 1))
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("group", group)
        .drop("key")
    )


def _extract_names_and_block_hashes(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[EncodedNames, np.ndarray]:
    blocks = rows["block"].to_numpy(zero_copy_only=False)
    return EncodedNames(rows["name"].to_pylist()), pd.util.hash_array(blocks)


def _select_top_matches(matches: np.ndarray, margin: int) -> np.ndarray:
    """Keep each left row's first match per score, for scores within `margin` of its best.

    `matches` stacks the left indices, right indices and scores.
    """
    left_indices, _, scores = matches = matches[
        :, np.lexsort((matches[1], -matches[2], matches[0]))
    ]
    is_first = (np.diff(left_indices, prepend=-1) != 0) | (
        np.diff(scores, prepend=-1) != 0
    )
    return matches[
        :,
        is_first
        & (scores >= scores[np.searchsorted(left_indices, left_indices)] - margin),
    ]


def _find_pairs_by_key(
    left: DataFrame,
    right: DataFrame,
    limits: SkewLimits,
    block_columns: Sequence[str] = (),
    passthrough_columns: Sequence[str] = ("name",),
    margin: int = MAX_SCORE,
) -> DataFrame:
    """Return the pairs that score at least their `floor`, once per shared `key`.

    Both sides need the columns added by `_with_name_stats`.
    """
    keys = ["key", *block_columns]
    columns = _pair_columns(block_columns, passthrough_columns)
    combined = left.select(
        *keys, *passthrough_columns, "floor", lit(True).alias("is_left")
    ).unionByName(
        right.select(*keys, *passthrough_columns, "floor", lit(False).alias("is_left"))
    )
    salt_grids = materialize(_compute_salt_grids(combined, keys, limits), "heavy-keys")
    if salt_grids.isEmpty():
        return _join_and_score(left, right, keys).select(columns)
    non_skewed = [lookup(side, salt_grids, keys, "left_anti") for side in (left, right)]
    pairs = _join_and_score(*non_skewed, keys).select(columns)
    return pairs.union(
        _search_skewed_keys(
            lookup(combined, salt_grids, keys, "inner"), keys, pairs.schema, margin
        )
    )


def _join_and_score(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    length = col("length")
    other_length = col("other_length")
    floor = col("floor")
    letters = [col("letters_0"), col("letters_1")]
    other_letters = [col("other_letters_0"), col("other_letters_1")]
    max_lcs = least(
        length - join_keys.min_missing_letters(letters, other_letters),
        other_length - join_keys.min_missing_letters(other_letters, letters),
    )
    right = right.toDF(
        *(name if name in keys else f"other_{name}" for name in right.columns)
    )
    # Size estimates ignore the key fan-out, so force a sort-merge join to prevent a broadcast.
    return (
        left.join(right.hint("merge"), keys)
        .where(join_keys.can_reach_threshold(max_lcs, length, other_length, floor))
        .withColumn("name_score", prevent_pushdown(name_score("name", "other_name")))
        .where(col("name_score") >= floor)
    )


def _compute_salt_grids(
    combined: DataFrame, keys: list[str], limits: SkewLimits
) -> DataFrame:
    """Compute, per skewed key, the `rows` and `columns` of a salt grid that bounds cell size."""
    left_count = col("lefts")
    right_count = col("rights")
    min_count = least(left_count, right_count)
    max_count = greatest(left_count, right_count)
    return (
        combined.groupBy(*keys)
        .agg(
            count_if("is_left").alias("lefts"),
            count_if(~col("is_left")).alias("rights"),
        )
        .where((min_count > limits.partners) | (max_count > limits.cell_size))
        .select(
            *keys,
            ceil(left_count / limits.cell_size).alias("rows"),
            ceil(right_count / limits.cell_size).alias("columns"),
        )
    )


def _search_skewed_keys(
    skewed: DataFrame, keys: list[str], pair_schema: StructType, margin: int
) -> DataFrame:
    """Find the matching pairs in each cell of the skewed keys, using a letter index."""
    columns = pair_schema.names

    def search_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.concat_batches(list(batches))
        left = cell.filter(cell["is_left"])
        right = cell.filter(pc.invert(cell["is_left"]))
        index = NameIndex(right["name"].to_pylist())
        floor = pc.min(cell["floor"]).as_py()
        column_names = [
            *cell.column_names,
            *(f"other_{name}" for name in cell.column_names),
            "name_score",
        ]
        for offset in range(0, len(left), _NAMES_PER_SEARCH):
            probes = left.slice(offset, _NAMES_PER_SEARCH)
            left_indices, right_indices, scores = index.search(
                probes["name"].to_pylist(), floor, margin
            )
            pairs = [
                *probes.take(left_indices).columns,
                *right.take(right_indices).columns,
                scores,
            ]
            yield pa.record_batch(pairs, names=column_names).select(columns)

    return _group_by_salted_key(skewed, keys, ["name"]).applyInArrow(
        search_cell, pair_schema
    )


def _group_by_salted_key(
    names: DataFrame, keys: list[str], hash_columns: list[str]
) -> GroupedData:
    """Group by salt grid cell, replicating left names across a row and right names down a column.

    Every pair then appears in exactly one cell of its key's grid.
    """

    def explode_salts(count_column: str, use_hash: Column) -> Column:
        hashed_salt = array(pmod(xxhash64(*hash_columns), count_column))
        return explode(
            when(use_hash, hashed_salt).otherwise(
                sequence(lit(0), col(count_column) - 1)
            )
        )

    is_left = col("is_left")
    cell_keys = [*keys, "row", "column"]
    # Without an explicit count, AQE would coalesce partitions by size, which understates their cost.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        names.where(least("rows", "columns") > 0)
        .withColumns(
            {
                "row": explode_salts("rows", is_left),
                "column": explode_salts("columns", ~is_left),
            }
        )
        .drop("rows", "columns")
        .repartition(num_partitions, *cell_keys)
        .groupBy(*cell_keys)
    )
