"""Join keys for fuzzy name matching, and a cheap filter to prune dissimilar pairs.

The score threshold (`floor`) bounds how many characters of each name can fall outside the longest
common subsequence (LCS). If one name is split into more segments than there can be such characters,
at least one segment must appear unchanged in the other, at one of a few offsets (Li et al.,
"Pass-Join", VLDB 2011). Joining on segments therefore finds every pair that meets the threshold.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bitwise_not,
    ceil,
    coalesce,
    greatest,
    least,
    lit,
    log,
    sequence,
    substring,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from namesieve.functions.lcs import CLASSES, EncodedNames
from namesieve.functions.text import as_column

# The number of segment positions to probe grows cubically with name length. Longer names are
# rare, so they are joined to all names of a compatible length instead.
MAX_SEGMENTED_NAME_LENGTH = 48

# (bands, hashes per band) for no blocking, blocking by birth date and blocking by nationality.
# Smaller blocks need to match names of lower similarity, and can afford fewer hashes per band.
LSH_BAND_CONFIGS = ((36, 3), (12, 2), (16, 2))

_MAX_STRING_LENGTH = 2**31


def _threshold_slope(floor: Column) -> Column:
    """Return the slope such that reaching `floor` requires 400 * LCS >= slope * total length."""
    return least(greatest(2 * floor - 1, lit(0)), lit(200)).cast("long")


def min_lcs_length(length: Column, other_length: Column, floor: Column) -> Column:
    """Return the minimum LCS length that names of these lengths need to reach `floor`."""
    return ceil(_threshold_slope(floor) * (length + other_length) / 400)


def can_reach_threshold(
    max_lcs: Column, length: Column, other_length: Column, floor: Column
) -> Column:
    """Check whether names of these lengths can reach `floor`, given an LCS upper bound."""
    return 400 * max_lcs.cast("long") >= _threshold_slope(floor) * (
        length + other_length
    )


def _min_candidate_length(length: Column, floor: Column) -> Column:
    return ceil(_threshold_slope(floor) * length / (400 - _threshold_slope(floor)))


def _max_candidate_length(length: Column, floor: Column) -> Column:
    max_length = F.floor(
        try_divide((400 - _threshold_slope(floor)) * length, _threshold_slope(floor))
    )
    return coalesce(max_length, lit(_MAX_STRING_LENGTH))


def candidate_lengths(length: Column, floor: Column) -> Column:
    """Return the name lengths that can reach `floor` against `length`. Requires `floor` > 0."""
    return sequence(
        _min_candidate_length(length, floor), _max_candidate_length(length, floor)
    )


def length_class(length: Column | str) -> Column:
    """Map a length to a logarithmic bucket, each 1.5 times as wide as the previous one."""
    return F.floor(log(1.5, as_column(length) + 1))


def candidate_length_buckets(length: Column, floor: Column) -> Column:
    """Return the length buckets whose names can reach `floor` against a name of this length."""
    bounds = _min_candidate_length(length, floor), _max_candidate_length(length, floor)
    return sequence(*map(length_class, bounds))


def segment_count(length: Column, floor: Column) -> Column:
    """Return the number of segments for a name, or 0 if it is joined on length alone."""
    max_edits = F.floor(
        (length + _max_candidate_length(length, floor))
        * (200 - _threshold_slope(floor))
        / 200
    )
    return when(
        (max_edits < length) & (length <= MAX_SEGMENTED_NAME_LENGTH), max_edits + 1
    ).otherwise(0)


def segment_key(
    name: Column, length: Column, num_segments: Column, segment: Column, shift: Column
) -> Column:
    """Build the join key for a segment of a `length`-character name, offset by `shift` in `name`."""
    divisor = greatest(num_segments, lit(1))
    start = F.floor(segment * length / divisor)
    end = F.floor((segment + 1) * length / divisor)
    text = substring(name, (start + shift + 1).cast("int"), (end - start).cast("int"))
    return xxhash64(
        length.cast("long"), segment.cast("long"), when(num_segments > 0, text)
    )


def band_hashes(names: Sequence[str], config_index: int) -> np.ndarray:
    """Compute a row of trigram MinHash band keys per name. Similar names likely share a key."""
    padded = EncodedNames([f"  {name} " for name in names])
    trigrams = sum(
        np.roll(padded.classes, offset) * CLASSES**offset for offset in range(3)
    )
    # Drop each name's first two trigrams, which overlap the previous name.
    trigrams = np.delete(trigrams, np.r_[padded.starts, padded.starts + 1]).astype(
        np.uint32
    )
    starts = padded.starts - 2 * np.arange(len(names))
    rng = np.random.default_rng(0)
    for multiplier in rng.integers(2**32, size=2, dtype=np.uint32) | 1:
        trigrams = (trigrams + 1) * multiplier
        trigrams ^= trigrams >> 15
    keys = np.zeros((LSH_BAND_CONFIGS[config_index][0], len(names)), np.int64)
    for key in keys:
        for multiplier in (
            rng.integers(2**32, size=LSH_BAND_CONFIGS[config_index][1], dtype=np.uint32)
            | 1
        ):
            key += np.minimum.reduceat(trigrams * multiplier, starts) * rng.integers(
                2**62
            )
    return np.ascontiguousarray(keys.T)


@arrow_udf(ArrayType(LongType()))
def band_keys(names: pa.Array, bandings: pa.Array) -> pa.Array:
    """Compute `band_hashes` for each name. `bandings` holds its index into `LSH_BAND_CONFIGS`."""
    rows, keys = [], []
    for config_index, (num_bands, _) in enumerate(LSH_BAND_CONFIGS):
        rows.append(np.flatnonzero(bandings.to_numpy() == config_index))
        hashes = band_hashes(
            names.take(rows[-1]).fill_null("").to_pylist(), config_index
        )
        keys.append(
            pa.ListArray.from_arrays(
                np.arange(len(hashes) + 1) * num_bands, hashes.ravel()
            )
        )
    return pa.concat_arrays(keys).take(np.argsort(np.concatenate(rows)))


@arrow_udf(ArrayType(LongType()))
def letter_counts(names: pa.Array) -> pa.Array:
    """Return the two 64-bit words of `EncodedNames.letter_bits` for each name."""
    words = (
        EncodedNames(names.fill_null("").to_pylist())
        .letter_bits()
        .view(np.int64)
        .ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(len(names) + 1, dtype=np.int32) * 2, words
    )


def min_missing_letters(counts: list[Column], other_counts: list[Column]) -> Column:
    """Use `letter_counts` to get a lower bound on one name's characters missing from another."""
    first, second = (
        bit_count(bits.bitwiseAND(bitwise_not(other_bits)))
        for bits, other_bits in zip(counts, other_counts, strict=True)
    )
    return first + second
