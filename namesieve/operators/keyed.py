"""Skew-tolerant joins and aggregations by key."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, max_by, struct

from namesieve.functions.text import as_column


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup table with few rows per key.

    The join is null-safe. This also prevents it from sharing a shuffle with an upstream or
    downstream aggregation on the same keys, which would stop adaptive query execution (AQE) from
    splitting skewed partitions. Spark broadcasts `table` instead if it is small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = rows.join(
        table.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Unlike a window, this reduces hot keys before the shuffle."""
    value_cols = [column for column in rows.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return rows.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_row(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals, e.g. to keep an empty group in a summary."""
    columns = [lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(columns)


def explode_literals(values: Iterable[object]) -> Column:
    """Explode a small collection of literals into one row per value."""
    return explode(lit(list(values)))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_sum_amounts(amount: Column | str) -> Column:
    """Sum amounts as a `bigint`, returning 0 if there are none and null on overflow.

    Summing as decimals prevents a few extreme amounts from failing the job.
    """
    return total(as_column(amount).cast("decimal(28,0)")).try_cast("bigint")
