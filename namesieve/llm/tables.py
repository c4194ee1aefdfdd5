"""Size-bounded sampling and broadcasting for tables of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from namesieve.operators.keyed import total
from namesieve.sources.storage import materialize

BROADCAST_THRESHOLD_CONF = "spark.namesieve.broadcastValues"
_DEFAULT_BROADCAST_THRESHOLD = 2_000_000
_SAMPLE_MARGIN = 100


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the smallest `key_col` hashes, without shuffling rows."""
    key_hash = xxhash64(key_col)
    row_count = df.count()
    if row_count <= max_rows:
        return df
    # Without this prefilter, every partition would send `max_rows` hashes to a single task.
    prefilter = key_hash / 2.0**64 + 0.5 < (2 * max_rows + _SAMPLE_MARGIN) / row_count
    smallest_df = (
        df.filter(prefilter)
        .select(key_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    return df.filter(key_hash < lit(smallest_df.agg(F.max("draw")).first()[0]))


def materialize_for_join(
    df: DataFrame, label: str, values_per_row: Column | None = None
) -> DataFrame:
    """Materialize a narrow table for a join with texts, adding a broadcast hint if it is small.

    Broadcasting avoids shuffling the texts. The threshold is `spark.namesieve.broadcastValues`
    (two million values by default). Larger tables fall back to a shuffle join with the same
    result. Pass `values_per_row` if the table has an array column.
    """
    materialized_df = materialize(df, label)
    value_count = lit(len(df.columns)) if values_per_row is None else values_per_row
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(_DEFAULT_BROADCAST_THRESHOLD)
        )
    )
    return (
        broadcast(materialized_df)
        if materialized_df.agg(total(value_count)).first()[0] <= threshold
        else materialized_df
    )
