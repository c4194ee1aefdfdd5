"""Column expressions for name similarity scoring."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.types import IntegerType

from namesieve.functions.lcs import score_pairs


@arrow_udf(IntegerType())
def name_score(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the similarity (0 to 100) of two name keys of any length, or null if either is null."""
    null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    scores = score_pairs(
        left.fill_null("").to_pylist(), right.fill_null("").to_pylist()
    )
    return pa.array(scores, mask=null_mask)


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expression so that Catalyst does not inline it into downstream filters.

    Predicate pushdown duplicates a derived column's expression in the filter, so an expensive
    expression is evaluated twice. Filters on other columns are still pushed down to the scan.
    """
    return explode(array(expr))
