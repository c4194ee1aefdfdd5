"""Text cleansing and validation helpers."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
)
from pyspark.sql.types import StringType

# Unicode whitespace and the separators U+001C to U+001F. Spark's `trim` removes only spaces.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def strip(value: Column | str) -> Column:
    """Cast the value to a string and trim leading and trailing whitespace."""
    return btrim(as_column(value).cast("string"), lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_filled(value: Column | str) -> Column:
    """Check whether the value is neither null nor blank. Never returns null."""
    return coalesce(strip(value) != "", lit(False))


def has_letter(text: Column | str) -> Column:
    """Check whether the text contains a letter in any script."""
    return as_column(text).rlike(r"\p{L}")


@arrow_udf(StringType())
def _decompose(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFKD")


def fold_accents(text: Column | str) -> Column:
    """Apply NFKD normalization and remove nonspacing marks: 'Müller' becomes 'Muller'."""
    return regexp_replace(_decompose(text), r"\p{Mn}+", "")
