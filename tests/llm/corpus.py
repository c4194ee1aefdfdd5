"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

_SYLLABLES = "ka lo mi ren tu sha vor el in da pe qui zo han ber ost".split()
_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [None, "", " \n\t\r\n", "x", "é 𠀀 ß İ", "\n\nend\n", "\x00 nul"]


def words(count, seed):
    """Generate `count` random words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(num_words, seed):
    """Generate random words formatted as sentences."""
    return " ".join(
        word + "." if i % 9 == 8 else word.title() if i % 9 == 0 else word
        for i, word in enumerate(words(num_words, seed))
    )


def generate_chained_lines(num_lines):
    """Generate lines with a common prefix, each similar only to its adjacent lines."""
    halves = (
        (words(7, 1_000 + n // 2), words(7, 2_000 + (n + 1) // 2))
        for n in range(num_lines)
    )
    return [
        " ".join(["Our desk wrote this for the", *first, *second])
        for first, second in halves
    ]


def table(spark, rows, id_column="doc_id"):
    """Create a DataFrame with three partitions from (id, text) rows."""
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    return (
        spark.createDataFrame(pa.table(columns, _SCHEMA))
        .toDF(id_column, "text")
        .repartition(3)
    )


def make_docs_df(spark, texts, id_column="doc_id"):
    """Create a documents DataFrame, using each text's index as its ID."""
    return table(spark, list(enumerate(texts)), id_column)


def collect_ordered(df, column, id_column="doc_id"):
    """Collect one column as a Python list, ordered by ID."""
    return df.toArrow().sort_by(id_column)[column].to_pylist()
