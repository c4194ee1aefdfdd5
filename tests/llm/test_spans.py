from pyspark.sql.functions import col

from namesieve.llm.spans import redact
from tests.llm.corpus import collect_ordered

SCHEMA = (
    "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
)


def collect_redacted(spark, cases):
    docs = spark.createDataFrame([(n, *case) for n, case in enumerate(cases)], SCHEMA)
    return collect_ordered(
        docs.withColumn("text", redact(col("text"), col("spans"))), "text"
    )


def test_merges_overlapping_spans_and_redacts_adjacent_spans_separately(spark):
    spans = [("c", 5, 6), ("a", 1, 3), ("tie", 1, 2), ("b", 2, 5)]
    cases = [
        ("𠀀12345é", spans),
        ("plain", []),
        ("", []),
        (None, []),
        ("unscanned", None),
    ]
    assert collect_redacted(spark, cases) == ["𠀀<a><c>é", "plain", "", None, None]


def test_redacts_all_spans_in_long_text(spark):
    count = 200_000
    spans = [("n", 7 * i + 2, 7 * i + 6) for i in range(count)]
    assert collect_redacted(spark, [("é 1234 " * count, spans)]) == ["é <n> " * count]
