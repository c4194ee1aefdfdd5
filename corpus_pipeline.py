"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the columns of `docs`, including extra columns of any name. Empty input produces
empty output. See each operator for how it handles ties, duplicate rows and very long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, struct, when

from namesieve.llm.decontamination import remove_contaminated
from namesieve.llm.line_templates import build_cleaned_versions
from namesieve.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from namesieve.llm.packing import pack_pieces
from namesieve.llm.quality_classifier import fit_quality_model, score_quality
from namesieve.llm.queries import MIN_QUALITY_SCORE, load_training_labels
from namesieve.llm.tables import materialize_for_join
from namesieve.llm.tokens import tokenize_into_pieces
from namesieve.operators.keyed import lookup
from namesieve.sources.storage import materialize
from namesieve.sources.tables import read_table, repartition_small_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have a low nearest-neighbour quality score or contain no words."""
    model = fit_quality_model(docs, load_training_labels(spark, sf_dir))
    return (
        score_quality(_wrap_rows_in_struct(docs), model)
        .filter(col("score") >= MIN_QUALITY_SCORE)
        .select("row.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates and update `n_chars`.

    Documents left with no words are dropped. Null and empty texts pass through unchanged.
    Near-duplicates that the next stage will drop keep their shared passages. Otherwise they would
    no longer match their original, and their remaining text would survive deduplication.
    """
    versions = build_cleaned_versions(docs).withColumn("doc_id", col("row.doc_id"))
    duplicate_version = when(col("near_copy"), col("with_passages"))
    flagged = versions.join(_find_near_duplicates(versions), "doc_id", "left")
    cleaned = flagged.withColumn("cut", coalesce(duplicate_version, "cut")).select(
        "row", "cut.*"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_dropped") == 0
    filtered = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.select(
        when(is_unchanged, col("row")).otherwise(row).alias("row")
    ).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null texts and ids pass through."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or a 10-word span of one. Nulls pass through."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack chunks and their token `ids` into sequences. A null text yields a one-token chunk."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = repartition_small_table(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _find_near_duplicates(versions: DataFrame) -> DataFrame:
    """Find near-duplicates that contain shared passages and whose original has none removed."""
    is_intact = (col("cut.n_dropped") == col("with_passages.n_dropped")).alias("intact")
    candidates = versions.select("doc_id", "with_passages.text", is_intact).dropna()
    candidates = materialize(candidates, "passage-holders")
    originals = candidates.groupBy(col("doc_id").alias("class_id"))
    originals = originals.agg(F.min("intact").alias("near_copy")).filter("near_copy")
    non_canonical = cluster_near_duplicates(candidates).filter(
        col("doc_id") != col("class_id")
    )
    duplicates = lookup(non_canonical, originals, ["class_id"], "inner")
    return materialize_for_join(duplicates.select("doc_id", "near_copy"), "near-copies")


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest each row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct(docs["*"]).alias("row"))
