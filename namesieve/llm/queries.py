"""Predefined corpus jobs: each applies one operator to a whole table in a data directory."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from namesieve.llm import credentials, personal_data
from namesieve.llm.decontamination import find_contamination, count_matched_words
from namesieve.llm.licenses import scan_licenses
from namesieve.llm.line_templates import drop_template_lines
from namesieve.llm.near_duplicates import cluster_near_duplicates
from namesieve.llm.packing import pack_pieces
from namesieve.llm.quality_classifier import fit_quality_model, score_quality
from namesieve.llm.quality_rules import RULES, apply_quality_rules
from namesieve.llm.tables import bounded_sample
from namesieve.llm.tokens import tokenize_into_pieces
from namesieve.llm.warc import read_warc, write_warc
from namesieve.sources.storage import new_temp_path
from namesieve.sources.tables import read_table, repartition_small_table

MIN_QUALITY_SCORE = 0.7
# Maximum number of documents sampled for the personal-data tagger's training excerpts.
TAGGER_SAMPLE_SIZE = 20_000
_CAPTURE_TIME = datetime(2024, 2, 1, tzinfo=UTC)


def held_out() -> Column:
    """Return whether a document is in the 25% split whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(docs)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares, and the strictest terms among them."""
    return scan_licenses(_load_documents(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a sequence of at most 2048 tokens."""
    return build_packing_plan(_load_documents(spark, data_dir))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each document."""
    sample = bounded_sample(
        read_table(spark, data_dir, "documents"), "doc_id", TAGGER_SAMPLE_SIZE
    )
    tagger = personal_data.fit_personal_data_tagger(
        personal_data.label_by_patterns(sample)
    )
    scanned_docs = personal_data.find_personal_data(
        _load_documents(spark, data_dir), tagger
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return _summarize_spans(scanned_docs, pattern_spans, personal_data.PATTERNS)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keys, tokens and hard-to-guess credentials in each document."""
    docs = _load_documents(spark, data_dir)
    scanned_docs = credentials.find_secrets(
        docs, credentials.get_most_common_words(docs)
    )
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != credentials.CREDENTIAL
    )
    max_log10_guesses = array_max("spans.log10_guesses").alias("log10_guesses")
    return _summarize_spans(
        scanned_docs, pattern_spans, credentials.PATTERNS, max_log10_guesses
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the 75% training split."""
    model = fit_quality_model(
        read_table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    return score_quality(_load_documents(spark, data_dir), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and results for the two base rules and full cascade."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rule_results = apply_quality_rules(
        _load_documents(spark, data_dir), report=measures
    )
    is_too_short = RULES["too_few_words"](col("n_words"))
    is_repetitive = RULES["repeated_phrases"](col("n_repeat_words"), col("n_words"))
    return rule_results.select(
        "doc_id", *measures, (is_too_short | is_repetitive).alias("base_failed"), "kept"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each record's metadata."""
    warc_dir = new_temp_path(spark, "warc")
    write_warc(
        repartition_small_table(read_table(spark, data_dir, "pages")),
        warc_dir,
        _CAPTURE_TIME,
    )
    return read_warc(spark, warc_dir).select(
        "page_id",
        coalesce(length("payload"), "declared_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "declared_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark overlap per document: matched words, matched items and longest match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    scanned_docs = find_contamination(_load_documents(spark, data_dir), benchmark)
    item_ids = sort_array(array_compact(array_distinct("matches.item_id")))
    return scanned_docs.select(
        "doc_id",
        "n_words",
        count_matched_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(_load_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines matching recurring templates from each document and count the removed lines."""
    return drop_template_lines(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )


def _summarize_spans(
    scanned_docs: DataFrame,
    pattern_spans: Column,
    kinds: Iterable[str],
    *extra_columns: Column,
) -> DataFrame:
    """Return per-kind counts and a digest of the pattern spans, plus all spans as a string."""

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return scanned_docs.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        *extra_columns,
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, "documents"))
