"""The corpus, low-quality documents and benchmark in these tests are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from namesieve.llm.packing import assemble_sequences
from namesieve.llm.tokens import tokenize_into_pieces
from namesieve.sources.storage import materialize
from tests.llm.corpus import make_docs_df, generate_prose, table, words
from tests.support import row_multiset, collect_rows

QUESTION = generate_prose(25, 999)
CLEAN = {
    n: f"{generate_prose(80, n)}\n{generate_prose(70, 100 + n)}" for n in range(30)
}
JUNK = {n: " | ".join(words(90, n)) for n in range(30, 42)}
DUPLICATES = {50: CLEAN[20], 51: f"{CLEAN[21]} again"}
CONTAMINATED = {60: f"{generate_prose(60, 60)} {QUESTION} {generate_prose(60, 61)}"}
LONG = {70: generate_prose(30_000, 70)}
WITH_FOOTER = {n: f"{CLEAN[n]}\nSeen {n} times today." for n in range(10)}
TEXTS = (
    CLEAN | WITH_FOOTER | JUNK | DUPLICATES | CONTAMINATED | LONG | {80: None, 81: ""}
)
CONFLICTING_COLUMNS = (
    "score",
    "n_dropped",
    "class_id",
    "matches",
    "row",
    "sequence_id",
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = table(spark, [*TEXTS.items(), (22, CLEAN[22])])
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    docs = docs.withColumns(
        extra_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    label_rows = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    make_docs_df(spark, [QUESTION, None], "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    remaining_ids = set(TEXTS)
    expected_removals = [{*JUNK, 80, 81}, set(), set(DUPLICATES), set(CONTAMINATED)]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_removals, strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir), name),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == input_dtypes
        assert {
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        } == remaining_ids
    passthrough_values = ("own",) * len(CONFLICTING_COLUMNS)
    assert row_multiset(docs) == {
        (n, text, None, len(text), *passthrough_values): 1
        for n, text in (CLEAN | LONG).items()
    }


def test_keeps_shared_passage_once_and_fully_removes_near_duplicate(spark, data_dir):
    passage = generate_prose(60, 500)
    original = f"{passage}\n{CLEAN[0]}"
    quoting_text = f"{CLEAN[1]}\n{passage}"
    docs = make_docs_df(
        spark, [original, quoting_text, f"{original} again", quoting_text]
    )
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(stage(spark, docs, data_dir), name)
    assert row_multiset(docs) == {(0, original): 1, (1, CLEAN[1]): 1}


def test_pipeline_packs_retained_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert row_multiset(packed_df.filter("piece = 0").select("doc_id")) == {
        (n,): 1 for n in CLEAN | LONG
    }


def test_packing_stage_outputs_sequence_token_ids(spark, data_dir):
    docs = table(spark, list((CLEAN | LONG).items()))
    tokens_by_piece = {
        (row.doc_id, row.piece): row.ids for row in tokenize_into_pieces(docs).collect()
    }
    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    sequences = {}
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        sequences.setdefault(row.sequence_id, bytearray()).extend(
            tokens_by_piece.pop((row.doc_id, row.piece))
        )
    assert not tokens_by_piece
    assert (
        dict(collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
        == sequences
    )


@pytest.mark.parametrize(("place", "kept"), list(enumerate([1, 4, 4, 4, 4])))
def test_each_stage_handles_null_and_empty_texts_null_ids_and_empty_input(
    spark, data_dir, place, kept
):
    _, stage = corpus_pipeline.STAGES[place]
    docs = table(spark, [(90, None), (91, ""), (None, None), (None, CLEAN[0])])
    assert stage(spark, docs, data_dir).count() == kept
    assert stage(spark, docs.limit(0), data_dir).count() == 0
