import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from namesieve.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    predict_knn,
)
from namesieve.llm.queries import held_out, quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    make_docs_df,
    generate_prose,
    table,
    words,
)
from tests.support import row_multiset


def junk(seed):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(40, seed)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:2] * 30)][
        seed % 3
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        junk(seed) if seed % 4 == 0 else generate_prose(30 + seed, seed)
        for seed in range(120)
    ]
    label_rows = [(seed, int(seed % 4 > 0)) for seed in range(120)]
    edge_case_rows = [(None, 1), (5, None), (5, 1), (120, 1), (999, 0)]
    return fit_quality_model(
        make_docs_df(spark, [*texts, None]),
        make_labels_df(spark, label_rows + edge_case_rows),
    )


def test_separates_unseen_junk_from_prose(spark, model):
    texts = [
        *map(junk, range(500, 509)),
        *(generate_prose(size, -size) for size in (20, 300, 90_000)),
    ]
    scores = collect_ordered(score_quality(make_docs_df(spark, texts), model), "score")
    assert max(scores[:9]) < 0.3 and min(scores[9:]) > 0.9
    assert len(model.labels) == 120


def test_scores_full_text_rather_than_prefix(spark, model):
    text = generate_prose(300, 0) + " " + " | ".join(words(30_000, 1))
    assert (
        collect_ordered(score_quality(make_docs_df(spark, [text]), model), "score")[0]
        < 0.3
    )


def test_knn_weights_votes_by_similarity_and_includes_ties():
    similarities = np.array(
        [[0.75, 0.5, 0.5, 0.2], [-0.3, 0.0, -0.1, -0.9], [0.1, 0.2, 0.5, 0.5]]
    )
    assert predict_knn(similarities, np.array([1, 0, 0, 1]), 2) == pytest.approx(
        [9 / 11, 1, 0.5]
    )


def test_max_examples_limits_training_set_size(spark):
    docs = make_docs_df(spark, [generate_prose(20, seed) for seed in range(50)])
    labels = make_labels_df(spark, [(seed, 1) for seed in range(500)])
    assert len(fit_quality_model(docs, labels, max_examples=10).labels) == 10


def test_handles_edge_case_texts_duplicate_rows_column_conflicts_and_empty_input(
    spark, model
):
    scores = collect_ordered(
        score_quality(make_docs_df(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)

    empty_df = table(spark, [])
    docs = table(spark, [(None, "a b"), (None, "a b"), (3, None)])
    docs = docs.withColumns({"score": lit("x"), "label": lit("x")})
    empty_model = fit_quality_model(docs, make_labels_df(spark, []))
    assert row_multiset(score_quality(docs, empty_model)["doc_id", "score"]) == {
        (None, 1): 2,
        (3, 0): 1,
    }
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, make_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scored_df = (
        quality_scores(spark, str(tmp_path)).filter("held_out").join(labels, "doc_id")
    )
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    accuracy_by_label = dict(scored_df.groupBy("quality").agg(accuracy).collect())
    assert accuracy_by_label[0] >= 0.9 and accuracy_by_label[1] >= 0.97
