import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from namesieve.llm.agreement_keys import agreement_keys
from namesieve.llm.line_templates import (
    TemplateSettings,
    drop_template_lines,
    cluster_leaf,
    find_recurring_templates,
    assign_template_tiles,
)
from namesieve.llm.queries import line_dedup
from namesieve.llm.tables import BROADCAST_THRESHOLD_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_chained_lines,
    collect_ordered,
    make_docs_df,
    generate_prose,
    table,
    words,
)
from tests.support import row_multiset, rows_moved, collect_rows, spark_settings


def make_body(seed):
    """Return unique content lines. The "Posted by" lines of all bodies share a leaf but no template."""
    return [generate_prose(60, seed), "", f"Posted by {' '.join(words(6, -seed))}"]


def make_page(seed):
    name, topic = words(2, 1_000 + seed)
    boilerplate = [
        f"Posted by {name} in the forum on {topic}",
        f"Page  {seed} of 99",
        "Share this",
    ]
    return "\n".join([boilerplate[0], *make_body(seed), *boilerplate[1:]])


@pytest.mark.parametrize(
    ("slice_tokens", "broadcast"), [(50_000, "2000000"), (40, "0")]
)
def test_drops_recurring_templates_and_keeps_unique_lines(
    spark, slice_tokens, broadcast
):
    settings = TemplateSettings(slice_tokens=slice_tokens)
    rare_lines = [f"Posted by {word} who has since left us" for word in words(5, 0)]
    texts = [make_page(seed) for seed in range(1, 41)]
    texts += [
        f"{generate_prose(60, -n)}\n{line}" for n, line in enumerate(rare_lines, 50)
    ]
    with spark_settings(spark, {BROADCAST_THRESHOLD_CONF: broadcast}):
        cleaned = collect_ordered(
            drop_template_lines(make_docs_df(spark, texts), settings), "text"
        )
    assert cleaned[:40] == ["\n".join(make_body(seed)) for seed in range(1, 41)]
    assert cleaned[40:] == [generate_prose(60, -n) for n in range(50, 55)]
    assert sorted(
        collect_rows(find_recurring_templates(make_docs_df(spark, texts), settings))
    ) == [
        ("Page <*> of <*>", 40),
        ("Posted by <*> in the forum on <*>", 40),
        ("Posted by <*> who has since left us", 5),
        ("Share this", 40),
    ]


def test_assigns_line_to_most_similar_template_and_picks_first_on_tie():
    lines = [
        [2, 3, 4, 5, 6],
        [2, 7, 8, 9, 10],
        [2, 3, 4, 9, 10],
        [2, 7, 8, 9, 6],
        [2, 11, 4, 5, 6],
    ]
    cluster_ids, templates = cluster_leaf(np.array(lines), needed=3)
    assert cluster_ids.tolist() == [0, 1, 0, 1, 4]
    assert templates.tolist() == [[2, 3, 4, 0, 0], [2, 7, 8, 9, 0], [2, 11, 4, 5, 6]]


@given(
    st.lists(st.sampled_from(["equal", "unequal", "generalised"]), max_size=40),
    st.data(),
)
def test_rows_with_enough_matching_positions_share_a_key(position_kinds, data):
    position_kinds = np.array(position_kinds, str)
    left = np.where(position_kinds == "generalised", 0, 65_535).astype("<u2")
    right = np.where(position_kinds == "unequal", 2, left).astype("<u2")
    min_matches = data.draw(st.integers(-1, int((position_kinds == "equal").sum())))
    assert set(agreement_keys(left, min_matches)) & set(
        agreement_keys(right, min_matches)
    )


@pytest.mark.parametrize("count", [500, 5_000])
def test_replicates_only_similar_templates_in_skewed_leaf(spark, count):
    codes = np.random.default_rng(0).integers(2, 2**16, (count, 20)).astype("<u2")
    codes[:, :2] = 7
    codes[-1, 5::2] = codes[0, 5::2]
    rows = [(1, cluster_id, row.tobytes()) for cluster_id, row in enumerate(codes)]
    templates_df = spark.createDataFrame(
        rows, "leaf long, cluster long, template binary"
    )
    replica_counts = row_multiset(
        assign_template_tiles(templates_df, TemplateSettings(slice_tokens=200)).select(
            "cluster"
        )
    )
    assert (
        set(replica_counts) == {(0,), (count - 1,)}
        and max(replica_counts.values()) < 20
    )


def test_finds_rare_template_across_leaf_slices(spark):
    unique_lines = [f"In the {' '.join(words(8, seed))}" for seed in range(400)]
    fields = [words(3, -seed) for seed in range(1, 6)]
    rare_lines = [
        "In the {} shop {} has {} for sale today".format(*values) for values in fields
    ]
    settings = TemplateSettings(slice_tokens=50)
    cleaned_df = drop_template_lines(
        make_docs_df(spark, unique_lines + rare_lines), settings, content_share=1
    )
    assert collect_ordered(cleaned_df, "text") == unique_lines + [""] * 5


def test_template_frequency_counts_distinct_texts(spark):
    below_threshold = [
        f"{generate_prose(30, seed)}\nIn four texts" for seed in range(4)
    ]
    repeated_within_doc = ["\n".join(f"Step {number} is done" for number in range(20))]
    texts = [
        *below_threshold,
        *repeated_within_doc,
        *[generate_prose(30, 9)] * 8,
        *EDGE_CASE_TEXTS * 6,
    ]
    assert (
        collect_ordered(drop_template_lines(make_docs_df(spark, texts)), "text")
        == texts
    )


@pytest.mark.parametrize("slice_tokens", [50_000, 40])
def test_keeps_infrequent_long_passage_only_in_first_document(spark, slice_tokens):
    passage = generate_prose(60, 100)
    barely_long = generate_prose(51, 101)
    short = generate_prose(50, 102)
    edited = f"{barely_long.rpartition(' ')[0]} edit"
    numeric_lines = [" ".join(map(str, range(start, start + 60))) for start in (0, 100)]
    shared_lines = [
        passage,
        passage,
        barely_long,
        barely_long,
        barely_long,
        edited,
        short,
        short,
        *numeric_lines,
    ]
    bodies = [generate_prose(200, seed) for seed in range(len(shared_lines))]
    texts = [f"{text}\n{line}" for text, line in zip(bodies, shared_lines, strict=True)]
    settings = TemplateSettings(slice_tokens=slice_tokens)
    cleaned = collect_ordered(
        drop_template_lines(make_docs_df(spark, [*texts, texts[1]]), settings), "text"
    )
    assert cleaned == [
        texts[0],
        bodies[1],
        texts[2],
        *bodies[3:6],
        *texts[6:],
        bodies[1],
    ]


def test_keeps_one_copy_of_heavily_duplicated_document(spark):
    content = "\n".join(
        [
            generate_prose(40_000, 0),
            *(generate_prose(7, seed) for seed in range(1, 3_000)),
        ]
    )
    docs = make_docs_df(spark, [f"{content}\n{word}" for word in "abcde"])
    assert collect_ordered(drop_template_lines(docs), "text") == [
        f"{content}\na",
        *"bcde",
    ]
    assert collect_ordered(drop_template_lines(docs, content_share=1), "text") == list(
        "abcde"
    )


def test_downstream_filter_does_not_recompute_split(spark, capsys):
    docs = make_docs_df(
        spark, [*(make_page(seed) for seed in range(1, 6)), "Share this"]
    )
    filtered_df = drop_template_lines(docs).filter(
        (col("n_dropped") == 0) | (col("text") != "")
    )
    filtered_df.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert collect_ordered(filtered_df, "text") == [
        "\n".join(make_body(seed)) for seed in range(1, 6)
    ]


def test_fully_removes_variants_with_different_leading_tokens(spark):
    paragraph = words(60, 0)
    edited = [" ".join([*paragraph[:i], "edit", *paragraph[i + 1 :]]) for i in range(8)]
    notice = "wrote this for the evening edition"
    with_boilerplate = [
        f"{generate_prose(60, n)}\nOur desk {notice}\nScores today 1 2 3 4"
        for n in range(1, 6)
    ]
    unique_lines = [
        generate_prose(60, 6),
        "Final tally 5 6 7 8",
        " ".join(paragraph[:6] + words(54, 7)),
    ]
    texts = [
        *edited,
        *with_boilerplate,
        "\n".join([f"A guest {notice}", *unique_lines]),
    ]
    cleaned = collect_ordered(drop_template_lines(make_docs_df(spark, texts)), "text")
    assert cleaned == [
        edited[0],
        *[""] * 7,
        *(generate_prose(60, n) for n in range(1, 6)),
        "\n".join(unique_lines),
    ]


@pytest.mark.parametrize("count", [2, 20])
def test_matches_variants_against_all_templates_with_same_tree_path(spark, count):
    notices = [
        f"wrote this for the {' '.join(words(10, -n))}" for n in range(100, 100 + count)
    ]
    boilerplate = [
        f"{' '.join(words(2, n))} {notice}" for n, notice in enumerate(notices, 200)
    ]
    bodies = [generate_prose(600, seed) for seed in range(6)]
    bodies.append(
        f"{generate_prose(600, 6)}\nA guest wrote this for the {' '.join(words(10, 7))}"
    )
    footers = [
        *[boilerplate] * 5,
        boilerplate[:1],
        [f"A guest {notice}" for notice in notices],
    ]
    texts = [
        "\n".join([body, *lines]) for body, lines in zip(bodies, footers, strict=True)
    ]
    assert (
        collect_ordered(drop_template_lines(make_docs_df(spark, texts)), "text")
        == bodies
    )


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    rows = [
        (None, "first text\nMenu"),
        (None, "first text\nMenu"),
        (1, "Menu\nsecond text"),
    ]
    conflicting_columns = {
        name: lit(7) for name in ("n_dropped", "lines", "row", "text_key", "number")
    }
    docs = table(spark, rows).withColumns(conflicting_columns)
    assert row_multiset(
        drop_template_lines(docs, TemplateSettings(min_documents=2))
    ) == {
        (None, "first text", 1, 7, 7, 7, 7): 2,
        (1, "second text", 1, 7, 7, 7, 7): 1,
    }
    assert drop_template_lines(table(spark, [])).count() == 0


def test_line_dedup_matches_reference_line_counts(spark, medium_dir):
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{medium_dir}/documents.parquet")["doc_id", "text"]
        )
    )
    docs_by_line = {}
    for doc_id, text in sorted(texts.items()):
        for line in text.split("\n"):
            docs_by_line.setdefault(line, {}).setdefault(text, doc_id)
    rows = line_dedup(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        before, after = texts[row.doc_id].split("\n"), row.text.splitlines()
        assert len(before) - len(after) == row.n_dropped
        for line in after:
            assert (
                len(docs_by_line[line]) < 5
                or min(docs_by_line[line].values()) == row.doc_id
            )
        if all(len(docs_by_line[line]) == 1 for line in before):
            assert after == before


def test_template_still_matches_variants_after_cluster_merge(spark):
    boilerplate = generate_chained_lines(80)
    variants = [
        line.replace("Our desk", f"Guest {'x' * n}")
        for n, line in enumerate(boilerplate, 1)
    ]
    texts = ["\n".join([generate_prose(30, seed), *boilerplate]) for seed in range(5)]
    docs = make_docs_df(spark, texts + variants)
    settings = TemplateSettings(slice_tokens=20)
    cleaned = collect_ordered(
        drop_template_lines(docs, settings, content_share=1), "text"
    )
    assert cleaned == [
        *(generate_prose(30, seed) for seed in range(5)),
        *[""] * len(variants),
    ]


def test_lines_matching_many_templates_avoid_join_explosion(spark):
    suffix = " ".join(words(14, 0))
    texts = [
        f"{'x' * n} said {suffix} {variant}"
        for n in range(1, 101)
        for variant in "abcde"
    ]
    with rows_moved(spark) as row_counts:
        cleaned = collect_ordered(
            drop_template_lines(make_docs_df(spark, texts)), "text"
        )
    assert cleaned == [texts[0], *[""] * (len(texts) - 1)]
    assert 0 < row_counts.total() < 50 * len(texts)
