import hashlib
import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from namesieve.llm.decontamination import (
    find_contamination,
    get_longest_matches,
    remove_contaminated,
)
from namesieve.llm.queries import benchmark_contamination
from namesieve.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    make_docs_df,
    generate_prose,
    table,
)
from tests.support import row_multiset, collect_rows


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_matches(text, items, ngram_size):
    doc_words, matches = words_of(text), []
    for item_id, item_words in enumerate(map(words_of, items)):
        for start, item_start in np.ndindex(len(doc_words), len(item_words)):
            length = len(commonprefix([doc_words[start:], item_words[item_start:]]))
            extends_left = (
                start
                and item_start
                and doc_words[start - 1] == item_words[item_start - 1]
            )
            if length >= min(ngram_size, len(item_words)) and not extends_left:
                matches.append((start, length, str(item_id), item_start))
    return sorted(matches)


@given(st.lists(st.sampled_from([[0], [1], [0] * 50, [0, 1] * 30]), max_size=8))
def test_suffixes_are_sorted(parts):
    symbols = [*(symbol for part in parts for symbol in part), 2]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize("block_bytes", [2**20, 700])
def test_finds_all_maximal_matches_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(0)

    def generate_text(max_words):
        return " ".join(
            rng.choices(["a", "A,", "b", "É", "é"], k=rng.randint(1, max_words))
        )

    items = [
        *(generate_text(12) for _ in range(12)),
        "a a a a a a a",
        "b unseen b a a a b",
        *EDGE_CASE_TEXTS,
    ]
    texts = [*(generate_text(40) for _ in range(60)), "a " * 50, *EDGE_CASE_TEXTS]
    result = find_contamination(
        make_docs_df(spark, texts),
        make_docs_df(spark, items, "item_id"),
        4,
        block_bytes,
    )
    actual = [
        [tuple(match.values()) for match in matches]
        for matches in collect_ordered(result, "matches")
    ]
    assert actual == [reference_matches(text, items, 4) for text in texts]


def test_searches_multiple_blocks_in_single_corpus_scan(spark, tmp_path, capsys):
    items = [generate_prose(20, seed) for seed in range(6)]
    make_docs_df(spark, items).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    result = find_contamination(
        docs, make_docs_df(spark, items, "item_id"), block_bytes=300
    )
    result.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(result.inputFiles()) == sorted(docs.inputFiles())
    assert sorted(collect_rows(get_longest_matches(result))) == [
        (str(n), 20, n, 0, 0) for n in range(6)
    ]


def test_locates_longest_match_in_very_long_text(spark):
    item = generate_prose(30, 1)
    texts = [
        " ".join(item.split()[:12]),
        f"{generate_prose(700_000, 2)} {item.upper()}",
        item,
    ]
    result = find_contamination(
        make_docs_df(spark, texts), make_docs_df(spark, [item], "item_id")
    )
    assert collect_rows(get_longest_matches(result)) == [("0", 30, 1, 700_000, 0)]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = table(
        spark, [(None, "clean"), (None, "clean"), (1, "Two words!"), (2, None)]
    )
    docs = docs.withColumns({name: lit(7) for name in ("matches", "n_words", "row")})
    items = table(spark, [(None, "two words"), (None, "two words")], "item_id")
    assert row_multiset(remove_contaminated(docs, items)) == {
        (None, "clean", 7, 7, 7): 2,
        (2, None, 7, 7, 7): 1,
    }
    assert row_multiset(find_contamination(docs, items).select(F.size("matches"))) == {
        (0,): 3,
        (1,): 1,
    }
    assert remove_contaminated(docs, items.limit(0)).count() == 4
    assert remove_contaminated(docs.limit(0), items).count() == 0


def test_benchmark_contamination_matches_brute_force_ngram_search(spark, medium_dir):
    ngram_index = defaultdict(set)
    for item_id, text in collect_rows(
        spark.read.parquet(f"{medium_dir}/benchmark.parquet")
    ):
        item_words = words_of(text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index[tuple(item_words[start : start + 10])].add(str(item_id))
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{medium_dir}/documents.parquet")["doc_id", "text"]
        )
    )
    rows = benchmark_contamination(spark, medium_dir).collect()
    ngram_sizes = set(map(len, ngram_index))
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        doc_words = words_of(texts[row.doc_id])
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_words) - size + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        assert row[1:6] == (
            len(doc_words),
            len(matched_positions),
            len(matched_ids),
            digest,
            bool(matched_positions),
        )
