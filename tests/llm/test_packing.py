import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from namesieve.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_pieces
from namesieve.llm.queries import sequence_packing
from namesieve.llm.tokens import DEFAULT_TOKENIZER, WordEncoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, generate_prose, table
from tests.support import row_multiset, collect_rows

PARTS = [*" \n\t \u0085　'sé𠀀1.", "  ", "\n\n", "the", "'ll", "<|endoftext|>"]


@cache
def encoders(name=DEFAULT_TOKENIZER):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def get_token_ids(text, name=DEFAULT_TOKENIZER):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(PARTS), max_size=14).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_word_encoder_matches_reference_tokenizer(name, texts):
    encoded = encoders(name)[0].encode([pa.array(texts[:1]), pa.array(texts[1:])])
    actual = [
        part.tolist()
        for ids, offsets in encoded
        for part in np.split(ids, offsets[1:-1])
    ]
    assert actual == [get_token_ids(text, name) for text in texts]


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    packer, gaps = SumOfSquaresPacker(20), {}
    for length in random.Random(0).choices(range(1, 21), k=300):
        candidates = {s: gap for s, gap in gaps.items() if gap >= length} or {
            len(gaps): 20
        }
        costs = {
            sequence_id: (
                sum_of_squares({**gaps, sequence_id: gap - length}.values()),
                gap,
            )
            for sequence_id, gap in candidates.items()
        }
        sequence_id, offset = packer.place(length)
        assert costs[sequence_id] == min(costs.values())
        assert offset == 20 - candidates[sequence_id]
        gaps[sequence_id] = candidates[sequence_id] - length


def test_packed_sequences_preserve_all_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
        "a" + " a" * 63,
        generate_prose(9_000, 0),
    ]
    texts += [generate_prose(size, size) for size in range(1, 40)]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_docs_df(spark, texts), capacity=64),
        64,
        group_size=100,
    )
    pieces = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert_gapless(pieces, 64)
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        tokens_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(tokens_by_doc.values()) == [[*get_token_ids(text), 0] for text in texts]


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    docs = table(spark, [(1, "a b"), (1, "a b"), (None, None)]).withColumn(
        "length", lit(-1)
    )
    pieces_df = tokenize_into_pieces(docs).withColumns(
        {"offset": lit("x"), "sequence_id": lit("x")}
    )
    packed_df = pack_pieces(pieces_df).select(
        "doc_id", "length", "sequence_id", "offset"
    )
    assert row_multiset(packed_df) == Counter(
        [(1, 3, 0, 0), (1, 3, 0, 3), (None, 1, 0, 6)]
    )
    assert pack_pieces(tokenize_into_pieces(table(spark, []))).count() == 0


def test_sequence_packing_has_correct_checksums_and_high_utilization(spark, medium_dir):
    pieces = sequence_packing(spark, medium_dir).collect()
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    tokens_by_doc = {
        doc_id: np.array([*get_token_ids(text), 0], "<u4")
        for doc_id, text in collect_rows(docs)
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    sequence_lengths = assert_gapless(pieces, 2048)
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.995 * 2048 * len(sequence_lengths)
    )
