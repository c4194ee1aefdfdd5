"""Quality scoring by k-nearest-neighbour voting over labelled documents.

Texts are encoded as weighted term vectors and reduced to a few latent dimensions by a truncated SVD
of the labelled set (Deerwester et al., 1990). The labelled vectors are broadcast, and each task
computes exact cosine similarities to all of them, block by block. Scoring requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from namesieve.llm.tables import bounded_sample
from namesieve.llm.texts import Words, classify_bytes, map_text_chunks
from namesieve.sources.storage import materialize

# Each word yields three terms: its hash, its shape, and the distance to its previous occurrence.
_NUM_WORD_TERMS = 512
_NUM_SHAPE_TERMS = 251
_NUM_REPEAT_TERMS = 10
_NUM_TERMS = _NUM_WORD_TERMS + _NUM_SHAPE_TERMS + _NUM_REPEAT_TERMS
_BLOCK_ROWS = 128

# A word's shape is its first and last character; lowercase, uppercase and digits map to a, A and 0.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)])
    + bytes(range(ord("A"), ord("Z") + 1))
    + b"0123456789",
    b"a" * (26 + 128) + b"A" * 26 + b"0" * 10,
)


class KnnQualityModel(NamedTuple):
    """Term weights, the latent basis, and the unit vectors and labels of the training examples."""

    term_weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8_000,
    num_dimensions: int = 32,
) -> KnnQualityModel:
    """Fit the model on at most `max_examples` labelled documents, sampled by a hash of their ids.

    The limit bounds the data collected (3 kB per example) and broadcast (4 bytes per example and
    dimension). Null labels, null ids, labels without a document and texts without words are
    dropped. Multiple labels for the same id are averaged.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg(label_col).alias("label")).dropna()
    matched_labels = materialize(
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_labels = bounded_sample(matched_labels, "doc_id", max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features = map_text_chunks(
        lambda texts: pa.array(map(bytes, compute_term_features(texts)), pa.binary()),
        "binary",
    )
    featurized = labelled_docs.select("doc_id", "label", features.alias("terms"))
    examples = featurized.groupBy("doc_id", "label").agg(F.max("terms").alias("terms"))
    examples = examples.toArrow().sort_by("doc_id")

    terms = np.frombuffer(b"".join(examples["terms"].to_pylist()), np.float32).reshape(
        -1, _NUM_TERMS
    )
    has_words = terms.any(axis=1)
    terms = terms[has_words]
    mean_labels = examples["label"].to_numpy()[has_words]
    idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    weights = (1 + idf).astype(np.float32)
    tfidf = _l2_normalize(terms * weights)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    basis = np.ascontiguousarray(eigenvectors[:, -num_dimensions:], np.float32)
    return KnnQualityModel(weights, basis, _l2_normalize(tfidf @ basis), mean_labels)


def score_quality(
    docs: DataFrame, model: KnnQualityModel, num_neighbours: int = 7
) -> DataFrame:
    """Add `score`: the similarity-weighted mean label of each text's nearest training examples.

    All examples tied with the k-th neighbour vote. Null texts and texts without words score 0. Any
    other text scores 1 if no example is similar or the model is empty, as there is no evidence of
    low quality. Texts are never truncated. Rows are scored independently, so duplicate rows and
    nulls in other columns are preserved. An existing `score` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        weights, basis, vectors, labels = broadcast_model.value
        terms = compute_term_features(texts)
        latent = _l2_normalize((terms * weights) @ basis)
        blocks = (
            latent[start : start + _BLOCK_ROWS]
            for start in range(0, len(latent), _BLOCK_ROWS)
        )
        scores = [
            predict_knn(block @ vectors.T, labels, num_neighbours) for block in blocks
        ]
        return pa.array(np.concatenate(scores) * terms.any(axis=1))

    return docs.withColumn("score", map_text_chunks(score_texts, "double"))


def predict_knn(
    cosines: np.ndarray, labels: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return the weighted mean label of each row's nearest neighbours with positive similarity.

    Votes are weighted by the square of `cosine / (1 - cosine)`, so a few close examples of a rare
    type of low-quality text outweigh more distant high-quality ones.
    """
    if not len(labels):
        return np.ones(len(cosines))
    kth = max(len(labels) - num_neighbours, 0)
    thresholds = np.maximum(np.partition(cosines, kth, axis=1)[:, kth], 1e-6)
    row_idx, example_idx = np.divmod(
        np.flatnonzero(cosines >= thresholds[:, None]), len(labels)
    )
    similarity = cosines[row_idx, example_idx].astype(np.float64)
    weights = (similarity / np.maximum(1 - similarity, 0.01)) ** 2
    weighted_sum = np.bincount(row_idx, weights * labels[example_idx], len(cosines))
    total_weight = np.bincount(row_idx, weights, len(cosines))
    return np.divide(
        weighted_sum, total_weight, out=np.ones(len(cosines)), where=total_weight > 0
    )


def compute_term_features(texts: pa.Array) -> np.ndarray:
    """Return a text-by-term matrix of `sqrt(term count / word count)`."""
    words = Words(texts)
    text_idx = words.owners()
    hashes = words.hashes()
    char_shapes = classify_bytes(words.data, _CHAR_SHAPE_TABLE)
    word_shapes = (
        char_shapes[words.starts].astype(np.int64) * 128 + char_shapes[words.ends - 1]
    )
    term_ids = (
        (hashes % _NUM_WORD_TERMS).astype(np.int64),
        _NUM_WORD_TERMS + word_shapes % _NUM_SHAPE_TERMS,
        _NUM_WORD_TERMS + _NUM_SHAPE_TERMS + _repeat_distance_buckets(hashes, text_idx),
    )
    num_cells = len(texts) * _NUM_TERMS
    counts = sum(
        np.bincount(text_idx * _NUM_TERMS + ids, minlength=num_cells)
        for ids in term_ids
    )
    frequencies = counts.reshape(-1, _NUM_TERMS) / np.maximum(words.counts, 1)[:, None]
    return np.sqrt(frequencies, dtype=np.float32)


def _repeat_distance_buckets(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each word's previous occurrence in the same text.

    Words with no nearby previous occurrence get bucket 0.
    """
    sorted_keys = np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
    hash_prefixes = sorted_keys >> 32
    positions = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
    is_repeat = (hash_prefixes[1:] == hash_prefixes[:-1]) & (
        text_idx[positions[1:]] == text_idx[positions[:-1]]
    )
    _, bit_lengths = np.frexp(np.diff(positions) * is_repeat)
    buckets = np.zeros(len(hashes), np.int64)
    buckets[positions[1:]] = bit_lengths * (bit_lengths < _NUM_REPEAT_TERMS)
    return buckets


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
