"""A self-join of documents on the Jaccard similarity of their word shingles.

MinHash values of candidate pairs are compared a few at a time. A pair is dropped once the posterior
probability that it reaches the threshold falls below a tolerance, and the rest are verified exactly
(Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).

1. Exact copies are folded into one text with a count.
2. Texts that share a band of their signatures meet, and pairs are pruned on signatures alone. The
   survivors tie texts into neighbourhoods.
3. Only the texts of neighbourhoods are shuffled. Their pairs are pruned again and then verified.

Pairs exist only as blocks of row numbers inside a task. What leaves it is one row per text, with a
count and a leader. Large bands and neighbourhoods are cut into tiles, and nothing is capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from namesieve.llm import minhash
from namesieve.llm.tables import materialize_for_join
from namesieve.llm.texts import map_text_chunks, sanitize_text
from namesieve.llm.tiles import map_groups, iter_tile_pairs, assign_tiles
from namesieve.operators.graph import connected_components
from namesieve.operators.keyed import lookup
from namesieve.sources.storage import materialize

# A total order, so that a task which is run again picks the same edges as its lost attempt.
_TILE_SORT_COLUMNS = ("side", "node")


@dataclass(frozen=True)
class JoinSettings:
    """What counts as similar, how sure pruning must be, and how much one slice of a tile holds."""

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    steps: int = 5
    slice_signatures: int = 1024
    slice_texts: int = 512
    slice_bytes: int = 4 * 2**20

    def bands(self) -> list[tuple[int, int]]:
        """Start and width of the widest bands that lose no more pairs than pruning may."""
        length = self.steps * minhash.HASHES_PER_STEP
        safe = (
            width
            for width in range(1, length + 1)
            if (1 - self.threshold**width) ** (length // width)
            <= self.steps * self.tolerance
        )
        width = max(safe, default=1)
        return [(band * width, width) for band in range(length // width)]

    def needed_agreements(self) -> list[int]:
        """How many values must have agreed after each step."""
        compared = (minhash.HASHES_PER_STEP * (step + 1) for step in range(self.steps))
        return [
            minhash.min_signature_matches(n, self.threshold, self.tolerance)
            for n in compared
        ]

    def signature(self) -> Column:
        """The signature of each row's `text`."""
        size = self.shingle_words
        length = self.steps * minhash.HASHES_PER_STEP
        return map_text_chunks(
            lambda texts: minhash.signatures(texts, size, length), "binary"
        )


DEFAULT_JOIN_SETTINGS = JoinSettings()


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """One row per `doc_id`, with `n_links`, `class_id` and the `n_rows` that have this id.

    Two documents are linked if their similarity is at least the threshold, a tie included.
    `n_links` counts the other documents that one is linked to, exact copies too. A class is a chain
    of links, and is named by its smallest id. Words are parted by ASCII white space and compared in
    lower case. A text of fewer words than a shingle is one shingle. No text is too long.

    A null text, or one without words, is linked to nothing. Rows with the same id are one document;
    if their texts differ, the one with the smallest SHA-256 counts. Rows without an id cannot be
    linked to, and are left out. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    content = struct(
        _text_digest().alias("digest"), _text_bytes().alias("size"), "signature"
    )
    documents = materialize(
        docs.withColumn("signature", settings.signature())
        .select("doc_id", content.alias("content"))
        .groupBy("doc_id")
        .agg(F.min("content").alias("content"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "content.*"),
        "signatures",
    )
    texts = materialize(
        documents.dropna(subset="signature")
        .groupBy("digest", "size", "signature")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies")),
        "distinct-texts",
    )
    neighbourhoods = connected_components(_find_candidate_edges(texts, settings))
    links = materialize(_verify_edges(docs, texts, neighbourhoods, settings), "links")

    counts = links.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = connected_components(links).join(counts, "node")
    by_text = texts.select("digest", "node", "copies").join(classes, "node", "left")
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    return lookup(documents, by_text, ["digest"]).select(
        "doc_id",
        coalesce("component", "node", "doc_id").alias("class_id"),
        n_links.alias("n_links"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """One row, unchanged, of the first document of each class. Rows without an id all stay."""
    first = col("doc_id") == col("class_id")
    classes = cluster_near_duplicates(docs, settings).filter(
        ~first | (col("n_rows") > 1)
    )
    surplus = materialize_for_join(
        classes.select("doc_id", first.alias("first")), "duplicates"
    )
    repeated = docs.join(surplus.filter("first"), "doc_id", "left_semi")
    row = min_by(
        struct(*(repeated[f"`{name}`"] for name in docs.columns)), _text_digest()
    )
    once = repeated.groupBy("doc_id").agg(row.alias("row")).select("row.*")
    return once.unionByName(docs.join(surplus, "doc_id", "left_anti"))


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256))


def _text_bytes() -> Column:
    return octet_length(sanitize_text())


def _find_candidate_edges(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Edges that connect every two texts which share a band and survive pruning."""
    bands = [
        xxhash64(lit(start), substring("signature", start + 1, width))
        for start, width in settings.bands()
    ]
    banded = texts.select("node", explode(array(bands)).alias("band"))
    slices = ceil(col("count") / settings.slice_signatures).cast("int").alias("slices")
    shared = (
        banded.groupBy("band").count().filter(col("count") > 1).select("band", slices)
    )
    # Most bands belong to one text alone, so signatures are fetched only after those have gone.
    members = lookup(banded, shared, ["band"], "inner").join(
        texts.select("node", "signature"), "node"
    )
    tie = partial(_link_candidate_pairs, settings.needed_agreements())
    return map_groups(
        assign_tiles(members, "band", "node"),
        "tile",
        _TILE_SORT_COLUMNS,
        tie,
        "a bigint, b bigint",
    )


def _verify_edges(
    docs: DataFrame, texts: DataFrame, neighbourhoods: DataFrame, settings: JoinSettings
) -> DataFrame:
    """For each tile and linked text `a`: its `links` there, and the leader `b` of its chain."""
    members = materialize(
        texts.drop("signature").join(neighbourhoods, "node"), "neighbours"
    )
    by_count = count("*") / settings.slice_texts
    by_size = F.sum("size") / settings.slice_bytes
    slices = least(ceil(greatest(by_count, by_size)), count("*")).cast("int")
    sizes = members.groupBy("component").agg(slices.alias("slices"))
    wanted = materialize_for_join(
        lookup(members.drop("size"), sizes, ["component"]), "wanted", lit(8)
    )
    # The digest of an id is its smallest. Asking for equality would make it a join key, and so
    # compute it for every text and not only the wanted ones.
    fetched = (
        docs.join(wanted, col("doc_id") == col("node"))
        .filter(_text_digest() <= col("digest"))
        .select("node", "copies", "component", "slices", "text")
        .distinct()
        .withColumn("signature", settings.signature())
    )
    verify = partial(_verify_candidate_pairs, settings)
    tiled = assign_tiles(fetched, "component", "node")
    return map_groups(
        tiled, "tile", _TILE_SORT_COLUMNS, verify, "a bigint, b bigint, links bigint"
    )


def _link_candidate_pairs(
    needed: list[int], batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts are already tied need no comparison, so near copies cost few."""
    pruner = minhash.BayesianPruner(batch["signature"], needed)
    nodes, node = np.unique(batch["node"].to_numpy(), return_inverse=True)
    leader = np.arange(len(nodes))
    for a, b in iter_tile_pairs(batch, offsets):
        apart = leader[node[a]] != leader[node[b]]
        a, b = pruner.survivors(a[apart], b[apart])
        leader = _union_components(leader, node[a], node[b])
    led = nodes[leader] != nodes
    yield pa.record_batch({"a": nodes[led], "b": nodes[leader][led]})


def _verify_candidate_pairs(
    settings: JoinSettings, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    pruner = minhash.BayesianPruner(batch["signature"], settings.needed_agreements())
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    leader = np.arange(len(batch))
    links = np.zeros(len(batch), np.int64)
    for start, stop in pairwise(offsets):
        blocks = iter_tile_pairs(batch[start:stop], np.array([0, stop - start]))
        a, b = np.hstack([pruner.survivors(start + a, start + b) for a, b in blocks])
        if len(a):
            similarity = minhash.jaccard(batch["text"], a, b, settings.shingle_words)
            a, b = (
                a[similarity >= settings.threshold],
                b[similarity >= settings.threshold],
            )
            np.add.at(links, np.r_[a, b], copies[np.r_[b, a]])
            leader[start:stop] = start + _union_components(
                np.arange(stop - start), a - start, b - start
            )
    yield pa.record_batch({"a": nodes, "b": nodes[leader], "links": links}).filter(
        links > 0
    )


def _union_components(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The leaders once the groups of each `a` and `b` are one. The smallest member leads."""
    while (apart := leader[a] != leader[b]).any():
        a, b = leader[a[apart]], leader[b[apart]]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while (leader != leader[leader]).any():
            leader = leader[leader]
    return leader
