"""Remove lines whose template recurs across documents, using log template mining.

Lines are routed through a fixed-depth parse tree, first by token count and then by leading tokens.
Within a leaf, each line is assigned to the most similar template, and mismatched tokens become
wildcards (He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree", 2017). Tokens
are split on ASCII whitespace, and any token containing a digit is masked up front. A wildcard
branch skips the leading tokens, so variants with a different prefix still match their template.

The leaf path is the shuffle key. Lines are deduplicated before the shuffle and encoded as two bytes
per token. Oversized (`crowded`) leaves are clustered in slices, whose templates are then matched on
blocking keys shared by every similar pair, so template replication does not grow with leaf size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    get,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from namesieve.functions.scoring import prevent_pushdown
from namesieve.llm.agreement_keys import agreement_keys
from namesieve.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, segment_sums
from namesieve.llm.tables import materialize_for_join
from namesieve.llm.texts import (
    Words,
    classify_bytes,
    map_text_chunks,
    sanitize_text,
    to_utf8_buffer,
)
from namesieve.llm.tiles import map_groups, assign_tiles
from namesieve.llm.workers import frugal
from namesieve.operators.keyed import lookup, union_all
from namesieve.sources.storage import materialize

WILDCARD = "<*>"
# Reserved token codes, never assigned to a literal word.
_GENERALISED, _NUMERIC = 0, 1
_DIGIT_TABLE = bytes(byte in b"0123456789" for byte in range(256))
_DOCUMENT_KEY = ["doc_id", "text_key"]
_TEMPLATE_KEY = ["leaf", "cluster"]
_PATH_KEY = ["branch", "is_passage"]
_VARIANT_KEY = ["leaf", "line", "is_passage"]


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for clustering lines and detecting recurring templates.

    A template is recurring if it appears in at least `min_documents` distinct texts. Lines longer
    than `short_tokens` are unlikely to match by chance, so their template is recurring once two
    distinct texts share such a line verbatim. Below `min_documents`, that template is classified
    as a shared *passage* rather than boilerplate.

    A line matches a template with the same `leading_tokens` if the fraction of matching tokens is
    at least `similarity` and their count is at least `min_fixed`. Each leaf slice holds about
    `slice_tokens` tokens.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.5
    min_fixed: int = 4
    slice_tokens: int = 50_000
    short_tokens: int = 50

    def may_recur(self, counts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Return a mask of templates that could recur, given their line counts and token widths."""
        return (counts >= self.min_documents) | (
            (counts > 1) & (widths > self.short_tokens)
        )

    def needed_tokens(self, width: int) -> int:
        """Return the minimum number of matching tokens for lines of `width` tokens."""
        return max(ceil(self.similarity * width), self.min_fixed)

    def branch(self) -> Column:
        """Build the wildcard branch key from the width and `min_fixed` tokens after the prefix."""
        branch_tokens = substring(
            "tokens", 2 * self.leading_tokens + 1, 2 * self.min_fixed
        )
        has_enough_tokens = length(branch_tokens) == 2 * self.min_fixed
        return when(has_enough_tokens, xxhash64(length("tokens"), branch_tokens))


DEFAULT_TEMPLATE_SETTINGS = TemplateSettings()


class _ParseTree(NamedTuple):
    """Tokenized lines, cluster assignments, template occurrences and recurring templates."""

    places: DataFrame
    clusters: DataFrame
    occurrences: DataFrame
    recurring: DataFrame


def drop_template_lines(
    docs: DataFrame,
    settings: TemplateSettings = DEFAULT_TEMPLATE_SETTINGS,
    content_share: float = 0.5,
) -> DataFrame:
    """Remove lines matching recurring templates from `text` and add an `n_dropped` count.

    If these lines exceed `content_share` of a text, they are treated as its main content. That text
    keeps the templates for which it has the smallest id, so one copy of a heavily duplicated
    document is retained. Set `content_share` to 1 to disable this. Shared passages do not count
    towards the share and are kept in the document with the smallest id. Lines are split on line
    feeds, and blank lines are always kept.

    Exact duplicate texts and rows count as one document, but every input row yields an output row.
    Null and empty texts are unchanged, null ids sort first, and texts and lines are not truncated.
    Ties between equally similar templates go to the one with the more frequent seed line. An
    existing `n_dropped` column is overwritten, and all other columns are preserved.
    """
    cleaned_columns = {name: col("cut")[name] for name in ("text", "n_dropped")}
    columns = {name: col("row")[name] for name in docs.columns} | cleaned_columns
    versions = build_cleaned_versions(docs, settings, content_share)
    return versions.select([column.alias(name) for name, column in columns.items()])


def build_cleaned_versions(
    docs: DataFrame,
    settings: TemplateSettings = DEFAULT_TEMPLATE_SETTINGS,
    content_share: float = 0.5,
) -> DataFrame:
    """Return each input `row` as a struct, with two cleaned (`text`, `n_dropped`) structs.

    `cut` is the result used by `drop_template_lines`. `with_passages` has only boilerplate removed,
    and is null if the text has no shared passage.
    """
    tree = _build_parse_tree(docs, settings)
    first_docs, variants = _find_variants(tree, settings)
    direct_matches = lookup(tree.occurrences, first_docs, _TEMPLATE_KEY, "inner").drop(
        *_TEMPLATE_KEY
    )
    same_id, same_text = (
        col(key).eqNullSafe(col("first")[key]) for key in _DOCUMENT_KEY
    )
    is_duplicate = ~(same_id & same_text)
    is_passage = col("is_passage")
    line_number = col("number")
    by_document = (
        union_all([direct_matches, variants])
        .groupBy(_DOCUMENT_KEY)
        .agg(
            collect_set(when(~is_passage, line_number)).alias("recurring"),
            collect_set(when(~is_passage & is_duplicate, line_number)).alias(
                "borrowed"
            ),
            collect_set(when(is_passage & is_duplicate, line_number)).alias("quoted"),
            F.max(is_passage).alias("has_passage"),
        )
    )
    values_per_row = 2 * F.size("recurring") + F.size("quoted") + len(_DOCUMENT_KEY) + 1
    drop_candidates = materialize_for_join(by_document, "dropped-lines", values_per_row)

    def get_line(index: Column) -> Column:
        return get("lines", index)

    def drop_lines(drop_indices: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), F.size("lines") - 1), drop_indices)
        return struct(
            coalesce(
                array_join(transform(keep_indices, get_line), "\n"), "row.text"
            ).alias("text"),
            coalesce(array_size(drop_indices), lit(0))
            .cast("bigint")
            .alias("n_dropped"),
        )

    recurring_chars = aggregate(
        "recurring", lit(0), lambda acc, index: acc + length(get_line(index))
    )
    is_content = recurring_chars > content_share * length("row.text")
    boilerplate = when(is_content, col("borrowed")).otherwise(col("recurring"))
    versions = struct(
        drop_lines(array_union("boilerplate", "quoted")).alias("cut"),
        when(col("has_passage"), drop_lines(col("boilerplate"))).alias("with_passages"),
    )
    keyed_docs = docs.select("doc_id", _text_key(), struct(docs["*"]).alias("row"))
    return (
        lookup(keyed_docs, drop_candidates, _DOCUMENT_KEY)
        .withColumn(
            "lines", when(col("recurring").isNotNull(), split("row.text", "\n"))
        )
        .withColumn("boilerplate", boilerplate)
        # Block predicate pushdown: a filter pushed below here would re-split the text once per line.
        .select("row", prevent_pushdown(versions).alias("versions"))
        .select("row", "versions.*")
    )


def find_recurring_templates(
    docs: DataFrame, settings: TemplateSettings = DEFAULT_TEMPLATE_SETTINGS
) -> DataFrame:
    """Return each `template` that `drop_template_lines` removes, with its `n_documents` count.

    Variable tokens are rendered as `<*>`. Variants matched through the wildcard branch are excluded
    from both the output and the counts.
    """
    first_occurrences = _build_parse_tree(docs, settings).recurring.select(
        "first.*", "template", "n_documents"
    )
    line = get(split("text", "\n"), col("number"))

    def render_token(token: Column, position: Column) -> Column:
        code = substring("template", 2 * position + 1, 2)
        is_variable = code.isin(
            [reserved.to_bytes(2, "little") for reserved in (_GENERALISED, _NUMERIC)]
        )
        return when(is_variable, WILDCARD).otherwise(token)

    template_text = array_join(
        transform(regexp_extract_all(line, lit(r"(\S+)")), render_token), " "
    )
    examples = lookup(
        docs.select("doc_id", _text_key(), "text"),
        first_occurrences,
        _DOCUMENT_KEY,
        "inner",
    )
    return examples.select(template_text.alias("template"), "n_documents").distinct()


def _text_key() -> Column:
    return xxhash64("text").alias("text_key")


def _build_parse_tree(docs: DataFrame, settings: TemplateSettings) -> _ParseTree:
    exploded_lines = posexplode(split(sanitize_text(), "\n")).alias("number", "text")
    routing_schema = "leaf bigint, line bigint, tokens binary, wording bigint"
    routing_keys = map_text_chunks(
        partial(_compute_routing_keys, settings), routing_schema
    )
    doc_lines = materialize(
        docs.select("doc_id", _text_key(), "text")
        .select(*_DOCUMENT_KEY, exploded_lines)
        .select(*_DOCUMENT_KEY, "number", routing_keys.alias("route"))
        .select(
            *_DOCUMENT_KEY,
            "number",
            "route.*",
            (length("route.tokens") / 2).alias("width"),
        )
        .filter(col("width") > 0),
        "lines",
    )
    clusters = materialize(_cluster_lines(doc_lines, settings), "line-clusters")
    cluster_matches = _match_clusters_across_slices(clusters, settings)
    clusters = lookup(clusters, cluster_matches, _TEMPLATE_KEY).withColumns(
        {
            "cluster": coalesce("leader", "cluster"),
            "template": coalesce("common", "template"),
            "founding": coalesce("founding", "template"),
        }
    )
    clusters = materialize(
        clusters.drop("crowded", "leader", "common"), "line-templates"
    )
    clustered = lookup(
        doc_lines, clusters.select("line", *_TEMPLATE_KEY), ["leaf", "line"], "inner"
    )
    clustered = clustered.select(*_TEMPLATE_KEY, *_DOCUMENT_KEY, "number", "wording")
    occurrences = materialize(clustered, "template-lines")
    doc_counts = occurrences.groupBy(_TEMPLATE_KEY).agg(
        count_distinct("text_key").alias("n_documents"),
        F.min(struct(*_DOCUMENT_KEY, "number")).alias("first"),
    )
    # A template's id is that of its seed line, which may itself have merged into another cluster.
    seeds = clusters.select("leaf", col("line").alias("cluster"), "founding").dropna()
    templates = clusters.select(*_TEMPLATE_KEY, "template").unionByName(
        seeds, allowMissingColumns=True
    )
    # Wildcards have the lowest token code, so min() selects the most general template.
    templates = templates.groupBy(_TEMPLATE_KEY).agg(
        *(F.min(c).alias(c) for c in ("template", "founding"))
    )
    in_multiple_texts = (F.min("text_key") < F.max("text_key")).alias("shared")
    verbatim_lines = (
        occurrences.dropna(subset="wording")
        .groupBy(*_TEMPLATE_KEY, "wording")
        .agg(in_multiple_texts)
    )
    shared = verbatim_lines.filter("shared").drop("wording").distinct()
    is_recurring = (col("n_documents") >= settings.min_documents) | col("shared")
    recurring = (
        doc_counts.join(shared, _TEMPLATE_KEY, "left")
        .filter(is_recurring)
        .join(templates, _TEMPLATE_KEY)
    )
    return _ParseTree(
        doc_lines,
        clusters,
        occurrences.drop("wording"),
        materialize(recurring, "recurring"),
    )


def _find_variants(
    tree: _ParseTree, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the `first` document of each recurring template, and the matching variant lines.

    A wildcard branch key maps to every recurring template that has a line with that key. Another
    line is a variant of such a template if enough of its tokens match the seed line, ignoring
    numeric tokens. Only the earliest document across those templates determines whether a variant
    is kept, so it yields at most one boilerplate row and one passage row, regardless of how many
    templates it matches.
    """
    is_passage = (col("n_documents") < settings.min_documents).alias("is_passage")
    first_doc = col("first").dropFields("number").alias("first")
    earliest_doc = F.min("first").alias("first")
    templates = tree.recurring.select(*_TEMPLATE_KEY, is_passage, first_doc, "founding")
    paths = tree.clusters.select("branch", *_TEMPLATE_KEY).dropna().distinct()
    seeds = lookup(paths, templates, _TEMPLATE_KEY, "inner")
    seeds = seeds.withColumnsRenamed({"cluster": "line", "founding": "tokens"})
    seeds = materialize(seeds.withColumn("width", length("tokens") / 2), "branch-ends")
    branch_sizes = seeds.groupBy(_PATH_KEY).agg(
        _slice_count(settings), F.max("width").alias("width")
    )
    is_oversized = (col("slices") > col("width")).alias("crowded")
    branches = materialize_for_join(
        branch_sizes.select(*_PATH_KEY, is_oversized), "branches"
    )
    seeds = lookup(seeds, branches, _PATH_KEY, "inner")

    doc_lines = tree.places.drop("wording").withColumn("branch", settings.branch())
    candidates = lookup(
        doc_lines.dropna(subset="branch"), branches, ["branch"], "inner"
    )
    candidates = materialize(candidates, "branch-lines")
    lines = candidates.groupBy(*_PATH_KEY, "crowded", "leaf", "line", "tokens", "width")
    lines = lines.agg(F.min(struct(_DOCUMENT_KEY)).alias("first"))
    cells = _partition_branches(
        lines, seeds, not branches.filter("crowded").isEmpty(), settings
    )

    template_matches = _find_earliest_matches(
        cells, settings, of_templates=True
    ).withColumnRenamed("line", "cluster")
    first_docs = union_all([templates.drop("founding"), template_matches]).groupBy(
        *_TEMPLATE_KEY, "is_passage"
    )
    first_docs = materialize(first_docs.agg(earliest_doc), "first-holders")
    first_by_seed = first_docs.select("leaf", col("cluster").alias("line"), "first")
    updated_seeds = lookup(
        cells.filter("is_template").drop("first"),
        first_by_seed,
        ["leaf", "line"],
        "inner",
    )
    cells = union_all([cells.filter(~col("is_template")), updated_seeds])
    line_matches = (
        _find_earliest_matches(cells, settings, of_templates=False)
        .groupBy(_VARIANT_KEY)
        .agg(earliest_doc)
    )
    variants = lookup(
        candidates, materialize(line_matches, "variant-lines"), _VARIANT_KEY, "inner"
    )
    return first_docs, variants.select(*_DOCUMENT_KEY, "number", "is_passage", "first")


def _partition_branches(
    lines: DataFrame,
    templates: DataFrame,
    any_oversized: bool,
    settings: TemplateSettings,
) -> DataFrame:
    """Partition each branch so that every similar line-template pair shares a grid `cell`.

    A cell holds one slice of lines and one slice of templates. A branch with more template slices
    than tokens per line is first blocked by agreement keys, which preserves all matching pairs.
    """
    sides = ((lines, False), (templates, True))
    members = union_all([df.withColumn("is_template", lit(flag)) for df, flag in sides])
    members = materialize(members, "branch-members")
    keyed = members.filter(~col("crowded")).withColumn("key", lit(0).cast("bigint"))
    if any_oversized:
        path_slice = slice(
            settings.leading_tokens, settings.leading_tokens + settings.min_fixed
        )
        key = _explode_agreement_keys("tokens", path_slice, settings)
        keyed = union_all([keyed, members.filter("crowded").withColumn("key", key)])

    group_keys = [*_PATH_KEY, "key"]
    is_template = col("is_template")
    axes = {"rows": ~is_template, "columns": is_template}
    sizes = (
        keyed.groupBy(*group_keys, "is_template")
        .agg(_slice_count(settings))
        .filter(col("slices") > 1)
    )
    slice_counts = [
        F.max(when(on_axis, col("slices"))).alias(axis)
        for axis, on_axis in axes.items()
    ]
    cells = lookup(
        keyed,
        materialize_for_join(
            sizes.groupBy(group_keys).agg(*slice_counts), "branch-grids"
        ),
        group_keys,
    )
    for axis, on_axis in axes.items():
        n_slices = coalesce(axis, lit(1))
        assigned_slice = array(pmod("line", n_slices))
        all_slices = sequence(lit(0), n_slices - 1)
        cells = cells.withColumn(
            axis, explode(when(on_axis, assigned_slice).otherwise(all_slices))
        )
    kind = col("is_passage").cast("int").alias("kind")
    size = length("tokens").alias("size")
    cell = struct("branch", kind, "key", size, *axes).alias("cell")
    return cells.select(cell, *_VARIANT_KEY, "is_template", "tokens", "first")


def _find_earliest_matches(
    cells: DataFrame, settings: TemplateSettings, of_templates: bool
) -> DataFrame:
    """Per cell, find the earliest matching `first` for each line, or template if `of_templates`."""
    schema = cells.select(*_VARIANT_KEY, "first").schema.simpleString()
    search = partial(_search_cells, settings, of_templates)
    return map_groups(cells, "cell", ["is_template", "first"], search, schema)


def _explode_agreement_keys(
    tokens_col: str, path_slice: slice, settings: TemplateSettings
) -> Column:
    """Explode to one row per agreement key, skipping the `path_slice` tokens that already match."""

    @frugal
    def compute_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in batches:
            rows = (np.frombuffer(line, "<u2") for line in lines.to_pylist())
            n_path_tokens = path_slice.stop - path_slice.start
            keys = [
                agreement_keys(
                    np.delete(row, path_slice),
                    settings.needed_tokens(len(row)) - n_path_tokens,
                )
                for row in rows
            ]
            yield pa.array(keys, pa.list_(pa.int64()))

    return explode(arrow_udf(compute_keys, "array<bigint>")(tokens_col))


def _slice_count(settings: TemplateSettings) -> Column:
    target_slices = F.ceil(F.sum("width") / settings.slice_tokens)
    return least(target_slices, count("*")).cast("int").alias("slices")


def _cluster_lines(doc_lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign a `cluster` to each distinct line whose template could recur.

    The row for a cluster's seed (first) line holds the `template`, plus its original tokens in
    `founding` if they differ from the template.
    """
    leaf_sizes = (
        doc_lines.select("leaf", "line", "width")
        .distinct()
        .groupBy("leaf")
        .agg(_slice_count(settings))
    )
    oversized_leaves = materialize_for_join(
        leaf_sizes.filter(col("slices") > 1), "crowded-leaves"
    )
    line_counts = doc_lines.groupBy("leaf", "line", "tokens").count()
    slice_id = pmod("line", coalesce("slices", lit(1))).alias("slice")
    cells = lookup(line_counts, oversized_leaves, ["leaf"]).select(
        struct("leaf", slice_id, length("tokens").alias("size")).alias("cell"),
        col("slices").isNotNull().alias("crowded"),
        settings.branch().alias("branch"),
        *("line", "tokens", "count"),
    )
    schema = (
        "leaf bigint, line bigint, branch bigint, cluster bigint, crowded boolean, "
        "template binary, founding binary"
    )
    return map_groups(
        cells,
        "cell",
        [desc("count"), "line"],
        partial(_cluster_batch, settings),
        schema,
    )


def _match_clusters_across_slices(
    clusters: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Map clusters in oversized leaves to their first match (`leader`) and a `common` template."""
    templates = (
        clusters.filter("crowded")
        .dropna(subset="template")
        .select(*_TEMPLATE_KEY, "template")
    )
    tiled = assign_template_tiles(templates, settings)
    schema = "leaf bigint, cluster bigint, leader bigint, common binary"
    candidates = map_groups(
        tiled, "tile", ["cluster"], partial(_find_leader_candidates, settings), schema
    )
    best = F.min(struct("leader", "common")).alias("best")
    return candidates.groupBy(_TEMPLATE_KEY).agg(best).select(*_TEMPLATE_KEY, "best.*")


def assign_template_tiles(
    templates: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Assign (`leaf`, `cluster`, `template`) rows to tiles so every similar pair shares a tile.

    Tiling a whole leaf replicates each template once per slice, while agreement keys replicate it
    about once per token. Both preserve all matching pairs, so each leaf uses the cheaper strategy.
    """
    templates = templates.withColumn("width", length("template") / 2)
    leaf_sizes = materialize_for_join(
        templates.groupBy("leaf").agg(_slice_count(settings)), "leaf-slices"
    )
    with_sizes = lookup(templates, leaf_sizes, ["leaf"])
    is_small_leaf = col("slices") <= col("width")
    keyed_dfs = [
        with_sizes.filter(is_small_leaf).withColumn("key", lit(0).cast("bigint"))
    ]
    large_leaf_templates = with_sizes.filter(~is_small_leaf).drop("slices")
    if not large_leaf_templates.isEmpty():
        keyed_dfs.append(_with_shared_keys(large_leaf_templates, settings))
    tile = struct("tile.*", "leaf", length("template").alias("size"))
    return assign_tiles(
        union_all(keyed_dfs).drop("width"), "key", "cluster"
    ).withColumn("tile", tile)


def _with_shared_keys(templates: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return one row per template and agreement `key` shared with another template in its leaf."""
    key = _explode_agreement_keys(
        "template", slice(0, settings.leading_tokens), settings
    ).alias("key")
    keyed = materialize(templates.select(*_TEMPLATE_KEY, "width", key), "template-keys")
    block_sizes = keyed.groupBy("leaf", "key").agg(
        _slice_count(settings), count("*").alias("count")
    )
    shared_keys = block_sizes.filter(col("count") > 1).drop("count")
    return lookup(keyed.drop("width"), shared_keys, ["leaf", "key"], "inner").join(
        templates, _TEMPLATE_KEY
    )


def _compute_routing_keys(settings: TemplateSettings, lines: pa.Array) -> pa.Array:
    """Compute each line's leaf path hash, full token hash and 16-bit token codes.

    Long lines also get a `wording` hash, computed without masking numeric tokens.
    """
    words = Words(lines)
    hashes = words.hashes()
    digit_offsets = np.flatnonzero(classify_bytes(words.data, _DIGIT_TABLE).view(bool))
    codes = np.maximum(hashes.astype("<u2"), _NUMERIC + 1)
    numeric_idx = np.searchsorted(words.ends, digit_offsets, "right")
    positions = concat_ranges(0, words.counts)
    salts = positions.astype(np.uint64) * GOLDEN_RATIO_64
    salted_hashes = mix64(hashes + salts).view(np.int64)
    verbatim_hashes = pa.array(
        segment_sums(salted_hashes, words.offsets),
        mask=words.counts <= settings.short_tokens,
    )

    codes[numeric_idx], salted_hashes[numeric_idx] = _NUMERIC, mix64(
        _NUMERIC + salts[numeric_idx]
    ).view(np.int64)
    leaf_hashes = (
        segment_sums(
            salted_hashes * (positions < settings.leading_tokens), words.offsets
        )
        + words.counts
    )
    buffers = [None, pa.py_buffer(2 * words.offsets), pa.py_buffer(codes)]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(lines), buffers).cast(
        pa.binary()
    )
    fields = [
        leaf_hashes,
        segment_sums(salted_hashes, words.offsets),
        tokens,
        verbatim_hashes,
    ]
    return pa.StructArray.from_arrays(fields, ["leaf", "line", "tokens", "wording"])


def _to_token_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(to_utf8_buffer(column)[0], "<u2").reshape(len(column), -1)


def _cluster_batch(
    settings: TemplateSettings, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Cluster each slice in a batch, dropping only lines whose cluster is too small to recur."""
    counts = batch["count"].to_numpy()
    is_oversized = np.asarray(batch["crowded"])
    seed_rows, (templates, seed_tokens) = np.arange(len(batch)), np.full(
        (2, len(batch)), None, object
    )
    widths = batch["cell"].field("size").to_numpy() // 2
    starts = offsets[:-1]
    is_eligible = (
        settings.may_recur(segment_sums(counts, offsets), widths[starts])
        | is_oversized[starts]
    )
    for start, stop in zip(starts[is_eligible], offsets[1:][is_eligible], strict=True):
        lines = _to_token_matrix(batch["tokens"][start:stop])
        slice_seeds, slice_templates = cluster_leaf(
            lines, settings.needed_tokens(lines.shape[1])
        )
        seed_rows[start:stop] = start + slice_seeds
        for row, template in zip(np.unique(slice_seeds), slice_templates, strict=True):
            templates[start + row], line_tokens = (
                template.tobytes(),
                lines[row].tobytes(),
            )
            seed_tokens[start + row] = (
                None if line_tokens == templates[start + row] else line_tokens
            )
    columns = {
        "leaf": batch["cell"].field("leaf"),
        "line": batch["line"],
        "branch": batch["branch"],
        "cluster": batch["line"].take(seed_rows),
        "crowded": is_oversized,
        "template": pa.array(templates, pa.binary()),
        "founding": pa.array(seed_tokens, pa.binary()),
    }
    may_recur = settings.may_recur(np.bincount(seed_rows, counts)[seed_rows], widths)
    yield pa.record_batch(columns).filter(may_recur | is_oversized)


def cluster_leaf(lines: np.ndarray, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedily cluster rows of token codes in order. Return the index of each row's cluster seed,
    and all templates in creation order."""
    templates = np.empty_like(lines)
    seed_rows = []
    assignments = np.arange(len(lines))
    for row, line in enumerate(lines):
        match_counts = (templates[: len(seed_rows)] == line).sum(axis=1)
        if seed_rows and match_counts[best := match_counts.argmax()] >= needed:
            templates[best, templates[best] != line] = _GENERALISED
            assignments[row] = seed_rows[best]
        else:
            templates[len(seed_rows)] = line
            seed_rows.append(row)
    return assignments, templates[: len(seed_rows)]


def _find_leader_candidates(
    settings: TemplateSettings, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    rows, leaders, merged_templates = [], [], []
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        templates = _to_token_matrix(batch["template"][start:stop])
        min_matches = settings.needed_tokens(templates.shape[1])
        for row, template in enumerate(templates):
            token_matches = (templates[:row] == template) & (template != _GENERALISED)
            for leader in np.flatnonzero(token_matches.sum(axis=1) >= min_matches)[:1]:
                rows.append(start + row)
                leaders.append(start + leader)
                merged_templates.append(
                    np.where(token_matches[leader], template, _GENERALISED).tobytes()
                )
    rows = pa.array(rows, pa.int64())
    leaders = pa.array(leaders, pa.int64())
    yield pa.record_batch(
        {
            "leaf": batch["leaf"].take(rows),
            "cluster": batch["cluster"].take(rows),
            "leader": batch["cluster"].take(leaders),
            "common": pa.array(merged_templates, pa.binary()),
        }
    )


def _search_cells(
    settings: TemplateSettings,
    of_templates: bool,
    batch: pa.RecordBatch,
    offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Find the earliest matches per cell. Expects lines before templates, each sorted by `first`."""
    (data, byte_offsets), line_ids = (
        to_utf8_buffer(batch["tokens"]),
        batch["line"].to_numpy(),
    )
    codes = np.frombuffer(data, "<u2")
    match_idx = np.full(len(batch), -1)
    template_starts = offsets[1:] - segment_sums(
        np.asarray(batch["is_template"]).astype(np.int64), offsets
    )
    for start, template_start, stop in zip(
        offsets[:-1], template_starts, offsets[1:], strict=True
    ):
        tokens = codes[byte_offsets[start] // 2 : byte_offsets[stop] // 2].reshape(
            stop - start, -1
        )
        line_rows = np.arange(start, template_start)
        min_matches = settings.needed_tokens(tokens.shape[1])
        for template_row in range(template_start, stop):
            if not len(line_rows):
                break
            seed_tokens = tokens[template_row - start]
            token_matches = (tokens[line_rows - start] == seed_tokens) & (
                seed_tokens != _NUMERIC
            )
            is_match = (token_matches.sum(axis=1) >= min_matches) & (
                line_ids[line_rows] != line_ids[template_row]
            )
            if not of_templates:
                match_idx[line_rows[is_match]] = template_row
                line_rows = line_rows[~is_match]
            elif is_match.any():
                match_idx[template_row] = line_rows[is_match.argmax()]
    matched_rows = np.flatnonzero(match_idx >= 0)
    first_docs = batch["first"].take(match_idx[matched_rows])
    yield batch.select(_VARIANT_KEY).take(matched_rows).append_column(
        "first", first_docs
    )
