"""Near-duplicate detection using a Chosen Path set similarity join.

1. Convert each text to a set of word shingles with a MinHash sketch, and deduplicate equal sets.
2. Route the sets through independent random trees by their MinHash values (see `chosen_path`).
   Only node hashes and ids are shuffled, and most sets share no node and are pruned.
3. Similar sets collide in many nodes. To compare them only once, merge nodes with the same most
   central member into a *candidate group*. Large groups repeat step 2 at a greater depth.
4. Compare all pairs of a small group in one task, using the full sets. The task emits a spanning
   forest of the verified edges rather than every matching pair.
5. Compute the connected components of those edges to get the duplicate classes.

A group that is still too large for one task is split into blocks, with its central member
replicated to each. This connects a skewed group of near duplicates in linear time. Only members not
connected to the centre are then compared with every block, so no edge is lost. If many members are
unmatched, as with pages that share boilerplate, the group is first split again with an exact prefix
filter (see `prefix_filter`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from turnout.llm.chosen_path import find_nodes_at_depth, required_tree_count
from turnout.llm.columns import pack_rows, sanitize_utf8, with_computed_columns
from turnout.llm.components import connected_components
from turnout.llm.prefix_filter import rare_shingle_nodes
from turnout.llm.shingles import SKETCH_SIZE, ShingleSets
from turnout.operators.joins import lookup_join
from turnout.workspace import materialize

# Tree depths at which candidate groups are formed and sized.
DEPTHS = (4, 8, 12)
# Sentinel depth for the candidate groups produced by the exact prefix filter.
_EXACT_DEPTH = DEPTHS[-1] + 1

# A candidate group with at most this many blocks is not worth splitting further.
_FEW_BLOCKS = 4
# Bytes added to each text's size, which bounds the number of texts per block.
_TEXT_OVERHEAD = 2048

_ROW_KEY_COLUMNS = ["id_hash", "text_hash"]
_FINGERPRINT_COLUMNS = ["print_a", "print_b"]
_GROUP_KEY_COLUMNS = ["depth", "centre"]
_MEMBER_COLUMNS = [*_GROUP_KEY_COLUMNS, "set_id", *_ROW_KEY_COLUMNS]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their shingle sets is at least `percent`. `recall` is
    the minimum probability of finding a pair exactly at that threshold and determines the number of
    trees; recall is higher for more similar pairs. A task compares at most about two blocks of
    `block_bytes`.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.99999
    block_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(f"Out of range: {self}")


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. A text that is null or has no words matches nothing. Rows that share an id
    are separate documents, and null ids sort last. Long texts are not truncated, and the threshold
    is inclusive. Other columns are ignored. Empty input returns an empty result.
    """
    return _assign_duplicate_classes(docs, config).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class of `near_duplicate_classes`.

    All columns are preserved. Exact duplicate rows are also reduced to one.
    """
    is_canonical = "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    duplicate_keys = (
        _assign_duplicate_classes(docs, config)
        .groupBy(*_ROW_KEY_COLUMNS, expr(is_canonical).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    flagged = lookup_join(
        pack_rows(docs, **_row_key()), duplicate_keys, _ROW_KEY_COLUMNS
    )
    deduplicated = flagged.filter("stays").dropDuplicates(_ROW_KEY_COLUMNS)
    return flagged.filter("stays IS NULL").unionByName(deduplicated).select("row.*")


@dataclass(frozen=True)
class _TextLookup:
    """Lookup of the input `text` by row key, with a flag for whether any rows are duplicated."""

    rows: DataFrame
    has_repeats: bool

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return each row of `keys` once, with the row key replaced by its `text`."""
        joined = lookup_join(self.rows, keys, _ROW_KEY_COLUMNS, "inner").drop(
            *_ROW_KEY_COLUMNS
        )
        return joined.distinct() if self.has_repeats else joined


def _row_key() -> dict[str, Column]:
    return {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's id, key and shingle count, with its class's canonical row as `first`."""
    keyed = docs.select("doc_id", "text").withColumns(
        {**_row_key(), "text": sanitize_utf8()}
    )
    rows = materialize(_compute_sketches(keyed, config.shingle_words))
    duplicate_key_count = (
        rows.groupBy(*_ROW_KEY_COLUMNS).count().filter("count > 1").count()
    )
    texts = _TextLookup(keyed.drop("doc_id"), has_repeats=duplicate_key_count > 0)
    row_struct = expr(
        "struct(doc_id IS NULL AS nameless, doc_id, id_hash, text_hash, bytes)"
    )
    sets = materialize(
        rows.filter("n_shingles > 0")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min(row_struct).alias("first"), any_value("sketch").alias("sketch"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    roots = connected_components(
        _find_duplicate_edges(texts, _build_candidate_groups(sets, config), config)
    )

    set_roots = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    set_roots = set_roots.selectExpr(
        *_FINGERPRINT_COLUMNS, "first", "nvl(root, set_id) AS root"
    )
    canonical_rows = set_roots.groupBy("root").agg(F.min("first").alias("first"))
    classes = set_roots.drop("first").join(materialize(canonical_rows), "root")
    classified = rows.drop("sketch").join(classes, _FINGERPRINT_COLUMNS, "left")
    return classified.withColumn("first", coalesce("first", row_struct))


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict[str, object]:
        sets = ShingleSets.of(batch, shingle_words)
        sketches = [minhashes.tobytes() for minhashes in sets.sketches()]
        return dict(
            zip(_FINGERPRINT_COLUMNS, sets.fingerprints()),
            n_shingles=sets.sizes,
            sketch=sketches,
        )

    schema = "n_shingles long, print_a long, print_b long, sketch binary"
    with_size = texts.withColumn(
        "bytes", octet_length("text").cast("long") + _TEXT_OVERHEAD
    )
    return with_computed_columns(with_size, col("text"), sketch_batch, schema).drop(
        "text"
    )


def _build_candidate_groups(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of every candidate group, with its `depth`, `centre` and `blocks`."""
    sets = sets.select(
        "set_id", "sketch", "first.id_hash", "first.text_hash", "first.bytes"
    )
    final_groups = []
    for depth in DEPTHS:
        members = _get_group_members(
            _assign_nodes(sets, config, depth), sets.drop("sketch"), config, depth
        )
        needs_split = (col("blocks") > _FEW_BLOCKS) & lit(depth < DEPTHS[-1])
        final_groups.append(members.filter(~needs_split))
        if members.filter(needs_split).isEmpty():
            break
        sets = sets.join(members.filter(needs_split), "set_id", "left_semi")
    return reduce(DataFrame.unionByName, final_groups)


def _assign_nodes(sets: DataFrame, config: SimilarityConfig, depth: int) -> DataFrame:
    """Pair each `set_id` with every tree `node` it reaches at `depth`."""
    threshold = config.percent / 100
    num_trees = required_tree_count(threshold, depth, (1 - config.recall) / len(DEPTHS))

    def traverse_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(1024):
                sketches = np.frombuffer(
                    b"".join(chunk["sketch"].to_pylist()), np.uint16
                )
                rows, nodes = find_nodes_at_depth(
                    sketches.reshape(-1, SKETCH_SIZE), threshold, num_trees, depth
                )
                columns = [chunk["set_id"].take(rows), nodes.view(np.int64)]
                yield pa.record_batch(columns, ["set_id", "node"])

    return sets.select("set_id", "sketch").mapInArrow(
        traverse_trees, "set_id long, node long"
    )


def _get_group_members(
    nodes: DataFrame, sets: DataFrame, config: SimilarityConfig, depth: int
) -> DataFrame:
    """Merge `nodes` into candidate groups and return the `sets` in each group."""
    members = _merge_nodes(nodes).join(sets, "set_id").withColumn("depth", lit(depth))
    return materialize(_with_block_count(materialize(members), config, "blocks"))


def _merge_nodes(nodes: DataFrame) -> DataFrame:
    """Group the members of shared nodes by `centre`, the node's member with the most collisions."""
    node_sizes = materialize(nodes.groupBy("node").count().filter("count > 1"))
    collisions = F.sum("count").over(Window.partitionBy("set_id"))
    shared = materialize(
        nodes.join(node_sizes, "node").select("node", "set_id", collisions.alias("met"))
    )
    centres = shared.groupBy("node").agg(
        F.max(struct("met", "set_id"))["set_id"].alias("centre")
    )
    return (
        shared.join(materialize(centres), "node").select("centre", "set_id").distinct()
    )


def _with_block_count(
    members: DataFrame, config: SimilarityConfig, output_col: str
) -> DataFrame:
    num_blocks = ceil(F.sum("bytes") / config.block_bytes).alias(output_col)
    counts = materialize(members.groupBy(*_GROUP_KEY_COLUMNS).agg(num_blocks))
    return members.join(counts, _GROUP_KEY_COLUMNS)


def _find_duplicate_edges(
    texts: _TextLookup, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`a`, `b`) spanning the connected components of each candidate group."""
    block_ids = f"if(set_id = centre, {_all_block_ids_expr('blocks')}, array({_block_id_expr('blocks')}))"
    tasks = members.selectExpr(
        *_MEMBER_COLUMNS, f"explode({block_ids}) AS block", "0L AS stray_block"
    )
    edges = materialize(_compare_candidates(texts, tasks, config))

    split_members = members.filter("blocks > 1 AND set_id != centre")
    if split_members.isEmpty():
        return edges
    matched = edges.filter("b = centre").selectExpr(*_GROUP_KEY_COLUMNS, "a AS set_id")
    unmatched = split_members.join(matched, matched.columns, "left_anti")
    unmatched = materialize(_with_block_count(unmatched, config, "stray_blocks"))
    needs_split = (col("stray_blocks") > _FEW_BLOCKS) & (col("depth") < _EXACT_DEPTH)
    edges = edges.unionByName(
        _compare_candidates(
            texts,
            _build_cross_block_tasks(unmatched.filter(~needs_split), split_members),
            config,
        )
    )
    if unmatched.filter(needs_split).isEmpty():
        return edges
    to_regroup = split_members.join(
        materialize(
            unmatched.filter(needs_split).select(*_GROUP_KEY_COLUMNS).distinct()
        ),
        _GROUP_KEY_COLUMNS,
    )
    return edges.unionByName(
        _find_duplicate_edges(
            texts, _build_exact_candidate_groups(texts, to_regroup, config), config
        )
    )


def _build_cross_block_tasks(unmatched: DataFrame, members: DataFrame) -> DataFrame:
    """Build tasks that pair each block of `unmatched` with each block of its group's `members`."""
    unresolved_groups = materialize(
        unmatched.select(*_GROUP_KEY_COLUMNS, "stray_blocks").distinct()
    )
    replicated_unmatched = unmatched.selectExpr(
        *_MEMBER_COLUMNS,
        f"explode({_all_block_ids_expr('blocks')}) AS block",
        f"{_block_id_expr('stray_blocks')} AS stray_block",
    )
    replicated_members = members.join(unresolved_groups, _GROUP_KEY_COLUMNS).selectExpr(
        *_MEMBER_COLUMNS,
        _block_id_expr("blocks"),
        f"explode({_all_block_ids_expr('stray_blocks')})",
    )
    return replicated_unmatched.union(replicated_members).distinct()


def _build_exact_candidate_groups(
    texts: _TextLookup, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Regroup `members` by rare shingles so that every matching pair shares a candidate group."""
    sets = materialize(members.select("set_id", *_ROW_KEY_COLUMNS, "bytes").distinct())
    nodes = rare_shingle_nodes(texts.fetch(sets), config.shingle_words, config.percent)
    return _get_group_members(materialize(nodes), sets, config, _EXACT_DEPTH)


def _block_id_expr(block_count_col: str) -> str:
    return f"pmod(xxhash64(set_id), {block_count_col})"


def _all_block_ids_expr(block_count_col: str) -> str:
    return f"sequence(0L, {block_count_col} - 1)"


def _compare_candidates(
    texts: _TextLookup, tasks: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each task's texts and link each set to its component root, preferring the centre."""
    shingle_words = config.shingle_words
    percent = config.percent

    def find_edges(task: pa.Table) -> pa.Table:
        ids = task["set_id"].to_numpy()
        adjacency = ShingleSets.of(
            task["text"].combine_chunks(), shingle_words
        ).similar(percent)
        roots = ids[
            _first_reachable(
                adjacency, np.lexsort((ids, ids != task["centre"][0].as_py()))
            )
        ]
        edges = {"depth": task["depth"], "centre": task["centre"], "a": ids, "b": roots}
        return pa.table(edges).filter(ids != roots)

    grouped = texts.fetch(tasks).groupBy(*_GROUP_KEY_COLUMNS, "block", "stray_block")
    return grouped.applyInArrow(find_edges, "depth int, centre long, a long, b long")


def _first_reachable(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Label each vertex with the first vertex in `order` from its connected component."""
    roots = np.full(len(order), -1)
    for root in order:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
