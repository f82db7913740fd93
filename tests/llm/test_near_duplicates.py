"""Test that the chosen-path join finds the same clusters as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from tests.llm import corpus
from tests.support import assert_same_rows, collect_sorted_rows
from turnout.llm import sql
from turnout.llm.chosen_path import find_nodes_at_depth, required_tree_count
from turnout.llm.components import connected_components
from turnout.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from turnout.llm.prefix_filter import rare_shingle_nodes
from turnout.llm.queries import duplicate_classes
from turnout.llm.shingles import ShingleSets


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in corpus.words_of(text)]
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicate_classes(texts, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = [build_shingles(text, similarity.shingle_words) for text in texts]
    classes = list(range(len(texts)))
    for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 100 * len(a & b) >= similarity.percent * len(a | b)
            and classes[m] != classes[n]
        ):
            low, high = sorted((classes[m], classes[n]))
            classes = [low if label == high else label for label in classes]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(classes)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.fixture
def task_sizes(monkeypatch) -> list[int]:
    """Record the number of texts in each comparison task (`applyInArrow` group) during a test."""
    sizes = []

    def record_group_sizes(grouped, *args, original_apply=GroupedData.applyInArrow):
        sizes.extend(group["count"] for group in grouped.count().collect())
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_group_sizes)
    return sizes


def test_query_matches_reference_sql(spark, delivered_dir):
    expected = corpus.run_sql(sql.DUPLICATE_CLASSES, delivered_dir, "documents")
    assert_same_rows(duplicate_classes(spark, delivered_dir), expected)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 85, block_bytes=30_000)]
)
def test_handles_skewed_clusters_chains_and_shared_passages(
    spark, similarity, as_if_huge
):
    rng = random.Random(0)
    base = corpus.generate_text(rng, 120)
    passage = corpus.generate_text(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(250)]
    texts += [apply_random_edits(rng, text, 1).upper() for text in texts[:60]]
    texts += [make_numbered_words(3 * n, 3 * n + 50) for n in range(120)]
    texts += [
        f"{passage} {corpus.generate_text(rng, 30)}" for _ in range(80)
    ] + corpus.EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    result = near_duplicate_classes(corpus.documents(spark, texts), similarity)
    assert collect_sorted_rows(result) == brute_force_duplicate_classes(
        texts, similarity
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    sizes = [(100, 85 - n % 2) for n in range(600)]
    texts = [
        make_numbered_words(200 * n, 200 * n + size + 2)
        for n, pair in enumerate(sizes)
        for size in pair
    ]
    result = near_duplicate_classes(
        corpus.documents(spark, texts), SimilarityConfig(3, 85)
    )
    assert collect_sorted_rows(result.filter("NOT kept"), "doc_id") == [
        (n,) for n in range(1, 1200, 4)
    ]


@pytest.mark.parametrize(("depth", "miss_rate"), [(4, 0.3), (4, 0.03), (12, 0.1)])
def test_required_tree_count_achieves_target_recall(depth, miss_rate):
    texts = [
        make_numbered_words(100 * n, 100 * n + size)
        for n in range(2000)
        for size in (50, 40)
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches()
    rows, nodes = find_nodes_at_depth(
        sketches, 0.8, required_tree_count(0.8, depth, miss_rate), depth
    )
    matched = np.unique(
        rows[rows % 2 == 0][np.isin(nodes[rows % 2 == 0], nodes[rows % 2 == 1])]
    )
    assert miss_rate / 4 < 1 - len(matched) / 2000 < miss_rate * 1.2


def test_overlaps_are_exact():
    rng = random.Random(1)
    texts = [
        make_numbered_words(n, n + rng.randrange(900))
        for n in rng.choices(range(5000), k=200)
    ]
    shingle_sets = [build_shingles(text, 3) for text in texts]
    overlaps = ShingleSets.of(pa.array(texts), 3).overlaps()
    assert overlaps.tolist() == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 900)), (7000, 7000)]
    result = connected_components(corpus.table(spark, edges, "a long, b long"))
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in [*range(501, 900), 999]
    ]
    assert collect_sorted_rows(result) == expected


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rng = random.Random(3)
    a, b, c, long_text = (
        corpus.generate_text(rng, size) for size in (99, 99, 99, 150_000)
    )
    rows = [(5, a), (5, a), (None, a), (6, a + " more"), (5, b), (5, b + " more")]
    rows += [(None, c), (None, c)]
    rows += [
        (8, long_text),
        (7, apply_random_edits(rng, long_text, 900)),
        (9, None),
        (10, None),
        (11, ""),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, "doc_id long, text string"), "kept"
    )
    deduplicated = corpus.collect_sorted_by_id(drop_near_duplicates(docs))
    assert [row.doc_id for row in deduplicated] == [None, 5, 5, 7, 9, 10, 11]
    assert corpus.conflicting_columns_preserved(deduplicated) and deduplicated[
        0
    ].kept == {"mine": 1}


def test_empty_table(spark):
    assert near_duplicate_classes(corpus.documents(spark, [])).collect() == []


def test_exact_duplicate_rows_are_compared_once(spark, task_sizes):
    rows = [(1, make_numbered_words(0, 50))] * 3000 + [(2, make_numbered_words(0, 51))]
    result = near_duplicate_classes(
        corpus.table(spark, rows, "doc_id long, text string")
    )
    assert collect_sorted_rows(result.groupBy("doc_id", "component_id").count()) == [
        (1, 1, 3000),
        (2, 1, 1),
    ]
    assert task_sizes == [2]


def test_boilerplate_does_not_trigger_all_pairs_comparison(spark, task_sizes):
    rng = random.Random(4)
    similarity = SimilarityConfig(block_bytes=30_000)
    boilerplate = corpus.generate_text(rng, 170)
    texts = [
        f"{boilerplate} {corpus.generate_text(rng, rng.randint(24, 30))}"
        for _ in range(600)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:100]]
    result = near_duplicate_classes(corpus.documents(spark, texts), similarity)
    assert collect_sorted_rows(result) == brute_force_duplicate_classes(
        texts, similarity
    )
    assert sum(size**2 for size in task_sizes) < len(texts) ** 2 / 2


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_share_a_rare_shingle(spark, percent):
    rng = random.Random(percent)
    words = make_numbered_words(0, 12).split()
    texts = [" ".join(rng.sample(words, rng.randint(0, 12))) for _ in range(300)]
    docs = corpus.documents(spark, texts).withColumnRenamed("doc_id", "set_id")
    nodes = [set() for _ in texts]
    for set_id, node in rare_shingle_nodes(docs, 1, percent).collect():
        nodes[set_id].add(node)
    pairs = combinations(enumerate(build_shingles(text, 1) for text in texts), 2)
    similar_pairs = [
        (m, n)
        for (m, a), (n, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    assert similar_pairs and all(nodes[m] & nodes[n] for m, n in similar_pairs)
