"""Tests that KD-tree search returns exactly the same results as brute-force search."""

from __future__ import annotations

from itertools import zip_longest

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import assert_same_rows, collect_sorted_rows
from turnout.llm import sql
from turnout.llm.kd_tree import EUCLIDEAN, INNER_PRODUCT, KdTree, TopKResults
from turnout.llm.queries import nearest_vectors
from turnout.llm.search import build_index, top_k

SCHEMA = "vec_id long, vector array<long>"
SCORE_FUNCTIONS = {
    INNER_PRODUCT: lambda a, b: a * b,
    EUCLIDEAN: lambda a, b: -((a - b) ** 2),
}


def brute_force_top_k(rows, queries, k, metric=INNER_PRODUCT) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(
                    SCORE_FUNCTIONS[metric](a, b)
                    for a, b in zip_longest(query, vector, fillvalue=0)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, id_, -cost)
            for rank, (cost, id_) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def test_query_matches_sql(spark, delivered_dir):
    expected = corpus.run_sql(sql.NEAREST_VECTORS, delivered_dir, "embeddings")
    assert_same_rows(nearest_vectors(spark, delivered_dir), expected)


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_matches_brute_force_across_shards_rounds_and_blocks_with_ties_and_skew(
    spark, metric
):
    points = np.random.default_rng(0).integers(-4, 5, (600, 3))
    points[::3] = [4, 4, -4]
    rows = list(enumerate(points.tolist(), -100))
    vectors = corpus.table(spark, rows, SCHEMA)
    index = build_index(vectors, rows_per_shard=50, leaf_size=4)
    result = top_k(
        index, vectors.filter("vec_id % 10 = 0"), 7, metric, queries_per_block=25
    )
    assert collect_sorted_rows(result) == brute_force_top_k(rows, rows[::10], 7, metric)


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_bounding_boxes_prune_and_known_kth_score_improves_pruning(metric):
    points = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    tree = KdTree.build(np.arange(20_000), points, 16)
    queries = points[:50]
    unbounded = TopKResults(np.full(50, -(2**63)), np.zeros(50, np.int64), 5)
    num_scored = tree.search(queries, None, unbounded, metric)
    bounded = TopKResults(unbounded.scores[:, 1], unbounded.ids[:, 1], 5)
    assert tree.search(queries, None, bounded, metric) < num_scored < 0.05 * 50 * 20_000
    assert bounded.above_floor()[2].tolist() == unbounded.ids[:, 0].tolist()


def test_nodes_have_tight_bounding_boxes_and_split_at_median():
    tree = KdTree.build(
        np.arange(101), np.random.default_rng(2).integers(0, 99, (101, 4)), 8
    )
    for node, (start, stop) in enumerate(tree.spans):
        assert tree.low[node].tolist() == tree.points[start:stop].min(axis=0).tolist()
        assert tree.high[node].tolist() == tree.points[start:stop].max(axis=0).tolist()
    assert (tree.high[1] <= tree.low[2]).any()
    assert {len(leaf) for leaf in tree.leaves()} == {6, 7}


def test_edge_case_rows(spark):
    valid_rows = [
        (0, [10**9, 3]),
        (1, [10**9 - 1, 1]),
        (2, []),
        (3, [5]),
        *[(4, [1, -2, 3])] * 3,
    ]
    invalid_rows = [(None, [1, 1]), (5, None), (6, [1, None]), (7, [2**62, 1])]
    vectors = corpus.with_conflicting_columns(
        corpus.table(spark, valid_rows + invalid_rows, SCHEMA), "score", "shard"
    )
    result = top_k(build_index(vectors, rows_per_shard=2), vectors, 20)
    assert collect_sorted_rows(result) == brute_force_top_k(
        valid_rows, valid_rows[:5], 20
    )


def test_query_excludes_non_finite_vectors(spark, tmp_path):
    rows = [(0, [0.5, -0.01]), (1, [1.0, 1.0]), (2, [float("nan"), 1.0])]
    rows += [(20, [float("-inf"), 0.0]), (3, None), (4, [None, 1.0]), (5, [3e38, 0.0])]
    embeddings = corpus.table(spark, rows, "vec_id long, embedding array<float>")
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(nearest_vectors(spark, str(tmp_path))) == [
        (0, 1, 1, 32 * 64 - 64)
    ]


def test_empty_tables(spark):
    single_row_df = corpus.table(spark, [(0, [1, 2])], SCHEMA)
    empty_df = corpus.table(spark, [], SCHEMA)
    assert top_k(build_index(empty_df), single_row_df, 3).collect() == []
    assert top_k(build_index(single_row_df), empty_df, 3).collect() == []
