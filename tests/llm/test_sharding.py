"""Tests that sharding matches sequential insertion, is balanced and moves few rows on resize."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter

import pytest

from tests.llm import corpus
from tests.support import collect_sorted_rows
from turnout.llm.offsets import compute_offsets
from turnout.llm.queries import document_shards
from turnout.llm.sharding import HashRing, assign_shards, write_shards
from turnout.operators.skew import ROWS_PER_TASK_SETTING


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert {
        shard_sizes[shard] - len(rows) // num_shards for shard in range(num_shards)
    } <= {0, 1}
    expected = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize(
    "ring", [HashRing(24), HashRing(7, 2), HashRing(7, 2, slack=0.1), HashRing(1, 1)]
)
def test_matches_sequential_hash_ring_insertion(spark, ring):
    keys = spark.range(3001).selectExpr("id AS doc_id", "xxhash64(id) AS position")
    rows = assign_shards(keys, ring).orderBy("position").collect()
    positions, shard_ids = zip(*ring.points())
    capacities = ring.capacities(len(rows))
    shard_sizes = Counter()
    for row in rows:
        ring_index = bisect_right(positions, row.position)
        while (
            shard_sizes[shard := shard_ids[ring_index % len(shard_ids)]]
            == capacities[shard]
        ):
            ring_index += 1
        assert (row.shard, row.slot) == (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    assert max(shard_sizes.values()) < len(rows) * (1 + ring.slack) / ring.shards + 1


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.12), (0.25, 0.05)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    keys = spark.range(20_000).toDF("doc_id")
    before, after = (
        assign_shards(keys, HashRing(n, slack=slack)).drop("slot") for n in (24, 25)
    )
    assert 0.03 < after.subtract(before).count() / 20_000 < most_moved


def test_hot_key_is_split_across_tasks_without_changing_result(spark, configure):
    keys = spark.range(3000, numPartitions=10).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id"
    )
    expected = collect_sorted_rows(assign_shards(keys, HashRing(24)))
    configure(ROWS_PER_TASK_SETTING, 200)
    assert collect_sorted_rows(assign_shards(keys, HashRing(24))) == expected
    _, cells = compute_offsets(
        keys.selectExpr("0 AS line", "xxhash64(doc_id) AS draw", "1 AS size")
    )
    assert max(row.cell_size for row in cells.collect()) < 200


def test_query_handles_edge_case_rows(spark, tmp_path):
    docs = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "é" * 500_000),
        *[(7, "hot")] * 90,
        (None, None),
    ]
    docs_df = corpus.table(spark, docs, "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    sharded_df = document_shards(spark, str(tmp_path))
    assert not corpus.uses_python_udf(sharded_df)
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 24)
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
    assert Counter(tuple(row[:3]) for row in rows) == Counter(
        (
            (id_, 8, None)
            if text is None
            else (id_, len(text.encode()) + 8, zlib.crc32(text.encode()))
        )
        for id_, text in docs
    )


def test_handles_conflicting_columns_fewer_rows_than_shards_and_empty_input(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_TEXTS), "shard"
    )
    rows = assign_shards(docs, HashRing(24)).collect()
    assert_balanced_and_contiguous(rows, 24)
    assert corpus.conflicting_columns_preserved(rows)
    assert assign_shards(docs.limit(0), HashRing(24)).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(100).toDF("doc_id"), HashRing(2))
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=30)
    last_part = spark.read.parquet(f"{tmp_path}/shards/shard=1/part=1")
    assert [row.slot for row in last_part.collect()] == list(range(30, 50))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)
