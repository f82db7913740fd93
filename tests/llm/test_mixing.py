"""Test mixing targets, shard quotas and sampling against pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import corpus
from tests.support import collect_sorted_rows
from turnout.llm.mixing import (
    MixConfig,
    mix_sources,
    resample_documents,
    allocate_shard_quotas,
    weights_by_name,
    round_robin_weights,
)
from turnout.llm.queries import read, source_mix
from turnout.llm.words import word_count


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_on_target(rows) -> None:
    sizes, sampled_tokens = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert dict(sampled_tokens) == pytest.approx(targets, rel=0.005, abs=1)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "Z", "a", "é", None], [20, 4, 1, 9, 6], k=900)
    rows = [(n, source, rng.randint(0, 90)) for n, source in enumerate(sources)]
    return corpus.table(spark, rows, "doc_id long, source string, tokens int")


def test_query_meets_targets_without_python_udfs(spark, delivered_dir):
    mixed = source_mix(spark, delivered_dir)
    assert not corpus.uses_python_udf(mixed)
    rows = corpus.collect_sorted_by_id(mixed)
    docs = corpus.collect_sorted_by_id(read(spark, delivered_dir, "documents"))
    assert [row.size for row in rows] == [
        len(corpus.words_of(doc.text)) for doc in docs
    ]
    assert_on_target(rows)


@pytest.mark.parametrize(
    "votes", [(5300, 2400, 2300, 11, 650), (900, 900, 300, 300), (40,)]
)
def test_quotas_match_sequential_block_allocation(spark, votes):
    rows = [(f"s{n}", float(target)) for n, target in enumerate(votes)]
    targets = corpus.table(spark, rows, "source string, target double")
    quotas = allocate_shard_quotas(
        targets, MixConfig(shards=7, block_tokens=10, min_blocks=1)
    )
    n_blocks = round(sum(votes) / 10)
    allocated = [0] * len(votes)
    expected = Counter()
    for shard in range(7):
        while sum(allocated) < n_blocks * (shard + 1) // 7:
            next_source = max(
                range(len(votes)), key=lambda n: votes[n] / (2 * allocated[n] + 1)
            )
            allocated[next_source] += 1
            expected[f"s{next_source}", shard] += 1
    assert {
        (row.source, row.shard): row.quota for row in quotas.collect() if row.quota
    } == expected


def test_shards_are_balanced_and_tokens_are_unique_per_epoch(sized):
    weight = round_robin_weights((5, 2, 1))
    rows = mix_sources(sized, col("tokens"), weight, MixConfig(shards=5)).collect()
    assert_on_target(rows)
    shard_sizes = defaultdict(int)
    for row in rows:
        tokens = [
            (span.epoch, n) for span in row.spans for n in range(span.start, span.end)
        ]
        assert len(set(tokens)) == len(tokens) == row.taken
        for span in row.spans:
            shard_sizes[span.shard] += span.end - span.start
    assert len(shard_sizes) == 5 and max(shard_sizes.values()) < 1.01 * min(
        shard_sizes.values()
    )


def test_selection_depends_on_seed_but_not_partitioning(sized, configure):
    def sample_spans(docs, seed: int) -> list[tuple]:
        mixed = mix_sources(
            docs, col("tokens"), lit(1), MixConfig(budget=0.5, seed=seed)
        )
        return collect_sorted_rows(mixed, "doc_id", "spans")

    baseline = sample_spans(sized, 0)
    configure("spark.sql.shuffle.partitions", 37)
    assert sample_spans(sized.repartition(4), 0) == baseline != sample_spans(sized, 1)


def test_resamples_whole_documents_with_named_weights(sized):
    weight = weights_by_name({"hot": 1, None: 100, "Z": -1})
    mixed = resample_documents(sized, col("tokens"), weight, MixConfig(budget=0.6))
    before, after = (
        dict(df.groupBy("source").sum("tokens").collect()) for df in (sized, mixed)
    )
    assert mixed.columns == sized.columns and after.keys() == {"hot", None}
    assert after[None] == pytest.approx(2 * before[None], rel=1 / MixConfig.min_blocks)
    assert sum(after.values()) == pytest.approx(0.6 * sum(before.values()), abs=120)


def test_handles_edge_case_rows(spark):
    rows = [(n, text, "ab"[n % 2]) for n, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    rows += [(None, "said again " * 9, None)] * 4
    rows += [(50, None, "void"), (51, "w " * 200_000, "big")]
    docs = corpus.table(spark, rows, "doc_id long, text string, source string")
    docs = corpus.with_conflicting_columns(docs, "size", "taken")
    weight = round_robin_weights((5, 2, 1))
    mixed = mix_sources(docs, word_count(), weight).collect()
    assert len(mixed) == len(rows) and corpus.conflicting_columns_preserved(mixed)
    assert all(row.size == len(corpus.words_of(row.text)) for row in mixed)
    assert_on_target(mixed)
    null_text_mix = mix_sources(docs.filter("text IS NULL"), word_count(), weight)
    assert collect_sorted_rows(null_text_mix, "target", "taken") == [(0.0, 0)] * 2
    assert mix_sources(docs.limit(0), word_count(), weight).collect() == []
