"""Test importance resampling: quality filtering and weighted sampling without replacement."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from turnout.llm.importance import (
    BUCKETS,
    PRIOR_COUNT,
    fit_log_ratios,
    hashed_ngrams,
    kth_largest,
    select_by_quality,
    with_importance,
)
from turnout.llm.queries import read
from turnout.llm.sampling import sample_labelled_texts, sample_labels
from turnout.llm.words import WordBatch


@pytest.fixture(scope="module")
def mixed() -> tuple[list[str], list[int]]:
    """Return synthetic texts and quality labels, with every fifth text corrupted."""
    rng = random.Random(1)
    quality = [int(n % 5 > 0) for n in range(200)]
    texts = [corpus.generate_text(rng, 80) for _ in quality]
    texts[::5] = [text.upper().replace(" ", "!! ") for text in texts[::5]]
    return texts, quality


def test_selects_held_out_documents_by_quality(spark, delivered_dir):
    docs, labels = (
        read(spark, delivered_dir, name) for name in ("documents", "labels")
    )
    selected = select_by_quality(docs, labels.filter("doc_id % 3 > 0"))
    held_out = selected.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    by_quality = held_out.selectExpr("quality", "int(kept)").groupBy("quality")
    keep_rates = dict(by_quality.avg("kept").collect())
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_selects_top_k_by_gumbel_key(spark, mixed):
    texts, quality = mixed
    docs = corpus.documents(spark, texts)
    labels = corpus.labels(spark, "quality", quality[:100])
    rows = (
        select_by_quality(docs, labels, k=57)
        .orderBy("gumbel_key", ascending=False)
        .collect()
    )
    assert [row.kept for row in rows] == [True] * 57 + [False] * 143
    repartitioned_rows = (
        select_by_quality(docs.repartition(5), labels, k=57).filter("kept").collect()
    )
    assert sorted(repartitioned_rows) == sorted(rows[:57])


def test_selection_probability_is_proportional_to_weight(spark):
    log_ratios = np.zeros(2 * BUCKETS)
    log_ratios[hashed_ngrams(WordBatch(pa.array(["heavy"])))[1]] = np.log(3)
    docs = corpus.documents(spark, ["heavy", "light"] * 4000)
    keys = np.array(
        [
            row.gumbel_key
            for row in corpus.collect_sorted_by_id(with_importance(docs, log_ratios))
        ]
    )
    assert np.mean(keys[0::2] > keys[1::2]) == pytest.approx(0.75, abs=0.025)


def test_log_ratios_match_smoothed_counts_over_all_rows(spark):
    rows = [("good", True)] * 900 + [("bad", True)] * 100 + [("bad", None)] * 1000
    log_ratios = fit_log_ratios(
        corpus.table(spark, rows, "text string, is_target boolean")
    )
    ratios = np.exp(log_ratios[hashed_ngrams(WordBatch(pa.array(["good", "bad"])))[1]])
    smoothed = (np.array([900, 100]) + PRIOR_COUNT) / (
        np.array([450, 550]) + PRIOR_COUNT
    )
    assert ratios == pytest.approx(smoothed / (smoothed @ [0.45, 0.55]), rel=0.01)


@pytest.mark.parametrize("k", [0, 1, 2, 300, 520, 700, 1003, 5000])
def test_kth_largest_matches_full_sort(spark, k):
    values = [
        1e12,
        -1e12,
        5e-324,
        *[0.25] * 200,
        *np.random.default_rng(0).normal(size=800),
    ]
    df = corpus.table(spark, [(float(value),) for value in values], "value double")
    expected = sorted(values, reverse=True)[:k][-1] if k else float("inf")
    assert kth_largest(df, "value", k) == expected


def test_handles_edge_case_rows(spark, mixed):
    texts, quality = mixed
    long_text = corpus.generate_text(random.Random(2), 150_000)
    edge_cases = [
        (None, texts[1]),
        (1, texts[1]),
        (900, long_text),
        *enumerate(corpus.EDGE_CASE_TEXTS, 1000),
    ]
    docs = corpus.table(
        spark, [*enumerate(texts), *edge_cases], "doc_id long, text string"
    )
    labels = corpus.labels(spark, "quality", [*quality[:100], None])
    rows = select_by_quality(
        corpus.with_conflicting_columns(docs, "kept"), labels.union(labels)
    ).collect()
    assert len(rows) == len(texts) + len(
        edge_cases
    ) and corpus.conflicting_columns_preserved(rows)
    kept_by_id = {row.doc_id: row.kept for row in rows}
    assert (
        [kept_by_id[n] for n in range(200)] == quality
        and kept_by_id[None]
        and kept_by_id[900]
    )
    assert len({row.gumbel_key for row in rows if row.doc_id == 1}) == 1
    blank_results = [
        (row.log_weight, row.kept) for row in rows if not corpus.words_of(row.text)
    ]
    assert blank_results == [(None, False)] * 3


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(spark, mixed):
    docs = corpus.documents(spark, mixed[0])
    empty_labels = corpus.labels(spark, "quality", [])
    assert select_by_quality(docs, empty_labels).filter("kept").count() == 200
    assert (
        select_by_quality(docs.limit(0), corpus.labels(spark, "quality", [1])).collect()
        == []
    )


def test_samples_are_bounded_and_exclude_invalid_or_conflicting_labels(spark):
    docs = corpus.documents(spark, [f"text {n % 400}" for n in range(500)])
    labels = corpus.labels(spark, "toxic", [1, None, 7, *[0] * 900])
    labels = labels.union(corpus.labels(spark, "toxic", [0]))
    assert {
        row.doc_id for row in sample_labels(docs, labels, "toxic", 999).collect()
    } == set(range(3, 500))
    assert sample_labels(docs, labels, "toxic", 40).count() == 40
    assert sample_labelled_texts(docs, labels, "toxic", 999).count() == 400
