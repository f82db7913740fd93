"""Tests that text statistics are exact and learned rules are compact and generalize to new rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import assert_same_rows
from turnout.llm import sql
from turnout.llm.decision_list import Rule, Threshold, learn_rules
from turnout.llm.quality_rules import apply_quality_rules, fit_quality_rules
from turnout.llm.queries import read, rule_verdicts
from turnout.llm.text_statistics import statistics

FRAGMENTS = ["a ", "a\n", "é#", "\r", "longer_than_eight_bytes b c " * 3]


def compute_expected_statistics(text: str | None) -> dict[str, int]:
    words = corpus.words_of(text)
    lines = list(filter(corpus.words_of, (text or "").split("\n")))
    ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
    }


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_statistics_match_python_reference(generated_texts):
    texts = generated_texts + corpus.EDGE_CASE_TEXTS + generated_texts
    actual = statistics(pa.array(texts, pa.string()))
    for row_index, text in enumerate(texts):
        expected = compute_expected_statistics(text)
        assert {name: actual[name][row_index] for name in expected} == expected


def test_query_matches_sql_and_rejects_rows_failing_base_rules(spark, delivered_dir):
    verdicts = rule_verdicts(spark, delivered_dir)
    expected = corpus.run_sql(sql.BASE_STATISTICS, delivered_dir, "documents")
    assert_same_rows(verdicts.drop("kept", "rejected_by"), expected)
    assert verdicts.where("kept AND base_failed").isEmpty()
    plan = corpus.get_executed_plan(verdicts.where("kept"))
    assert (
        "CASE WHEN" in plan and "Exchange" not in plan and plan.count("EvalPython") == 1
    )


def test_held_out_accuracy(spark, delivered_dir):
    docs, labels = (
        read(spark, delivered_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    predictions = apply_quality_rules(docs, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    accuracy = (
        predictions.where("NOT base_failed")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()
    )
    assert 0 < len(rules) < 5 and accuracy[0] >= 0.97


def test_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (features.a > 0.6) & (features.b <= 0.4) | (features.c > 0.9)
    rules = learn_rules(
        features[:3000], (true_labels ^ (rng.random(6000) < 0.03))[:3000]
    )
    predictions = np.any([rule.holds(features[3000:]) for rule in rules], axis=0)
    assert (predictions == true_labels[3000:]).mean() > 0.98
    assert sum(len(rule.thresholds) for rule in rules) <= 8


def test_constant_features_produce_no_rules():
    features = pd.DataFrame({"a": [1.0] * 9})
    assert learn_rules(features, pd.Series([True, False, False] * 3)) == []
    assert learn_rules(features, pd.Series([True] * 9)) == []


def test_reports_first_matching_rule_and_handles_edge_case_rows(spark):
    rng = random.Random(1)
    valid_text = corpus.generate_text(rng, 20)
    long_text = corpus.generate_text(rng, 150_000)
    texts = [
        valid_text,
        valid_text,
        long_text,
        valid_text.upper() + " 123",
        valid_text + " 123",
        *corpus.EDGE_CASE_TEXTS,
    ]
    thresholds = Threshold("capital_share", True, 0.5), Threshold(
        "digit_share", True, 0
    )
    rules = [Rule((threshold,)) for threshold in thresholds]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, texts), "n_words", "kept"
    )
    rows = corpus.collect_sorted_by_id(apply_quality_rules(docs, rules))
    assert [row.kept for row in rows] == [True] * 3 + [False] * (len(texts) - 3)
    reasons = [row.rejected_by for row in rows[2:6]]
    assert reasons == [None, "capital_share > 0.5", "digit_share > 0", "n_words < 20"]
    assert rows[2].n_words == 150_000 and corpus.conflicting_columns_preserved(rows)


def test_empty_tables(spark):
    docs = corpus.documents(spark, corpus.EDGE_CASE_TEXTS)
    labels = corpus.labels(spark, "quality", [0, 1])
    assert fit_quality_rules(docs, labels.limit(0)) == []
    assert fit_quality_rules(docs.limit(0), labels) == []
    assert apply_quality_rules(docs.limit(0), []).collect() == []
