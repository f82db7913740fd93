"""Test cross-parsing against a naive greedy search, and language identification on unseen text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import collect_sorted_rows
from turnout.llm.cross_parsing import SuffixAutomaton
from turnout.llm.language import PASSAGE_CHARS, fit_languages, identify_languages
from turnout.llm.queries import document_languages, read

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return training data with a 100:1 class imbalance between two of its languages."""
    rng = random.Random(0)
    langs = ["aa"] * 300 + ["bb"] * 3 + ["cc"] * 20
    rows = [(corpus.generate_text(rng, 60, lang), lang) for lang in langs]
    return corpus.table(
        spark, [*rows, (None, "dd"), ("123", "ee"), ("unlabelled", None)], SCHEMA
    )


@pytest.mark.parametrize("seed", range(12))
def test_phrase_starts_match_greedy_substring_search(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc"[: seed % 3 + 1], k=rng.choice([1, 7, 900])))
    text = bytes(rng.choices(b"abcd", k=700)) + sample * 3 + b"ab" * 800 + b"a" * 1003
    expected = [0]
    for end in range(1, len(text)):
        if text[expected[-1] : end + 1] not in sample:
            expected.append(end)
    starts = SuffixAutomaton.build(sample).phrase_starts(np.frombuffer(text, np.uint8))
    assert np.flatnonzero(starts).tolist() == expected


def test_parses_long_periodic_text_in_linear_time():
    starts = SuffixAutomaton.build(b"aaa").phrase_starts(
        np.full(3_000_000, ord("a"), np.uint8)
    )
    assert starts[::3].all() and starts.sum() == 1_000_000


def test_held_out_accuracy_without_label_leakage(spark, delivered_dir, tmp_path):
    predicted = document_languages(spark, delivered_dir)
    joined = predicted.join(read(spark, delivered_dir, "documents"), "doc_id")
    assert (
        joined.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.98
    )
    masked = joined.selectExpr("doc_id", "text", "if(held_out, 'xx', lang) AS lang")
    masked.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(predicted)


def test_identifies_rare_language_despite_class_imbalance(spark, labelled):
    rng = random.Random(1)
    langs = ["aa", "bb", "cc"] * 20
    docs = corpus.documents(
        spark, [corpus.generate_text(rng, 12, lang).upper() for lang in langs]
    )
    rows = corpus.collect_sorted_by_id(
        identify_languages(docs, fit_languages(labelled))
    )
    assert [row.lang_pred for row in rows] == langs and all(
        0 < row.score < 1 for row in rows
    )


def test_enforces_sample_size_and_language_count_limits(labelled):
    automata = fit_languages(labelled, max_docs=5, max_passages=3)
    assert sorted(automata) == ["aa", "bb", "cc"]
    assert automata["aa"].sample_bytes <= 3 * (PASSAGE_CHARS + 1)
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(labelled, max_languages=2)


def test_handles_edge_case_rows(spark, labelled):
    rng = random.Random(2)
    automata = fit_languages(labelled)
    mostly_cc = corpus.generate_text(rng, 30_000, "aa") + corpus.generate_text(
        rng, 120_000, "cc"
    )
    texts = [mostly_cc, mostly_cc, *corpus.EDGE_CASE_TEXTS]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts), "score")
    rows = corpus.collect_sorted_by_id(identify_languages(docs, automata))
    assert rows[0].lang_pred == "cc" and rows[0].score == rows[1].score
    assert corpus.conflicting_columns_preserved(rows)
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in automata and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)
    assert identify_languages(docs.limit(0), automata).collect() == []


def test_handles_ties_single_language_and_empty_training_set(spark):
    def fit_and_predict(*rows: tuple[str, str]) -> list[tuple]:
        automata = fit_languages(corpus.table(spark, rows, SCHEMA))
        predicted = identify_languages(corpus.documents(spark, ["kalo"]), automata)
        return collect_sorted_rows(predicted, "lang_pred", "score")

    assert fit_and_predict(("kalo mi", "y"), ("kalo mi", "x")) == [("x", 0.0)]
    assert fit_and_predict(("kalo mi", "y")) == [("y", 1.0)]
    assert fit_and_predict() == [("und", 0.0)]
