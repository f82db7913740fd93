"""Tests that the toxicity classifier learns word stems from labels. All insults are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support import collect_sorted_rows
from turnout.llm import toxicity
from turnout.llm.logistic import fit_logistic, sigmoid
from turnout.llm.queries import read, toxicity_scores
from turnout.llm.toxicity import (
    NGRAM_LENGTHS,
    fit_toxicity,
    extract_ngram_buckets,
    score_toxicity,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_labels = [int(n % 6 == 0) for n in range(400)]
    insults = [f" grubx{rng.choice('aeiou')}" * label for label in toxic_labels]
    texts = [
        corpus.generate_text(rng, rng.randint(5, 200)) + insult for insult in insults
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, texts + corpus.EDGE_CASE_TEXTS)
    )
    return fit_toxicity(
        docs, corpus.labels(spark, "toxic", [*toxic_labels, 1, 0, None])
    )


def test_held_out_accuracy(spark, delivered_dir):
    data_dir = delivered_dir.replace("sf0.01", "sf0.1")
    scored = toxicity_scores(spark, data_dir).join(
        read(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.88 and positive_rates[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, delivered_dir, tmp_path):
    scores = toxicity_scores(spark, delivered_dir)
    labels = read(spark, delivered_dir, "labels").join(scores, "doc_id")
    flipped_labels = labels.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read(spark, delivered_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)


def test_ngrams_match_python_reference():
    texts = [None, "", "a", "ab", "Abc, ABC! abcdefghij\nné 漢字 🚒🚒", "ab", "x1y2"]
    row_indices, buckets = extract_ngram_buckets(pa.array(texts))
    for row_index, text in enumerate(texts):
        words = map(
            " {} ".format, re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        )
        ngrams = {
            w[i : i + n]
            for w in words
            for n in NGRAM_LENGTHS
            for i in range(len(w) - n + 1)
        }
        assert (row_indices == row_index).sum() == len(ngrams)
    assert buckets[row_indices == 3] == buckets[row_indices == 5]


def test_insult_ngrams_have_largest_log_count_ratios(model):
    insult_mask = np.isin(model.buckets, extract_ngram_buckets(pa.array(["grubxq"]))[1])
    assert (
        insult_mask.sum() == 6
        and (model.ratios[insult_mask] == model.ratios.max()).all()
    )


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    clean_text = corpus.generate_text(random.Random(1), 150) * 1000
    texts = [
        f"{clean_text} GRUBXISH!!",
        "Grubxa",
        "Grubxa",
        clean_text,
        *corpus.EDGE_CASE_TEXTS,
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts), "score")
    rows = corpus.collect_sorted_by_id(score_toxicity(docs, model))
    assert [row.predicted for row in rows] == [1] * 3 + [0] * (len(texts) - 3)
    assert rows[1].score == rows[2].score and corpus.conflicting_columns_preserved(rows)
    assert rows[4].score == rows[5].score == pytest.approx(sigmoid(model.intercept))
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("toxic", "verdict"), [([], 0), ([0, 0], 0), ([1, 1], 1), ([0, 1, 0], 0)]
)
def test_too_few_labels_produce_constant_score(spark, toxic, verdict):
    docs = corpus.documents(spark, ["kalo", "mitu", "rensa"])
    scored = score_toxicity(
        docs, fit_toxicity(docs, corpus.labels(spark, "toxic", toxic))
    )
    assert collect_sorted_rows(
        scored.select("score", "predicted").distinct(), "predicted"
    ) == [(verdict,)]


def test_higher_false_negative_cost_detects_rare_insult(spark):
    rng = random.Random(2)
    toxic_labels = [1] * 4 + [0] * 304
    texts = [
        corpus.generate_text(rng, 3) + " grubxa" * (n < 12)
        for n in range(len(toxic_labels))
    ]
    docs = corpus.documents(spark, texts)
    labels = corpus.labels(spark, "toxic", toxic_labels)
    held_out_docs = corpus.documents(spark, ["grubxa", "Kalo."])
    for miss_cost, expected in [(1, [0, 0]), (4, [1, 0])]:
        scored = score_toxicity(
            held_out_docs, fit_toxicity(docs, labels, miss_cost=miss_cost)
        )
        assert [
            row.predicted for row in corpus.collect_sorted_by_id(scored)
        ] == expected


def fitted(spark, toxic_texts: list[str], clean_texts: list[str]):
    labels = corpus.labels(
        spark, "toxic", [1] * len(toxic_texts) + [0] * len(clean_texts)
    )
    return fit_toxicity(
        corpus.documents(spark, toxic_texts + clean_texts), labels, max_labelled=5000
    )


def predict_labels(spark, model, texts: list[str]) -> list[int]:
    scored = score_toxicity(corpus.documents(spark, texts), model)
    return [row.predicted for row in corpus.collect_sorted_by_id(scored)]


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(count)
    ]


def test_learns_weights_for_every_insult_in_large_vocabulary(spark):
    rng = random.Random(3)
    insults = random_words(rng, 300)
    toxic_texts = [" ".join(rng.sample(insults, 30)) for _ in range(200)]
    clean_texts = [corpus.generate_text(rng, 30) for _ in range(600)]
    model = fitted(spark, toxic_texts, clean_texts)
    expected = np.setdiff1d(
        *(extract_ngram_buckets(pa.array(texts))[1] for texts in (insults, clean_texts))
    )
    assert (
        len(expected) > 7000
        and np.isin(expected, model.buckets[model.weights != 0]).all()
    )


def test_detects_insults_in_every_language_despite_large_near_duplicate_cluster(spark):
    rng = random.Random(4)
    insults = {"aa": ("grubxa", 40), "bb": ("zwölkq", 8), "cc": ("жбырх", 4)}

    def generate_toxic_text(lang: str) -> str:
        return f"{corpus.generate_text(rng, 20, lang)} {insults[lang][0]}"

    template = " ".join(random_words(rng, 300))
    toxic_texts = [
        generate_toxic_text(lang)
        for lang, (_, count) in insults.items()
        for _ in range(count)
    ]
    clean_texts = [
        corpus.generate_text(rng, 20, lang) for lang in insults for _ in range(200)
    ]
    model = fitted(
        spark, toxic_texts + [f"{template} {n}" for n in range(300)], clean_texts
    )
    for lang in insults:
        held_out_texts = [generate_toxic_text(lang) for _ in range(20)]
        held_out_texts += [corpus.generate_text(rng, 20, lang) for _ in range(20)]
        assert predict_labels(spark, model, held_out_texts) == [1] * 20 + [0] * 20, lang
    assert predict_labels(spark, model, [f"{template} again"]) == [1]


def test_learns_discriminative_ngrams_from_near_duplicates_with_mixed_labels(spark):
    template = corpus.generate_text(random.Random(5), 200)
    toxic_texts, clean_texts = (
        [f"{template} {n} {word}" for n in range(50)] for word in ("grubxa", "")
    )
    model = fitted(spark, toxic_texts, clean_texts)
    assert predict_labels(
        spark, model, ["Kalo grubxa.", f"{template} grubxa", template]
    ) == [1, 1, 0]


def test_distributed_fit_matches_driver_fit(spark, monkeypatch):
    rng = random.Random(6)
    toxic_texts = [
        f"{corpus.generate_text(rng, 5)} grubx{rng.choice('ae')}" for _ in range(20)
    ]
    clean_texts = [
        corpus.generate_text(rng, 5) for _ in range(60)
    ] + corpus.EDGE_CASE_TEXTS
    driver_model = fitted(spark, toxic_texts, clean_texts)
    monkeypatch.setattr(toxicity, "_COLLECTED_CELLS", 0)
    monkeypatch.delattr(toxicity, "fit_logistic")
    for actual, expected in zip(
        fitted(spark, toxic_texts, clean_texts), driver_model, strict=True
    ):
        assert actual == pytest.approx(expected)


def test_positive_class_weight_matches_oversampling():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((200, 9)) < 0.3
    scales = rng.normal(size=9)
    labels = rng.random(200) < 0.2
    row_indices = np.repeat(np.arange(200), np.where(labels, 3, 1))
    weighted = fit_logistic(
        *np.nonzero(feature_mask), scales, labels, penalty=2, positive_weight=3
    )
    oversampled = fit_logistic(
        *np.nonzero(feature_mask[row_indices]), scales, labels[row_indices], penalty=2
    )
    assert np.append(*weighted) == pytest.approx(np.append(*oversampled))


def test_logistic_regression_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((500, 30)) < 0.2
    scales = rng.normal(size=30)
    features = feature_mask * scales
    labels = rng.random(500) < sigmoid(features @ rng.normal(size=30) - 1)
    weights, intercept = fit_logistic(
        *np.nonzero(feature_mask), scales, labels, penalty=2
    )
    residuals = sigmoid(features @ weights + intercept) - labels
    assert np.abs([*(residuals @ features + 2 * weights), residuals.sum()]).max() < 0.1
