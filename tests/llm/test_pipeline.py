"""Test that each stage drops only the intended rows. Low-quality and toxic texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import collect_sorted_rows
from turnout.llm.pieces import decode
from turnout.llm.queries import load_piece_model, read

SCHEMA = "doc_id long, text string, lang string, source string"
CLEAN = range(200)
JUNK = range(200, 240)
TOXIC = range(240, 290)
COPIES = range(290, 330)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [corpus.generate_text(rng, 40_000 if n == 99 else 120) for n in CLEAN]
    texts += [corpus.generate_text(rng, 120).replace(" ", " | ") for _ in JUNK]
    texts += [
        f"{corpus.generate_text(rng, 63)} Grubxa {corpus.generate_text(rng, 8).lower()}"
        for _ in TOXIC
    ]
    texts += [texts[n % 5] + " Kalo mitu." * (n % 2) for n in COPIES] + [None, ""]
    rows = [(n, text, None, ("a", "b", None)[n % 3]) for n, text in enumerate(texts)]
    docs = corpus.table(spark, [*rows, rows[7], (None, texts[8], None, None)], SCHEMA)
    docs = corpus.with_conflicting_columns(docs, "kept", "score", "size", "taken")
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(0, 290, 2)]
    labels = corpus.table(spark, labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path):
    tokens = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == read(spark, data_dir, "documents").schema for df in stage_outputs
    )
    high_quality, non_toxic, deduplicated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_outputs
    )
    assert high_quality == Counter([*CLEAN, *TOXIC, *COPIES, 7, None])
    assert non_toxic == Counter([*CLEAN, *COPIES, 7, None])
    assert deduplicated == Counter(CLEAN)
    assert mixed.keys() <= deduplicated.keys() and set(mixed.values()) == {1, 2}
    decoded = corpus.collect_sorted_by_id(decode(tokens, load_piece_model()))
    expected = corpus.collect_sorted_by_id(stage_outputs[-1])
    assert [row.text for row in decoded] == [row.text for row in expected]
    assert corpus.conflicting_columns_preserved(decoded)


def test_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    interrupted_dir = tmp_path / "stopped"
    resumed_dir = tmp_path / "resumed"
    # The quality stage would drop these rows, so finding them in the output shows it was not rerun.
    low_quality_docs = read(spark, data_dir, "documents").filter(
        f"doc_id BETWEEN {JUNK[0]} AND {JUNK[-1]}"
    )
    low_quality_docs.write.parquet(f"{interrupted_dir}/near_dedup")
    (interrupted_dir / "mixing").mkdir()
    corpus_pipeline.main(
        [data_dir, str(resumed_dir), "--resume-from", str(interrupted_dir)]
    )
    assert {table.name for table in resumed_dir.iterdir()} == {
        "mixing",
        "sentencepiece",
    }
    tokens = corpus_pipeline.run(spark, data_dir, resume_from=str(resumed_dir))
    mixed = corpus_pipeline.mix(spark, low_quality_docs, data_dir)
    assert (
        collect_sorted_rows(tokens, "doc_id")
        == collect_sorted_rows(mixed, "doc_id")
        != []
    )


def test_rejects_existing_output_and_missing_resume_directory(
    spark, data_dir, tmp_path
):
    (tmp_path / "mixing").write_text("someone's work")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["someone's work"]
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, data_dir, resume_from=f"{tmp_path}/mistyped")


def test_every_stage_handles_empty_input(spark, data_dir):
    empty_docs = read(spark, data_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_docs, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
