"""Convert raw documents into a tokenised training data mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents` and `labels` tables. All stages except the last return rows of `docs` with every column
preserved, regardless of its name. Texts are never truncated, rows with a null id are processed like
any other, and an empty input produces an empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnout.llm.columns import filter_by_derived_columns
from turnout.llm.importance import select_by_quality
from turnout.llm.mixing import resample_documents, round_robin_weights
from turnout.llm.near_duplicates import drop_near_duplicates
from turnout.llm.pieces import encode
from turnout.llm.queries import SOURCE_WEIGHTS, load_piece_model, read
from turnout.llm.toxicity import fit_toxicity, score_toxicity
from turnout.llm.words import word_count
from turnout.session import build_session
from turnout.sources.folders import list_matching_paths, require_path
from turnout.workspace import resolve_output_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents for quality using importance resampling.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    labels = read(spark, sf_dir, "labels")
    return filter_by_derived_columns(
        docs, lambda df: select_by_quality(df, labels), "kept"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fitted on the labelled subset of `docs`.

    All rows are kept unless the labels include both classes. Null text is scored as empty text,
    and a score of exactly 0.5 counts as toxic.
    """
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    return filter_by_derived_columns(
        docs, lambda df: score_toxicity(df, model), "predicted = 0"
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity).

    Duplicate rows are reduced to one. Texts without words are never clustered.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each zero, one or two times.

    Null is treated as its own source, and texts without words are never sampled.
    """
    return resample_documents(docs, word_count(), round_robin_weights(SOURCE_WEIGHTS))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids, checked by a round-trip decode.

    Null text yields null ids and empty text yields an empty array. Existing columns that share a
    name with an output column are overwritten.
    """
    return encode(docs, load_piece_model()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_duplicates),
    ("mixing", mix),
    ("sentencepiece", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet for the next stage to read.

    Output is written to `output_dir`, which defaults to a new directory under
    `spark.checkpoint.dir`. Nothing is overwritten: if the directory already contains stage output,
    `FileExistsError` is raised before any stage runs.

    `resume_from` is the output directory of an interrupted run over the same data. If given, the
    pipeline resumes after that run's last completed stage.
    """
    run_dir = resolve_output_folder(spark, output_dir)
    if any(list_matching_paths(spark, f"{run_dir}/{name}") for name, _ in STAGES):
        raise FileExistsError(
            f"{run_dir} holds the tables of another run; name a new folder"
        )
    last_completed = _last_completed_stage(spark, resume_from) if resume_from else 0
    if last_completed:
        docs = spark.read.parquet(f"{resume_from}/{STAGES[last_completed - 1][0]}")
    else:
        docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[last_completed:]:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs


def _last_completed_stage(spark: SparkSession, run_dir: str) -> int:
    """Return the 1-based index of the last stage with a `_SUCCESS` marker in `run_dir`, or 0."""
    require_path(spark, run_dir)
    markers = (
        list_matching_paths(spark, f"{run_dir}/{name}/_SUCCESS") for name, _ in STAGES
    )
    return max((index for index, paths in enumerate(markers, 1) if paths), default=0)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the table of each stage")
    parser.add_argument(
        "--resume-from", metavar="FOLDER", help="output of an interrupted run"
    )
    args = parser.parse_args(argv)
    load_piece_model()  # Fail fast if the tokeniser is missing, rather than at the last stage.
    run(build_session(), args.data_dir, args.output_dir, args.resume_from)


if __name__ == "__main__":
    main()
