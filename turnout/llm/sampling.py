"""Deterministic, size-bounded samples that provide all the training data for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from turnout.llm.columns import sanitize_utf8
from turnout.workspace import materialize


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def oversampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a fraction that yields `sample_size` rows, or slightly more, with high probability."""
    return (sample_size + 6 * sample_size**0.5 + 20) / max(total_rows, 1)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return the `max_rows` rows with the smallest hash of their `keys`. Scans `df` twice.

    Rows are prefiltered so that the final selection task reads little more than the sample.
    """
    sample_key = uniform(*keys)
    return (
        df.filter(sample_key < oversampling_fraction(max_rows, df.count()))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id` and a boolean `label` for up to `max_rows` documents, with a broadcast hint.

    Labels other than 0 or 1 are ignored. Ids with conflicting labels are dropped.
    """
    consistent_labels = (
        labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("least"), F.max("label").alias("most"))
        .filter("least = most")
        .selectExpr("doc_id", "most = 1 AS label")
    )
    matched_labels = materialize(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    return broadcast(materialize(bounded_sample(matched_labels, max_rows, "doc_id")))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` distinct pairs of `text` and boolean `label`.

    Pairs are deduplicated so that heavily duplicated texts cannot bias a model. Null texts are
    dropped. If several texts share an id, only the first in code point order is kept.
    """
    texts = docs.select("doc_id", sanitize_utf8().alias("text")).filter(
        "text IS NOT NULL"
    )
    joined = texts.join(sample_labels(docs, labels, label_col, max_rows), "doc_id")
    deduplicated = joined.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return deduplicated.select("text", "label").distinct()
