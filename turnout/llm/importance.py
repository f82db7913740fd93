"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models, bags of hashed n-grams, are fitted: one to the target text and one to all of
the raw corpus. A document's importance weight is the ratio of its likelihoods under the two. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights.

The n-grams are word unigrams, word bigrams and trigrams of word *shapes*. A shape encodes a word's
capitals, digits and punctuation and whether it repeats the previous word, which generalises to
low-quality text made of out-of-vocabulary words.

Texts are scanned but never shuffled, apart from the bounded sample of labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, log

from turnout.llm.columns import iter_slices, sanitize_utf8, with_computed_columns
from turnout.llm.sampling import sample_labels, uniform
from turnout.llm.words import WordBatch, mix64
from turnout.workspace import materialize

# Hash buckets shared by unigrams and bigrams. Shape trigrams use a second range of the same size.
BUCKETS = 2**15

# Pseudocount per bucket that smooths the target model towards the raw model.
# This keeps a small target set from overfitting to its own documents.
PRIOR_COUNT = 100.0

_HISTOGRAM_BINS = 4096

# Lookup table for shapes: letters and digits map to their character class, other bytes are as is.
_BYTE_KINDS = np.arange(256, dtype=np.uint64)
_BYTE_KINDS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_KINDS[ord("a") : ord("z") + 1] = _BYTE_KINDS[0x80:] = ord("a")


def select_by_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_labelled: int = 50_000,
) -> DataFrame:
    """Add `log_weight`, `gumbel_key` and `kept`, which flags the `k` sampled documents.

    The target set is the documents with `quality` 1 in a seeded sample of at most `max_labelled`
    labels. By default `k` is the estimated number of high-quality documents: those above the weight
    that best separates the sample's two classes, or all documents if either class is missing.

    A text that is null or has no words gets a null weight and is never kept. Rows with the same id
    and text get the same noise and are selected together, so the sample may exceed `k`; identical
    texts with different ids are sampled independently. Long texts are scored in full, in log space
    to avoid overflow. Existing columns with the output names are overwritten. Empty input returns
    an empty result.
    """
    sample_df = sample_labels(docs_df, labels_df, "quality", max_labelled)
    texts_df = docs_df.select("doc_id", "text").join(sample_df, "doc_id", "left")
    log_ratios = fit_log_ratios(texts_df.withColumnRenamed("label", "is_target"))
    keys_df = with_importance(texts_df, log_ratios, seed).select(
        "label", "log_weight", "gumbel_key"
    )
    keys_df = materialize(keys_df.filter("log_weight IS NOT NULL"))
    cutoff = kth_largest(
        keys_df, "gumbel_key", _estimate_high_quality_count(keys_df) if k is None else k
    )
    # Recomputing the scores is cheaper than shuffling the texts to join them to their keys.
    is_selected = coalesce(col("gumbel_key") >= cutoff, lit(False))
    return with_importance(docs_df, log_ratios, seed).withColumn("kept", is_selected)


def fit_log_ratios(raw_df: DataFrame) -> np.ndarray:
    """Compute each bucket's log ratio of target to raw probability from `text` and `is_target`.

    Both models are counted in one scan. Without target text they are equal.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            is_target = (
                batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            for chunk in iter_slices(batch["text"]):
                text_indices, buckets = hashed_ngrams(WordBatch(batch["text"][chunk]))
                totals[0] += np.bincount(buckets, minlength=2 * BUCKETS)
                totals[1] += np.bincount(
                    buckets[is_target[chunk][text_indices]], minlength=2 * BUCKETS
                )
        seen_buckets = np.flatnonzero(totals[0])
        yield pa.record_batch(
            [seen_buckets, *totals[:, seen_buckets]], ["bucket", "raw", "target"]
        )

    totals = (
        raw_df.select(sanitize_utf8().alias("text"), "is_target")
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    counts = np.zeros((2, 2 * BUCKETS))
    counts[:, totals["bucket"].to_numpy()] = (
        totals["raw"].to_numpy(),
        totals["target"].to_numpy(),
    )
    raw_model = (counts[0] + 1 / BUCKETS) / (counts[0].sum() + 2)
    expected_counts = raw_model * counts[1].sum()
    target_model = (
        raw_model * (counts[1] + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT)
    )
    return np.log(target_model / target_model.sum() / raw_model)


def with_importance(
    docs_df: DataFrame, log_ratios: np.ndarray, seed: int = 0
) -> DataFrame:
    """Add `log_weight` and `gumbel_key` (log weight plus seeded noise); null if text has no words."""

    def compute_log_weights(texts: pa.Array) -> dict[str, pa.Array]:
        words = WordBatch(texts)
        text_indices, buckets = hashed_ngrams(words)
        log_weights = np.bincount(
            text_indices, log_ratios[buckets], words.count
        ).astype(np.float64)
        return {"log_weight": pa.array(log_weights, mask=words.per_text == 0)}

    noise = -log(-log(uniform(lit(seed), "doc_id", "text")))
    weighted_df = with_computed_columns(
        docs_df, sanitize_utf8(), compute_log_weights, "log_weight double"
    )
    return weighted_df.withColumn("gumbel_key", col("log_weight") + noise)


def hashed_ngrams(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram."""
    shapes = np.zeros(len(words.hashes), np.uint64)
    shapes[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    for offsets in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << np.uint64(8) | _BYTE_KINDS[words.data[offsets]]
    bigram_starts, bigrams = words.windows(2)
    trigram_starts, trigrams = words.windows(3, mix64(shapes))
    text_indices = [
        words.owners,
        words.owners[bigram_starts],
        words.owners[trigram_starts],
    ]
    bitmask = BUCKETS - 1
    buckets = [
        words.hashes & bitmask,
        bigrams & bitmask,
        (trigrams & bitmask) + BUCKETS,
    ]
    return np.concatenate(text_indices), np.concatenate(buckets).view(np.int64)


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the kth largest value in a column of finite values.

    Returns the minimum if there are fewer than `k` values, and infinity if there are none or
    `k` < 1. Each pass builds a fixed-size histogram and narrows the search to one bin, so `k` may
    be any fraction of the row count and the rows are never sorted.
    """
    value = col(column)
    aggregates = F.count(value), F.min(value), F.max(value)
    count, low, high = df.agg(*aggregates).first()
    if k < 1 or not count:
        return float("inf")
    while count > k and low < high:
        bin_id = floor((value - low) / (high - low) * _HISTOGRAM_BINS)
        bins = (
            df.filter(value.between(low, high))
            .groupBy(bin_id)
            .agg(*aggregates)
            .collect()
        )
        for _, count, low, high in sorted(bins, reverse=True):
            if count >= k:
                break
            k -= count
    return low


def _estimate_high_quality_count(keys_df: DataFrame) -> int:
    """Count the documents above the log weight cutoff that misclassifies the fewest labels."""
    # The asinh scale yields only a few thousand bins, regardless of document length.
    bins = (
        keys_df.groupBy(expr("floor(64 * asinh(log_weight)) AS bin"))
        .agg(F.count("*"), expr("count_if(label)"), expr("count_if(NOT label)"))
        .collect()
    )
    bin_ids, totals, positives, negatives = (
        np.array(sorted(bins), np.int64).reshape(-1, 4).T
    )
    if not positives.any() or not negatives.any():
        return int(totals.sum())
    totals, positives, negatives = (
        np.bincount(bin_ids - bin_ids[0], counts)
        for counts in (totals, positives, negatives)
    )
    errors = np.cumsum(positives) - positives + np.cumsum(negatives[::-1])[::-1]
    best_cutoffs = np.flatnonzero(errors == errors.min())
    return int(totals[best_cutoffs[len(best_cutoffs) // 2] :].sum())
