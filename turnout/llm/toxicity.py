"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). Each feature is a binary indicator for a hashed n-gram, multiplied
by its log-count ratio between toxic and clean texts. L2-regularized logistic regression then relies
on that ratio unless the training data contradicts it. Unlike relative frequencies, binary features
are not diluted in long texts.

N-grams are extracted within lowercased words, padded with a space on each side. This lets stems
generalize to unseen suffixes and makes matching robust to capitalization and punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, log, when, xxhash64

from turnout.llm.columns import iter_slices, sanitize_utf8, with_computed_columns
from turnout.llm.copy_shares import DuplicateWeights, compute_duplicate_weights
from turnout.llm.logistic import fit_logistic, fit_logistic_on_spark, sigmoid
from turnout.llm.sampling import sample_labelled_texts
from turnout.llm.words import TextBatch, sorted_distinct
from turnout.workspace import materialize

NGRAM_LENGTHS = range(4, 9)
BUCKET_BITS = 22

# Critical value at p = 0.001 for the G-test of independence between an n-gram and the label.
MIN_EVIDENCE = 10.83

# Above this many (text, feature) pairs, fit the same model on the executors instead of the driver.
_COLLECTED_CELLS = 2**24

_TEXTS_PER_TASK = 2500
_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATORS_AS_SPACES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)
)


class ToxicityModel(NamedTuple):
    """The selected hash buckets in ascending order, with their log-count ratios and weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = 30_000,
    penalty: float = 2.0,
    miss_cost: float = 4.0,
) -> ToxicityModel:
    """Train on the `toxic` labels of a seeded sample of at most `max_labelled` full documents.

    N-grams are counted in Spark, and all that reach `MIN_EVIDENCE` become features. Near-duplicates
    are downweighted (see `compute_duplicate_weights`). Unless the sample contains both classes, the
    model predicts a constant score, which is below 0.5 if no example is toxic.

    A false negative costs up to `miss_cost` times as much as a false positive. At 1 the scores
    estimate probabilities, but class imbalance then keeps rare insults below 0.5. The cost is
    capped at the square root of the clean-to-toxic ratio, so a toxic minority never outweighs the
    clean class, which would flag texts without any evidence.
    """
    if miss_cost <= 0:
        raise ValueError("miss_cost must be positive")
    num_partitions = math.ceil(max_labelled / _TEXTS_PER_TASK)
    sample_df = materialize(
        sample_labelled_texts(docs_df, labels_df, "toxic", max_labelled).repartition(
            num_partitions
        )
    )
    num_toxic, num_clean = sample_df.selectExpr(
        "count_if(label)", "count_if(NOT label)"
    ).first()
    if not num_toxic or not num_clean:
        empty = np.empty(0, np.int64)
        return ToxicityModel(
            empty, empty, empty, math.log((2 * num_toxic + 1) / (2 * num_clean + 2))
        )

    sample_df = sample_df.withColumn("draw", xxhash64("text", "label"))
    row_hashes, is_toxic, weights = duplicate_weights = compute_duplicate_weights(
        sample_df
    )
    buckets, ratios, num_nonzero = _log_count_ratios(sample_df, duplicate_weights)
    cost = min(
        miss_cost, math.sqrt(max(weights[~is_toxic].sum() / weights[is_toxic].sum(), 1))
    )
    fit_args = ratios, is_toxic, penalty, cost, weights

    examples_df = sample_df.mapInArrow(
        partial(_build_examples, row_hashes, buckets), "row long, columns binary"
    )
    if num_nonzero > _COLLECTED_CELLS:
        sorted_df = examples_df.repartition(num_partitions, "row").sortWithinPartitions(
            "row"
        )
        return ToxicityModel(
            buckets, ratios, *fit_logistic_on_spark(sorted_df, *fit_args)
        )
    packed_features = examples_df.toArrow().sort_by("row")["columns"]
    rows = np.repeat(
        np.arange(len(row_hashes)), pc.binary_length(packed_features).to_numpy() // 4
    )
    columns = np.frombuffer(b"".join(packed_features.to_pylist()), np.int32)
    return ToxicityModel(buckets, ratios, *fit_logistic(rows, columns, *fit_args))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, from 0 (clean) to 1 (toxic), and `predicted` (1 if `score` >= 0.5, else 0).

    Null or empty text has no n-grams and is scored from the intercept alone. Identical texts get
    identical scores, and long texts are not truncated. Existing columns with the output names are
    overwritten. Empty input gives an empty result.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        text_ids, columns = _extract_features(texts, model.buckets)
        margins = np.bincount(
            text_ids, (model.weights * model.ratios)[columns], len(texts)
        )
        scores = sigmoid(margins + model.intercept)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_computed_columns(
        docs_df, sanitize_utf8(), score_batch, "score double, predicted int"
    )


def extract_ngram_buckets(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram bucket) pairs as two arrays.

    `bucket_mask` is an optional boolean mask over all buckets that selects which to include.
    """
    lowered = pc.utf8_lower(texts.fill_null(""))
    normalized = b" " + TextBatch(lowered).data.tobytes().translate(
        _SEPARATORS_AS_SPACES
    )
    code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4")
    text_ids = np.repeat(np.arange(len(texts)), pc.utf8_length(lowered).to_numpy() + 1)
    hashes = np.zeros(len(code_points), np.uint32)
    in_word = np.ones(len(code_points), bool)
    pair_chunks = []
    for length in range(1, NGRAM_LENGTHS.stop):
        last_chars = code_points[length - 1 :]
        hashes = (hashes[: len(last_chars)] + last_chars) * _MULTIPLIER
        in_word = in_word[: len(last_chars)]
        if length > 2:
            in_word &= code_points[length - 2 : -1] != ord(" ")
        if length in NGRAM_LENGTHS:
            buckets = hashes >> np.uint32(32 - BUCKET_BITS)
            starts = np.flatnonzero(in_word)
            if bucket_mask is not None:
                starts = starts[bucket_mask[buckets[starts]]]
            pair_chunks.append(text_ids[starts] << BUCKET_BITS | buckets[starts])
    pairs = sorted_distinct(np.concatenate(pair_chunks))
    return pairs >> BUCKET_BITS, pairs & (2**BUCKET_BITS - 1)


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bucket_mask = np.zeros(2**BUCKET_BITS, bool)
    bucket_mask[buckets] = True
    text_ids, matched_buckets = extract_ngram_buckets(texts, bucket_mask)
    return text_ids, np.searchsorted(buckets, matched_buckets)


def _build_examples(
    draws: np.ndarray, buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's row index into `draws` and its packed feature indices into `buckets`."""
    for batch in batches:
        rows = np.searchsorted(draws, batch["draw"].to_numpy())
        for text_slice in iter_slices(batch["text"]):
            text_ids, columns = _extract_features(batch["text"][text_slice], buckets)
            offsets = np.searchsorted(
                text_ids, np.arange(1, text_slice.stop - text_slice.start)
            )
            packed_features = [
                ids.tobytes() for ids in np.split(columns.astype(np.int32), offsets)
            ]
            yield pa.record_batch(
                [rows[text_slice], packed_features], ["row", "columns"]
            )


def _count_document_frequencies(
    weighed: DuplicateWeights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies and excess (sum of 1 - weight) per bucket and class."""
    names = ["bucket", "clean", "toxic", "clean_excess", "toxic_excess"]
    doc_freqs = np.zeros((2, 2**BUCKET_BITS), np.int32)
    for batch in batches:
        labels = batch["label"].cast(pa.int64()).to_numpy()
        row_excess = (
            1 - weighed.shares[np.searchsorted(weighed.draws, batch["draw"].to_numpy())]
        )
        for text_slice in iter_slices(batch["text"]):
            text_ids, buckets = extract_ngram_buckets(batch["text"][text_slice])
            np.add.at(
                doc_freqs.ravel(),
                (labels[text_slice] << BUCKET_BITS)[text_ids] + buckets,
                np.int32(1),
            )
            is_duplicate = (row_excess[text_slice] > 0)[text_ids]
            text_ids = text_ids[is_duplicate]
            bucket_ids, inverse = np.unique(
                buckets[is_duplicate].astype(np.int32), return_inverse=True
            )
            excess = np.zeros((2, len(bucket_ids)))
            np.add.at(
                excess,
                (labels[text_slice][text_ids], inverse),
                row_excess[text_slice][text_ids],
            )
            yield pa.record_batch(
                [bucket_ids, *np.zeros_like(excess, np.int32), *excess], names
            )
    bucket_ids = np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        [bucket_ids, *doc_freqs[:, bucket_ids], *np.zeros((2, len(bucket_ids)))], names
    )


def _g_statistic(
    toxic_freq: Column, clean_freq: Column, toxic: float, clean: float
) -> Column:
    """Compute a bucket's G statistic from its document frequencies and the two class totals."""
    rate = (toxic_freq + clean_freq) / (toxic + clean)
    cells = [(toxic_freq, toxic * rate), (toxic - toxic_freq, toxic * (1 - rate))]
    cells += [(clean_freq, clean * rate), (clean - clean_freq, clean * (1 - rate))]
    return 2 * sum(
        when(n > 0, n * log(n / expected)).otherwise(0) for n, expected in cells
    )


def _log_count_ratios(
    sample_df: DataFrame, weighed: DuplicateWeights
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return significant buckets, their smoothed log-count ratios and total document frequency.

    Counts are weighted so that a group of near-duplicates cannot mask a rare insult. N-grams in
    such a group may also qualify on unweighted counts, since they help detect further duplicates.
    """
    schema = (
        "bucket int, clean int, toxic int, clean_excess double, toxic_excess double"
    )
    counts_df = sample_df.mapInArrow(
        partial(_count_document_frequencies, weighed), schema
    )
    class_masks = {"toxic": weighed.labels, "clean": ~weighed.labels}
    sums = [F.sum(label).alias(f"{label}_texts") for label in class_masks]
    sums += [expr(f"sum({label} - {label}_excess) AS {label}") for label in class_masks]
    counts_df = materialize(counts_df.groupBy("bucket").agg(*sums))
    total_toxic, total_clean = counts_df.agg(*map(F.sum, class_masks)).fillna(0).first()

    class_counts = (int(mask.sum()) for mask in class_masks.values())
    weighted_counts = (
        float(weighed.shares[mask].sum()) for mask in class_masks.values()
    )
    unweighted_g = _g_statistic(col("toxic_texts"), col("clean_texts"), *class_counts)
    weighted_g = _g_statistic(col("toxic"), col("clean"), *weighted_counts)
    in_duplicates = expr("toxic + clean < toxic_texts + clean_texts")
    significant_df = counts_df.filter(
        greatest(weighted_g, when(in_duplicates, unweighted_g)) >= MIN_EVIDENCE
    )
    selected = significant_df.selectExpr(
        "bucket", *class_masks, "toxic_texts + clean_texts"
    ).toArrow()
    buckets, toxic_freq, clean_freq, doc_freqs = (
        c.to_numpy() for c in selected.sort_by("bucket").columns
    )

    # Smooth with two pseudocounts, split by the prior, to keep a rare n-gram's ratio near zero.
    prior = (total_toxic + 1) / (total_toxic + total_clean + 2)
    return (
        buckets,
        np.log((toxic_freq / prior + 2) / (clean_freq / (1 - prior) + 2)),
        int(doc_freqs.sum()),
    )
