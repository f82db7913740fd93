"""Sample weights for labelled text that prevent near-duplicates from biasing a model."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnout.llm.columns import with_computed_columns
from turnout.llm.shingles import SKETCH_SIZE, ShingleSets

_SHINGLE_WORDS = 5

# Approximate similarity of two texts that each share 80% of their shingles with a third.
_MIN_AGREEMENT = 2 / 3

# Weights are quantized to multiples of this value so sums are exact and independent of row order.
_WEIGHT_RESOLUTION = 2.0**-24


class DuplicateWeights(NamedTuple):
    """Sample keys (`draws`) in ascending order, with their labels and weights (`shares`)."""

    draws: np.ndarray
    labels: np.ndarray
    shares: np.ndarray


def compute_duplicate_weights(sample_df: DataFrame) -> DuplicateWeights:
    """Compute a weight for every row of a bounded sample, downweighting near-duplicates.

    Expects `text`, a boolean `label` and a unique `draw` key. Near-duplicates with the same label
    share a total weight of 1, plus 1 per near-duplicate with the opposite label, because their
    differences are informative. Sketches are collected to the driver instead of the full text.
    """

    def compute_sketches(texts: pa.Array) -> dict[str, list[bytes]]:
        sketches = ShingleSets.of(texts, _SHINGLE_WORDS).sketches()
        return {"sketch": [tokens.tobytes() for tokens in sketches]}

    sketches_df = with_computed_columns(
        sample_df, col("text"), compute_sketches, "sketch binary"
    )
    table = sketches_df.select("draw", "label", "sketch").toArrow().sort_by("draw")
    sample_keys, labels, sketches = (column.to_numpy() for column in table.columns)
    cluster_ids = _cluster_sketches(
        np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, SKETCH_SIZE)
    )
    cluster_label_keys = 2 * cluster_ids + labels
    counts = np.bincount(cluster_label_keys, minlength=2 * len(cluster_label_keys))
    weights = np.minimum(
        (counts[cluster_label_keys ^ 1] + 1) / counts[cluster_label_keys], 1
    )
    return DuplicateWeights(
        sample_keys, labels, np.ceil(weights / _WEIGHT_RESOLUTION) * _WEIGHT_RESOLUTION
    )


def _cluster_sketches(sketches: np.ndarray) -> np.ndarray:
    """Cluster similar sketches by LSH banding and label each with its cluster's smallest index."""
    roots = np.arange(len(sketches))
    for band in sketches.view(np.uint64).T:
        _, first_indices, bucket_ids = np.unique(
            band, return_index=True, return_inverse=True
        )
        representatives = first_indices[bucket_ids]
        candidates = np.flatnonzero(roots != roots[representatives])
        similarity = (
            sketches[candidates] == sketches[representatives[candidates]]
        ).mean(axis=1)
        candidates = candidates[similarity >= _MIN_AGREEMENT]
        edges = np.stack([candidates, representatives[candidates]])
        while np.diff(edge_roots := roots[edges], axis=0).any():
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots
