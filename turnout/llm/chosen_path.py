"""Random trees for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node is identified by a hash of its path. The hash selects an average of 1 / threshold
positions in the MinHash sketch. For each position, a document descends to the child keyed by that
position and the document's token there. Two documents at the similarity threshold share one child
on average; more similar pairs share more, and less similar pairs diverge quickly.
"""

from __future__ import annotations

import math

import numpy as np

from turnout.llm.shingles import SKETCH_SIZE
from turnout.llm.words import mix64


def find_nodes_at_depth(
    sketches: np.ndarray, threshold: float, n_trees: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of sketch row indices and the nodes they reach at `depth`."""
    if depth == 0:
        row_indices = np.repeat(np.arange(len(sketches)), n_trees)
        return row_indices, np.tile(mix64(np.arange(n_trees)), len(sketches))
    row_indices, nodes = find_nodes_at_depth(sketches, threshold, n_trees, depth - 1)
    fanouts = (1 / threshold + nodes / 2.0**64).astype(np.int64)
    branch_indices = np.arange(fanouts.sum()) - np.repeat(
        np.cumsum(fanouts) - fanouts, fanouts
    )
    row_indices = np.repeat(row_indices, fanouts)
    branch_hashes = mix64(np.repeat(nodes, fanouts) + branch_indices.astype(np.uint64))
    return row_indices, mix64(
        branch_hashes + sketches[row_indices, branch_hashes % SKETCH_SIZE]
    )


def required_tree_count(threshold: float, depth: int, miss_rate: float) -> int:
    """Return the fewest trees of `depth` that meet `miss_rate` for pairs at the threshold.

    The nodes shared by a pair form a branching process. Its extinction probability is averaged
    over the binomial distribution of the number of matching sketch tokens.
    """
    n_matches = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SKETCH_SIZE, count)) for count in n_matches]
    )
    match_probs = (
        binomial_coeffs * threshold**n_matches * (1 - threshold) ** n_matches[::-1]
    )
    if match_probs[0] >= miss_rate:
        raise ValueError(
            f"No number of trees misses as little as {miss_rate} at {threshold}"
        )
    extra_branch_prob, base_fanout = math.modf(1 / threshold)
    extinction_probs = np.zeros(len(n_matches))
    for _ in range(depth):
        branch_miss_probs = 1 - n_matches / SKETCH_SIZE * (1 - extinction_probs)
        extinction_probs = branch_miss_probs**base_fanout * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_probs
        )
    n_trees = 1
    while match_probs @ extinction_probs**n_trees > miss_rate:
        n_trees += 1
    return n_trees
