"""A KD-tree with best-first search over one shard of integer vectors."""

from __future__ import annotations

import heapq
import io
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Metric(NamedTuple):
    """A query-to-point scoring function (higher is closer) and its upper bound over a box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    box_bounds: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


INNER_PRODUCT = Metric(
    lambda queries, points: queries @ points.T,
    lambda queries, low, high: queries.clip(min=0) @ high + queries.clip(max=0) @ low,
)

# The score is the negative squared distance.
EUCLIDEAN = Metric(
    lambda queries, points: (
        2 * queries @ points.T - (points**2).sum(1) - (queries**2).sum(1)[:, None]
    ),
    lambda queries, low, high: -((queries - queries.clip(low, high)) ** 2).sum(1),
)


class TopKResults:
    """The running top `k` scores and ids for each query, best first; ties go to the smaller id.

    Every slot is initialised to the query's *floor*: a lower bound set by an already known kth
    result.
    """

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int) -> None:
        self.floor = floor_scores[:, None], floor_ids[:, None]
        self.scores, self.ids = (np.repeat(values, k, axis=1) for values in self.floor)

    def admits(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `scores` (one row per query) that outrank the query's kth result."""
        return _ranks_higher(
            scores, ids, self.scores[query_idx, -1:], self.ids[query_idx, -1:]
        )

    def add(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates, given as three parallel arrays, into the top k."""
        k = self.scores.shape[1]
        affected = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(affected, k)])
        scores = np.concatenate([scores, self.scores[affected].ravel()])
        ids = np.concatenate([ids, self.ids[affected].ravel()])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_k], ids[top_k]

    def above_floor(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and id of each result that outranks its query's floor."""
        mask = _ranks_higher(self.scores, self.ids, *self.floor)
        return np.nonzero(mask)[0], self.scores[mask], self.ids[mask]


class KdTree(NamedTuple):
    """A complete binary tree in which node n has the children 2n + 1 and 2n + 2.

    `spans` holds each node's row range. `low` and `high` are the corners of its bounding box.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KdTree:
        """Split at the median of the widest dimension until no leaf has over `leaf_size` rows."""
        num_nodes = 2 ** (((len(ids) - 1) // max(leaf_size, 2)).bit_length() + 1) - 1
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        boxes = []
        for node in range(num_nodes):
            start, stop = spans[node]
            rows = order[start:stop]
            node_points = points[rows]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append((low, high, ids[rows].min()))
            if len(spans) < num_nodes:
                rows[:] = rows[
                    np.lexsort((ids[rows], node_points[:, np.argmax(high - low)]))
                ]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        downcast_points = points[order].astype(
            np.min_scalar_type(-np.abs(points).max() - 1)
        )
        return cls(
            ids[order], downcast_points, np.array(spans), *map(np.array, zip(*boxes))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> KdTree:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def leaves(self) -> list[np.ndarray]:
        """Return the ids in each leaf."""
        return [
            self.ids[start:stop] for start, stop in self.spans[len(self.spans) // 2 :]
        ]

    def search(
        self,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        top_k: TopKResults,
        metric: Metric,
    ) -> int:
        """Update `top_k` in place for a batch of queries and return the number of scores computed.

        The batch shares one priority queue, ordered by highest upper bound. A node is pruned for
        a query once its upper bound can no longer outrank that query's kth result.
        """
        max_abs = max(
            int(np.abs(values).max()) for values in (queries, self.low[0], self.high[0])
        )
        # Doubles multiply far faster, and are exact while every sum stays below 2 ** 53.
        dtype = np.float64 if 4 * max_abs**2 * queries.shape[1] < 2**53 else np.int64
        queries, queue, num_scored = queries.astype(dtype), [], 0

        def push(node: int, active: np.ndarray) -> None:
            box = self.low[node].astype(dtype), self.high[node].astype(dtype)
            bounds = metric.box_bounds(queries[active], *box).astype(np.int64)
            heapq.heappush(queue, (-int(bounds.max()), node, active, bounds))

        push(0, np.arange(len(queries)))
        while queue:
            _, node, active, bounds = heapq.heappop(queue)
            active = active[
                top_k.admits(active, bounds[:, None], self.least_ids[node])[:, 0]
            ]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.spans):
                push(2 * node + 1, active)
                push(2 * node + 2, active)
                continue
            leaf = slice(*self.spans[node])
            ids = self.ids[leaf]
            points = self.points[leaf].astype(dtype)
            scores = metric.scores(queries[active], points).astype(np.int64)
            is_candidate = top_k.admits(active, scores, ids)
            if exclude_ids is not None:
                is_candidate &= exclude_ids[active, None] != ids
            rows, columns = np.nonzero(is_candidate)
            top_k.add(active[rows], scores[rows, columns], ids[columns])
            num_scored += scores.size
        return num_scored


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
