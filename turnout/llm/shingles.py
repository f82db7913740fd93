"""MinHash signatures and exact intersection sizes for sets of word shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm.columns import iter_slices
from turnout.llm.words import WordBatch, mix64, sorted_distinct

SKETCH_SIZE = 128

_PERMUTATIONS = mix64(np.arange(SKETCH_SIZE)).astype(np.uint32) | np.uint32(1)

# Shingles in more than this fraction of the sets are counted by a matrix product, not pairwise.
_DENSE_SHARE = 1 / 32
_STRIPE = 512


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text, concatenated, and the size of each set."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of `width` words. A shorter text is a single shingle."""
        sets = []
        for text_slice in iter_slices(texts):
            words = WordBatch(pc.ascii_lower(texts[text_slice]))
            widths = np.clip(words.per_text, 1, width).tolist()
            hashes_by_width = {
                w: _shingle_hashes_by_text(words, w) for w in set(widths)
            }
            sets += [
                sorted_distinct(hashes_by_width[w][i]) for i, w in enumerate(widths)
            ]
        return cls(np.concatenate(sets), np.array([len(hashes) for hashes in sets]))

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint for each set, as two rows of 64-bit integers."""
        lanes = self.shingles, mix64(self.shingles)
        return np.stack([self._reduce(np.add, lane) for lane in lanes]).view(np.int64)

    def sketches(self) -> np.ndarray:
        """Return each set's MinHash signature: the low 16 bits of `SKETCH_SIZE` minimum hashes.

        The fraction of positions at which two signatures match estimates the Jaccard similarity.
        """
        hashes32 = self.shingles.astype(np.uint32)
        min_hashes = [
            self._reduce(np.minimum, hashes32 * factor) for factor in _PERMUTATIONS
        ]
        return np.stack(min_hashes, axis=1).astype(np.uint16)

    def similar(self, threshold_pct: int) -> np.ndarray:
        """Return a boolean matrix of pairs with Jaccard similarity of at least `threshold_pct`."""
        overlaps = self.overlaps()
        is_similar = np.empty(overlaps.shape, bool)
        for start in range(0, len(overlaps), _STRIPE):
            rows = slice(start, start + _STRIPE)
            union_sizes = self.sizes[rows, None] + self.sizes - overlaps[rows]
            is_similar[rows] = (
                overlaps[rows] * np.int64(100) >= threshold_pct * union_sizes
            )
        return is_similar

    def overlaps(self) -> np.ndarray:
        """Return the matrix of exact pairwise intersection sizes."""
        num_sets = len(self.sizes)
        order = np.argsort(self.shingles)
        set_ids = np.repeat(np.arange(num_sets, dtype=np.int32), self.sizes)[order]
        shingle_ids = np.zeros(len(order), np.int32)
        np.cumsum(np.diff(self.shingles[order]) != 0, out=shingle_ids[1:])
        doc_freqs = np.bincount(shingle_ids)
        dense = (doc_freqs > max(2, num_sets * _DENSE_SHARE))[shingle_ids]

        overlaps = _count_shared_shingles(
            set_ids[~dense], shingle_ids[~dense], num_sets
        )
        set_ids = set_ids[dense]
        columns = np.cumsum(np.diff(shingle_ids[dense], prepend=-1) > 0) - 1
        for start in range(0, columns[-1] + 1 if len(columns) else 0, 4 * _STRIPE):
            block = slice(*np.searchsorted(columns, [start, start + 4 * _STRIPE]))
            incidence = np.zeros((num_sets, columns[block][-1] - start + 1), np.float32)
            incidence[set_ids[block], columns[block] - start] = 1
            np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-shingle values to one value per set, or 0 for an empty set."""
        non_empty = self.sizes > 0
        reduced = np.zeros(len(non_empty), values.dtype)
        reduced[non_empty] = operation.reduceat(
            values, (np.cumsum(self.sizes) - self.sizes)[non_empty]
        )
        return reduced


def _shingle_hashes_by_text(words: WordBatch, width: int) -> list[np.ndarray]:
    starts, hashes = words.windows(width)
    return np.split(hashes, np.searchsorted(starts, np.cumsum(words.per_text)[:-1]))


def _count_shared_shingles(
    set_ids: np.ndarray, shingle_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets. `shingle_ids` must be sorted."""
    counts = np.zeros((num_sets, num_sets), np.int32)
    indices = np.flatnonzero(np.diff(shingle_ids) == 0)
    offset = 1
    shingle_ids = np.append(shingle_ids, -1)
    while len(indices):
        np.add.at(
            counts.ravel(),
            set_ids[indices] * num_sets + set_ids[indices + offset],
            np.int32(1),
        )
        offset += 1
        indices = indices[shingle_ids[indices + offset] == shingle_ids[indices]]
    return counts + counts.T
