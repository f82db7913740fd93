"""Vectorized word tokenization and 64-bit hashing for batches of texts.

A word is a maximal sequence of characters other than the six ASCII whitespace characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


class TextBatch:
    """Newline-terminated texts stored in one UTF-8 byte array. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.count = len(texts)
        self.bounds = np.frombuffer(
            terminated.buffers()[1], np.int32, self.count + 1
        ).astype(np.int64)
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.bounds[-1])

    def tally(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `byte_mask` in each text."""
        return np.add.reduceat(byte_mask, self.bounds[:-1], dtype=np.int32).astype(
            np.int64
        )


class WordBatch(TextBatch):
    """A tokenized batch of texts, with the byte span, hash and text index of each word."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        self.in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.per_text = np.diff(np.searchsorted(self.starts, self.bounds))
        self.owners = np.repeat(np.arange(self.count), self.per_text)
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def windows(
        self, width: int, tokens: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `width` words within a single text.

        If provided, `tokens` (one per word) are hashed instead of the words.
        """
        tokens = self.hashes if tokens is None else tokens
        num_windows = max(len(tokens) - width + 1, 0)
        window_hashes = np.full(num_windows, width, np.uint64)
        for offset in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += tokens[offset : offset + num_windows]
        starts = np.flatnonzero(self.owners[:num_windows] == self.owners[width - 1 :])
        return starts, mix64(window_hashes[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which each input bit affects every output bit."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks. Spans must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) // 8
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    span_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = 8 * (np.arange(len(span_ids)) - first_chunks[span_ids])
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunks = (
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTES[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    chunk_hashes = mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    return np.add.reduceat(chunk_hashes, first_chunks) + mix64(lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
