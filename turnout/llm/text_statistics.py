"""Document-level text statistics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnout.llm.columns import sanitize_utf8, with_computed_columns
from turnout.llm.words import WordBatch, hash_spans, mix64

REPEAT_WINDOW = 8

# The ASCII characters that each of these statistics counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)


def with_statistics(docs_df: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, which are all 0 for null or blank text.

    `word_chars` counts the code points in words. `n_repeat_words` counts the words covered by a
    repeated n-gram of `REPEAT_WINDOW` words, including its first occurrence. Lines are split on
    `\\n` and blank lines are ignored; `n_dup_lines` counts lines that duplicate an earlier one.
    Words, n-grams and lines are compared by their 64-bit hashes.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_computed_columns(docs_df, sanitize_utf8(), statistics, schema)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for a batch of texts."""
    words = WordBatch(texts)
    line_text_ids, line_hashes = _hash_nonblank_lines(words)

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=words.count)

    def count_duplicates(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return count_per_text(text_ids[_find_duplicate_pairs(text_ids, hashes)[1]])

    histogram_offsets = np.repeat(
        np.arange(0, 256 * words.count, 256), np.diff(words.bounds)
    )
    byte_counts = np.bincount(
        histogram_offsets + words.data, minlength=256 * words.count
    )
    byte_counts = byte_counts.reshape(-1, 256)
    continuation_bytes = byte_counts[:, 0x80:0xC0].sum(axis=1)
    return {
        "n_words": words.per_text,
        "word_chars": words.tally(words.in_word) - continuation_bytes,
        "n_distinct_words": words.per_text
        - count_duplicates(words.owners, words.hashes),
        "n_repeat_words": count_per_text(words.owners[_in_repeated_window(words)]),
        "n_lines": count_per_text(line_text_ids),
        "n_dup_lines": count_duplicates(line_text_ids, line_hashes),
        **{
            name: byte_counts[:, list(characters.encode())].sum(axis=1)
            for name, characters in CHARACTER_CLASSES.items()
        },
    }


def _find_duplicate_pairs(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return index pairs as two rows, with n - 1 chained pairs for n equal hashes in a text."""
    keys = hashes + mix64(text_ids)
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return np.stack([order[matches], order[matches + 1]])


def _hash_nonblank_lines(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    return np.searchsorted(words.bounds, starts, "right") - 1, hash_spans(
        words.data, starts, ends
    )


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    starts, hashes = words.windows(REPEAT_WINDOW)
    repeated_starts = starts[
        _find_duplicate_pairs(words.owners[starts], hashes).ravel()
    ]
    is_covered = np.zeros(len(words.owners), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
