"""Quality filtering: two fixed rules, followed by a decision list learned from labelled documents.

The rules compile to one CASE expression over the text statistics, so they can be read, reviewed and
applied to any number of documents in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from turnout.llm.decision_list import Rule, first_match, learn_rules
from turnout.llm.sampling import sample_labelled_texts
from turnout.llm.text_statistics import with_statistics

# Always reject very short or highly repetitive documents, regardless of the labels.
BASE_RULES = ("n_words < 20", "100 * n_repeat_words > 30 * n_words")

# Features available to learned rules, as (numerator, denominator) pairs of text statistics.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words": ("n_words", "1"),
}


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> list[Rule]:
    """Learn rules to reject documents that have `quality` 0 but pass the base rules.

    The rules are fitted on the statistics of a deterministic sample of at most `max_labelled`
    documents. Returns no rules unless both classes are present.
    """
    sample = with_statistics(
        sample_labelled_texts(docs, labels, "quality", max_labelled)
    )
    features = (column.alias(name) for name, column in _feature_columns().items())
    examples = (
        sample.where(~_fails_base_rules())
        .select(*features, "label", xxhash64("text", "label").alias("draw"))
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    return learn_rules(examples[list(FEATURES)], ~examples["label"])


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, `base_failed`, `rejected_by` (the first matching rule) and `kept`.

    Null or empty text has no words and so fails the base rules. Identical texts get identical
    results. Long texts are not truncated, and a value equal to a threshold does not exceed it.
    Existing columns with these names are overwritten. Empty input returns an empty result.
    """
    features = _feature_columns()
    base_cases = [(rule, expr(rule)) for rule in BASE_RULES]
    rejected_by = first_match(
        base_cases + [(str(rule), rule.holds(features)) for rule in rules]
    )
    return with_statistics(docs).withColumns(
        {
            "base_failed": _fails_base_rules(),
            "rejected_by": rejected_by,
            "kept": rejected_by.isNull(),
        }
    )


def _fails_base_rules() -> Column:
    return expr(" OR ".join(BASE_RULES))


def _feature_columns() -> dict[str, Column]:
    return {
        name: expr(f"{num} / greatest({denom}, 1)")
        for name, (num, denom) in FEATURES.items()
    }
