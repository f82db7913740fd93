"""Exact quantiles for any number of groups, robust to data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.ordering import BlockedWindow

MEDIAN = Fraction(1, 2)
TAIL_PERCENTILES = {
    "p50_s": MEDIAN,
    "p90_s": Fraction(9, 10),
    "p99_s": Fraction(99, 100),
}

# Each window partition sorts at most 2 ** 16 distinct values of one group.
_BLOCK_BITS = 16


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add the cumulative weight `running` and the group `total` to an integer frequency table."""
    window = BlockedWindow(keys, column, block=shiftright(column, _BLOCK_BITS))
    return window.running_total(counts, WEIGHT_COLUMN)


def compute_group_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, Fraction],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's `value_count` n and, per named probability p, the nearest-rank quantile.

    The quantile is the value at rank ceil(p * n). `counts` is a frequency table with one row per
    group and non-null value. `extra_aggs` are additional aggregate expressions.
    """
    quantile_aggs = (
        expr(
            f"min(IF(running * {p.denominator} >= total * {p.numerator}, {column}, NULL)) AS {name}"
        )
        for name, p in probabilities.items()
    )
    cumulative = with_cumulative_counts(counts, keys, column)
    return cumulative.groupBy(*keys).agg(
        F.sum(WEIGHT_COLUMN).alias("value_count"), *quantile_aggs, *extra_aggs
    )
