"""Exact order statistics over a whole table, without a global sort.

One aggregation builds a fixed-size histogram of an integer column, and only the histogram is
collected to the driver. Initially each value from 0 to `BINS` has its own bin, which nearly always
covers the quartiles of durations in seconds. If a result falls in a bin with several values,
another pass splits that bin into `BINS` sub-bins, so any 64-bit value is found within six passes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

BINS = 8192


class Bin(NamedTuple):
    """The minimum, maximum and count of the values observed in a histogram bin."""

    low: int
    high: int
    size: int


class Distribution:
    """Distribution of a column's non-null values. The input must be deterministic across passes."""

    def __init__(self, values_df: DataFrame, bins: Iterable[Bin]) -> None:
        self._values = values_df
        self._store(bins)

    @classmethod
    def of(
        cls, df: DataFrame, column: str, weight_col: str | None = None
    ) -> Distribution:
        """Build the histogram of `column` in one pass, with optional frequency weights."""
        values_df = _weighted_values(df, column, weight_col)
        return cls(values_df, (Bin(*row) for row in _count_bins(values_df)))

    @classmethod
    def per_group(
        cls,
        df: DataFrame,
        column: str,
        group_col: str,
        groups: Sequence[str],
        weight_col: str | None = None,
    ) -> dict[str, Distribution]:
        """Build distributions for a few predefined groups, such as cities, in one pass.

        For groups derived from the data, use `quantiles.compute_group_quantiles`.
        """
        values_df = _weighted_values(
            df.filter(col(group_col).isin(*groups)), column, weight_col, group_col
        )
        bins = {name: [] for name in groups}
        for name, *bin_stats in _count_bins(values_df, group_col):
            bins[name].append(Bin(*bin_stats))
        return {
            name: cls(values_df.filter(col(group_col) == name), bins[name])
            for name in groups
        }

    @property
    def count(self) -> int:
        """The number of values."""
        return self._before[-1]

    def value_at(self, rank: int) -> int:
        """Return the value at `rank` in ascending order, where ranks run from 1 to `count`."""
        if not 1 <= rank <= self.count:
            raise IndexError(f"No rank {rank} among {self.count} values")
        while True:
            index = bisect_left(self._before, rank) - 1
            if self._bins[index].low == self._bins[index].high:
                return self._bins[index].low
            self._split(index)

    def quantile(self, fraction: Fraction) -> int:
        """Return the observed value at rank ceil(fraction * count), without interpolation."""
        return self.value_at(ceil(fraction * self.count))

    def count_below(self, bound: float) -> int:
        """Count the values strictly below `bound`."""
        while True:
            index = bisect_left(self._bins, bound, key=lambda bin_: bin_.high)
            if index == len(self._bins) or self._bins[index].low >= bound:
                return self._before[index]
            self._split(index)

    def count_above(self, bound: float) -> int:
        """Count the values strictly above `bound`."""
        return self.count - self.count_below(floor(bound) + 1)

    def _store(self, bins: Iterable[Bin]) -> None:
        self._bins = sorted(bins)
        self._before = list(accumulate((bin_.size for bin_ in self._bins), initial=0))

    def _split(self, index: int) -> None:
        low, high, _ = self._bins.pop(index)
        bin_df = self._values.filter(f"value >= {low} AND value <= {high}")
        sub_bins = _count_bins(bin_df, origin=low, width=(high - low) // BINS + 1)
        self._store([*self._bins, *(Bin(*row) for row in sub_bins)])


def _weighted_values(
    df: DataFrame, column: str, weight_col: str | None, *keys: str
) -> DataFrame:
    values_df = df.selectExpr(
        *keys, f"{column} AS value", f"{weight_col or 1} AS weight"
    )
    return values_df.filter("value IS NOT NULL")


def _count_bins(
    values_df: DataFrame, *keys: str, origin: int = 0, width: int = 1
) -> list[Row]:
    """Collect at most `BINS` + 2 bins per group, including the underflow and overflow bins."""
    index = expr(
        f"greatest(-1, least((value - ({origin})) div {width}, {BINS})) AS bin"
    )
    bins_df = values_df.groupBy(*keys, index).agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    return bins_df.drop("bin").collect()
