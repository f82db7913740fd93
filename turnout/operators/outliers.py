"""Outlier removal using the IQR rule (Tukey's fences), with exact quartiles.

Fitting the bounds eagerly runs one aggregation. The bounds then enter the query plan as two
literals, so trimming is a plain filter with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil, floor
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from turnout.operators.cleaning import filter_positive
from turnout.operators.distribution import Distribution
from turnout.operators.quantiles import compute_group_quantiles
from turnout.operators.times import DURATIONS
from turnout.workspace import cached

QUARTILES = {"q1_s": Fraction(1, 4), "q3_s": Fraction(3, 4)}

# Distance from each quartile to its outlier bound, in interquartile ranges.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class OutlierBounds:
    """The inclusive range of values that are not outliers."""

    q1: int
    q3: int
    factor: float = IQR_MULTIPLIER

    @property
    def lower(self) -> float:
        return self.q1 - self.factor * (self.q3 - self.q1)

    @property
    def upper(self) -> float:
        return self.q3 + self.factor * (self.q3 - self.q1)


def fit_outlier_bounds(
    distribution: Distribution, factor: float = IQR_MULTIPLIER
) -> OutlierBounds | None:
    """Return outlier bounds from the exact quartiles, or None if the distribution is empty."""
    if distribution.count == 0:
        return None
    q1, q3 = (distribution.quantile(probability) for probability in QUARTILES.values())
    return OutlierBounds(q1, q3, factor)


def within(column: str, bounds: OutlierBounds | None) -> Column:
    """Return a predicate that checks whether an integer column is within `bounds`."""
    if bounds is None:
        return lit(False)
    return expr(
        f"{column} >= {ceil(bounds.lower)} AND {column} <= {floor(bounds.upper)}"
    )


def trim_outliers(
    df: DataFrame,
    column: str,
    factor: float = IQR_MULTIPLIER,
    weight: str | None = None,
) -> DataFrame:
    """Drop rows where `column` is null or outside the outlier bounds fitted on all rows."""
    return df.filter(
        within(column, fit_outlier_bounds(Distribution.of(df, column, weight), factor))
    )


def build_outlier_filter(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    cities: Sequence[str] = (),
) -> Column:
    """Build a predicate that trims `columns` in order, fitting each on the remaining rows.

    With `cities`, bounds are fitted separately for each value of the `city` column. Each column
    requires a scan of `df`, so cache it when trimming several.
    """
    predicate = lit(True)
    for column in columns:
        filtered_df = df.filter(predicate)
        if cities:
            predicate &= _build_city_outlier_filter(filtered_df, column, factor, cities)
        else:
            predicate &= within(
                column, fit_outlier_bounds(Distribution.of(filtered_df, column), factor)
            )
    return predicate


def _build_city_outlier_filter(
    df: DataFrame, column: str, factor: float, cities: Sequence[str]
) -> Column:
    city_predicates = (
        (col("city") == city) & within(column, fit_outlier_bounds(distribution, factor))
        for city, distribution in Distribution.per_group(
            df, column, "city", cities
        ).items()
    )
    return reduce(or_, city_predicates)


def trim_outliers_sequentially(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    cities: Sequence[str] = (),
) -> DataFrame:
    """Remove outliers from each of `columns` in order, using `build_outlier_filter`."""
    return df.filter(build_outlier_filter(df, columns, factor, cities))


@contextmanager
def twice_trimmed(
    incidents: DataFrame,
    *columns: str,
    cities: Sequence[str] = (),
    factor: float = IQR_MULTIPLIER,
) -> Iterator[DataFrame]:
    """Yield `columns` and both durations where both are positive, trimming each in turn.

    The parsed rows stay cached inside the `with` block, so both fits and any queries in the block
    share one scan of the source. Materialize the result before exiting the block.
    """
    with cached(
        filter_positive(incidents, DURATIONS).select(*columns, *DURATIONS)
    ) as df:
        yield trim_outliers_sequentially(df, DURATIONS, factor, cities)


def compute_group_outlier_bounds(
    counts: DataFrame, keys: Sequence[str], column: str, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute outlier bounds for each group of a frequency table.

    Returns `value_count`, the quartiles `q1_s` and `q3_s`, and the bounds `lower_s` and `upper_s`.
    """
    margin = f"double({factor}) * (q3_s - q1_s)"
    return compute_group_quantiles(counts, keys, column, QUARTILES).selectExpr(
        "*", f"q1_s - {margin} AS lower_s", f"q3_s + {margin} AS upper_s"
    )
