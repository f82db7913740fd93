"""Mean, variance and standard deviation of integers, computed from exact sums.

The sums are 38-digit decimals, so they do not overflow, are independent of row order, and can be
merged or subtracted without rounding error. Equal means therefore compare as equal, and constant
values have a standard deviation of exactly 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt

EXACT_DECIMAL_TYPE = "DECIMAL(38, 0)"

# Frequency weight: the number of input rows that a pre-aggregated row represents.
WEIGHT_COLUMN = "weight"


@dataclass(frozen=True)
class Moments:
    """SQL expressions for the count, sum and sum of squares of a set of values."""

    count: str
    total: str
    squares: str

    @classmethod
    def weighted(cls, column: str, weight: str = WEIGHT_COLUMN) -> Moments:
        """Build aggregate expressions for `column`, using `weight` as the frequency weight."""
        decimal_weight = f"CAST({weight} AS {EXACT_DECIMAL_TYPE})"
        return cls(
            count=f"sum(IF({column} IS NULL, NULL, {weight}))",
            total=f"sum({decimal_weight} * {column})",
            squares=f"sum({decimal_weight} * {column} * {column})",
        )

    def mean(self) -> Column:
        """Return the mean, or null if there are no values."""
        return expr(f"try_divide(double({self.total}), {self.count})")

    def squared_error(self) -> Column:
        """Return the sum of squared deviations from the mean."""
        # Centring on the integer part of the mean keeps the large terms in exact arithmetic.
        count = f"greatest({self.count}, 1)"
        quotient = f"({self.total} div {count})"
        remainder = f"({self.total} % {count})"
        centred_squares = f"{self.squares} - {quotient} * ({self.total} + {remainder})"
        return expr(f"double({centred_squares}) - pow({remainder}, 2) / {count}")

    def variance(self) -> Column:
        """Return the sample variance, or null for fewer than two values."""
        return self.squared_error() / expr(
            f"IF({self.count} > 1, {self.count} - 1, NULL)"
        )

    def stddev(self) -> Column:
        """Return the sample standard deviation, or null for fewer than two values."""
        return sqrt(self.variance())
