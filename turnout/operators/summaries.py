"""Grouped statistics. All use map-side partial aggregation, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_samp, struct, when

from turnout.functions.geo import valid_coordinates
from turnout.functions.moments import WEIGHT_COLUMN, Moments


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tally(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Build a frequency table: one row per distinct value of `columns`, with its count as `weight`.

    Durations in whole seconds have low cardinality, so the table is far smaller than its input but
    still gives exact quantiles, outlier bounds, means and standard deviations.
    """
    return df.groupBy(*columns).agg(expr(f"count(*) AS {WEIGHT_COLUMN}"))


def reaggregate_counts(counts: DataFrame, *columns: str | Column) -> DataFrame:
    """Reaggregate a frequency table by fewer grouping columns."""
    return counts.groupBy(*columns).agg(
        expr(f"sum({WEIGHT_COLUMN}) AS {WEIGHT_COLUMN}")
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the `order_by` columns per key, with nulls lowest."""
    max_df = df.groupBy(*keys).agg(F.max(struct(*order_by)).alias("greatest"))
    return max_df.select(*keys, "greatest.*")


def mean_stddev_aggs(column: str, weight: str | None = None) -> list[Column]:
    """Return the aggregates `mean_<column>` and `stddev_<column>` (sample standard deviation)."""
    if weight is None:
        mean = avg(column)
        stddev = stddev_samp(column)
    else:
        moments = Moments.weighted(column, weight)
        mean, stddev = moments.mean(), moments.stddev()
    return [mean.alias(f"mean_{column}"), stddev.alias(f"stddev_{column}")]


def compute_mean_stddev(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute the mean and sample standard deviation per group, or globally if `keys` is empty."""
    return df.groupBy(*keys).agg(*mean_stddev_aggs(column, weight))


def duration_aggs(counted: str = "*") -> list[Column]:
    """Return mean and standard deviation aggregates for both durations, plus `incident_count`.

    `incident_count` counts the non-null values of `counted`.
    """
    return [
        *mean_stddev_aggs("response_s"),
        *mean_stddev_aggs("handling_s"),
        count(counted).alias("incident_count"),
    ]


def centroid_aggs() -> list[Column]:
    """Return aggregates for the mean `longitude` and `latitude` of a group's valid points."""
    return [avg(value).alias(axis) for axis, value in valid_coordinates().items()]


def count_stations(
    stations: DataFrame, key: str, *extra_aggs: Column, counted: str | None = None
) -> DataFrame:
    """Return `station_count` per area: rows with a non-null `counted` column, including duplicates.

    `counted` defaults to the key, so stations without an area yield a null key and a count of 0.
    """
    return stations.groupBy(key).agg(
        count(counted or key).alias("station_count"), *extra_aggs
    )


def pivot_statistics(
    statistics: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    prefixes: Mapping[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Pivot from one row per key and `pivot_column` value to one row per key.

    Each value in `prefixes` produces the columns `<prefix>_<column>`, null where it has no row.
    Other values produce no columns, but their keys still appear in the output.
    """
    pivot_aggs = (
        F.max(when(col(pivot_column) == value, col(column))).alias(f"{prefix}_{column}")
        for value, prefix in prefixes.items()
        for column in columns
    )
    return statistics.groupBy(*keys).agg(*pivot_aggs)


def global_agg_subquery(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery that any DataFrame can use."""
    return df.agg(aggregate).scalar()


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, total row count and count of non-null, non-NaN values."""
    stack_rows = []
    for name, dtype in df.dtypes:
        value = (
            f"nanvl(`{name}`, NULL)" if dtype in ("float", "double") else f"`{name}`"
        )
        stack_rows.append(f"{name!r}, {dtype!r}, count(*), count({value})")
    return df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
        " AS (column_name, data_type, row_count, non_null_count)"
    )
