"""Row filters for the cleaning rules. Filters on source columns are pushed down to the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnout.functions.labels import BOROUGH_LABELS, borough_name

# The calendar years that the yearly reports cover.
FIRST_YEAR = 2013
LAST_YEAR = 2023

# A ZIP code needs about this many incidents for its statistics to be published.
MIN_INCIDENTS = 1000


def filter_allowed_values(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Keep rows where `column` exactly matches one of the `allowed` values."""
    return df.filter(col(column).isin(*allowed))


def filter_known_boroughs(incidents_df: DataFrame) -> DataFrame:
    """Keep incidents with one of the five borough labels and add the name as `borough`."""
    valid_df = filter_allowed_values(incidents_df, "borough_label", BOROUGH_LABELS)
    return valid_df.withColumn("borough", borough_name("borough_label"))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this keeps NaN."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are greater than zero."""
    return df.filter(" AND ".join(f"{column} > 0" for column in columns))


def filter_year_range(
    df: DataFrame, column: str = "year", first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Keep rows with a year between `first` and `last`, inclusive."""
    return df.filter(f"{column} >= {first} AND {column} <= {last}")


def filter_min_support(
    groups_df: DataFrame,
    count_col: str = "incident_count",
    minimum: int = MIN_INCIDENTS,
    strict: bool = False,
) -> DataFrame:
    """Keep groups where `count_col` is at least `minimum`, or greater than it if `strict`."""
    return groups_df.filter(f"{count_col} {'>' if strict else '>='} {minimum}")
