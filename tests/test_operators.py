"""Test the generic operators against plain Python reference results."""

from __future__ import annotations

import random
from fractions import Fraction
from math import ceil, hypot, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import shiftright, spark_partition_id

from tests.support import collect_sorted_rows
from turnout.operators.cleaning import (
    filter_year_range,
    filter_min_support,
    filter_positive,
    filter_not_null,
)
from turnout.operators.distribution import BINS, Distribution
from turnout.operators.joins import LookupTable
from turnout.operators.nearest import Site, with_nearest_site
from turnout.operators.ordering import BlockedWindow
from turnout.operators.outliers import trim_outliers, trim_outliers_sequentially
from turnout.operators.regions import with_regions
from turnout.operators.summaries import profile_columns
from turnout.sources.tables import create_literal_df


def numbers(spark, values):
    return create_literal_df(spark, zip(values), "value bigint")


def collect_values(df) -> list:
    return [value for (value,) in collect_sorted_rows(df, "value")]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(-3, BINS + 3) | st.integers(-(2**40), 2**40),
        min_size=1,
        max_size=12,
    )
)
def test_distribution_is_exact_for_any_values(spark, values):
    distribution = Distribution.of(numbers(spark, [*values, None]), "value")
    median = sorted(values)[ceil(len(values) / 2) - 1]
    assert distribution.count == len(values)
    assert distribution.count_above(median - 0.5) == sum(
        value >= median for value in values
    )
    assert distribution.quantile(Fraction(1, 2)) == median
    assert distribution.count_below(median) == sum(value < median for value in values)


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([10, 20, 30, 61], [10, 20, 30]),
        ([1, 2, 3, 4, 5, 6, 7, 12], [1, 2, 3, 4, 5, 6, 7, 12]),
        ([1, 2, 3, 4, 5, 6, 7, 13], [1, 2, 3, 4, 5, 6, 7]),
        ([5, 5, 5, 5, 9], [5, 5, 5, 5]),
        ([None], []),
    ],
)
def test_outlier_bounds_are_inclusive_and_not_interpolated(spark, values, kept):
    assert collect_values(trim_outliers(numbers(spark, values), "value")) == kept


def test_sequential_trim_computes_bounds_on_remaining_rows(spark):
    pairs = [*((n, n) for n in range(1, 8)), (8, 13), (100, 50), (101, 60)]
    df = create_literal_df(spark, pairs, "first bigint, second bigint")
    assert (
        collect_sorted_rows(trim_outliers_sequentially(df, ["first", "second"]))
        == pairs[:7]
    )


def test_filter_boundaries(spark):
    assert collect_values(
        filter_positive(numbers(spark, [-1, 0, 1, None]), ["value"])
    ) == [1]
    assert collect_values(
        filter_year_range(numbers(spark, [2012, 2013, 2023, 2024]), "value")
    ) == [2013, 2023]
    counts_df = numbers(spark, [999, 1000, 1001])
    assert collect_values(filter_min_support(counts_df, "value")) == [1000, 1001]
    assert collect_values(filter_min_support(counts_df, "value", strict=True)) == [1001]


def test_nan_passes_null_filter_but_is_profiled_as_missing(spark):
    df = create_literal_df(spark, zip([1.0, nan, None]), "value double")
    assert filter_not_null(df, ["value"]).count() == 2
    assert collect_sorted_rows(profile_columns(df)) == [("value", "double", 3, 1)]


def test_blocked_window_matches_plain_window(spark):
    rng = random.Random(2)
    times = range(-60, 60)
    rows = [
        (key, ts, rng.randrange(9))
        for key in ("a", None)
        for ts in rng.sample(times, 30)
    ]
    df = create_literal_df(spark, rows, "key string, at bigint, size bigint")

    def collect_window_results(window: BlockedWindow):
        ranked_df = window.rank(window.running_total(df, "size"), "place")
        lag_lead_df = window.following(
            window.previous(ranked_df, "size", "before"), "size", "after"
        )
        return collect_sorted_rows(
            lag_lead_df, "key", "at", "running", "total", "place", "before", "after"
        )

    blocked = BlockedWindow(["key"], "at", shiftright("at", 3), checkpoint=True)
    assert collect_window_results(blocked) == collect_window_results(
        BlockedWindow(["key"], "at")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_huge, how):
    key_expr = "IF(id % 3 = 0, 0, nullif(id % 50, 1)) AS key"
    facts_df = spark.range(300, numPartitions=6).selectExpr("id", key_expr)
    lookup_rows = [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    lookup_df = create_literal_df(spark, lookup_rows, "key bigint, name string")
    lookup = LookupTable(lookup_df)
    assert not lookup.fits_in_memory
    joined_df = lookup.join_to(facts_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how), *joined_df.columns
    )


def test_salting_spreads_duplicate_rows_across_partitions(spark, as_if_huge, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = spark.range(800, numPartitions=16).selectExpr("id div 1000 AS key")
    lookup = LookupTable(
        create_literal_df(spark, [(0, "a")], "key bigint, name string")
    )
    joined_df = lookup.join_to(duplicates_df, ["key"])
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 800 and max(sizes) < 400


def test_multi_pass_nearest_site_matches_brute_force(spark):
    rng = random.Random(3)
    sites = [Site(9 - n, rng.randrange(4) / 4, rng.randrange(4) / 4) for n in range(8)]
    points = [(x / 8, y / 8) for x in range(8) for y in range(8)]
    expected = [
        (
            x,
            y,
            min(
                (hypot(88 * (x - lon), 111 * (y - lat)), site_id)
                for site_id, lon, lat in sites
            )[1],
        )
        for x, y in points
    ]
    df = create_literal_df(spark, points, "longitude double, latitude double")
    result_df = with_nearest_site(df, sites, per_pass=3)
    assert collect_sorted_rows(result_df, "longitude", "latitude", "site") == expected


def test_regions_merge_connected_cells_across_all_tile_sizes(spark):
    connector = [(4200, -1), (4201, 0), (4200, 1)]
    u_shape = [(x, y) for x in range(-300, 4200) for y in (-2, 2)] + connector
    diagonal = [(32767, 32767), (32768, 32768)]
    isolated = [(0, 0), (-90000, 45000)]
    regions = (u_shape, diagonal, isolated[:1], isolated[1:])
    labels = [min(region) for region in regions]
    expected = [
        (*cell, *label) for region, label in zip(regions, labels) for cell in region
    ]
    cells_df = create_literal_df(
        spark, u_shape + diagonal + isolated, "cell_x int, cell_y int"
    )
    assert collect_sorted_rows(with_regions(cells_df)) == sorted(expected)
