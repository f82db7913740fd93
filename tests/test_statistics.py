"""Tests that compare statistical jobs with no SQL equivalent to brute-force NumPy results."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest

from tests.samples import nyc, sf
from tests.support import (
    sort_nulls_first,
    within_iqr_fences,
    quartiles,
    collect_sorted_rows,
    run_sql,
    query_source_rows,
)
from turnout.plans.borough.uncertainty import (
    approx_borough_response,
    bootstrap_borough_errors,
)
from turnout.plans.quality.distributions import (
    approx_percentile_rollup,
    estimate_percentiles_from_sketches,
)
from turnout.plans.quality.sources import (
    approx_distinct_incidents,
    clock_change_durations,
)
from turnout.plans.quality.trimming import repeated_outlier_trim
from turnout.plans.sql import WITH_SOURCES
from turnout.plans.zips.comparison import zip_response_anova
from turnout.sources.layouts import CITIES


def test_approx_quartiles_are_within_tolerance_and_other_stats_exact(
    spark, delivered_dir
):
    eligible_pdf = query_source_rows("FROM eligible", delivered_dir)
    report = approx_borough_response(spark, delivered_dir).collect()
    ((q1, q3),) = {(row.q1_s, row.q3_s) for row in report}
    for estimate, quantile in ((q1, 0.25), (q3, 0.75)):
        assert (eligible_pdf.response_s < estimate).mean() - 0.001 <= quantile
        assert (eligible_pdf.response_s <= estimate).mean() + 0.001 >= quantile
    assert len(report) == 5
    for row in report:
        responses = eligible_pdf.response_s[eligible_pdf.borough == row.borough]
        inliers = responses[within_iqr_fences(responses, q1, q3)]
        assert (row.eligible_count, row.incident_count) == (
            len(responses),
            len(inliers),
        )
        assert row.mean_response_s == pytest.approx(inliers.mean())
        assert row.stddev_response_s == pytest.approx(inliers.std())


def test_approx_response_omits_borough_with_only_outliers(spark, tables):
    data_dir = tables(
        nyc_incidents=[nyc()] * 9 + [nyc(9000, borough_label="5 - Queens")]
    )
    assert collect_sorted_rows(approx_borough_response(spark, data_dir), "borough") == [
        ("Bronx",)
    ]


def test_bootstrap_matches_row_resampling_and_is_deterministic(
    spark, awkward_dir, configure
):
    eligible_pdf = query_source_rows(
        "FROM eligible ORDER BY borough, response_s", awkward_dir
    )
    codes, boroughs = pd.factorize(eligible_pdf.borough)
    rng = np.random.default_rng(0)
    means = []
    for _ in range(3000):
        sample_idx = rng.integers(len(eligible_pdf), size=len(eligible_pdf))
        responses = eligible_pdf.response_s.to_numpy()[sample_idx]
        inliers = within_iqr_fences(responses, *quartiles(responses))
        means.append(
            np.bincount(codes[sample_idx], responses * inliers)
            / np.bincount(codes[sample_idx], inliers)
        )

    report = collect_sorted_rows(bootstrap_borough_errors(spark, awkward_dir))
    inliers = query_source_rows("FROM kept", awkward_dir).groupby("borough").response_s
    assert [row[0] for row in report] == list(boroughs)
    assert [row[1] for row in report] == list(inliers.size())
    assert [row[2] for row in report] == pytest.approx(list(inliers.mean()))
    assert [row[3] for row in report] == pytest.approx(np.std(means, axis=0), rel=0.15)
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_sorted_rows(bootstrap_borough_errors(spark, awkward_dir)) == report


def test_bootstrap_error_is_null_below_min_sample_size(spark, tables):
    data_dir = tables(
        nyc_incidents=[nyc()] * 100 + [nyc(borough_label="5 - Queens")] * 99
    )
    expected = [("Bronx", 100, 300, 0), ("Queens", 99, 300, None)]
    assert collect_sorted_rows(bootstrap_borough_errors(spark, data_dir)) == expected


def expected_trims(data_dir: str) -> list[tuple]:
    trims = []
    for city, city_pdf in query_source_rows("FROM incidents", data_dir).groupby("city"):
        for measure in ("response", "handling"):
            values = city_pdf[f"{measure}_s"][city_pdf[f"{measure}_s"] > 0].to_numpy()
            iteration, removed_count = 0, len(values)
            while removed_count:
                inlier_mask = within_iqr_fences(values, *quartiles(values))
                iteration = iteration + 1
                removed_count = (~inlier_mask).sum()
                trims.append(
                    (
                        city,
                        measure,
                        iteration,
                        len(values),
                        *quartiles(values),
                        removed_count,
                    )
                )
                values = values[inlier_mask]
    return sorted(trims)


def test_repeated_trim_matches_brute_force(spark, awkward_dir, delivered_dir, tables):
    heavy_tail_dir = tables(nyc_incidents=[nyc(int(1.6**n), 1) for n in range(40)])
    for data_dir in (awkward_dir, delivered_dir, heavy_tail_dir):
        assert collect_sorted_rows(
            repeated_outlier_trim(spark, data_dir)
        ) == expected_trims(data_dir)


def test_anova_matches_brute_force(spark, awkward_dir):
    trimmed_pdf = query_source_rows(
        "FROM twice_trimmed WHERE zipcode IS NOT NULL", awkward_dir
    )
    anova_by_city = {
        row.city: row for row in zip_response_anova(spark, awkward_dir).collect()
    }
    assert set(anova_by_city) == {"nyc", "sf"}
    for city, city_pdf in trimmed_pdf.groupby("city"):
        zip_means = city_pdf.groupby("zipcode").response_s.transform("mean")
        ss_between = ((zip_means - city_pdf.response_s.mean()) ** 2).sum()
        ss_within = ((city_pdf.response_s - zip_means) ** 2).sum()
        n, k = len(city_pdf), city_pdf.zipcode.nunique()
        expected = (
            n,
            k,
            ss_between / (k - 1) / (ss_within / (n - k)),
            ss_between / (ss_between + ss_within),
        )
        assert anova_by_city[city][1:5] == pytest.approx(expected, rel=1e-9)


def test_significance_depends_on_degrees_of_freedom(spark, tables):
    # The 95th percentile of F(1, 4) is 7.71; these groups have F-statistics of 13.5 and 6.
    def make_zip_groups(make_incident, shift: int) -> list[dict]:
        return [
            make_incident(100 + n + shift * g, zipcode=f"{g}")
            for g in (0, 1)
            for n in range(3)
        ]

    data_dir = tables(
        nyc_incidents=make_zip_groups(nyc, 3), sf_incidents=make_zip_groups(sf, 2)
    )
    actual = collect_sorted_rows(
        zip_response_anova(spark, data_dir), "city", "f_statistic", "significant"
    )
    assert actual == [("nyc", 13.5, True), ("sf", 6, False)]

    data_dir = tables(
        nyc_incidents=[nyc(100), nyc(101)], sf_incidents=[sf(zipcode="1"), sf()]
    )
    expected = [("nyc", 2, 1, None, 0, None), ("sf", 2, 2, None, None, None)]
    assert collect_sorted_rows(zip_response_anova(spark, data_dir)) == expected


def test_dst_adjusted_durations_match_zoneinfo(spark, awkward_dir):
    zones = {city.name: ZoneInfo(city.zone) for city in CITIES}

    def get_elapsed_seconds(
        city: str, start: datetime | None, end: datetime | None
    ) -> int | None:
        if start is None or end is None:
            return None
        offset_delta = zones[city].utcoffset(end) - zones[city].utcoffset(start)
        return int((end - start - offset_delta).total_seconds())

    expected = []
    for row in run_sql(f"{WITH_SOURCES} FROM incidents", awkward_dir).to_pylist():
        response = row["response_s"], get_elapsed_seconds(
            row["city"], row["alarm_ts"], row["arrival_ts"]
        )
        handling = row["handling_s"], get_elapsed_seconds(
            row["city"], row["arrival_ts"], row["cleared_ts"]
        )
        if response[0] != response[1] or handling[0] != handling[1]:
            incident = row["city"], row["incident_id"], row["alarm_ts"]
            expected.append((*incident, *response, *handling))
    assert len(expected) > 100
    assert collect_sorted_rows(
        clock_change_durations(spark, awkward_dir)
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "delivered_dir"])
def test_percentile_sketch_rank_error_is_within_half_percent(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    incidents_pdf = query_source_rows(
        "FROM incidents WHERE response_s + handling_s IS NOT NULL", data_dir
    )
    values_by_group = {}
    for measure in ("response", "handling"):
        for city, city_pdf in incidents_pdf[incidents_pdf[f"{measure}_s"] > 0].groupby(
            "city"
        ):
            for year, group_pdf in [(None, city_pdf), *city_pdf.groupby("year")]:
                values_by_group[city, measure, year] = group_pdf[
                    f"{measure}_s"
                ].to_numpy()

    rollup_df = approx_percentile_rollup(spark, data_dir, str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / "duration_sketches"))
    for report in (
        rollup_df.collect(),
        estimate_percentiles_from_sketches(sketches_df).collect(),
    ):
        assert sort_nulls_first(row[:3] for row in report) == sort_nulls_first(
            values_by_group
        )
        for row in report:
            values = values_by_group[row[:3]]
            assert row.value_count == len(values)
            assert values.min() <= row.p50_s <= row.p90_s <= row.p99_s <= values.max()
            for p, estimate in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
                assert (values < estimate).sum() <= (p + 0.005) * len(values) + 1
                assert (values <= estimate).sum() >= (p - 0.005) * len(values) - 1


@pytest.mark.parametrize("folder", ["awkward_dir", "delivered_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_sql(
        f"""{WITH_SOURCES}
        SELECT zipcode, year, count(*), count(DISTINCT incident_id), count(DISTINCT address)
        FROM sf WHERE zipcode IS NOT NULL AND year IS NOT NULL GROUP BY ROLLUP (zipcode, year)""",
        data_dir,
    )
    expected = sort_nulls_first(tuple(row.values()) for row in exact_counts.to_pylist())
    estimates = collect_sorted_rows(approx_distinct_incidents(spark, data_dir))
    for actual_row, expected_row in zip(estimates, expected, strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05)
