"""Boundary value tests for each rule, with manually calculated expected results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.samples import NOON, nyc, reading, sf
from tests.support import collect_sorted_rows
from turnout.catalog import all_jobs
from turnout.operators import skew
from turnout.operators.summaries import count_stations
from turnout.plans.traffic.repair import traffic_series_repair
from turnout.sources.tables import create_literal_df

QUEENS = {"borough_label": "5 - Queens"}


def later(**offset: int) -> datetime:
    return NOON + timedelta(**offset)


@pytest.fixture
def run(spark, tables) -> Callable[..., DataFrame]:
    return lambda job_name, **rows: all_jobs()[job_name](spark, tables(**rows))


def test_zip_strings_sort_by_code_point_with_nulls_first(run):
    zipcodes = [None, "", " 9", "01234", "1", "10001", "Z", "a", "é"]
    rows = [nyc(zipcode=zipcode) for zipcode in zipcodes[::-2] + zipcodes[1::2]]
    assert [
        row.zipcode for row in run("zip_texts_in_order", nyc_incidents=rows).collect()
    ] == zipcodes


def test_traffic_lookback_window_is_one_hour_inclusive(run):
    incidents = [
        nyc(alarm=later(seconds=age), incident_id=age) for age in (-1, 0, 3600, 3601)
    ]
    traffic = [reading(volume=10), reading(volume=15), reading(volume=-1)]
    result = run(
        "incident_traffic_at_alarm", nyc_incidents=incidents, traffic_counts=traffic
    )
    expected = [(-1, 0, None), (0, 2, 12.5), (3600, 2, 12.5), (3601, 0, None)]
    assert (
        collect_sorted_rows(result, "incident_id", "reading_count", "mean_volume")
        == expected
    )


def test_concurrent_load_excludes_simultaneous_alarms_and_just_cleared_incidents(run):
    simultaneous = [nyc(100, 800), nyc(300, 600)]
    incidents = [
        *simultaneous,
        nyc(1, 0, later(seconds=899)),
        nyc(500, 0, later(seconds=900)),
    ]
    assert collect_sorted_rows(
        run("concurrent_load_response", nyc_incidents=incidents)
    ) == [
        ("01234", 0, 3, 300),
        ("01234", 2, 1, 1),
    ]


def test_busy_time_is_split_at_month_boundary(run):
    january = datetime(2020, 1, 31, 23, 50)
    march = datetime(2020, 3, 31, 23, 50)
    incidents = [
        sf(1, 599, january),
        sf(2, 598, january),
        sf(1, 600, march),
        sf(1, 9, march),
    ]
    result = run(
        "station_busy_time", sf_incidents=incidents, sf_stations=[{"fire_station": 1}]
    )
    assert collect_sorted_rows(result, "month_start", "busy_s", "peak_open") == [
        (date(2020, 1, 1), 600, 1),
        (date(2020, 3, 1), 600, 2),
        (date(2020, 4, 1), 1, 1),
    ]


def test_load_on_february_first_is_late(run):
    alarm = datetime(2020, 12, 31, 23)
    deadline = datetime(2021, 2, 1)
    on_time = nyc(100, alarm=alarm, loaded_at=deadline - timedelta(microseconds=1))
    incidents = [on_time, nyc(300, alarm=alarm, loaded_at=deadline)]
    result = run("late_load_restatement", nyc_incidents=incidents)
    assert collect_sorted_rows(result) == [("Bronx", 2020, 1, 100, 2, 200, 32)]


def test_zip_repair_breaks_fire_box_ties_by_lowest_zip(run):
    recorded_zips = ["20000", "20000", "10000", "10000", "00001", "99999", " 30000-12 "]
    incidents = [
        *(nyc(zipcode=zipcode) for zipcode in recorded_zips),
        nyc(zipcode=None, fire_box=None),
    ]
    result = run("placeholder_zip_repair", nyc_incidents=incidents)
    assert collect_sorted_rows(
        result, "recorded_zipcode", "repaired_zipcode", "source"
    ) == [
        (None, None, "none"),
        (" 30000-12 ", "30000", "text"),
        ("99999", "10000", "fire_box"),
    ]


def test_surge_requires_five_incidents_and_more_than_twice_the_mean(run):
    daily_counts = {
        0: 4,
        100: 5,
        200: 70,
        228: 5,
        300: 69,
        328: 5,
        400: 70,
        429: 5,
        456: 1,
    }
    incidents = [
        nyc(alarm=later(days=day))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    result = run("daily_rolling_response", nyc_incidents=incidents).filter(
        "incident_count > 0"
    )
    rows_by_day = {(row.alarm_date - NOON.date()).days: row for row in result.collect()}
    assert sorted(day for day, row in rows_by_day.items() if not row.surge) == [
        0,
        228,
        456,
    ]
    assert (rows_by_day[228].rolling_count, rows_by_day[456].rolling_count) == (5, 6)


def test_gap_requires_more_than_15_minutes_between_readings(run):
    traffic = [reading(later(minutes=minute)) for minute in (0, 15, 15, 31, 61)]
    result = run(
        "traffic_counter_gaps",
        traffic_counts=[*traffic, reading(later(minutes=46), -1)],
    )
    expected = [(later(minutes=15), 1), (later(minutes=31), 15)]
    assert collect_sorted_rows(result, "last_before", "missing_minutes") == expected


def test_top_ten_slowest_breaks_ties_by_alarm_time_then_id(run):
    incidents = [nyc(500, incident_id=incident_id) for incident_id in range(1, 13)]
    incidents += [
        nyc(501, incident_id=12),
        nyc(500, alarm=later(seconds=-1), incident_id=11),
    ]
    result = run("slowest_incidents_per_zip", nyc_incidents=incidents).select(
        "slow_rank", "incident_id"
    )
    assert collect_sorted_rows(result) == list(
        enumerate([12, 11, 1, 2, 3, 4, 5, 6, 7, 8], 1)
    )


def test_welch_t_test_between_two_boroughs(run):
    incidents = [
        nyc(100),
        nyc(120),
        *(nyc(response, **QUEENS) for response in (130, 150, 170)),
    ]
    (row,) = run("borough_pair_tests", nyc_incidents=incidents).collect()
    assert (row.borough_a, row.difference_s, row.significant) == ("Bronx", -40, False)
    assert row.t_statistic == pytest.approx(-40 / (700 / 3) ** 0.5)
    assert row.degrees_of_freedom == pytest.approx(49 / 17)


def test_edition_backfill_uses_point_in_time_versions(run):
    incidents = [
        nyc(100, loaded_at=datetime(2020, 6, 30, 23, 59)),
        nyc(200, incident_id=2),
        nyc(400, loaded_at=datetime(2020, 7, 1)),
        nyc(999, incident_id=None, loaded_at=datetime(2020, 9, 1)),
        nyc(200, incident_id=2, incident_type=None, loaded_at=datetime(2020, 12, 1)),
    ]
    rows = collect_sorted_rows(run("borough_edition_backfill", nyc_incidents=incidents))
    assert [(row[0].month, row[5]) for row in rows] == [
        (6, 150),
        (7, 300),
        (9, 300),
        (12, 400),
    ]


def test_decomposition_effects_sum_to_year_over_year_change(run):
    next_year = later(days=365)
    incidents = [
        nyc(100),
        nyc(120, alarm=next_year),
        nyc(200, alarm=next_year, **QUEENS),
    ]
    result = run("response_change_decomposition", nyc_incidents=incidents).drop(
        "severity"
    )
    assert collect_sorted_rows(result) == [
        (2021, "Bronx", 15, 10),
        (2021, "Queens", 0, 35),
    ]


def test_compares_only_same_hour_incidents_and_counts_ties_as_half(run):
    incidents = [nyc(200), nyc(300), nyc(900, alarm=later(hours=1))]
    result = run(
        "cross_city_matched_gap",
        nyc_incidents=incidents,
        sf_incidents=[sf(150), sf(200)],
    )
    assert collect_sorted_rows(result) == [("100 - Fire", 2020, 2, 2, 50, 0.875)]


def test_detects_trend_after_five_increasing_months_but_not_four(run, monkeypatch):
    monkeypatch.setattr("turnout.plans.zips.ranks.SLOPES_AT_ONCE", 1)
    monthly_responses = [
        (response, NOON.replace(month=n))
        for n, response in enumerate([1, 2, 4, 8, 16], 1)
    ]
    result = run(
        "zip_response_trend",
        nyc_incidents=[
            nyc(response, alarm=alarm) for response, alarm in monthly_responses
        ],
        sf_incidents=[
            sf(response, alarm=alarm) for response, alarm in monthly_responses[:4]
        ],
    )
    expected = [("nyc", 5, 40.5, 10, "slower"), ("sf", 4, 26, 6, "unclear")]
    assert collect_sorted_rows(result.drop("zipcode")) == expected


def test_repairs_series_across_block_boundary(spark, tables, tmp_path):
    start = datetime(1970, 1, 1) + timedelta(minutes=15 * (400 * 4096 - 3))
    volumes = {
        0: 10,
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 101,
        12: 22,
        25: 100,
        26: 0,
        27: 0,
        28: 0,
        29: 1,
    }
    traffic = [
        reading(start + timedelta(minutes=15 * n + 1), v) for n, v in volumes.items()
    ]
    traffic += [
        reading(start, 3),
        reading(volume=1),
        reading(volume=-1),
        reading(direction=None),
    ]
    for _ in range(2):
        repaired = traffic_series_repair(
            spark, tables(traffic_counts=traffic), str(tmp_path)
        )
    rows = repaired.orderBy("slot_ts").collect()
    statuses = ["good", *["dead"] * 4, "spike", *["gap"] * 6, *["good"] * 7]
    assert [row.status for row in rows] == statuses
    assert [row.volume for row in rows] == [*range(10, 23), 100, 0, 0, 0, 1, 1]
    rejected = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected_readings"), "reason", "vol"
    )
    assert rejected == [
        *[("dead", 0)] * 4,
        ("no_series", 50),
        ("spike", 101),
        ("unsound", -1),
    ]


def test_count_stations_can_exclude_null_station_ids(spark):
    stations = create_literal_df(
        spark, [(1, "a"), (None, "a")], "fire_station int, zipcode string"
    )
    assert collect_sorted_rows(count_stations(stations, "zipcode")) == [("a", 2)]
    assert collect_sorted_rows(
        count_stations(stations, "zipcode", counted="fire_station")
    ) == [("a", 1)]


def test_hot_key_threshold_scales_with_total_row_count(spark, configure, monkeypatch):
    configure(skew.ROWS_PER_TASK_SETTING, 2)
    monkeypatch.setattr(skew, "_SHARES", 10)
    df = spark.range(1000).selectExpr("IF(id < 350, -1, id % 50) AS key")
    assert collect_sorted_rows(skew.find_hot_keys(df, ["key"])) == [(-1, 4)]
