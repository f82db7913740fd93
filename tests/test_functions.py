"""Test column expressions against hand-computed expected values."""

from __future__ import annotations

import statistics
from datetime import datetime
from math import exp, log1p

import pytest
from pyspark.sql.functions import array, col, transform, when

from turnout.functions import clock, csv_text, labels
from turnout.functions.moments import Moments
from turnout.functions.significance import f_test_p_value, t_critical_95
from turnout.sources.layouts import NYC
from turnout.sources.tables import create_literal_df


def evaluate(spark, column, texts, **derived_columns) -> dict:
    """Evaluate an expression on the `text` column and map each input to its result."""
    df = create_literal_df(spark, zip(texts), "text string").withColumns(
        derived_columns
    )
    return dict(df.select("text", column).collect())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/London"])
def test_parses_only_strictly_valid_timestamps(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    # The invalid strings are synthetic edge cases for the parser.
    expected = {
        "01/02/2020 12:00:05 AM": datetime(2020, 1, 2, 0, 0, 5),
        "01/02/2020 12:00:05 pm": datetime(2020, 1, 2, 12, 0, 5),
        "03/14/2021 02:30:00 AM": datetime(2021, 3, 14, 2, 30),
        "10/10/1582 11:59:59 PM": datetime(1582, 10, 10, 23, 59, 59),
        "02/29/2000 01:00:00 AM": datetime(2000, 2, 29, 1),
        "02/29/1900 01:00:00 AM": None,
        "04/31/2020 01:00:00 AM": None,
        "1/2/2020 1:00:05 AM": None,
        "01/02/2020 13:00:05 PM": None,
        "01/02/2020 00:00:05 AM": None,
        "01/02/2020 01:00:05 AM ": None,
        "01/02/0000 01:00:05 AM": None,
        "01/02/+2020 01:00:05 AM": None,
        "01/02/+202 01:00:05 AM": None,
        "01/02/ 202 01:00:05 AM": None,
        "01/02/2020 01:00:5  AM": None,
        "01-02-2020 01:00:05 AM": None,
        "01/02/2020T01:00:05 AM": None,
        "": None,
        None: None,
    }
    parsed = clock.parse("text", NYC.time_pattern)
    assert evaluate(spark, clock.to_timestamp("at"), expected, at=parsed) == expected


def test_extracts_date_parts_before_epoch(spark):
    date_parts = array(clock.year_of("at"), clock.weekday_of("at"), clock.hour_of("at"))
    actual = evaluate(spark, date_parts, ["-1", "0"], at=col("text").cast("bigint"))
    assert actual == {"-1": [1969, 3, 23], "0": [1970, 4, 0]}


def test_classify_alarm_requires_exact_match(spark):
    expected = {
        "00 - Complaint/Still": "Initial Alarm",
        "1 - More than initial alarm, less than Signal 7-5": "Standard Alarm",
        "75 - All Hands Working": "Critical Alarm",
        "75 - all hands working": "Unclassified Alarm",
        None: "Unclassified Alarm",
    }
    assert evaluate(spark, labels.classify_alarm("text"), expected) == expected


def test_strips_only_first_code_prefix(spark):
    expected = {
        "2 - Bronx": "Bronx",
        "1 - 2 - x": "2 - x",
        " 1 - x": " 1 - x",
        "1-x": "1-x",
    }
    assert evaluate(spark, labels.strip_code_prefix("text"), expected) == expected


def test_splits_only_well_formed_csv_lines(spark):
    # The malformed lines are synthetic.
    expected = {
        "": [""],
        "a,,": ["a", "", ""],
        '"a,""b""",\\,""': ['a,"b"', "\\", ""],
        '"open,b': None,
        'a"b,c': None,
        '"a" ,b': None,
    }
    fields = when(
        csv_text.is_well_formed("text", "raw"), transform("raw", csv_text.unquote)
    )
    assert (
        evaluate(spark, fields, expected, raw=csv_text.extract_leading_fields("text"))
        == expected
    )


@pytest.mark.parametrize(
    "cells",
    [
        [(-7, 2), (3, 1), (10, 4)],
        [(300_000_000_000, 3), (300_000_000_001, 2)],
        [(123_456_789, 5)],
    ],
)
def test_weighted_moments_are_exact(spark, cells):
    values = [value for value, weight in cells for _ in range(weight)]
    moments = Moments.weighted("value")
    df = create_literal_df(spark, [*cells, (None, 9)], "value bigint, weight bigint")
    mean, stddev = df.agg(moments.mean(), moments.stddev()).first()
    assert mean == statistics.mean(values)
    assert stddev == pytest.approx(statistics.stdev(values), rel=1e-14, abs=0)


@pytest.mark.parametrize(
    ("between", "within", "percentile_95"),
    [
        (1, 1, 161.4476),
        (2, 10, 4.1028),
        (10, 5, 4.7351),
        (120, 120, 1.3519),
        (30, 10**12, 1.4591),
    ],
)
def test_f_test_p_value_matches_published_tables(between, within, percentile_95):
    assert f_test_p_value(percentile_95, between, within) == pytest.approx(
        0.05, abs=2e-5
    )
    assert f_test_p_value(0, between, within) == 1
    assert f_test_p_value(1e12, between, within) < 1e-5


@pytest.mark.parametrize("within", [3, 150, 10**6, 10**9, 10**14])
@pytest.mark.parametrize("statistic", [0.2, 3, 80])
def test_f_test_p_value_matches_closed_form_at_any_sample_size(statistic, within):
    closed_form = exp(-within / 2 * log1p(2 * statistic / within))
    assert f_test_p_value(statistic, 2, within) == pytest.approx(
        closed_form, rel=1e-12, abs=0
    )


def test_t_critical_95_matches_published_tables():
    assert [round(t_critical_95(dof), 3) for dof in (1, 10, 10**9)] == [
        12.706,
        2.228,
        1.96,
    ]
