"""Compare response times with traffic volume by year, by hour of week and at alarm time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, count, explode, expr, lead, least

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.clock import HOUR
from turnout.functions.labels import BOROUGHS
from turnout.functions.moments import WEIGHT_COLUMN, Moments
from turnout.operators.cleaning import (
    filter_known_boroughs,
    filter_allowed_values,
    filter_year_range,
    filter_not_null,
)
from turnout.operators.joins import LookupTable
from turnout.operators.summaries import union_sources
from turnout.operators.times import (
    filter_valid_readings,
    with_response,
    with_timestamps,
)
from turnout.plans.borough.cleaning import read_borough_incidents, count_clean_incidents
from turnout.plans.borough.trends import summarize_yearly_response
from turnout.plans.inputs import read_city_incidents
from turnout.sources.layouts import NYC, TRAFFIC_COUNTS
from turnout.sources.tables import create_literal_df, read_table
from turnout.workspace import materialize

MIN_PAIRED_YEARS = 3


def compute_yearly_correlation(incidents: DataFrame, traffic: DataFrame) -> DataFrame:
    """Correlate yearly mean response time with total and mean traffic volume per borough."""
    yearly_volumes = (
        filter_year_range(
            filter_not_null(
                filter_allowed_values(traffic, "borough", BOROUGHS), ["volume"]
            )
        )
        .groupBy("borough", "year")
        .agg(expr("sum(double(volume)) AS total"), avg("volume").alias("per_reading"))
    )
    return (
        summarize_yearly_response(incidents)
        .join(yearly_volumes, ["borough", "year"])
        .groupBy("borough")
        .agg(
            count("*").alias("year_count"),
            _safe_corr("mean_response_s", "total").alias("total_correlation"),
            _safe_corr("mean_response_s", "per_reading").alias(
                "per_reading_correlation"
            ),
        )
    )


def _safe_corr(x: str, y: str) -> Column:
    """Return Pearson's r, or null for too few rows or a constant column, where `corr` would fail."""
    return expr(
        f"""CASE WHEN count(*) >= {MIN_PAIRED_YEARS} AND min({x}) < max({x}) AND min({y}) < max({y})
            THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END"""
    )


def build_hour_of_week_profile(incidents: DataFrame, traffic: DataFrame) -> DataFrame:
    """Aggregate cleaned response times and traffic by borough for all 168 hours of the week."""
    incident_counts = count_clean_incidents(
        incidents, "borough", *_hour_of_week("alarm_at")
    )
    readings = filter_valid_readings(
        filter_year_range(filter_allowed_values(traffic, "borough", BOROUGHS))
    ).select("borough", *_hour_of_week("reading_at"), "volume")
    hour_spine = (
        create_literal_df(traffic.sparkSession, zip(BOROUGHS), "borough string")
        .selectExpr("*", "explode(sequence(1, 7)) AS weekday")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
    )
    return (
        union_sources([incident_counts, readings, hour_spine])
        .groupBy("borough", "weekday", "hour")
        .agg(
            expr(f"coalesce(sum({WEIGHT_COLUMN}), 0) AS incident_count"),
            Moments.weighted("response_s").mean().alias("mean_response_s"),
            count("volume").alias("reading_count"),
            avg("volume").alias("mean_volume"),
        )
    )


def _hour_of_week(seconds_col: str) -> list[Column]:
    return [
        clock.weekday_of(seconds_col).alias("weekday"),
        clock.hour_of(seconds_col).alias("hour"),
    ]


def join_traffic_as_of_alarm(incidents: DataFrame, traffic: DataFrame) -> DataFrame:
    """Left-join each incident to its borough's latest readings in the hour up to the alarm.

    The as-of join is implemented as an equi-join on borough and clock hour against each reading
    time's validity interval. The intervals don't overlap, so the join cannot duplicate incidents.
    """
    valid_incidents = (
        filter_known_boroughs(incidents)
        .filter("alarm_at IS NOT NULL")
        .select("incident_id", "borough", "alarm_at", "response_s")
        .withColumn("hour_at", clock.floor_to("alarm_at", HOUR))
    )
    intervals = LookupTable(_build_reading_intervals(traffic))
    if not intervals.fits_in_memory:
        valid_incidents = materialize(
            valid_incidents
        )  # Avoid reparsing during skew detection
    in_interval = "alarm_at >= reading_at AND alarm_at <= current_until"
    joined = intervals.join_to(
        valid_incidents, ["borough", "hour_at"], "left", in_interval
    )
    return with_timestamps(joined, "alarm", "reading").selectExpr(
        "incident_id",
        "borough",
        "alarm_ts",
        "response_s",
        "reading_ts",
        "coalesce(reading_count, 0) AS reading_count",
        "mean_volume",
    )


def _build_reading_intervals(traffic: DataFrame) -> DataFrame:
    """Build validity intervals per borough and reading time, one row per clock hour covered."""
    hour_window = Window.partitionBy("borough", "hour_at").orderBy("reading_at")
    before_next_reading = lead("reading_at").over(hour_window) - 1
    hour_start = clock.floor_to("reading_at", HOUR)
    return (
        filter_valid_readings(filter_allowed_values(traffic, "borough", BOROUGHS))
        .groupBy("borough", "reading_at")
        .agg(count("*").alias("reading_count"), avg("volume").alias("mean_volume"))
        .withColumn("hour_at", explode(array(hour_start, hour_start + HOUR)))
        .withColumn(
            "current_until", least(before_next_reading, col("reading_at") + HOUR)
        )
        .filter("current_until >= hour_at")
    )


@job
def traffic_response_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each borough's yearly response time with its traffic volume."""
    traffic = read_table(spark, data_dir, TRAFFIC_COUNTS)
    return compute_yearly_correlation(read_borough_incidents(spark, data_dir), traffic)


@job
def response_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response time and traffic volume by borough and hour of week."""
    traffic = read_table(spark, data_dir, TRAFFIC_COUNTS)
    return build_hour_of_week_profile(read_borough_incidents(spark, data_dir), traffic)


@job
def incident_traffic_at_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incident with its borough's latest traffic volume as of the alarm."""
    traffic = read_table(spark, data_dir, TRAFFIC_COUNTS)
    return join_traffic_as_of_alarm(
        read_city_incidents(spark, data_dir, NYC, with_response), traffic
    )
