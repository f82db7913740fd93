"""Streaming aggregations whose state grows with the number of ZIPs and hours, not the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, window

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import BOROUGHS, is_critical
from turnout.operators.cleaning import (
    MIN_INCIDENTS,
    filter_known_boroughs,
    filter_allowed_values,
    filter_not_null,
)
from turnout.operators.summaries import count_stations, duration_aggs, union_sources
from turnout.operators.times import (
    DURATIONS,
    filter_valid_readings,
    with_durations,
    with_response,
)
from turnout.sources.layouts import NYC, TRAFFIC_COUNTS
from turnout.sources.tables import read_table
from turnout.streaming.feeds import (
    TriggerConfig,
    upsert_streaming_aggregate,
    stream_table,
)
from turnout.workspace import resolve_output_folder


def running_zip_summary(
    incidents: DataFrame, stations: DataFrame, min_incidents: int = MIN_INCIDENTS
) -> DataFrame:
    """Compute duration statistics and station counts per ZIP, without removing outliers.

    A ZIP is `reportable` once it has at least `min_incidents` incidents.
    """
    return (
        filter_not_null(incidents, ["zipcode", *DURATIONS])
        .groupBy("zipcode")
        .agg(*duration_aggs(counted="incident_id"))
        .join(count_stations(stations, "zipcode"), "zipcode", "left")
        .withColumn("reportable", col("incident_count") >= min_incidents)
    )


def sliding_borough_load(
    incidents: DataFrame,
    window_duration: str = "2 hours",
    slide_duration: str = "1 hour",
) -> DataFrame:
    """Aggregate incidents per borough over sliding windows of alarm time.

    Returns incident and critical alarm counts, and the mean and max of positive response times.
    """
    positive_response = expr("IF(response_s > 0, response_s, NULL)")
    return (
        filter_known_boroughs(incidents)
        .withColumn("alarm_ts", clock.to_timestamp("alarm_at"))
        .withColumn(
            "window_start", window("alarm_ts", window_duration, slide_duration).start
        )
        .groupBy("borough", "window_start")
        .agg(
            count("*").alias("incident_count"),
            count_if(is_critical("alarm_level")).alias("critical_count"),
            avg(positive_response).alias("mean_response_s"),
            F.max(positive_response).alias("max_response_s"),
        )
    )


def hourly_response_and_traffic(incidents: DataFrame, traffic: DataFrame) -> DataFrame:
    """Aggregate positive response times and valid traffic readings per borough and hour.

    Only hours with both are returned. The streams are unioned and aggregated once. Unlike a
    stream-stream join, this buffers no input rows in state, avoids fan-out and drops no late data.
    """
    calls = filter_known_boroughs(incidents).filter("response_s > 0")
    readings = filter_valid_readings(
        filter_allowed_values(traffic, "borough", BOROUGHS)
    )
    events = union_sources(
        [
            calls.selectExpr("borough", "alarm_at AS at", "response_s"),
            readings.selectExpr("borough", "reading_at AS at", "volume"),
        ]
    )
    return (
        events.withColumn("hour_at", clock.floor_to("at", clock.HOUR))
        .groupBy("borough", clock.to_timestamp("hour_at").alias("hour_start"))
        .agg(
            count("response_s").alias("incident_count"),
            avg("response_s").alias("mean_response_s"),
            count("volume").alias("reading_count"),
            avg("volume").alias("mean_volume"),
        )
        .filter("incident_count > 0 AND reading_count > 0")
    )


@job
def stream_zip_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update response and handling time statistics per New York ZIP as incidents arrive."""
    incidents = with_durations(stream_table(spark, data_dir, NYC.incidents, pace), NYC)
    summary = running_zip_summary(incidents, read_table(spark, data_dir, NYC.stations))
    folder = resolve_output_folder(spark, output_dir)
    return upsert_streaming_aggregate(
        summary, ["zipcode"], folder, "zip_response", pace
    )


@job
def stream_borough_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each borough's incident volume and response time over sliding two-hour windows."""
    incidents = with_response(stream_table(spark, data_dir, NYC.incidents, pace), NYC)
    window_stats = sliding_borough_load(incidents)
    folder = resolve_output_folder(spark, output_dir)
    return upsert_streaming_aggregate(
        window_stats, ["borough", "window_start"], folder, "borough_windows", pace
    )


@job
def stream_incident_traffic_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Combine the incident and traffic streams into one hourly view per borough."""
    incidents = with_response(stream_table(spark, data_dir, NYC.incidents, pace), NYC)
    traffic = stream_table(spark, data_dir, TRAFFIC_COUNTS, pace)
    hourly_stats = hourly_response_and_traffic(incidents, traffic)
    folder = resolve_output_folder(spark, output_dir)
    return upsert_streaming_aggregate(
        hourly_stats, ["borough", "hour_start"], folder, "hourly_view", pace
    )
