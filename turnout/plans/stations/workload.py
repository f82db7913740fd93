"""Workload metrics by station, ZIP code and incident type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc, try_divide

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import PLACEHOLDER_ZIP, strip_code_prefix
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.cleaning import filter_positive
from turnout.operators.intervals import count_open_intervals
from turnout.operators.quantiles import MEDIAN, compute_group_quantiles
from turnout.operators.summaries import global_agg_subquery
from turnout.operators.times import DURATIONS, with_durations
from turnout.plans.inputs import read_city_incidents
from turnout.sources.layouts import NYC, SF
from turnout.sources.tables import read_table
from turnout.workspace import materialize

# An incident that stays open for longer than a day was never closed properly.
_VALID_DURATION_CONDITION = (
    f"cleared_at > alarm_at AND cleared_at <= alarm_at + {clock.DAY}"
)


def count_incidents_per_station(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every station with its ZIP code and the number of incident rows in its area."""
    by_station = incidents.groupBy(col("station_area").alias("fire_station"))
    incident_counts = by_station.agg(count("*").alias("incident_count"))
    joined = stations.select("fire_station", "zipcode").join(
        incident_counts, "fire_station", "left"
    )
    return joined.fillna({"incident_count": 0})


def summarize_response_by_load(incidents: DataFrame) -> DataFrame:
    """Compute mean response time by ZIP code and number of incidents already open there at alarm time."""
    valid_incidents = incidents.filter(
        f"zipcode != '{PLACEHOLDER_ZIP}' AND response_s > 0 AND handling_s >= 0"
    ).filter(_VALID_DURATION_CONDITION)
    return (
        count_open_intervals(
            valid_incidents, ["zipcode"], "alarm_at", "cleared_at", value="response_s"
        )
        .filter("opened > 0")
        .groupBy("zipcode", expr("open_count - opened AS open_incidents"))
        .agg(
            F.sum("opened").alias("incident_count"),
            expr("sum(opened_value) / sum(opened) AS mean_response_s"),
        )
    )


def compute_busy_time(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute busy seconds and peak concurrent incidents per station and month.

    A station is busy while at least one incident is open in its area. Records are deduplicated
    by station, alarm time and cleared time.
    """
    intervals = (
        incidents.filter(f"station_area IS NOT NULL AND {_VALID_DURATION_CONDITION}")
        .selectExpr("station_area AS fire_station", "alarm_at", "cleared_at")
        .distinct()
    )
    monthly_stats = (
        count_open_intervals(intervals, ["fire_station"], "alarm_at", "cleared_at")
        .filter("open_count > 0")
        .groupBy(
            "fire_station", trunc(clock.date_of("at"), "month").alias("month_start")
        )
        .agg(expr("sum(until - at) AS busy_s"), F.max("open_count").alias("peak_open"))
    )
    return monthly_stats.join(
        stations.select("fire_station").distinct(), "fire_station"
    )


def summarize_durations_by_type(incidents: DataFrame) -> DataFrame:
    """Compute median durations and on-scene unit hours per incident type, ignoring code prefixes."""
    keys = ["incident_type", "measure"]
    measures = filter_positive(incidents, DURATIONS).selectExpr(
        "incident_type",
        f"""stack(2,
            'response', response_s, 0D,
            'handling', handling_s, greatest(double(units), 0) * handling_s / {clock.HOUR}
        ) AS (measure, seconds, unit_hours)""",
    )
    # Strip the code prefix after aggregating to avoid doing it for every incident.
    counts = materialize(
        measures.groupBy(*keys, "seconds")
        .agg(count("*").alias(WEIGHT_COLUMN), F.sum("unit_hours").alias("unit_hours"))
        .groupBy(
            strip_code_prefix("incident_type").alias("incident_type"),
            "measure",
            "seconds",
        )
        .agg(
            F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
            F.sum("unit_hours").alias("unit_hours"),
        )
    )
    unit_hours_agg = F.sum("unit_hours").alias("unit_hours")
    return (
        compute_group_quantiles(
            counts, keys, "seconds", {"median_s": MEDIAN}, unit_hours_agg
        )
        .groupBy("incident_type")
        .agg(
            F.max("value_count").alias("incident_count"),
            expr("max(IF(measure = 'response', median_s, NULL)) AS median_response_s"),
            expr("max(IF(measure = 'handling', median_s, NULL)) AS median_handling_s"),
            unit_hours_agg,
        )
        .withColumn(
            "unit_hour_share",
            try_divide("unit_hours", global_agg_subquery(counts, unit_hours_agg)),
        )
    )


@job
def concurrent_load_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report New York response times by the number of incidents already open in the same ZIP code."""
    return summarize_response_by_load(
        read_city_incidents(spark, data_dir, NYC, with_durations)
    )


@job
def station_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly busy time and peak load for San Francisco station areas."""
    incidents = read_city_incidents(spark, data_dir, SF, with_durations)
    return compute_busy_time(incidents, read_table(spark, data_dir, SF.stations))


@job
def incident_type_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median durations and unit hours for each New York incident type."""
    return summarize_durations_by_type(
        read_city_incidents(spark, data_dir, NYC, with_durations)
    )
