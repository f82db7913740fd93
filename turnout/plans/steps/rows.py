"""Row-level results of individual reading, parsing and cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import BOROUGH_LABELS, classify_alarm, strip_code_prefix
from turnout.operators.cleaning import (
    filter_allowed_values,
    filter_year_range,
    filter_positive,
    filter_not_null,
)
from turnout.operators.outliers import trim_outliers
from turnout.operators.times import (
    DURATIONS,
    filter_valid_readings,
    with_alarm,
    with_durations,
    with_timestamps,
)
from turnout.plans.borough.cleaning import NEEDED_COLUMNS, REQUIRED_FIELDS
from turnout.plans.inputs import read_all_incidents, read_city_incidents
from turnout.plans.zips.reports import get_trimmed_incidents
from turnout.sources.csv_files import MULTI_LINE, write_csv
from turnout.sources.layouts import NYC, SF, TRAFFIC_COUNTS
from turnout.sources.tables import read_source, read_table
from turnout.workspace import resolve_output_folder


@job
def traffic_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the traffic counts to CSV with their source headers and read the result back."""
    traffic = TRAFFIC_COUNTS.with_headers(read_table(spark, data_dir, TRAFFIC_COUNTS))
    path = write_csv(
        traffic, resolve_output_folder(spark, output_dir), f"{TRAFFIC_COUNTS.name}.csv"
    )
    return read_source(spark, path, TRAFFIC_COUNTS, csv_options=MULTI_LINE)


@job
def sf_incidents_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read San Francisco incidents with the canonical column names, types and order."""
    return read_city_incidents(spark, data_dir, SF, needed=SF.incidents.columns)


@job
def traffic_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic counts with columns renamed to their source CSV headers."""
    return TRAFFIC_COUNTS.with_headers(read_table(spark, data_dir, TRAFFIC_COUNTS))


@job
def borough_input_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven New York incident columns used by the borough reports."""
    return read_city_incidents(spark, data_dir, NYC).select(*NEEDED_COLUMNS)


@job
def sf_incidents_without_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw date and time string columns from San Francisco incidents."""
    incidents = read_city_incidents(spark, data_dir, SF)
    return incidents.drop("incident_date", "alarm_text", "arrival_text", "cleared_text")


@job
def stacked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the incident key, type and ZIP code from both cities, keeping duplicates."""
    return read_all_incidents(spark, data_dir).select(
        "city", "incident_id", "incident_type", "zipcode"
    )


@job
def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse alarm, arrival and cleared times with each city's format; invalid values become null."""
    incidents = read_all_incidents(spark, data_dir, with_durations)
    return with_timestamps(incidents, "alarm", "arrival", "cleared").select(
        "city", "incident_id", "alarm_ts", "arrival_ts", "cleared_ts"
    )


@job
def raw_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incident's response, handling and total time, before any cleaning."""
    total_duration = clock.elapsed_seconds("alarm_at", "cleared_at").alias("total_s")
    incidents = read_all_incidents(spark, data_dir, with_durations)
    return incidents.select("city", "incident_id", *DURATIONS, total_duration)


@job
def alarm_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year of each incident."""
    return read_all_incidents(spark, data_dir, with_alarm).select(
        "city", "incident_id", "year"
    )


@job
def alarm_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each New York incident's alarm level to a severity."""
    severity = classify_alarm("alarm_level").alias("severity")
    return read_city_incidents(spark, data_dir, NYC).select(
        "incident_id", "alarm_level", severity
    )


@job
def plain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the numeric code prefixes from each New York incident's borough and type."""
    return read_city_incidents(spark, data_dir, NYC).select(
        "incident_id",
        strip_code_prefix("borough_label").alias("borough"),
        strip_code_prefix("incident_type").alias("incident_type"),
    )


@job
def timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid traffic readings with a timestamp and weekday derived from the calendar fields."""
    derived_columns = {
        "reading_ts": clock.to_timestamp("reading_at"),
        "weekday": clock.weekday_of("reading_at"),
    }
    readings = filter_valid_readings(
        read_table(spark, data_dir, TRAFFIC_COUNTS)
    ).withColumns(derived_columns)
    return readings.select(
        "borough", "segment_id", "direction", "volume", *derived_columns
    )


@job
def incidents_in_known_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return New York incidents that exactly match one of the five borough labels."""
    incidents = read_city_incidents(spark, data_dir, NYC).select(
        "incident_id", "borough_label"
    )
    return filter_allowed_values(incidents, "borough_label", BOROUGH_LABELS)


@job
def complete_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return New York incidents with no nulls in the fields required by the borough reports."""
    return filter_not_null(borough_input_columns(spark, data_dir), REQUIRED_FIELDS)


@job
def positive_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return San Francisco incidents whose response and handling times are both positive."""
    incidents = read_city_incidents(spark, data_dir, SF, with_durations)
    return filter_positive(incidents, DURATIONS).select("incident_id", *DURATIONS)


@job
def traffic_in_reported_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the traffic counts to the years covered by the reports."""
    traffic = read_table(spark, data_dir, TRAFFIC_COUNTS)
    return filter_year_range(traffic).select("borough", "year", "volume")


@job
def sf_responses_inside_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove response time outliers from San Francisco incidents (the first of two outlier filters)."""
    return trim_outliers(positive_durations(spark, data_dir), "response_s")


@job
def nyc_incidents_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the two-stage outlier removal used for San Francisco to New York incidents."""
    return get_trimmed_incidents(
        read_city_incidents(spark, data_dir, NYC, with_durations)
    )
