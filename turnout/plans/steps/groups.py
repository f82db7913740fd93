"""Intermediate aggregations and joins used by the reports, before thresholds are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from turnout.catalog import job
from turnout.functions.geo import POINT_COLUMNS
from turnout.functions.labels import BOROUGHS
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.cleaning import (
    filter_known_boroughs,
    filter_min_support,
    filter_not_null,
)
from turnout.operators.outliers import QUARTILES, compute_group_outlier_bounds
from turnout.operators.quantiles import compute_group_quantiles
from turnout.operators.summaries import (
    centroid_aggs,
    count_stations,
    duration_aggs,
    compute_mean_stddev,
    profile_columns,
    tally,
    pivot_statistics,
)
from turnout.operators.times import DURATIONS, with_durations, with_response
from turnout.plans.borough.cleaning import (
    read_borough_incidents,
    count_clean_incidents,
    filter_eligible_incidents,
)
from turnout.plans.borough.reports import (
    join_traffic_volume,
    summarize_response_by_severity,
    yearly_traffic,
)
from turnout.plans.borough.trends import summarize_yearly_response
from turnout.plans.inputs import read_all_incidents, read_city_incidents
from turnout.plans.zips.reports import PREVIEW_ROWS, build_nyc_geolocated_summary
from turnout.sources.csv_files import read_summary, write_summary
from turnout.sources.layouts import NYC, SF, TRAFFIC_COUNTS
from turnout.sources.tables import read_table
from turnout.workspace import resolve_output_folder


def _count_incidents(incidents: DataFrame, key: str) -> DataFrame:
    return incidents.groupBy(key).agg(count("*").alias("incident_count"))


@job
def untrimmed_borough_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response time mean and standard deviation per borough, before outlier removal."""
    eligible_incidents = filter_eligible_incidents(
        read_borough_incidents(spark, data_dir)
    )
    return compute_mean_stddev(eligible_incidents, ["borough"], "response_s")


@job
def citywide_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean and standard deviation of cleaned New York response times."""
    return compute_mean_stddev(
        count_clean_incidents(read_borough_incidents(spark, data_dir)),
        [],
        "response_s",
        WEIGHT_COLUMN,
    )


@job
def borough_severity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cleaned response times per borough, pivoted by severity."""
    counts = count_clean_incidents(
        read_borough_incidents(spark, data_dir), "borough", "severity"
    )
    return summarize_response_by_severity(counts, "borough")


@job
def all_zip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute untrimmed duration statistics for every New York ZIP code, regardless of sample size."""
    incidents = read_city_incidents(spark, data_dir, NYC, with_durations)
    by_zip = filter_not_null(incidents, ["zipcode", *DURATIONS]).groupBy("zipcode")
    return by_zip.agg(*duration_aggs(counted="incident_id"))


@job
def first_zip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 rows of `all_zip_durations`, ordered by ZIP code."""
    return all_zip_durations(spark, data_dir).orderBy("zipcode").limit(PREVIEW_ROWS)


@job
def zip_texts_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count New York incident rows per raw ZIP code, ordered by ZIP code with nulls first."""
    return _count_incidents(
        read_city_incidents(spark, data_dir, NYC), "zipcode"
    ).orderBy("zipcode")


@job
def busy_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw New York ZIP codes whose incident row count meets the reporting threshold."""
    return filter_min_support(
        _count_incidents(read_city_incidents(spark, data_dir, NYC), "zipcode")
    )


@job
def response_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response time quartiles per city, before any cleaning."""
    responses = filter_not_null(
        read_all_incidents(spark, data_dir, with_response), ["response_s"]
    )
    return compute_group_quantiles(
        tally(responses, "city", "response_s"), ["city"], "response_s", QUARTILES
    )


@job
def borough_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response time outlier bounds separately for each borough."""
    counts = tally(
        filter_eligible_incidents(read_borough_incidents(spark, data_dir)),
        "borough",
        "response_s",
    )
    return compute_group_outlier_bounds(counts, ["borough"], "response_s")


@job
def segment_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum raw traffic volume per road segment and year to show which segments dominate."""
    by_segment_year = read_table(spark, data_dir, TRAFFIC_COUNTS).groupBy(
        "borough", "segment_id", "year"
    )
    return by_segment_year.agg(F.sum("volume").alias("traffic_volume"))


@job
def traffic_borough_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot yearly traffic totals to one row per year and one column per borough."""
    prefixes = {borough: borough.lower().replace(" ", "_") for borough in BOROUGHS}
    totals = yearly_traffic(read_table(spark, data_dir, TRAFFIC_COUNTS))
    return pivot_statistics(totals, ["year"], "borough", prefixes, ["traffic_volume"])


@job
def yearly_response_beside_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned mean response time across all severities to traffic volume by borough and year."""
    traffic = read_table(spark, data_dir, TRAFFIC_COUNTS)
    return join_traffic_volume(
        summarize_yearly_response(read_borough_incidents(spark, data_dir)), traffic
    )


@job
def stations_in_active_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firehouses in each New York ZIP code that has both a firehouse and an incident."""
    active_zips = read_city_incidents(spark, data_dir, NYC).select("zipcode").distinct()
    station_counts = count_stations(
        read_table(spark, data_dir, NYC.stations), "zipcode"
    )
    return station_counts.join(active_zips, "zipcode", "left_semi")


@job
def borough_calls_and_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incident rows (before cleaning) and firehouses per borough."""
    incident_counts = _count_incidents(
        filter_known_boroughs(read_city_incidents(spark, data_dir, NYC)), "borough"
    )
    station_counts = count_stations(
        read_table(spark, data_dir, NYC.stations), "borough"
    )
    return incident_counts.join(station_counts, "borough", "left")


@job
def sf_zip_calls_and_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count San Francisco incident rows and stations per ZIP code; missing counts are null."""
    incident_counts = _count_incidents(
        read_city_incidents(spark, data_dir, SF), "zipcode"
    )
    station_counts = count_stations(read_table(spark, data_dir, SF.stations), "zipcode")
    return incident_counts.join(station_counts, "zipcode", "full")


@job
def sf_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of all valid incident coordinates per raw San Francisco ZIP code."""
    return (
        read_city_incidents(spark, data_dir, SF)
        .groupBy("zipcode")
        .agg(*centroid_aggs())
    )


@job
def nyc_summary_reloaded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the New York ZIP summary through CSV to reproduce the map's input."""
    summary = build_nyc_geolocated_summary(spark, data_dir)
    path = write_summary(summary, resolve_output_folder(spark, output_dir), NYC.summary)
    return read_summary(spark, path, NYC.summary)


@job
def nyc_summary_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the New York ZIP summary rows that have both statistics and coordinates."""
    return build_nyc_geolocated_summary(spark, data_dir).dropna(
        subset=[*POINT_COLUMNS, "mean_response_s"]
    )


@job
def nyc_summary_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the New York ZIP summary with numeric nulls filled with zero."""
    return build_nyc_geolocated_summary(spark, data_dir).fillna(0)


@job
def nyc_summary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each column in the New York ZIP summary."""
    return profile_columns(build_nyc_geolocated_summary(spark, data_dir))
