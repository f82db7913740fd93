"""Per-ZIP summaries of response time, handling time and station counts.

The cities use different reporting rules. New York's statistics are untrimmed; San Francisco's use
positive durations with two passes of outlier trimming. Either rule can be applied to either city's
incidents. Both cover all years, regardless of the settings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, avg, count, expr, stddev_samp

from turnout.catalog import job
from turnout.functions.geo import POINT_COLUMNS
from turnout.operators.cleaning import (
    MIN_INCIDENTS,
    filter_min_support,
    filter_positive,
    filter_not_null,
)
from turnout.operators.outliers import build_outlier_filter, twice_trimmed
from turnout.operators.summaries import centroid_aggs, count_stations, duration_aggs
from turnout.operators.times import (
    DURATIONS,
    adjust_durations_for_time_zone,
    with_durations,
    with_timestamps,
)
from turnout.plans.inputs import read_city_incidents, read_incidents
from turnout.plans.settings import DEFAULT_SETTINGS, Settings
from turnout.sources.csv_files import write_summary
from turnout.sources.layouts import NYC, SF
from turnout.sources.sf_stations import STATION_ZIPS
from turnout.sources.tables import create_literal_df, read_source, read_table
from turnout.workspace import cached, materialize, resolve_output_folder

NEEDED_COLUMNS = ("zipcode", "alarm_text", "arrival_text", "cleared_text")
PREVIEW_ROWS = 20


def build_untrimmed_summary(
    incidents: DataFrame,
    stations: DataFrame,
    min_incidents: int = MIN_INCIDENTS,
    located: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join untrimmed statistics for ZIPs with at least `min_incidents` incidents to station counts.

    Incidents with a null ID contribute to the means but not the count. The full outer join keeps
    ZIPs with only statistics or only stations. If `located`, add each ZIP's station centroid.
    """
    valid_incidents = filter_not_null(
        adjust_durations_for_time_zone(incidents, settings.time_zone),
        ["zipcode", *DURATIONS],
    )
    statistics = valid_incidents.groupBy("zipcode").agg(
        *duration_aggs(counted="incident_id")
    )
    if located:
        masked_coords = {
            axis: expr(f"IF(zipcode IS NULL, NULL, {axis})") for axis in POINT_COLUMNS
        }
        station_counts = count_stations(
            stations.withColumns(masked_coords), "zipcode", *centroid_aggs()
        )
    else:
        station_counts = count_stations(stations, "zipcode")
    return filter_min_support(statistics, minimum=min_incidents).join(
        station_counts, "zipcode", "full"
    )


def compute_trimmed_statistics(
    incidents: DataFrame,
    min_incidents: int = MIN_INCIDENTS,
    located: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute statistics for ZIPs with more than `min_incidents` incidents after trimming twice.

    Incidents with a null ZIP still contribute to the outlier bounds. If `located`, add the
    centroid of each ZIP's remaining incidents.
    """
    adjusted = adjust_durations_for_time_zone(incidents, settings.time_zone)
    coord_cols = POINT_COLUMNS if located else ()
    with twice_trimmed(
        adjusted, "zipcode", *coord_cols, factor=settings.fence_factor
    ) as trimmed:
        per_zip = filter_not_null(trimmed, ["zipcode"]).groupBy("zipcode")
        statistics = per_zip.agg(
            *duration_aggs(), *(centroid_aggs() if located else ())
        )
        return materialize(
            filter_min_support(statistics, minimum=min_incidents, strict=True)
        )


def build_trimmed_summary(
    incidents: DataFrame,
    stations: DataFrame,
    min_incidents: int = MIN_INCIDENTS,
    located: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the full outer join of `compute_trimmed_statistics` and station counts on ZIP."""
    summary = compute_trimmed_statistics(
        incidents, min_incidents, located, settings
    ).join(count_stations(stations, "zipcode"), "zipcode", "full")
    return summary.select(
        *sorted(summary.columns, key=lambda column: column in POINT_COLUMNS)
    )


def get_trimmed_incidents(incidents: DataFrame) -> DataFrame:
    """Return the incidents underlying `compute_trimmed_statistics`, with their total duration."""
    positive = filter_positive(incidents, DURATIONS)
    with cached(positive.select(*DURATIONS)) as durations:
        trimmed = positive.filter(build_outlier_filter(durations, DURATIONS))
    return with_timestamps(trimmed, "alarm").selectExpr(
        "incident_id",
        "zipcode",
        "alarm_ts",
        *DURATIONS,
        "response_s + handling_s AS total_s",
    )


def compute_dispersion(summary: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean and standard deviation of ZIP mean response times."""
    return summary.agg(
        count("mean_response_s").alias("zip_count"),
        avg("mean_response_s").alias("mean_of_zip_means_s"),
        stddev_samp("mean_response_s").alias("stddev_of_zip_means_s"),
    )


def run_nyc_zip_report(
    spark: SparkSession,
    incidents_path: str,
    firehouses_path: str,
    csv_options: Mapping[str, str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build New York's ZIP report from CSV or Parquet, sorted by ZIP, and print a preview."""
    required_cols = ["incident_id", *NEEDED_COLUMNS]
    incidents = read_incidents(
        spark, incidents_path, NYC, with_durations, required_cols, csv_options
    )
    firehouses = read_source(
        spark, firehouses_path, NYC.stations, ["zipcode"], csv_options
    )
    summary = build_untrimmed_summary(incidents, firehouses, settings=settings)
    report = materialize(summary.orderBy(asc_nulls_first("zipcode")))
    report.show(PREVIEW_ROWS, truncate=False)
    return report


def run_sf_zip_report(
    spark: SparkSession,
    incidents_path: str,
    stations: str | Iterable[tuple[int, int | str]] = STATION_ZIPS.items(),
    csv_options: Mapping[str, str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build San Francisco's ZIP report from CSV or Parquet incidents.

    `stations` is a path or an iterable of (station number, ZIP) pairs. It defaults to the city's
    built-in station list.
    """
    incidents = read_incidents(
        spark, incidents_path, SF, with_durations, NEEDED_COLUMNS, csv_options
    )
    if isinstance(stations, str):
        stations_df = read_source(
            spark, stations, SF.stations, ["zipcode"], csv_options
        )
    else:
        stations_df = create_stations_df(spark, stations)
    return build_trimmed_summary(incidents, stations_df, settings=settings)


def create_stations_df(
    spark: SparkSession, station_zips: Iterable[tuple[int, int | str]]
) -> DataFrame:
    """Create a DataFrame from (station number, ZIP) pairs, zero-padding numeric ZIPs."""
    rows = (
        (number, f"{zipcode:05}" if isinstance(zipcode, int) else zipcode)
        for number, zipcode in station_zips
    )
    return create_literal_df(spark, rows, "fire_station bigint, zipcode string")


def build_nyc_geolocated_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build New York's ZIP summary with coordinates, without saving it."""
    required_cols = ["incident_id", *NEEDED_COLUMNS]
    incidents = read_city_incidents(spark, data_dir, NYC, with_durations, required_cols)
    firehouses = read_table(spark, data_dir, NYC.stations, ["zipcode", *POINT_COLUMNS])
    return build_untrimmed_summary(
        incidents, firehouses, located=True, settings=settings
    )


def build_sf_geolocated_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build San Francisco's ZIP summary with coordinates, without saving it."""
    incidents = read_city_incidents(
        spark, data_dir, SF, with_durations, [*NEEDED_COLUMNS, *POINT_COLUMNS]
    )
    stations = read_table(spark, data_dir, SF.stations, ["zipcode"])
    return build_trimmed_summary(incidents, stations, located=True, settings=settings)


@job
def nyc_zip_located(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save New York's ZIP summary for the map, with the centroid of each ZIP's firehouses."""
    summary = materialize(build_nyc_geolocated_summary(spark, data_dir, settings))
    write_summary(summary, resolve_output_folder(spark, output_dir), NYC.summary)
    return summary


@job
def sf_zip_located(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save San Francisco's ZIP summary for the map, with the centroid of each ZIP's incidents."""
    summary = materialize(build_sf_geolocated_summary(spark, data_dir, settings))
    write_summary(summary, resolve_output_folder(spark, output_dir), SF.summary)
    return summary


@job
def sf_incidents_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return San Francisco incidents with positive durations that pass both outlier filters."""
    return get_trimmed_incidents(
        read_city_incidents(spark, data_dir, SF, with_durations)
    )


@job
def sf_zip_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dispersion of mean response time across San Francisco's reported ZIPs."""
    return compute_dispersion(
        compute_trimmed_statistics(
            read_city_incidents(spark, data_dir, SF, with_durations)
        )
    )


@job
def nyc_zip_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build New York's ZIP report using San Francisco's reporting rules."""
    incidents = read_city_incidents(spark, data_dir, NYC, with_durations)
    return build_trimmed_summary(incidents, read_table(spark, data_dir, NYC.stations))


@job
def sf_zip_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build San Francisco's ZIP report using New York's reporting rules."""
    incidents = read_city_incidents(spark, data_dir, SF, with_durations)
    return build_untrimmed_summary(incidents, read_table(spark, data_dir, SF.stations))
