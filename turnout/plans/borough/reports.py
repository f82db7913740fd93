"""Published borough reports: response time by borough, year and severity, and traffic totals.

`counts` is always a frequency table from `cleaning.count_clean_incidents` that includes the
report's grouping keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from turnout.catalog import job
from turnout.functions.labels import CRITICAL, INITIAL, STANDARD
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.cleaning import filter_year_range
from turnout.operators.summaries import (
    count_stations,
    compute_mean_stddev,
    union_sources,
    pivot_statistics,
)
from turnout.operators.times import with_response
from turnout.plans.borough.cleaning import (
    NEEDED_COLUMNS,
    read_borough_incidents,
    count_clean_incidents,
)
from turnout.plans.inputs import read_incidents
from turnout.plans.settings import DEFAULT_SETTINGS, Settings
from turnout.sources.csv_files import publish_csv
from turnout.sources.layouts import NYC, NYC_FIREHOUSES, TRAFFIC_COUNTS
from turnout.sources.tables import read_source, read_table
from turnout.workspace import resolve_output_folder, run_concurrently

# Severities to pivot into columns, mapped to their column name prefixes.
SEVERITY_PREFIXES = {INITIAL: "initial", STANDARD: "standard", CRITICAL: "critical"}

TRAFFIC_COLUMNS = ("borough", "year", "volume")


def summarize_response_by_borough(
    counts: DataFrame, firehouses: DataFrame
) -> DataFrame:
    """Return each borough's response time statistics and firehouse count, sorted by borough."""
    statistics = compute_mean_stddev(counts, ["borough"], "response_s", WEIGHT_COLUMN)
    station_counts = count_stations(firehouses, "borough")
    return statistics.join(station_counts, "borough", "left").orderBy("borough")


def summarize_response_by_severity(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean and standard deviation of response time per key, pivoted by severity."""
    statistics = compute_mean_stddev(
        counts, [*keys, "severity"], "response_s", WEIGHT_COLUMN
    )
    metric_columns = ["mean_response_s", "stddev_response_s"]
    return pivot_statistics(
        statistics, keys, "severity", SEVERITY_PREFIXES, metric_columns
    )


def yearly_traffic(
    traffic: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum raw vehicle counts by borough and reporting year. Borough names are not normalized."""
    in_range = filter_year_range(
        traffic, "year", settings.first_year, settings.last_year
    )
    return in_range.groupBy("borough", "year").agg(
        F.sum("volume").alias("traffic_volume")
    )


def join_traffic_volume(
    statistics: DataFrame, traffic: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left join `traffic_volume` on year and borough; it is null where there is no traffic data."""
    return statistics.join(
        yearly_traffic(traffic, settings), ["year", "borough"], "left"
    )


def run_borough_analysis(
    spark: SparkSession,
    incidents_path: str,
    firehouses_path: str,
    traffic_path: str,
    output_dir: str,
    csv_options: Mapping[str, str] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the borough, severity and traffic reports as CSV, scanning each source once.

    The sources are Parquet or CSV with a header, and their columns are validated before anything
    is written. Each report overwrites its own folder in `output_dir`, so the job is safe to rerun
    after an interruption. Returns the union of the three reports, labeled by the `report` column.
    """
    incidents = read_incidents(
        spark, incidents_path, NYC, with_response, NEEDED_COLUMNS, csv_options
    )
    firehouses = read_source(
        spark, firehouses_path, NYC_FIREHOUSES, ["borough"], csv_options
    )
    traffic = read_source(
        spark, traffic_path, TRAFFIC_COUNTS, TRAFFIC_COLUMNS, csv_options
    )

    counts = count_clean_incidents(
        incidents, "borough", "year", "severity", settings=settings
    )
    borough_report, severity_report, traffic_report = run_concurrently(
        spark,
        lambda: _publish_boroughs(counts, firehouses, output_dir),
        lambda: _publish_severities(counts, output_dir),
        lambda: _publish_traffic(traffic, output_dir, settings),
    )
    reports = {
        "borough": borough_report,
        "severity": _unpivot_severities(severity_report),
        "traffic": traffic_report,
    }
    combined = union_sources(
        reports[name].withColumn("report", lit(name)) for name in reports
    )
    metric_columns = [
        "mean_response_s",
        "stddev_response_s",
        "station_count",
        "traffic_volume",
    ]
    return combined.select("report", "borough", "year", "severity", *metric_columns)


def _publish_boroughs(
    counts: DataFrame, firehouses: DataFrame, folder: str
) -> DataFrame:
    return publish_csv(
        summarize_response_by_borough(counts, firehouses), folder, "borough_response"
    )


def _publish_severities(counts: DataFrame, folder: str) -> DataFrame:
    report = summarize_response_by_severity(counts, "year").orderBy("year")
    return publish_csv(report, folder, "yearly_severity")


def _publish_traffic(traffic: DataFrame, folder: str, settings: Settings) -> DataFrame:
    return publish_csv(yearly_traffic(traffic, settings), folder, "yearly_traffic")


def _unpivot_severities(report: DataFrame) -> DataFrame:
    stack_rows = [
        f"'{severity}', {prefix}_mean_response_s, {prefix}_stddev_response_s"
        for severity, prefix in SEVERITY_PREFIXES.items()
    ]
    columns = "severity, mean_response_s, stddev_response_s"
    return report.selectExpr(
        "year", f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})"
    )


def _load_clean_counts(
    spark: SparkSession, data_dir: str, settings: Settings, *keys: str
) -> DataFrame:
    return count_clean_incidents(
        read_borough_incidents(spark, data_dir), *keys, settings=settings
    )


@job
def borough_response_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each borough's response time statistics and firehouse count."""
    firehouses = read_table(spark, data_dir, NYC_FIREHOUSES, ["borough"])
    counts = _load_clean_counts(spark, data_dir, settings, "borough")
    return _publish_boroughs(
        counts, firehouses, resolve_output_folder(spark, output_dir)
    )


@job
def yearly_severity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish citywide response time statistics per year, pivoted by severity."""
    counts = _load_clean_counts(spark, data_dir, settings, "year", "severity")
    return _publish_severities(counts, resolve_output_folder(spark, output_dir))


@job
def yearly_traffic_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the recorded traffic volume per borough and year."""
    traffic = read_table(spark, data_dir, TRAFFIC_COUNTS, TRAFFIC_COLUMNS)
    return _publish_traffic(traffic, resolve_output_folder(spark, output_dir), settings)


@job
def borough_severity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish response time statistics per borough and severity across all reporting years."""
    counts = _load_clean_counts(spark, data_dir, settings, "borough", "severity")
    report = compute_mean_stddev(
        counts, ["borough", "severity"], "response_s", WEIGHT_COLUMN
    )
    return publish_csv(
        report, resolve_output_folder(spark, output_dir), "borough_severity"
    )


@job
def borough_year_traffic_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each borough's traffic volume and response time by severity, partitioned by year."""
    traffic = read_table(spark, data_dir, TRAFFIC_COUNTS, TRAFFIC_COLUMNS)
    counts = _load_clean_counts(
        spark, data_dir, settings, "year", "borough", "severity"
    )
    report = join_traffic_volume(
        summarize_response_by_severity(counts, "year", "borough"), traffic, settings
    )
    folder = resolve_output_folder(spark, output_dir)
    return publish_csv(report, folder, "borough_year_traffic", partition_by=["year"])
