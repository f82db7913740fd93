"""Audits of the borough metrics: monthly snapshots, sensitivity analysis and change decomposition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lead,
    lit,
    rank,
    struct,
    when,
)

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import borough_name
from turnout.functions.moments import WEIGHT_COLUMN, Moments
from turnout.operators.outliers import compute_group_outlier_bounds
from turnout.operators.summaries import (
    get_max_row_per_key,
    mean_stddev_aggs,
    reaggregate_counts,
    tally,
)
from turnout.operators.times import with_durations, with_response
from turnout.plans.borough.cleaning import (
    NEEDED_COLUMNS,
    read_borough_incidents,
    count_clean_incidents,
    filter_eligible_incidents,
    rejection_reason_expr,
)
from turnout.plans.inputs import read_city_incidents, read_incidents
from turnout.plans.settings import DEFAULT_SETTINGS, Settings
from turnout.sources.csv_files import publish_csv
from turnout.sources.layouts import NYC
from turnout.sources.tables import create_literal_df, table_location, write_table
from turnout.workspace import materialize, resolve_output_folder

SETTINGS_TO_COMPARE = tuple(
    Settings(*years, factor, zone)
    for years in ((2013, 2023), (2020, 2024))
    for factor in (1, 1.5, 3)
    for zone in ("UTC", "America/New_York")
)


def build_monthly_snapshots(incidents: DataFrame) -> DataFrame:
    """Compute cleaned response statistics per borough as of the end of each month with a load.

    Each snapshot uses the latest version of each incident at that time and has its own outlier
    bounds. The incidents are scanned once: a version increments a frequency table in its load
    month and decrements it in the month it is superseded, and only those counts are carried
    forward between snapshots.
    """
    intervals = materialize(_count_version_intervals(incidents))
    months = intervals.select("edition_month").distinct()
    snapshot_months = materialize(
        months.selectExpr("*", "rank() OVER (ORDER BY edition_month) AS nth")
    )
    group_keys = ["borough", "response_s"]
    delta_expr = f"stack(2, edition_month, {WEIGHT_COLUMN}, until, -{WEIGHT_COLUMN}) AS (edition_month, {WEIGHT_COLUMN})"
    deltas = intervals.filter("borough IS NOT NULL").selectExpr(*group_keys, delta_expr)

    snapshot_window = Window.partitionBy(*group_keys).orderBy("nth")
    valid_through = (
        lead("nth", default=snapshot_months.count() + 1).over(snapshot_window) - 1
    )
    counts = materialize(
        reaggregate_counts(
            deltas.join(snapshot_months, "edition_month"), *group_keys, "nth"
        )
        .withColumns(
            {
                WEIGHT_COLUMN: F.sum(WEIGHT_COLUMN).over(snapshot_window),
                "through": valid_through,
            }
        )
        .filter(f"{WEIGHT_COLUMN} > 0")
        .selectExpr(
            *group_keys, WEIGHT_COLUMN, "explode(sequence(nth, through)) AS nth"
        )
    )
    bounds = compute_group_outlier_bounds(
        reaggregate_counts(counts, "nth", "response_s"), ["nth"], "response_s"
    )
    trimmed = counts.join(bounds.join(snapshot_months, "nth"), "nth")
    trimmed = trimmed.filter("response_s BETWEEN lower_s AND upper_s")
    return _aggregate_response_stats(
        trimmed, "edition_month", "borough", "q1_s", "q3_s"
    )


def _count_version_intervals(incidents: DataFrame) -> DataFrame:
    """Count the versions that are current at month end, by validity interval `[edition_month, until)`."""
    loaded = incidents.filter("loaded_at IS NOT NULL").withColumns(
        {
            "edition_month": expr("trunc(date(loaded_at), 'MM')"),
            "eligible": rejection_reason_expr().isNull(),
        }
    )
    order_columns = [
        "loaded_at",
        "cleared_at",
        "arrival_at",
        "alarm_at",
        "eligible",
        "borough_label",
    ]
    incident_window = Window.partitionBy("incident_id").orderBy("edition_month")
    versions = get_max_row_per_key(
        loaded, ["incident_id", "edition_month"], order_columns
    )
    is_eligible = col("eligible")
    return tally(
        versions.withColumn("until", lead("edition_month").over(incident_window)),
        "edition_month",
        "until",
        when(is_eligible, borough_name("borough_label")).alias("borough"),
        when(is_eligible, clock.elapsed_seconds("alarm_at", "arrival_at")).alias(
            "response_s"
        ),
    )


def compare_settings(incidents: DataFrame, settings: Sequence[Settings]) -> DataFrame:
    """Compute cleaned response statistics and `speed_rank` per borough and setting in a single scan."""
    unique_settings = {
        replace(setting, time_zone=setting.time_zone or "UTC") for setting in settings
    }
    if not unique_settings:
        raise ValueError("There are no settings to compare")
    schema = "first_year int, last_year int, fence_factor double, time_zone string"
    settings_df = create_literal_df(
        incidents.sparkSession, map(astuple, unique_settings), schema
    )
    responses_by_zone = (
        struct(
            lit(zone).alias("time_zone"),
            (
                clock.to_instant("arrival_at", zone)
                - clock.to_instant("alarm_at", zone)
            ).alias("s"),
        )
        for zone in {setting.time_zone for setting in unique_settings}
    )
    all_years = Settings(
        min(s.first_year for s in unique_settings),
        max(s.last_year for s in unique_settings),
    )
    eligible = filter_eligible_incidents(incidents, all_years)
    eligible = eligible.select("borough", "year", inline(array(*responses_by_zone)))
    yearly_counts = tally(
        eligible, "time_zone", "borough", "year", col("s").alias("response_s")
    )
    in_range = yearly_counts.join(settings_df, "time_zone").filter(
        "year BETWEEN first_year AND last_year"
    )

    setting_keys = settings_df.columns
    counts = materialize(
        reaggregate_counts(in_range, *setting_keys, "borough", "response_s")
    )
    quartiles = compute_group_outlier_bounds(
        reaggregate_counts(counts, *setting_keys, "response_s"),
        setting_keys,
        "response_s",
    )
    iqr_margin = "fence_factor * (q3_s - q1_s)"
    within_bounds = f"response_s BETWEEN q1_s - {iqr_margin} AND q3_s + {iqr_margin}"
    statistics = _aggregate_response_stats(
        counts.join(quartiles, setting_keys).filter(within_bounds),
        *setting_keys,
        "borough",
    )
    rank_window = Window.partitionBy(*setting_keys).orderBy("mean_response_s")
    return statistics.withColumn("speed_rank", rank().over(rank_window))


def run_sensitivity(
    spark: SparkSession,
    incidents_path: str,
    settings: Sequence[Settings],
    output_dir: str,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run `compare_settings` on CSV or Parquet incidents and publish it as `borough_sensitivity`."""
    incidents = read_incidents(
        spark, incidents_path, NYC, with_response, NEEDED_COLUMNS, csv_options
    )
    return publish_csv(
        compare_settings(incidents, settings), output_dir, "borough_sensitivity"
    )


def decompose_change(counts: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in the citywide mean by borough and severity.

    `counts` is a frequency table. `speed_effect_s` is the contribution of the change in a group's
    mean, and `mix_effect_s` is the contribution of the change in its share of incidents. A group
    missing from either year has only a mix effect. Each year's effects sum to its total change.
    """
    group_keys = ["borough", "severity"]
    over_year = "OVER (PARTITION BY year)"
    means = counts.groupBy("year", *group_keys).agg(
        F.sum(WEIGHT_COLUMN).alias("n"),
        Moments.weighted("response_s").mean().alias("mean"),
    )
    metrics_sql = f"mean, n / sum(n) {over_year} AS share, sum(n * mean) {over_year} / sum(n) {over_year} AS city"
    year_pairs = (
        means.selectExpr("year", *group_keys, f"struct({metrics_sql}) AS own")
        .selectExpr(
            *group_keys,
            "stack(2, year, NULL, own, year + 1, own, NULL) AS (year, old, new)",
        )
        .groupBy("year", *group_keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .withColumn(
            "city_means", expr(f"max(old.city) {over_year} + max(new.city) {over_year}")
        )
        .filter("city_means IS NOT NULL")
    )
    old_mean = "nvl(old.mean, new.mean)"
    new_mean = "nvl(new.mean, old.mean)"
    old_share = "nvl(old.share, 0)"
    new_share = "nvl(new.share, 0)"
    return year_pairs.selectExpr(
        "year",
        *group_keys,
        f"({new_mean} - {old_mean}) * ({old_share} + {new_share}) / 2 AS speed_effect_s",
        f"({new_share} - {old_share}) * ({old_mean} + {new_mean} - city_means) / 2 AS mix_effect_s",
    )


def _aggregate_response_stats(counts: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = mean_stddev_aggs("response_s", WEIGHT_COLUMN)
    return counts.groupBy(*keys).agg(
        F.sum(WEIGHT_COLUMN).alias("incident_count"), *agg_exprs
    )


@job
def borough_edition_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill monthly point-in-time snapshots of the borough metrics."""
    incidents = read_city_incidents(
        spark, data_dir, NYC, with_durations, [*NEEDED_COLUMNS, "loaded_at"]
    )
    folder = resolve_output_folder(spark, output_dir)
    return write_table(build_monthly_snapshots(incidents), folder, "borough_editions")


@job
def borough_sensitivity_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the borough ranking's sensitivity to the year range, IQR multiplier and time zone."""
    location = table_location(spark, data_dir, NYC.incidents)
    return run_sensitivity(
        spark, location, SETTINGS_TO_COMPARE, resolve_output_folder(spark, output_dir)
    )


@job
def response_change_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each year's change in mean response time into speed and incident mix effects."""
    incidents = read_borough_incidents(spark, data_dir)
    counts = count_clean_incidents(
        incidents, "year", "borough", "severity", settings=settings
    )
    return decompose_change(counts)
