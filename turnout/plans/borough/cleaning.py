"""Data cleaning shared by all borough reports, and an audit of the rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from turnout.catalog import job
from turnout.functions.labels import borough_name, classify_alarm
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.cleaning import (
    FIRST_YEAR,
    LAST_YEAR,
    filter_known_boroughs,
    filter_year_range,
    filter_not_null,
)
from turnout.operators.distribution import Distribution
from turnout.operators.outliers import OutlierBounds, fit_outlier_bounds, trim_outliers
from turnout.operators.summaries import global_agg_subquery, tally
from turnout.operators.times import adjust_durations_for_time_zone, with_response
from turnout.plans.inputs import read_city_incidents
from turnout.plans.settings import DEFAULT_SETTINGS, Settings
from turnout.sources.layouts import NYC, NYC_INCIDENTS
from turnout.sources.tables import write_table
from turnout.workspace import materialize, resolve_output_folder

REQUIRED_FIELDS = (
    "incident_id",
    "incident_type",
    "alarm_level",
    "alarm_text",
    "arrival_text",
    "cleared_text",
)
NEEDED_COLUMNS = ("borough_label", *REQUIRED_FIELDS)


def read_borough_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read New York's uncleaned incidents and add their response times."""
    return read_city_incidents(spark, data_dir, NYC, with_response, NEEDED_COLUMNS)


def filter_eligible_incidents(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter to complete incidents in the five boroughs and reporting years, keeping outliers.

    Adds `borough` and `severity`. The cleared time must be present, but need not be valid.
    """
    complete = filter_not_null(
        filter_known_boroughs(incidents), [*REQUIRED_FIELDS, "response_s"]
    )
    in_range = filter_year_range(
        complete, "year", settings.first_year, settings.last_year
    )
    classified = in_range.withColumn("severity", classify_alarm("alarm_level"))
    return adjust_durations_for_time_zone(classified, settings.time_zone)


def clean_incidents(
    incidents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the eligible incidents whose response time is within the citywide outlier bounds."""
    eligible = filter_eligible_incidents(incidents, settings)
    columns = ["incident_id", "borough", "year", "severity", "response_s"]
    return trim_outliers(eligible.select(*columns), "response_s", settings.fence_factor)


def count_clean_incidents(
    incidents: DataFrame, *keys: str | Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows of `clean_incidents` by `keys` and `response_s`.

    The outlier bounds are fitted on the counts, so the source is scanned and parsed only once.
    """
    counts = materialize(
        tally(filter_eligible_incidents(incidents, settings), *keys, "response_s")
    )
    return trim_outliers(counts, "response_s", settings.fence_factor, WEIGHT_COLUMN)


def run_cleaning_audit(incidents: DataFrame, folder: str) -> DataFrame:
    """Count rows by the first cleaning rule they fail, and quarantine the rejected rows.

    Rejected rows are written to `folder/rejected_incidents` with their raw values and `outcome`.
    """
    flagged = incidents.withColumn("flaw", rejection_reason_expr())
    eligible_response = expr("IF(flaw IS NULL, response_s, NULL) AS response_s")
    counts = materialize(tally(flagged, "flaw", eligible_response))
    outcome = _cleaning_outcome_expr(
        fit_outlier_bounds(Distribution.of(counts, "response_s", WEIGHT_COLUMN))
    ).alias("outcome")

    source_columns = [
        column for column in NYC_INCIDENTS.columns if column in incidents.columns
    ]
    rejected = flagged.select(*source_columns, outcome).filter("outcome != 'kept'")
    write_table(NYC_INCIDENTS.with_stored_names(rejected), folder, "rejected_incidents")

    funnel = counts.groupBy(outcome).agg(F.sum(WEIGHT_COLUMN).alias("row_count"))
    return funnel.withColumn(
        "row_share",
        col("row_count") / global_agg_subquery(counts, F.sum(WEIGHT_COLUMN)),
    )


def rejection_reason_expr() -> Column:
    """Return the reason `filter_eligible_incidents` drops a row, or null if the row is eligible."""
    has_missing_field = expr(
        " OR ".join(f"{field} IS NULL" for field in REQUIRED_FIELDS)
    )
    return (
        when(borough_name("borough_label").isNull(), "bad_borough")
        .when(has_missing_field, "missing_field")
        .when(isnull("alarm_at"), "bad_alarm")
        .when(~col("year").between(FIRST_YEAR, LAST_YEAR), "out_of_years")
        .when(isnull("arrival_at"), "bad_arrival")
    )


def _cleaning_outcome_expr(bounds: OutlierBounds | None) -> Column:
    if bounds is None:
        return col("flaw")
    response = col("response_s")
    outlier_reason = when(response < bounds.lower, "too_fast").when(
        response > bounds.upper, "too_slow"
    )
    return coalesce("flaw", outlier_reason.otherwise("kept"))


@job
def borough_incidents_clean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the validated, classified and outlier-trimmed incidents used by the borough reports."""
    return clean_incidents(read_borough_incidents(spark, data_dir), settings)


@job
def borough_cleaning_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and quarantine the rows rejected by each borough cleaning rule."""
    return run_cleaning_audit(
        read_borough_incidents(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )
