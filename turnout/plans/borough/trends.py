"""Borough response time trends: yearly, daily, and restatements caused by late-arriving data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    rank,
    sequence,
    try_divide,
)

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import BOROUGHS
from turnout.functions.moments import WEIGHT_COLUMN, Moments
from turnout.operators.cleaning import (
    FIRST_YEAR,
    LAST_YEAR,
    filter_known_boroughs,
    filter_year_range,
)
from turnout.operators.summaries import mean_stddev_aggs
from turnout.operators.times import with_response
from turnout.plans.borough.cleaning import read_borough_incidents, count_clean_incidents
from turnout.plans.inputs import read_city_incidents
from turnout.sources.layouts import NYC
from turnout.sources.tables import create_literal_df

ROLLING_DAYS = 28

# A surge day has at least this many incidents, and more than this multiple of the trailing average.
SURGE_MIN_INCIDENTS = 5
SURGE_FACTOR = 2


def build_response_cube(incidents: DataFrame) -> DataFrame:
    """Build a cube of cleaned response statistics over borough, year and severity.

    A null dimension marks a subtotal over that dimension.
    """
    dimensions = ("borough", "year", "severity")
    return (
        count_clean_incidents(incidents, *dimensions)
        .cube(*dimensions)
        .agg(
            F.sum(WEIGHT_COLUMN).alias("incident_count"),
            *mean_stddev_aggs("response_s", WEIGHT_COLUMN),
        )
    )


def summarize_yearly_response(incidents: DataFrame) -> DataFrame:
    """Compute the count and mean response time of cleaned incidents per borough and year."""
    return (
        count_clean_incidents(incidents, "borough", "year")
        .groupBy("borough", "year")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("incident_count"),
            Moments.weighted("response_s").mean().alias("mean_response_s"),
        )
    )


def compare_year_over_year(yearly_stats: DataFrame) -> DataFrame:
    """Rank the boroughs in each year, and compare mean and rank with the previous calendar year."""
    ranked = yearly_stats.withColumn(
        "speed_rank", rank().over(Window.partitionBy("year").orderBy("mean_response_s"))
    )
    previous_year_window = (
        Window.partitionBy("borough").orderBy("year").rangeBetween(-1, -1)
    )
    return ranked.select(
        *yearly_stats.columns,
        (
            col("mean_response_s") - F.max("mean_response_s").over(previous_year_window)
        ).alias("change_s"),
        "speed_rank",
        F.max("speed_rank").over(previous_year_window).alias("previous_rank"),
    )


def compute_rolling_response(
    incidents: DataFrame,
    start_date: date = date(FIRST_YEAR, 1, 1),
    end_date: date = date(LAST_YEAR, 12, 31),
    window_days: int = ROLLING_DAYS,
) -> DataFrame:
    """Compute the rolling incident count and mean response time for every borough and date.

    Uses all positive response times, including outliers. The window covers the last `window_days`
    days and can extend before `start_date`.
    """
    lookback_start = start_date - timedelta(days=window_days)
    responses = (
        filter_known_boroughs(incidents)
        .filter("response_s > 0")
        .select("borough", clock.date_of("alarm_at").alias("alarm_date"), "response_s")
        .filter(col("alarm_date").between(lookback_start, end_date))
    )
    date_spine = create_literal_df(
        incidents.sparkSession, zip(BOROUGHS), "borough string"
    ).select(
        "borough",
        explode(sequence(lit(lookback_start), lit(end_date))).alias("alarm_date"),
    )
    daily_totals = (
        responses.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("borough", "alarm_date")
        .agg(
            count("response_s").alias("incident_count"),
            F.sum("response_s").alias("total_s"),
        )
    )

    date_window = Window.partitionBy("borough").orderBy("alarm_date")
    rolling_window = date_window.rowsBetween(1 - window_days, 0)
    baseline_window = date_window.rowsBetween(-window_days, -1)
    daily_count = col("incident_count")
    rolling_count = F.sum(daily_count).over(rolling_window)
    exceeds_threshold = (
        daily_count * window_days
        > F.sum(daily_count).over(baseline_window) * SURGE_FACTOR
    )
    return daily_totals.select(
        "borough",
        "alarm_date",
        "incident_count",
        rolling_count.alias("rolling_count"),
        try_divide(F.sum("total_s").over(rolling_window), rolling_count).alias(
            "rolling_mean_response_s"
        ),
        ((daily_count >= SURGE_MIN_INCIDENTS) & exceeds_threshold).alias("surge"),
    ).filter(col("alarm_date") >= start_date)


def compute_restatements(incidents: DataFrame) -> DataFrame:
    """Compare first-published and final metrics for each borough and year.

    First-published metrics use rows loaded before 1 February of the following year. Final metrics
    also include all rows loaded since.
    """
    responses = filter_year_range(filter_known_boroughs(incidents)).filter(
        "response_s > 0"
    )
    published_response = expr(
        "IF(year(loaded_at) * 12 + month(loaded_at) <= (year + 1) * 12 + 1, response_s, NULL)"
    )
    load_delay_days = datediff(col("loaded_at").cast("date"), clock.date_of("alarm_at"))
    return responses.groupBy("borough", "year").agg(
        count(published_response).alias("first_count"),
        avg(published_response).alias("first_mean_response_s"),
        count("*").alias("final_count"),
        avg("response_s").alias("final_mean_response_s"),
        F.max(load_delay_days).alias("max_delay_days"),
    )


@job
def response_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response statistics by borough, year and severity with all subtotals, for drill-down."""
    return build_response_cube(read_borough_incidents(spark, data_dir))


@job
def borough_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year-over-year change in each borough's response time and rank."""
    return compare_year_over_year(
        summarize_yearly_response(read_borough_incidents(spark, data_dir))
    )


@job
def daily_rolling_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of counts, 28-day mean response and surge flags per borough."""
    return compute_rolling_response(
        read_city_incidents(spark, data_dir, NYC, with_response)
    )


@job
def late_load_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows changed each year's first-published borough metrics."""
    return compute_restatements(
        read_city_incidents(spark, data_dir, NYC, with_response)
    )
