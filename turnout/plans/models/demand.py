"""Call volume models: monthly forecasts and clustering by hour-of-day profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    month,
    regr_intercept,
    struct,
    try_divide,
)

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import BOROUGHS, PLACEHOLDER_ZIP
from turnout.operators.cleaning import (
    FIRST_YEAR,
    LAST_YEAR,
    filter_known_boroughs,
    filter_year_range,
    filter_min_support,
)
from turnout.operators.clusters import k_means
from turnout.operators.times import with_alarm
from turnout.plans.inputs import read_all_incidents, read_city_incidents
from turnout.sources.layouts import NYC
from turnout.sources.tables import create_literal_df
from turnout.workspace import materialize

NUM_CLUSTERS = 4
MIN_PROFILE_INCIDENTS = 30


def forecast_monthly_demand(
    incidents: DataFrame, year: int = LAST_YEAR, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Forecast each borough's monthly counts for `year` from prior years, alongside the actuals.

    The forecast is the borough's linear yearly trend multiplied by a citywide seasonal index.
    Pooling seasonality across boroughs reduces the noise from small boroughs.
    """
    calls = filter_year_range(
        filter_known_boroughs(incidents), first=first_year, last=year
    ).select(
        "borough", "year", month(clock.date_of("alarm_at")).alias("month"), "alarm_at"
    )
    month_spine = (
        create_literal_df(incidents.sparkSession, zip(BOROUGHS), "borough string")
        .selectExpr("*", f"explode(sequence({first_year}, {year})) AS year")
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
    )
    monthly_counts = (
        calls.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("borough", "year", "month")
        .agg(count("alarm_at").alias("incident_count"))
        .withColumn("past", expr(f"IF(year < {year}, incident_count, NULL)"))
    )
    # A fixed summation order keeps the floating-point results deterministic.
    borough_window = (
        Window.partitionBy("borough")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    trend = regr_intercept("past", col("year") - year).over(borough_window)
    level = greatest(coalesce(trend, avg("past").over(borough_window)), lit(0.0))
    seasonal_index = try_divide("in_month", avg("in_month").over(borough_window))
    return (
        monthly_counts.withColumn(
            "in_month", F.sum("past").over(Window.partitionBy("month"))
        )
        .withColumn("forecast_count", level * coalesce(seasonal_index, lit(1.0)))
        .filter(f"year = {year}")
        .withColumn("month_start", expr("make_date(year, month, 1)"))
        .select("borough", "month_start", "incident_count", "forecast_count")
    )


def cluster_by_hour(
    incidents: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    min_incidents: int = MIN_PROFILE_INCIDENTS,
) -> DataFrame:
    """Cluster ZIPs with k-means on their hour-of-day call distribution.

    Clusters are numbered in order of their minimum (city, ZIP) key.
    """
    shares_sql = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in range(24))
    profiles = (
        incidents.filter(f"zipcode != '{PLACEHOLDER_ZIP}' AND alarm_at IS NOT NULL")
        .withColumn("hour", clock.hour_of("alarm_at"))
        .groupBy("city", "zipcode")
        .agg(
            count("*").alias("incident_count"), expr(f"array({shares_sql}) AS profile")
        )
    )
    profiles = materialize(filter_min_support(profiles, minimum=min_incidents))
    assignments = k_means(profiles, "profile", "incident_count", num_clusters)
    min_keys = assignments.groupBy("cluster").agg(
        F.min(struct("city", "zipcode")).alias("first")
    )
    cluster_order = [
        cluster for cluster, _ in sorted(min_keys.collect(), key=lambda row: row.first)
    ]
    cluster_no = (
        array_position(lit(cluster_order), col("cluster"))
        .cast("int")
        .alias("cluster_no")
    )
    return assignments.select(
        "city", "zipcode", "incident_count", cluster_no, "distance"
    )


@job
def monthly_incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each borough's monthly incidents for 2023 a year ahead, alongside the actuals."""
    return forecast_monthly_demand(
        read_city_incidents(spark, data_dir, NYC, with_alarm)
    )


@job
def zip_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ZIPs across both cities into peer groups with similar hour-of-day call patterns."""
    return cluster_by_hour(read_all_incidents(spark, data_dir, with_alarm))
