"""Profiling and data quality checks to run on the source tables before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import classify_alarm, strip_code_prefix
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.cleaning import filter_not_null
from turnout.operators.summaries import (
    global_agg_subquery,
    profile_columns,
    tally,
    union_sources,
)
from turnout.operators.times import block_filter_pushdown, with_alarm, with_durations
from turnout.plans.inputs import read_city_incidents
from turnout.sources.layouts import CITIES, NYC, SF, TRAFFIC_COUNTS, City
from turnout.sources.tables import read_parquet_or_csv, table_location

PROFILED_TABLES = (
    NYC.incidents,
    SF.incidents,
    TRAFFIC_COUNTS,
    NYC.stations,
    SF.stations,
)

# 2 ** 14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

BUSY_BOX_SHARE = 0.002


def profile_alarm_levels(incidents: DataFrame) -> DataFrame:
    """Return each distinct alarm level with its severity, row count and year range."""
    levels = incidents.groupBy("alarm_level").agg(
        count("*").alias("row_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return levels.select(
        "alarm_level",
        classify_alarm("alarm_level").alias("severity"),
        strip_code_prefix("alarm_level").alias("description"),
        "row_count",
        "first_year",
        "last_year",
    )


def find_dst_affected_durations(incidents: DataFrame, city: City) -> DataFrame:
    """Return incidents whose wall-clock durations differ from the actual elapsed time."""
    utc_columns = {
        f"{event}_utc": clock.to_instant(f"{event}_at", city.zone)
        for event in ("alarm", "arrival", "cleared")
    }
    durations = block_filter_pushdown(
        incidents.withColumns(utc_columns), *utc_columns
    ).select(
        lit(city.name).alias("city"),
        "incident_id",
        clock.to_timestamp("alarm_at").alias("alarm_ts"),
        col("response_s").alias("clock_response_s"),
        clock.elapsed_seconds("alarm_utc", "arrival_utc").alias("zoned_response_s"),
        col("handling_s").alias("clock_handling_s"),
        clock.elapsed_seconds("arrival_utc", "cleared_utc").alias("zoned_handling_s"),
    )
    return durations.filter(
        "zoned_response_s != clock_response_s OR zoned_handling_s != clock_handling_s"
    )


def estimate_distinct_counts(
    incidents: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Count rows and estimate distinct incidents and addresses per ZIP and year, with rollup totals.

    Each ZIP and year gets one HyperLogLog sketch per column, and the totals merge those sketches.
    """
    columns_by_alias = {
        "distinct_incidents": "incident_id",
        "distinct_addresses": "address",
    }
    # Hash the values first, because the sketch ignores empty strings.
    sketch_aggs = (
        expr(
            f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {sketch_bits}) AS {alias}"
        )
        for alias, column in columns_by_alias.items()
    )
    return (
        filter_not_null(incidents, ["zipcode", "year"])
        .groupBy("zipcode", "year")
        .agg(count("*").alias("row_count"), *sketch_aggs)
        .rollup("zipcode", "year")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(alias)).alias(alias)
                for alias in columns_by_alias
            ),
        )
    )


def find_busiest_fire_boxes(
    incidents: DataFrame, min_share: float = BUSY_BOX_SHARE
) -> DataFrame:
    """Return the fire boxes that account for at least `min_share` of the calls with a fire box.

    The counts are exact. With map-side aggregation they take one pass and little memory, so a
    frequent-items sketch would save nothing.
    """
    box_counts = tally(filter_not_null(incidents, ["fire_box"]), "fire_box")
    return (
        box_counts.withColumn(
            "calls", global_agg_subquery(box_counts, F.sum(WEIGHT_COLUMN))
        )
        .filter(f"{WEIGHT_COLUMN} >= {min_share}BD * calls")
        .select("fire_box", col(WEIGHT_COLUMN).alias("estimated_count"))
    )


@job
def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of every source column."""
    profiles = []
    for layout in PROFILED_TABLES:
        location = table_location(spark, data_dir, layout)
        profile = profile_columns(
            read_parquet_or_csv(spark, location, {"inferSchema": "true"})
        )
        profiles.append(profile.select(lit(layout.name).alias("table_name"), "*"))
    return union_sources(profiles)


@job
def alarm_level_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """An audit of the severity mapping against the alarm levels New York really uses."""
    return profile_alarm_levels(read_city_incidents(spark, data_dir, NYC, with_alarm))


@job
def clock_change_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents in both cities whose durations are distorted by a daylight saving transition."""
    return union_sources(
        find_dst_affected_durations(
            read_city_incidents(spark, data_dir, city, with_durations), city
        )
        for city in CITIES
    )


@job
def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare San Francisco row counts with approximate distinct incident and address counts."""
    return estimate_distinct_counts(
        read_city_incidents(spark, data_dir, SF, with_alarm)
    )


@job
def approx_busiest_fire_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the New York fire boxes that account for a large share of calls."""
    return find_busiest_fire_boxes(read_city_incidents(spark, data_dir, NYC))
