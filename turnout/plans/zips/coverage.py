"""Station coverage by ZIP, and repair of missing or invalid incident ZIPs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from turnout.catalog import job
from turnout.functions.labels import is_valid_zip, normalize_zip
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.cleaning import filter_not_null
from turnout.operators.joins import lookup_join
from turnout.operators.summaries import tally
from turnout.plans.inputs import (
    read_all_incidents,
    read_all_stations,
    read_city_incidents,
)
from turnout.sources.layouts import NYC
from turnout.workspace import materialize


def compute_station_coverage(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare incident and station counts for every city and raw ZIP value in either table."""
    combined = incidents.selectExpr(
        "city", "zipcode", "false AS is_station"
    ).unionByName(stations.selectExpr("city", "zipcode", "true AS is_station"))
    per_zip = materialize(
        filter_not_null(combined, ["zipcode"])
        .groupBy("city", "zipcode")
        .agg(
            expr("count_if(NOT is_station) AS incident_count"),
            expr("count_if(is_station) AS station_count"),
        )
    )
    per_city = per_zip.groupBy("city").agg(F.sum("incident_count").alias("city_count"))
    return per_zip.join(per_city, "city").selectExpr(
        *per_zip.columns,
        """CASE WHEN station_count = 0 THEN 'no_station'
                WHEN incident_count = 0 THEN 'no_incidents'
                ELSE 'covered' END AS coverage""",
        "try_divide(incident_count, station_count) AS incidents_per_station",
        "try_divide(incident_count, city_count) AS incident_share",
    )


def repair_zips(incidents: DataFrame) -> DataFrame:
    """Propose a replacement ZIP for each incident whose ZIP is missing or invalid.

    `source` is `text` if normalizing the recorded value gives a valid ZIP, `fire_box` when falling
    back to the most frequent ZIP for the incident's fire box, and `none` if neither is available.
    """
    has_valid_zip = is_valid_zip("zipcode")
    most_frequent_zips = (
        tally(
            filter_not_null(incidents, ["fire_box"]).filter(has_valid_zip),
            "fire_box",
            "zipcode",
        )
        .groupBy("fire_box")
        .agg(expr(f"min(struct(-{WEIGHT_COLUMN}, zipcode)).zipcode AS usual_zip"))
    )
    invalid_incidents = (
        incidents.filter(~has_valid_zip)
        .select(
            "incident_id",
            "fire_box",
            "zipcode",
            normalize_zip("zipcode").alias("tidied"),
        )
        .withColumn("tidied", when(is_valid_zip("tidied"), col("tidied")))
    )
    return lookup_join(invalid_incidents, most_frequent_zips, ["fire_box"]).selectExpr(
        "incident_id",
        "fire_box",
        "zipcode AS recorded_zipcode",
        "coalesce(tidied, usual_zip) AS repaired_zipcode",
        """CASE WHEN tidied IS NOT NULL THEN 'text'
                WHEN usual_zip IS NOT NULL THEN 'fire_box'
                ELSE 'none' END AS source""",
    )


@job
def zip_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incidents per station in each ZIP, and incident counts for ZIPs with no station."""
    return compute_station_coverage(
        read_all_incidents(spark, data_dir), read_all_stations(spark, data_dir)
    )


@job
def placeholder_zip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose valid ZIPs for New York incidents with a placeholder, malformed or missing ZIP."""
    return repair_zips(read_city_incidents(spark, data_dir, NYC))
