"""Build the two-city bubble map: union the ZIP summaries and create a marker for each ZIP."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, to_json

from turnout.catalog import job
from turnout.functions.geo import POINT_COLUMNS
from turnout.operators.summaries import (
    global_agg_subquery,
    profile_columns,
    union_sources,
)
from turnout.plans.zips.reports import (
    build_nyc_geolocated_summary,
    build_sf_geolocated_summary,
)
from turnout.sources.csv_files import (
    publish_csv,
    read_summary,
    write_csv,
    write_summary,
)
from turnout.sources.folders import reserve_output_path
from turnout.sources.layouts import NYC, NYC_SUMMARY, SF, City
from turnout.workspace import materialize, resolve_output_folder, run_concurrently

MAX_MARKER_SIZE = 50


def union_summaries(summaries: Mapping[City, DataFrame]) -> DataFrame:
    """Union all cities' ZIP summaries in a common column order, adding a `city` column."""
    return union_sources(
        summary.select(lit(city.name).alias("city"), *NYC_SUMMARY.columns)
        for city, summary in summaries.items()
    )


def filter_mappable_zips(zip_summary: DataFrame) -> DataFrame:
    """Keep the ZIPs that have the coordinates, mean response time and count a marker requires."""
    return zip_summary.dropna(
        subset=[*POINT_COLUMNS, "mean_response_s", "incident_count"]
    )


def map_markers(zip_summary: DataFrame, max_size: float = MAX_MARKER_SIZE) -> DataFrame:
    """Build a marker for each mappable ZIP, including its tooltip fields.

    Marker area is proportional to incident count. `color_value` is the mean response time, min-max
    scaled across all cities from 0 (fastest) to 1 (slowest), or 0.5 if all values are equal.
    """
    zips = filter_mappable_zips(zip_summary)
    scale_bounds = struct(
        F.max("incident_count").alias("largest"),
        F.min("mean_response_s").alias("fastest"),
        F.max("mean_response_s").alias("slowest"),
    )
    return zips.withColumn("scale", global_agg_subquery(zips, scale_bounds)).selectExpr(
        "city",
        "zipcode",
        *POINT_COLUMNS,
        "incident_count",
        "mean_response_s",
        "mean_handling_s",
        "station_count",
        f"{max_size} * sqrt(try_divide(incident_count, scale.largest)) AS marker_size",
        """coalesce(
            try_divide(mean_response_s - scale.fastest, scale.slowest - scale.fastest), 0.5
        ) AS color_value""",
    )


def find_unmapped_zips(zip_summary: DataFrame) -> DataFrame:
    """Return reported ZIPs omitted for missing coordinates, with their share of city incidents."""
    reported = zip_summary.filter("incident_count IS NOT NULL")
    city_totals = reported.groupBy("city").agg(
        F.sum("incident_count").alias("reported_count")
    )
    unmapped = reported.filter("longitude IS NULL OR latitude IS NULL").join(
        city_totals, "city"
    )
    return unmapped.selectExpr(
        "city",
        "zipcode",
        "incident_count",
        "incident_count / reported_count AS incident_share",
        "mean_response_s",
        "station_count",
    )


def to_geojson(markers: DataFrame) -> DataFrame:
    """Serialize each marker as a GeoJSON point `feature`, with its other columns as properties."""
    properties = [column for column in markers.columns if column not in POINT_COLUMNS]
    feature = struct(
        lit("Feature").alias("type"),
        expr(
            "struct('Point' AS type, array(longitude, latitude) AS coordinates) AS geometry"
        ),
        struct(*properties).alias("properties"),
    )
    feature_json = to_json(feature, {"ignoreNullFields": "false"})
    return markers.select("city", "zipcode", feature_json.alias("feature"))


def read_summaries(
    spark: SparkSession, paths: Mapping[City, str]
) -> dict[City, DataFrame]:
    """Read each city's saved summary, mapping columns by the headers in that city's layout."""
    return {
        city: read_summary(spark, path, city.summary) for city, path in paths.items()
    }


def run_map(
    spark: SparkSession, summary_paths: Mapping[City, str], output_dir: str
) -> DataFrame:
    """Build the map's markers from saved CSV summaries.

    Writes `map_markers`, and `summary_profile` with each summary's column types and completeness.
    """
    summaries = read_summaries(spark, summary_paths)
    profile = union_sources(
        profile_columns(summary).select(lit(city.name).alias("city"), "*")
        for city, summary in summaries.items()
    )
    write_csv(profile, output_dir, "summary_profile")
    return publish_csv(
        map_markers(union_summaries(summaries)), output_dir, "map_markers"
    )


def build_geolocated_summaries(
    spark: SparkSession, data_dir: str
) -> dict[City, DataFrame]:
    """Build each city's ZIP summary with coordinates, using city-specific rules."""
    return {
        NYC: build_nyc_geolocated_summary(spark, data_dir),
        SF: build_sf_geolocated_summary(spark, data_dir),
    }


def save_summaries(spark: SparkSession, data_dir: str, folder: str) -> dict[City, str]:
    """Write each city's geolocated summary in that city's layout and return the output paths."""
    nyc_path, sf_path = run_concurrently(
        spark,
        lambda: write_summary(
            build_nyc_geolocated_summary(spark, data_dir), folder, NYC.summary
        ),
        lambda: write_summary(
            build_sf_geolocated_summary(spark, data_dir), folder, SF.summary
        ),
    )
    return {NYC: nyc_path, SF: sf_path}


@job
def cross_city_zip_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save both cities' ZIP summaries, reload them and return the union of mappable ZIPs."""
    paths = save_summaries(spark, data_dir, resolve_output_folder(spark, output_dir))
    return filter_mappable_zips(union_summaries(read_summaries(spark, paths)))


@job
def cross_city_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both cities' ZIP summaries and fill numeric nulls with zero."""
    return union_summaries(build_geolocated_summaries(spark, data_dir)).fillna(0)


@job
def zip_map_markers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the map pipeline end to end, from incidents to one sized and coloured marker per ZIP."""
    folder = resolve_output_folder(spark, output_dir)
    return run_map(spark, save_summaries(spark, data_dir, folder), folder)


@job
def zip_map_omissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs that have statistics but no marker, mostly New York ZIPs without a firehouse."""
    return find_unmapped_zips(
        materialize(union_summaries(build_geolocated_summaries(spark, data_dir)))
    )


@job
def zip_map_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the map's markers as newline-delimited GeoJSON for use in a GIS or web map."""
    markers = map_markers(
        materialize(union_summaries(build_geolocated_summaries(spark, data_dir)))
    )
    features = materialize(to_geojson(markers))
    path = reserve_output_path(
        spark, resolve_output_folder(spark, output_dir), "map_features"
    )
    features.select("feature").write.mode("overwrite").text(path)
    return features
