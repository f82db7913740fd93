"""Readers that load and prepare the reports' input tables from a data directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from turnout.operators.summaries import union_sources
from turnout.sources.layouts import CITIES, City
from turnout.sources.tables import read_source, read_table, spread, table_location

# `times.with_alarm`, `with_response` or `with_durations`, so a job parses only the timestamps it uses.
TimeTransform = Callable[[DataFrame, City], DataFrame]


def read_incidents(
    spark: SparkSession,
    location: str,
    city: City,
    time_transform: TimeTransform | None = None,
    needed: Iterable[str] = (),
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a city's incidents from CSV or Parquet, adding time columns if `time_transform` is given."""
    incidents = read_source(spark, location, city.incidents, needed, csv_options)
    return time_transform(spread(incidents), city) if time_transform else incidents


def read_city_incidents(
    spark: SparkSession,
    data_dir: str,
    city: City,
    time_transform: TimeTransform | None = None,
    needed: Iterable[str] = (),
) -> DataFrame:
    """Read a city's incidents table from `data_dir` using `read_incidents`."""
    location = table_location(spark, data_dir, city.incidents)
    return read_incidents(spark, location, city, time_transform, needed)


def read_all_incidents(
    spark: SparkSession, data_dir: str, time_transform: TimeTransform | None = None
) -> DataFrame:
    """Read and union the incidents of all cities, adding a `city` column."""
    return union_sources(
        read_city_incidents(spark, data_dir, city, time_transform).withColumn(
            "city", lit(city.name)
        )
        for city in CITIES
    )


def read_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the stations of all cities, adding a `city` column."""
    return union_sources(
        read_table(spark, data_dir, city.stations).withColumn("city", lit(city.name))
        for city in CITIES
    )
