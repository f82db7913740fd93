"""Conformed incident table for all cities, partitioned by city and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, when

from turnout.catalog import job
from turnout.functions.geo import POINT_COLUMNS, valid_coordinates
from turnout.functions.labels import borough_name, classify_alarm
from turnout.operators.times import DURATIONS, with_durations, with_timestamps
from turnout.plans.inputs import read_all_incidents
from turnout.sources.folders import reserve_output_path
from turnout.sources.tables import write_table
from turnout.workspace import resolve_output_folder

TABLE_NAME = "incidents"
PARTITION_COLUMNS = ("city", "year")

# Columns that only some cities provide.
_OPTIONAL_COLUMN_TYPES = {
    "borough_label": "string",
    "alarm_level": "string",
    "longitude": "double",
    "latitude": "double",
}


def conform_incidents(incidents: DataFrame) -> DataFrame:
    """Conform incidents with durations to the shared schema, without filtering or deduplicating."""
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMN_TYPES.items()
        if name not in incidents.columns
    }
    derived_columns = {
        "borough": borough_name("borough_label"),
        "severity": when(isnotnull("alarm_level"), classify_alarm("alarm_level")),
        **valid_coordinates(),
    }
    enriched = incidents.withColumns(missing_columns).withColumns(derived_columns)
    return with_timestamps(enriched, "alarm", "arrival", "cleared").select(
        "city",
        "incident_id",
        "incident_type",
        "alarm_ts",
        "arrival_ts",
        "cleared_ts",
        "year",
        *DURATIONS,
        "borough",
        "severity",
        "zipcode",
        *POINT_COLUMNS,
    )


def replace_partitions(conformed: DataFrame, folder: str) -> None:
    """Overwrite only the city and year partitions present in `conformed`."""
    writer = conformed.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *PARTITION_COLUMNS
    )
    writer.parquet(
        reserve_output_path(conformed.sparkSession, folder, TABLE_NAME),
        mode="overwrite",
    )


@job
def incidents_conformed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the conformed incident table for both cities, including rows with a null year."""
    conformed = conform_incidents(read_all_incidents(spark, data_dir, with_durations))
    # Rebalance to avoid small files: with late-arriving records, every task writes to several years.
    rebalanced = conformed.hint("rebalance", *PARTITION_COLUMNS)
    return write_table(
        rebalanced,
        resolve_output_folder(spark, output_dir),
        TABLE_NAME,
        PARTITION_COLUMNS,
    )
