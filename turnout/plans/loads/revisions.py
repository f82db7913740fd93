"""Track incident corrections: latest-version upserts and full revision history (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from turnout.catalog import job
from turnout.functions.labels import classify_alarm
from turnout.operators.cleaning import filter_not_null
from turnout.operators.ordering import BlockedWindow
from turnout.operators.skew import find_hot_keys
from turnout.operators.summaries import get_max_row_per_key
from turnout.operators.times import with_durations, with_timestamps
from turnout.plans.inputs import read_city_incidents
from turnout.sources.intake import BATCHES, IngestionLedger
from turnout.sources.layouts import NYC, City
from turnout.sources.stored import BatchTable, KeyedTable, key_range_partition_expr
from turnout.sources.tables import read_source, spread, table_location, write_table
from turnout.workspace import resolve_output_folder

# Source columns required for versioning.
VERSIONED_COLUMNS = (
    "incident_id",
    "loaded_at",
    "alarm_text",
    "arrival_text",
    "cleared_text",
    "zipcode",
)

# Columns a correction can change, in tie-break order for rows from the same load.
STATE_COLUMNS = ("cleared_ts", "arrival_ts", "alarm_ts", "alarm_level", "zipcode")

_OUTPUT_STATE_COLUMNS = (
    "alarm_ts",
    "arrival_ts",
    "cleared_ts",
    "alarm_level",
    "zipcode",
)
_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)
_LOAD_BLOCKS = 2**16


def current_incidents(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of latest incident versions. Older versions never overwrite newer ones."""
    schema = (
        "incident_id bigint, alarm_ts timestamp_ntz, arrival_ts timestamp_ntz,"
        " cleared_ts timestamp_ntz, alarm_level string, zipcode string, loaded_at timestamp_ntz"
    )
    path = f"{folder}/current_incidents"
    precedence = ["loaded_at", *STATE_COLUMNS]
    return KeyedTable(
        spark,
        path,
        schema,
        ["incident_id"],
        precedence,
        key_range_partition_expr("incident_id"),
    )


def keyless_incidents(spark: SparkSession, folder: str, city: City) -> DataFrame:
    """Return the rows quarantined for a null key, from only the latest version of each file."""
    latest_files = IngestionLedger(spark, f"{folder}/merged_files").latest_files()
    quarantined = (
        _get_quarantine_table(spark, folder, city)
        .read()
        .join(latest_files, "file_id", "left_semi")
    )
    return quarantined.drop("file_id")


def upsert_loads(
    spark: SparkSession, location: str, city: City, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Upsert the new files at `location` into `current_incidents` and return that table.

    Handles out-of-order files and split or duplicated loads. Rows with a null key are quarantined
    in `keyless_incidents`. Rerun to resume after an interruption.
    """
    required_columns = [*VERSIONED_COLUMNS, "alarm_level"]
    scan = partial(read_source, spark, location, city.incidents, required_columns)
    current = current_incidents(spark, folder)
    quarantine = _get_quarantine_table(spark, folder, city)

    def parse(df: DataFrame) -> DataFrame:
        null_key_record = when(isnull("incident_id"), struct(*df.columns)).alias(
            "keyless"
        )
        return _with_times(df, city).select(
            *current.keys, *current.precedence, null_key_record
        )

    ledger = IngestionLedger(spark, f"{folder}/merged_files")
    pending = ledger.pending_batches(
        location, scan, parse, current.batch_ids(), batches
    )
    for batch_id, batch in pending:
        null_key_rows = batch.filter("incident_id IS NULL").select("keyless.*")
        quarantine.append(city.incidents.with_stored_names(null_key_rows), batch_id)
        valid_rows = filter_not_null(batch, current.keys)
        current.upsert(
            get_max_row_per_key(valid_rows, current.keys, current.precedence), batch_id
        )
    return current.read()


def _get_quarantine_table(spark: SparkSession, folder: str, city: City) -> BatchTable:
    columns_ddl = ", ".join(
        f"{field.stored} {field.type}" for field in city.incidents.fields
    )
    return BatchTable(
        spark, f"{folder}/keyless_incidents", f"{columns_ddl}, file_id bigint"
    )


def build_revision_history(incidents: DataFrame, city: City) -> DataFrame:
    """Build each incident's SCD Type 2 history, with validity intervals based on load time.

    Hot keys with too many rows to sort in one task, such as a widely shared default ID, are split
    into blocks by load time to mitigate skew. All other keys use a regular window.
    """
    keys = ["incident_id"]
    hot_keys = find_hot_keys(filter_not_null(incidents, keys), keys)
    if hot_keys.isEmpty():
        return _build_versions(incidents, city, BlockedWindow(keys, "loaded_at"))

    skewed, regular = (
        incidents.join(broadcast(hot_keys), keys, how) for how in ("semi", "anti")
    )
    min_ts, max_ts = skewed.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    block_width = (max_ts - min_ts) // _LOAD_BLOCKS + _TIMESTAMP_RESOLUTION
    block_id = call_function(
        "div", expr(f"loaded_at - TIMESTAMP_NTZ '{min_ts}'"), lit(block_width)
    )
    regular_history = _build_versions(regular, city, BlockedWindow(keys, "loaded_at"))
    skewed_history = _build_versions(
        skewed, city, BlockedWindow(keys, "loaded_at", block_id, checkpoint=True)
    )
    return regular_history.unionByName(skewed_history)


def _build_versions(
    incidents: DataFrame, city: City, window: BlockedWindow
) -> DataFrame:
    states = (
        _with_state(incidents, city)
        .groupBy("incident_id", "loaded_at")
        .agg(F.max(struct(*STATE_COLUMNS)).alias("state"))
    )
    lagged = window.previous(states, "state", "before")
    changes = lagged.filter("NOT state <=> before").drop("before")
    versions = window.following(
        window.rank(changes, "version"), "loaded_at", "valid_to"
    )
    return versions.selectExpr(
        "incident_id",
        "version",
        *(f"state.{column}" for column in _OUTPUT_STATE_COLUMNS),
        "loaded_at AS valid_from",
        "valid_to",
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions from `build_revision_history` that were current at load time `as_of`."""
    as_of_sql = f"TIMESTAMP_NTZ '{as_of}'"
    return history.filter(
        f"valid_from <= {as_of_sql} AND (valid_to IS NULL OR valid_to > {as_of_sql})"
    )


def compute_correction_impact(incidents: DataFrame, city: City) -> DataFrame:
    """Count the incidents whose first and latest records differ, per alarm year.

    Records are ordered as in `current_incidents`, and the year comes from the latest record.
    """
    record = struct(
        "loaded_at",
        struct(*STATE_COLUMNS).alias("state"),
        "year",
        "response_s",
        classify_alarm("alarm_level").alias("severity"),
    )
    metric_fields = {
        "corrected_count": "state",
        "response_changed_count": "response_s",
        "severity_changed_count": "severity",
        "zip_changed_count": "state.zipcode",
    }
    return (
        _with_state(incidents, city)
        .groupBy("incident_id")
        .agg(F.min(record).alias("first"), F.max(record).alias("latest"))
        .groupBy("latest.year")
        .agg(
            count("*").alias("incident_count"),
            *(
                expr(f"count_if(NOT first.{field} <=> latest.{field}) AS {metric}")
                for metric, field in metric_fields.items()
            ),
        )
    )


def _with_state(incidents: DataFrame, city: City) -> DataFrame:
    return _with_times(filter_not_null(incidents, ["incident_id"]), city)


def _with_times(incidents: DataFrame, city: City) -> DataFrame:
    return with_timestamps(
        with_durations(incidents, city), "alarm", "arrival", "cleared"
    )


def _read_nyc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_city_incidents(
        spark, data_dir, NYC, needed=[*VERSIONED_COLUMNS, "alarm_level"]
    )


@job
def incident_upsert_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert New York's loads in batches into a table of each incident's latest version."""
    location = table_location(spark, data_dir, NYC.incidents)
    return upsert_loads(spark, location, NYC, resolve_output_folder(spark, output_dir))


@job
def incident_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of New York's incidents so that past reports can be reproduced."""
    history = build_revision_history(spread(_read_nyc_records(spark, data_dir)), NYC)
    return write_table(
        history, resolve_output_folder(spark, output_dir), "incident_history"
    )


@job
def incident_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count New York incidents whose response time, severity or ZIP was corrected, per year."""
    return compute_correction_impact(spread(_read_nyc_records(spark, data_dir)), NYC)
