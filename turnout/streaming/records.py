"""Record-level streaming jobs: incident deduplication and slow response alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, pmod, unix_date, xxhash64

from turnout.catalog import job
from turnout.functions import clock
from turnout.operators.cleaning import filter_not_null
from turnout.operators.joins import LookupTable, join_null_safe
from turnout.operators.outliers import compute_group_outlier_bounds
from turnout.operators.summaries import reaggregate_counts, tally
from turnout.operators.times import (
    split_at_year,
    with_alarm,
    with_response,
    with_timestamps,
)
from turnout.plans.inputs import read_city_incidents
from turnout.sources.layouts import NYC, SF, City
from turnout.sources.stored import BatchTable, CompactedTable
from turnout.streaming.feeds import TriggerConfig, run_stream, stream_table
from turnout.workspace import cached, materialize, resolve_output_folder

FIRST_ALERT_YEAR = 2023

# ZIPs with fewer historical responses than this fall back to the citywide outlier bound.
MIN_HISTORY = 30

# Records without a valid alarm time are hash-bucketed into synthetic days beyond the year 9999.
_FIRST_UNDATED_DAY = 2**22
_UNDATED_DAYS = 256


def store_distinct_records(
    stream: DataFrame, city: City, folder: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Deduplicate a stream into `folder/distinct_records` and return that table.

    Rows are duplicates if they match on every column except `loaded_at`. Batches are checked
    against the table itself, which avoids an unbounded state store. Candidate duplicates are looked
    up by alarm day and record hash, then compared on all columns.
    """
    records = stream.drop("loaded_at")
    record_hash = xxhash64(*records.columns)
    fallback_day = pmod(record_hash, lit(_UNDATED_DAYS)) + _FIRST_UNDATED_DAY
    day = coalesce(unix_date(clock.date_of("alarm_at")), fallback_day)
    index_columns = {"record_day": day, "record_hash": record_hash}
    indexed = (
        with_alarm(records, city)
        .withColumns(index_columns)
        .select(*records.columns, *index_columns)
    )
    path = f"{folder}/distinct_records"
    table = CompactedTable(
        records.sparkSession, path, indexed.schema.toDDL(), zone="record_day"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.batch_ids():
            table.append(batch_df.distinct(), batch_id)
            return
        with cached(batch_df.distinct()) as incoming_df:
            existing_df = table.read(matching=incoming_df.select(*index_columns))
            table.append(
                join_null_safe(
                    incoming_df, existing_df, incoming_df.columns, "left_anti"
                ),
                batch_id,
            )

    run_stream(indexed, process_batch, f"{path}_checkpoint", pace)
    return table.read().drop(*index_columns)


def compute_upper_fences(
    history: DataFrame, min_responses: int = MIN_HISTORY
) -> DataFrame:
    """Compute the upper outlier bound `upper_s` per ZIP with at least `min_responses` responses.

    The citywide bound is returned in a row with a null ZIP.
    """
    counts = materialize(
        tally(filter_not_null(history, ["response_s"]), "zipcode", "response_s")
    )
    zip_and_city_counts = filter_not_null(counts, ["zipcode"]).unionByName(
        reaggregate_counts(counts, "response_s"), allowMissingColumns=True
    )
    bounds = compute_group_outlier_bounds(
        zip_and_city_counts, ["zipcode"], "response_s"
    )
    return bounds.filter(f"zipcode IS NULL OR value_count >= {min_responses}").select(
        "zipcode", "upper_s"
    )


def store_alerts(
    incidents: DataFrame,
    history: DataFrame,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a stream's slow responses to `folder/slow_response_alerts` and return that table.

    The first run computes outlier bounds from `history` and persists them, so restarts use the same
    bounds. No alerts are produced if `history` is empty.
    """
    spark = incidents.sparkSession
    bounds_table = BatchTable(
        spark, f"{folder}/alert_fences", "zipcode string, upper_s double"
    )
    if not bounds_table.batch_ids():
        bounds_table.append(compute_upper_fences(history), 0)
    bounds = LookupTable(bounds_table.read())
    city_bound = bounds.rows.filter("zipcode IS NULL").first()
    alerts = BatchTable(
        spark,
        f"{folder}/slow_response_alerts",
        "incident_id bigint, zipcode string, alarm_ts timestamp_ntz, response_s bigint,"
        " upper_s double, fence_source string",
    )
    incident_columns = ["incident_id", "zipcode", "alarm_ts", "response_s"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incidents_with_bounds = bounds.join_to(batch_df, ["zipcode"]).select(
            *incident_columns,
            coalesce("upper_s", lit(city_bound.upper_s if city_bound else None)).alias(
                "upper_s"
            ),
            expr("IF(upper_s IS NULL, 'city', 'zip') AS fence_source"),
        )
        alerts.append(incidents_with_bounds.filter("response_s > upper_s"), batch_id)

    incident_stream = with_timestamps(incidents, "alarm").select(*incident_columns)
    run_stream(incident_stream, process_batch, f"{alerts.path}_checkpoint", pace)
    return alerts.read()


@job
def stream_incident_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate San Francisco incidents, dropping re-sent rows but keeping corrections."""
    incident_stream = stream_table(spark, data_dir, SF.incidents, pace)
    records = store_distinct_records(
        incident_stream, SF, resolve_output_folder(spark, output_dir), pace
    )
    return records.selectExpr(
        "incident_id",
        "alarm_text AS alarm_dttm",
        "arrival_text AS arrival_dttm",
        "cleared_text AS close_dttm",
        "zipcode",
    )


@job
def stream_slow_response_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Alert on New York response times from 2023 on that are outliers for their ZIP's history."""
    static_incidents = read_city_incidents(spark, data_dir, NYC, with_response)
    incident_stream = with_response(
        stream_table(spark, data_dir, NYC.incidents, pace), NYC
    )
    history, _ = split_at_year(static_incidents, FIRST_ALERT_YEAR)
    _, recent = split_at_year(incident_stream, FIRST_ALERT_YEAR)
    return store_alerts(recent, history, resolve_output_folder(spark, output_dir), pace)
