"""Ingest raw CSV exports, handling per-file column order and malformed lines.

The input has one row per line: `file_name`, `line_no` (the header is line 1) and `line_text`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    transform,
    when,
)

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.csv_text import (
    VALUE_TYPES,
    is_well_formed,
    extract_leading_fields,
    infer_type_rank,
    unquote,
)
from turnout.operators.joins import lookup_join
from turnout.operators.summaries import union_sources
from turnout.operators.times import block_filter_pushdown, with_timestamps
from turnout.sources.layouts import EXPORT_LINES, NYC
from turnout.sources.tables import read_table, spread, write_table
from turnout.workspace import cached, resolve_output_folder

ACCEPTED_CONDITION = "status = 'ok'"

RECORD_SCHEMA = (
    "incident_id bigint, incident_type string, alarm_ts timestamp_ntz, arrival_ts timestamp_ntz,"
    " cleared_ts timestamp_ntz, alarm_level string, zipcode string, borough_label string"
)
RECORD_COLUMNS = [column.split()[0] for column in RECORD_SCHEMA.split(",")]

_TIMESTAMP_PREFIXES = ("alarm", "arrival", "cleared")
_HEADERS = {
    field.name: field.header
    for field in NYC.incidents.fields
    if field.name.replace("_text", "_ts") in RECORD_COLUMNS
}


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header` line and column `names` (null if the header is malformed)."""
    header_lines = _with_fields(lines.filter("line_no = 1"))
    names = when(is_well_formed("line_text", "fields"), transform("fields", unquote))
    return header_lines.select(
        "file_name", col("line_text").alias("header"), names.alias("names")
    )


def classify_lines(lines: DataFrame, *header_exprs: Column) -> DataFrame:
    """Return the lines after each file's header, with their `fields` and a validation `status`.

    The status is `blank`, `header` (a repeated header), `ok` (well-formed, with the same field
    count as a well-formed header) or `malformed`. `header_exprs` are extra per-file columns,
    evaluated against the output of `extract_file_headers`.
    """
    field_count = array_size("names").alias("width")
    headers = extract_file_headers(lines).select(
        "file_name", "header", field_count, *header_exprs
    )
    status = (
        when(expr("line_text = ''"), "blank")
        .when(expr("line_text = header"), "header")
        .when(
            expr("size(fields) = width") & is_well_formed("line_text", "fields"), "ok"
        )
        .otherwise("malformed")
    )
    data_lines = _with_fields(
        lookup_join(lines.filter("line_no > 1"), headers, ["file_name"])
    )
    return block_filter_pushdown(data_lines.withColumn("status", status), "status")


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", extract_leading_fields("line_text"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return each data line's `status` and, for `ok` lines, the parsed, typed record.

    Fields are mapped using each file's own header; empty fields and missing columns become null.
    `line_text` is retained only for rejected lines.
    """
    field_indexes = (
        expr(f"int(array_position(names, '{header}')) - 1 AS {name}")
        for name, header in _HEADERS.items()
    )
    raw_fields = {
        name: expr(f"IF({ACCEPTED_CONDITION}, get(fields, {name}), NULL)")
        for name in _HEADERS
    }
    is_valid_id = r"incident_id RLIKE r'^[0-9]{1,18}\z'"
    typed_columns = {
        "incident_id": expr(f"bigint(IF({is_valid_id}, incident_id, NULL))"),
        "line_text": expr(f"IF({ACCEPTED_CONDITION}, NULL, line_text)"),
        **{
            f"{name}_at": clock.parse(f"{name}_text", NYC.time_pattern)
            for name in _TIMESTAMP_PREFIXES
        },
    }
    records = (
        classify_lines(lines, *field_indexes)
        .withColumns(raw_fields)
        .withColumns({name: unquote(col(name)) for name in _HEADERS})
        .replace("", None, subset=list(_HEADERS))
        .withColumns(typed_columns)
    )
    return with_timestamps(records, *_TIMESTAMP_PREFIXES).select(
        *lines.columns, "status", *RECORD_COLUMNS
    )


def ingest_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite `incident_records` and `rejected_lines`, and return the result for each data line."""
    metadata_columns = ["file_name", "line_no", "status"]
    with cached(parse_lines(lines)) as parsed:
        accepted = parsed.filter(ACCEPTED_CONDITION).select(
            *metadata_columns, *RECORD_COLUMNS
        )
        rejected = parsed.filter(f"NOT {ACCEPTED_CONDITION}").select(
            *metadata_columns, "line_text"
        )
        records = write_table(accepted, folder, "incident_records")
        quarantine = write_table(rejected, folder, "rejected_lines")
    return union_sources([records, quarantine.select(*metadata_columns)])


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all accepted, non-empty values, per file and column."""
    column_keys = ["file_name", "place"]
    type_stats = (
        classify_lines(lines)
        .filter(ACCEPTED_CONDITION)
        .selectExpr("file_name", "posexplode(fields) AS (place, field)")
        .withColumn("value", unquote(col("field")))
        .withColumn("rank", infer_type_rank("value"))
        .groupBy(*column_keys)
        .agg(F.max("rank").alias("widest"), count("rank").alias("value_count"))
    )
    names = extract_file_headers(lines).selectExpr(
        "file_name", "posexplode(names) AS (place, column_name)"
    )
    inferred_type = coalesce(get(lit(list(VALUE_TYPES)), "widest"), lit("string"))
    return names.join(type_stats, column_keys, "left").select(
        "file_name",
        expr("place + 1 AS column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        expr("coalesce(value_count, 0) AS value_count"),
    )


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, EXPORT_LINES, EXPORT_LINES.columns))


@job
def incident_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw incident CSV lines into a typed table and quarantine the rejected lines."""
    return ingest_lines(
        _read_export_lines(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


@job
def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source CSV file's column types to expose schema drift between files."""
    return infer_types(_read_export_lines(spark, data_dir))
