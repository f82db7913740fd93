"""Incrementally ingest incident CSV files from a landing folder.

A delivery is a top-level entry in the landing folder: a CSV file with a header, or a folder of such
files. Each file is read only once, so move files in only when they are complete. Spark skips names
that start with a dot or an underscore, so use those for uploads in progress.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from turnout.operators.joins import LookupTable
from turnout.operators.summaries import union_sources
from turnout.plans.loads.csv_ingest import (
    ACCEPTED_CONDITION,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    parse_lines,
)
from turnout.sources.folders import list_empty_files, require_path
from turnout.sources.stored import BatchTable
from turnout.sources.tables import create_literal_df
from turnout.streaming.feeds import TriggerConfig, build_file_stream_reader, run_stream
from turnout.workspace import cached

_LINE_KEY = ["file_name", "path", "line_no"]
_LINE_SCHEMA = "file_name string, path string, line_no bigint"


class LandingIngest:
    """CSV ingestion job that writes record, quarantine and audit tables to one output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.records = BatchTable(
            spark, f"{folder}/landed_records", f"{_LINE_SCHEMA}, {RECORD_SCHEMA}"
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/landed_rejects",
            f"{_LINE_SCHEMA}, status string, line_text string",
        )
        self.receipts = BatchTable(
            spark,
            f"{folder}/landed_files",
            "file_name string, accepted_count bigint, rejected_count bigint,"
            " first_alarm_ts timestamp_ntz, last_alarm_ts timestamp_ntz",
        )

    def run(
        self, landing_dir: str, trigger_config: TriggerConfig = TriggerConfig()
    ) -> None:
        """Ingest the files in `landing_dir` that previous runs have not processed."""
        lines = _stream_lines(self.spark, landing_dir, trigger_config)
        process_batch = partial(self._store_batch, landing_dir)
        run_stream(
            lines, process_batch, f"{self.folder}/landing_checkpoint", trigger_config
        )

    def ledger(self) -> DataFrame:
        """Return the accepted and rejected line counts and alarm time range for each delivery."""
        return (
            self.receipts.read()
            .groupBy("file_name")
            .agg(
                F.sum("accepted_count").alias("accepted_count"),
                F.sum("rejected_count").alias("rejected_count"),
                F.min("first_alarm_ts").alias("first_alarm_ts"),
                F.max("last_alarm_ts").alias("last_alarm_ts"),
            )
        )

    def _store_batch(
        self, landing_dir: str, batch_df: DataFrame, batch_id: int
    ) -> None:
        lines, deliveries = _add_line_numbers(batch_df)
        # Zero-byte files trigger a batch but produce no rows, so list them separately.
        empty_files = create_literal_df(
            self.spark, zip(list_empty_files(self.spark, landing_dir)), "name string"
        )
        deliveries = deliveries.union(empty_files)
        # Each file has its own header, so pass the path to the parser as `file_name`.
        parser_input = lines.selectExpr(
            "delivery", "path AS file_name", "line_no", "line_text"
        )
        parser_output = parse_lines(parser_input).selectExpr(
            "* EXCEPT (delivery, file_name)",
            "delivery AS file_name",
            "file_name AS path",
        )
        with cached(parser_output) as parsed:
            accepted = parsed.filter(ACCEPTED_CONDITION)
            rejected = parsed.filter(f"NOT {ACCEPTED_CONDITION}")
            self.records.append(accepted.select(*_LINE_KEY, *RECORD_COLUMNS), batch_id)
            self.quarantine.append(
                rejected.select(*_LINE_KEY, "status", "line_text"), batch_id
            )
            delivery_stats = (
                union_sources([parsed, deliveries.toDF("file_name")])
                .groupBy("file_name")
                .agg(
                    expr(f"count_if({ACCEPTED_CONDITION}) AS accepted_count"),
                    expr(f"count_if(NOT {ACCEPTED_CONDITION}) AS rejected_count"),
                    F.min("alarm_ts").alias("first_alarm_ts"),
                    F.max("alarm_ts").alias("last_alarm_ts"),
                )
            )
            self.receipts.append(delivery_stats, batch_id)


def ingest_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest each new CSV file in `landing_dir` exactly once and return per-delivery statistics."""
    ingest = LandingIngest(spark, output_dir)
    ingest.run(landing_dir, trigger_config)
    return ingest.ledger()


def _stream_lines(
    spark: SparkSession, landing_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the lines of incoming files, with each file's `path` relative to `landing_dir`."""
    depth = len(re.findall("[^/]+", require_path(spark, landing_dir)))
    reader = build_file_stream_reader(spark, trigger_config).options(
        recursiveFileLookup="true", lineSep="\n"
    )
    return reader.text(landing_dir).selectExpr(
        f"regexp_replace(_metadata.file_path, '^(?:[^/]++/++){{{depth}}}', '') AS path",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def _add_line_numbers(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the batch's lines with `delivery` and `line_no` added, and its delivery names.

    Large files are read in several splits, each read in order by a single task. Line numbers can
    therefore be derived from per-split row counts without sorting or shuffling the lines.
    """
    indexed_lines = batch_df.withColumn("position", monotonically_increasing_id())
    file_window = Window.partitionBy("path").orderBy("split_start")
    splits = LookupTable(
        indexed_lines.groupBy("path", "split_start")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "path",
            "split_start",
            (F.sum("lines").over(file_window) - col("last_position")).alias("shift"),
            expr(
                "url_decode(replace(substring_index(path, '/', 1), '+', '%2B')) AS delivery"
            ),
        )
    )
    lines = splits.join_to(indexed_lines, ["path", "split_start"], "inner")
    return lines.withColumn("line_no", expr("position + shift")), splits.rows.select(
        "delivery"
    )
