"""Daily traffic totals computed from deduplicated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import BOROUGHS
from turnout.operators.cleaning import filter_allowed_values
from turnout.operators.times import filter_valid_readings
from turnout.sources.layouts import TRAFFIC_COUNTS
from turnout.sources.stored import KeyedTable
from turnout.streaming.feeds import TriggerConfig, run_stream, stream_table
from turnout.workspace import resolve_output_folder

_DAY_KEY = ["borough", "reading_date"]
_READING_KEY = [*_DAY_KEY, "request_id", "segment_id", "direction", "reading_at"]


def store_daily_totals(
    traffic: DataFrame, folder: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Update `folder/daily_traffic` from a stream of readings and return that table.

    Each batch is upserted into a second table that deduplicates readings, keeping the maximum
    volume per key. Totals are then recomputed only for the days affected by the batch.
    """
    spark = traffic.sparkSession
    reading_stream = (
        filter_valid_readings(filter_allowed_values(traffic, "borough", BOROUGHS))
        .withColumn("reading_date", clock.date_of("reading_at"))
        .select(*_READING_KEY, "volume")
    )
    readings = KeyedTable(
        spark,
        f"{folder}/traffic_readings",
        reading_stream.schema.toDDL(),
        _READING_KEY,
        precedence=["volume"],
        zone="unix_date(reading_date)",
    )
    totals = KeyedTable(
        spark,
        f"{folder}/daily_traffic",
        "borough string, reading_date date, reading_count bigint, traffic_volume bigint,"
        " peak_volume bigint",
        _DAY_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings.upsert(
            batch_df.groupBy(*_READING_KEY).agg(F.max("volume").alias("volume")),
            batch_id,
        )
        affected_days = (
            readings.changes.read_batches([batch_id]).select(*_DAY_KEY).distinct()
        )
        updated_totals = (
            readings.read(matching=affected_days if batch_id > 0 else None)
            .groupBy(*_DAY_KEY)
            .agg(
                count("*").alias("reading_count"),
                F.sum("volume").alias("traffic_volume"),
                F.max("volume").alias("peak_volume"),
            )
        )
        totals.upsert(updated_totals, batch_id)

    run_stream(
        reading_stream, process_batch, f"{folder}/daily_traffic_checkpoint", pace
    )
    return totals.read()


@job
def stream_traffic_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update daily traffic totals per borough as counter readings arrive."""
    traffic = stream_table(spark, data_dir, TRAFFIC_COUNTS, pace)
    return store_daily_totals(traffic, resolve_output_folder(spark, output_dir), pace)
