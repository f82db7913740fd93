"""Data quality checks and trends for temporary traffic counters, whose coverage varies by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    expr,
    shiftright,
    sort_array,
)

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import BOROUGHS
from turnout.operators.cleaning import (
    filter_allowed_values,
    filter_year_range,
    filter_not_null,
)
from turnout.operators.ordering import BlockedWindow
from turnout.operators.times import filter_valid_readings
from turnout.sources.layouts import TRAFFIC_COUNTS
from turnout.sources.tables import read_table

READING_MINUTES = 15

# No road in the city is empty for this long, so such a run indicates a faulty counter.
MIN_ZERO_RUN_MINUTES = 60

SERIES_KEYS = ["request_id", "segment_id", "direction"]
_READING_INTERVAL_SECONDS = READING_MINUTES * clock.MINUTE

# Each window partition sorts at most 2 ** 21 seconds (about 24 days) of one series.
_BLOCK_BITS = 21


def find_counter_gaps(traffic: DataFrame) -> DataFrame:
    """Find consecutive valid readings of a counter that are more than one interval apart."""
    return (
        _compute_daily_runs(traffic)
        .filter(f"first_at - previous_at > {_READING_INTERVAL_SECONDS}")
        .select(
            *SERIES_KEYS,
            clock.to_timestamp("previous_at").alias("last_before"),
            clock.to_timestamp("first_at").alias("first_after"),
            expr(
                f"(first_at - previous_at - {_READING_INTERVAL_SECONDS}) div {clock.MINUTE} AS missing_minutes"
            ),
        )
    )


def find_zero_runs(
    traffic: DataFrame, min_minutes: int = MIN_ZERO_RUN_MINUTES
) -> DataFrame:
    """Find each counter's contiguous runs of zero readings lasting at least `min_minutes`."""
    run_start_flag = expr(
        f"IF(first_at - previous_at <= {_READING_INTERVAL_SECONDS}, 0, 1)"
    )
    runs = _compute_daily_runs(traffic.filter("volume = 0")).withColumn(
        "opens_spell", run_start_flag
    )
    return (
        _build_series_window(checkpoint=True)
        .running_total(runs, "opens_spell")
        .groupBy(*SERIES_KEYS, "running")
        .agg(
            F.min("first_at").alias("start_at"),
            (F.max("last_at") + _READING_INTERVAL_SECONDS).alias("end_at"),
        )
        .select(
            *SERIES_KEYS,
            clock.to_timestamp("start_at").alias("start_ts"),
            clock.to_timestamp("end_at").alias("end_ts"),
            expr(f"(end_at - start_at) div {clock.MINUTE} AS dead_minutes"),
        )
        .filter(f"dead_minutes >= {min_minutes}")
    )


def _compute_daily_runs(traffic: DataFrame) -> DataFrame:
    """Collapse readings into contiguous runs per series and day.

    Each run spans `first_at` to `last_at`; `previous_at` is the end of the preceding run.
    A series has at most 1,440 distinct timestamps per day, which are collapsed within an array
    so the window only has to sort the runs.
    """
    runs = (
        filter_valid_readings(filter_not_null(traffic, SERIES_KEYS))
        .groupBy(*SERIES_KEYS, "year", "month", "day")
        .agg(sort_array(collect_set("reading_at")).alias("times"))
        .selectExpr(
            *SERIES_KEYS,
            f"""inline(arrays_zip(
                filter(times, (at, i) -> coalesce(at - get(times, i - 1) > {_READING_INTERVAL_SECONDS}, true)),
                filter(times, (at, i) -> coalesce(get(times, i + 1) - at > {_READING_INTERVAL_SECONDS}, true))
            )) AS (first_at, last_at)""",
        )
    )
    return _build_series_window().previous(runs, "last_at", "previous_at")


def _build_series_window(checkpoint: bool = False) -> BlockedWindow:
    return BlockedWindow(
        SERIES_KEYS, "first_at", shiftright("first_at", _BLOCK_BITS), checkpoint
    )


def compute_normalised_trend(traffic: DataFrame) -> DataFrame:
    """Compute mean reading volume per borough and year, both pooled and with lanes weighted equally.

    A lane is a segment and direction. Readings are deduplicated by lane and timestamp, keeping
    the maximum volume.
    """
    lane_keys = ["borough", "year", "segment_id", "direction"]
    lane_readings = filter_not_null(
        filter_allowed_values(traffic, "borough", BOROUGHS), lane_keys
    )
    return (
        filter_valid_readings(filter_year_range(lane_readings))
        .groupBy(*lane_keys, "reading_at")
        .agg(F.max("volume").cast("double").alias("volume"))
        .groupBy(*lane_keys)
        .agg(count("*").alias("readings"), F.sum("volume").alias("vehicles"))
        .groupBy("borough", "year")
        .agg(
            F.sum("readings").alias("reading_count"),
            count_distinct("segment_id").alias("segment_count"),
            expr("sum(vehicles) / sum(readings) AS mean_volume"),
            expr("avg(vehicles / readings) AS balanced_volume"),
        )
    )


@job
def traffic_counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages during counting campaigns, which bias raw volume totals downward."""
    return find_counter_gaps(read_table(spark, data_dir, TRAFFIC_COUNTS))


@job
def traffic_counter_dead_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report long runs of zero readings, which bias mean volumes downward."""
    return find_zero_runs(read_table(spark, data_dir, TRAFFIC_COUNTS))


@job
def traffic_normalised_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly traffic per borough, normalised for uneven counter coverage."""
    return compute_normalised_trend(read_table(spark, data_dir, TRAFFIC_COUNTS))
