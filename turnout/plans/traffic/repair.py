"""Clean and resample raw counter readings into 15-minute time series suitable for aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, floor, sequence, when

from turnout.catalog import job
from turnout.functions import clock
from turnout.operators.joins import lookup_join
from turnout.operators.quantiles import MEDIAN, compute_group_quantiles
from turnout.operators.summaries import tally
from turnout.operators.times import block_filter_pushdown
from turnout.plans.traffic.counters import (
    MIN_ZERO_RUN_MINUTES,
    READING_MINUTES,
    SERIES_KEYS,
)
from turnout.sources.layouts import TRAFFIC_COUNTS
from turnout.sources.tables import read_table, write_table
from turnout.workspace import materialize, resolve_output_folder

# Volumes above this multiple of the series median are treated as counter faults.
SPIKE_FACTOR = 10

# Interpolate between two good readings only if they are at most this far apart.
MAX_INTERPOLATION_MINUTES = 180

_TIME_FIELDS = ("year", "month", "day", "hour", "minute")
_SLOT_SECONDS = READING_MINUTES * clock.MINUTE
_MIN_ZERO_RUN_SLOTS = MIN_ZERO_RUN_MINUTES // READING_MINUTES
_MAX_INTERPOLATION_SLOTS = MAX_INTERPOLATION_MINUTES // READING_MINUTES

# Each window partition holds one block of a series (about six weeks), plus the neighbouring
# slots that can affect its results.
_BLOCK_BITS = 12
_MARGIN_SLOTS = _MAX_INTERPOLATION_SLOTS + _MIN_ZERO_RUN_SLOTS


def repair_series(traffic: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `repaired_traffic` and `rejected_readings` tables and return the former.

    `measured_volume` is the maximum reading in each 15-minute slot. `status` is `dead` within a run
    of zeros lasting at least an hour, `spike` far above the series median, `gap` if there are no
    readings, and `good` otherwise. Good volumes are kept and short gaps between them are
    interpolated. Rejected readings are written unchanged, with an added `reason` column.
    """
    readings = _with_slots(traffic)
    slots = materialize(_classify_slots(readings.filter("flaw IS NULL")))

    faulty_slots = slots.filter("status != 'good'").select(
        *SERIES_KEYS, "slot", "status"
    )
    flagged = lookup_join(readings, faulty_slots, [*SERIES_KEYS, "slot"])
    with_reason = flagged.selectExpr(
        *traffic.columns, "coalesce(flaw, status) AS reason"
    )
    rejected = TRAFFIC_COUNTS.with_stored_names(
        with_reason.filter("reason IS NOT NULL")
    )
    write_table(rejected, output_dir, "rejected_readings")
    return write_table(_interpolate_gaps(slots), output_dir, "repaired_traffic")


def _with_slots(traffic: DataFrame) -> DataFrame:
    """Add the 15-minute `slot` index and, for invalid readings, the rejection reason `flaw`."""
    with_slot = traffic.withColumn(
        "slot", floor(clock.from_fields(*_TIME_FIELDS) / _SLOT_SECONDS)
    )
    has_null_key = expr(" OR ".join(f"{column} IS NULL" for column in SERIES_KEYS))
    is_invalid = expr("slot IS NULL OR volume IS NULL OR volume < 0")
    rejection_reason = when(is_invalid, "unsound").when(has_null_key, "no_series")
    return block_filter_pushdown(with_slot, "slot").withColumn("flaw", rejection_reason)


def _classify_slots(readings: DataFrame) -> DataFrame:
    """Return each measured slot with its `status`, `next_slot` and surrounding good slots."""
    slots = materialize(
        readings.groupBy(*SERIES_KEYS, "slot").agg(F.max("volume").alias("volume"))
    )
    volume_counts = tally(slots.filter("volume > 0"), *SERIES_KEYS, "volume")
    medians = compute_group_quantiles(
        volume_counts, SERIES_KEYS, "volume", {"median": MEDIAN}
    ).drop("value_count")

    window_prefix = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)}, block ORDER BY slot"
    zero_count = f"count_if(volume = 0) {window_prefix} RANGE {_MIN_ZERO_RUN_SLOTS - 1} PRECEDING)"
    in_zero_run = f"any(ends_spell) {window_prefix} RANGE BETWEEN CURRENT ROW AND {_MIN_ZERO_RUN_SLOTS - 1} FOLLOWING)"
    is_spike = f"(volume - 1) div {SPIKE_FACTOR} >= median"
    status = f"CASE WHEN {in_zero_run} THEN 'dead' WHEN {is_spike} THEN 'spike' ELSE 'good' END"
    good_reading = "IF(status = 'good', struct(slot, volume), NULL)"
    block_bounds = (
        expr(f"(slot {sign} {_MARGIN_SLOTS}) >> {_BLOCK_BITS}") for sign in "-+"
    )
    return (
        lookup_join(slots, medians, SERIES_KEYS)
        .withColumn("block", explode(sequence(*block_bounds)))
        .withColumn("ends_spell", expr(f"{zero_count} = {_MIN_ZERO_RUN_SLOTS}"))
        .withColumn("status", expr(status))
        .selectExpr(
            "* EXCEPT (median, ends_spell)",
            f"lead(slot) {window_prefix}) AS next_slot",
            f"last({good_reading}) IGNORE NULLS {window_prefix}) AS earlier",
            f"lead({good_reading}) IGNORE NULLS {window_prefix}) AS later",
        )
        .filter(f"block = slot >> {_BLOCK_BITS}")
    )


def _interpolate_gaps(slots: DataFrame) -> DataFrame:
    """Keep the good slots and linearly interpolate across short gaps between them."""
    can_interpolate = f"later.slot - earlier.slot <= {_MAX_INTERPOLATION_SLOTS}"
    fraction = "(at - earlier.slot) / (later.slot - earlier.slot)"
    volume_delta = f"double(later.volume - earlier.volume) * {fraction}"
    return (
        slots.filter(f"status = 'good' OR {can_interpolate}")
        .selectExpr(
            "*",
            f"explode(sequence(slot, IF({can_interpolate}, next_slot - 1, slot))) AS at",
        )
        .select(
            *SERIES_KEYS,
            clock.to_timestamp(f"at * {_SLOT_SECONDS}").alias("slot_ts"),
            expr("IF(at = slot, status, 'gap') AS status"),
            expr("IF(at = slot, volume, NULL) AS measured_volume"),
            expr(f"earlier.volume + coalesce({volume_delta}, 0) AS volume"),
        )
    )


@job
def traffic_series_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate each counter's series, reject faults, interpolate short gaps and save it."""
    traffic = read_table(
        spark, data_dir, TRAFFIC_COUNTS, [*SERIES_KEYS, *_TIME_FIELDS, "volume"]
    )
    return repair_series(traffic, resolve_output_folder(spark, output_dir))
