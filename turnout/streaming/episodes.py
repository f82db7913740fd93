"""Sessionize calls per fire box into episodes, which are often one event reported several times.

Spark's session windows require a watermark and do not support distinct counts, and a late call can
merge two existing episodes. Calls and episodes are therefore stored in tables, and each batch
rebuilds only the episodes its calls could affect. Both tables are organized by day, with one
episode row per day spanned, so lookups only need to read the relevant days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_distinct, expr, lag

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import is_critical
from turnout.operators.cleaning import filter_not_null
from turnout.operators.joins import LookupTable, lookup_join
from turnout.operators.times import with_alarm
from turnout.sources.layouts import NYC
from turnout.sources.stored import CompactedTable, KeyedTable
from turnout.streaming.feeds import TriggerConfig, run_stream, stream_table
from turnout.workspace import cached, materialize, resolve_output_folder

MAX_GAP_SECONDS = 1800

_MAX_GAP = f"INTERVAL {MAX_GAP_SECONDS} SECONDS"
_BLOCK_SECONDS = 1024 * MAX_GAP_SECONDS
_EPISODE_KEY = ["fire_box", "first_alarm_ts"]
_BOX_DAY_KEY = ["fire_box", "day"]
_PARTITION_EXPR = "unix_date(day)"


def box_calls(incidents: DataFrame) -> DataFrame:
    """Select the sessionization columns from incidents with an ID, fire box and alarm time."""
    return filter_not_null(incidents, ["incident_id", "fire_box", "alarm_at"]).select(
        "fire_box",
        clock.date_of("alarm_at").alias("day"),
        clock.floor_to("alarm_at", MAX_GAP_SECONDS).alias("slot"),
        clock.to_timestamp("alarm_at").alias("alarm_ts"),
        "incident_id",
        is_critical("alarm_level").alias("critical"),
    )


def build_episodes(calls: DataFrame) -> DataFrame:
    """Group the output of `box_calls` into episodes, including single-incident episodes.

    A slot is a time bucket as long as the maximum gap, so its calls always share an episode and
    only non-empty slots need sorting. Slots are sorted within three-week blocks, which bounds the
    window partition size for any call volume. Episodes crossing a block boundary are then merged.
    """
    block_window = Window.partitionBy("fire_box", "block").orderBy("slot")
    slots = LookupTable(
        calls.groupBy("fire_box", "slot")
        .agg(F.min("alarm_ts").alias("first_ts"), F.max("alarm_ts").alias("last_ts"))
        .withColumn("block", clock.floor_to("slot", _BLOCK_SECONDS))
        .withColumn("continues", _is_within_max_gap(block_window))
        .withColumn(
            "piece_ts", expr("max(IF(continues, NULL, first_ts))").over(block_window)
        )
        .drop("continues")
    )
    calls_with_slots = slots.join_to(calls, ["fire_box", "slot"], "inner")
    return (
        lookup_join(
            calls_with_slots,
            _link_episodes_across_blocks(slots.rows),
            ["fire_box", "piece_ts"],
        )
        .withColumn("first_alarm_ts", coalesce("start_ts", "piece_ts"))
        .groupBy(*_EPISODE_KEY)
        .agg(
            F.max("alarm_ts").alias("last_alarm_ts"),
            count_distinct("incident_id").alias("incident_count"),
            bool_or("critical").alias("any_critical"),
        )
    )


def _is_within_max_gap(window_spec: WindowSpec) -> Column:
    return col("first_ts") - lag("last_ts").over(window_spec) <= expr(_MAX_GAP)


def _link_episodes_across_blocks(slots: DataFrame) -> DataFrame:
    """Map each partial episode continued from an earlier block to the full episode's `start_ts`."""
    last_slot_offset = _BLOCK_SECONDS - MAX_GAP_SECONDS
    box_window = Window.partitionBy("fire_box").orderBy("slot")
    is_same_episode = col("piece_ts") == lag("piece_ts").over(box_window)
    return (
        slots.filter(f"slot - block IN (0, {last_slot_offset})")
        .withColumn("continues", is_same_episode | _is_within_max_gap(box_window))
        .withColumn(
            "start_ts", expr("max(IF(continues, NULL, piece_ts))").over(box_window)
        )
        .filter("start_ts < piece_ts")
        .select("fire_box", "piece_ts", "start_ts")
        .distinct()
    )


def store_episodes(
    incidents: DataFrame, folder: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Update `folder/episodes` from a stream and return episodes with at least two incidents."""
    spark = incidents.sparkSession
    call_stream = box_calls(incidents)
    calls = CompactedTable(
        spark, f"{folder}/box_calls", call_stream.schema.toDDL(), _PARTITION_EXPR
    )
    episodes = KeyedTable(
        spark,
        f"{folder}/episodes",
        "fire_box string, first_alarm_ts timestamp_ntz, last_alarm_ts timestamp_ntz,"
        " incident_count bigint, any_critical boolean, day date",
        [*_EPISODE_KEY, "day"],
        zone=_PARTITION_EXPR,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_calls:
            calls.append(new_calls, batch_id)
            if batch_id == 0:
                episodes.upsert(_explode_by_day(build_episodes(new_calls)), batch_id)
                return
            candidates = episodes.read(
                before=batch_id, matching=_get_candidate_box_days(new_calls)
            )
            affected_episodes = LookupTable(
                _explode_by_day(
                    candidates.select(*_EPISODE_KEY, "last_alarm_ts").distinct()
                )
            )
            box_days = affected_episodes.rows.select(*_BOX_DAY_KEY).distinct()
            existing_calls = materialize(
                _get_episode_calls(
                    calls.read(before=batch_id, matching=box_days), affected_episodes
                )
            )
            rebuilt_episodes = materialize(
                _explode_by_day(build_episodes(existing_calls.unionByName(new_calls)))
            )
            stale_episodes = affected_episodes.rows.join(
                rebuilt_episodes, episodes.keys, "left_anti"
            )
            episodes.upsert(rebuilt_episodes, batch_id, deleted=stale_episodes)

    run_stream(call_stream, process_batch, f"{folder}/episodes_checkpoint", pace)
    return (
        episodes.read()
        .filter("incident_count >= 2 AND day = date(first_alarm_ts)")
        .drop("day")
    )


def _explode_by_day(
    df: DataFrame, start_expr: str = "first_alarm_ts", end_expr: str = "last_alarm_ts"
) -> DataFrame:
    """Explode each row into one row per `day` from `start_expr` to `end_expr`, inclusive."""
    return df.selectExpr(
        "*", f"explode(sequence(date({start_expr}), date({end_expr}))) AS day"
    )


def _get_candidate_box_days(calls: DataFrame) -> DataFrame:
    """Return the distinct (fire box, day) pairs within the maximum gap of any call."""
    candidate_days = _explode_by_day(
        calls.drop("day"), f"alarm_ts - {_MAX_GAP}", f"alarm_ts + {_MAX_GAP}"
    )
    return candidate_days.select(*_BOX_DAY_KEY).distinct()


def _get_episode_calls(calls: DataFrame, episode_days: LookupTable) -> DataFrame:
    """Return the calls in the given episodes. A fire box has at most 49 episodes per day."""
    range_condition = "alarm_ts >= first_alarm_ts AND alarm_ts <= last_alarm_ts"
    return episode_days.join_to(calls, _BOX_DAY_KEY, "left_semi", range_condition)


@job
def stream_fire_box_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize calls per New York fire box into episodes with a maximum gap of 30 minutes."""
    incidents = with_alarm(stream_table(spark, data_dir, NYC.incidents, pace), NYC)
    return store_episodes(incidents, resolve_output_folder(spark, output_dir), pace)
