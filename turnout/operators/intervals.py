"""Concurrent interval counts, using a sweep-line algorithm instead of a range self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead

from turnout.functions import clock
from turnout.functions.clock import DAY


def count_open_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, value: str = "0L"
) -> DataFrame:
    """Count open intervals per group at each time `at` when an interval starts or ends.

    Intervals are half-open, [start, end), in clock seconds, and must last from one second to one
    day. `opened` counts those that start at `at` and `opened_value` sums their `value`.
    `open_count` is the number that are open from `at` up to `until`.

    An interval that crosses midnight is carried over by an extra event at midnight, so the window
    can be partitioned by group and day and no row spans two days. Events are pre-aggregated per
    second, which caps a window partition at 86,400 rows regardless of skew.
    """
    midnight = f"{end} - pmod({end}, {DAY})"
    events = intervals.selectExpr(
        *keys,
        f"""stack(3,
            {start}, 1, 1, {value},
            {end}, -1, 0, 0L,
            IF({midnight} > {start}, {midnight}, NULL), 1, 0, 0L
        ) AS (at, change, opened, opened_value)""",
    )
    event_totals = (
        events.filter("at IS NOT NULL")
        .groupBy(*keys, "at")
        .agg(
            *(F.sum(name).alias(name) for name in ("change", "opened", "opened_value"))
        )
        .withColumn("day", clock.floor_to("at", DAY))
    )
    window = Window.partitionBy(*keys, "day").orderBy("at")
    return event_totals.select(
        *keys,
        "at",
        "opened",
        "opened_value",
        F.sum("change")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("open_count"),
        coalesce(lead("at").over(window), col("day") + DAY).alias("until"),
    )
