"""Convert timestamp strings and calendar fields to clock seconds and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnout.functions import clock
from turnout.sources.layouts import City

MEASURES = ("response", "handling")
DURATIONS = ("response_s", "handling_s")


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters don't recompute expensive columns.

    Spark pushes a filter below a projection by inlining the projected expression at every reference
    in the filter. It cannot push a filter below a generator, so a one-row `stack` is the barrier.
    """
    names = ", ".join(columns)
    return df.selectExpr(f"* EXCEPT ({names})", f"stack(1, {names}) AS ({names})")


def _with_parsed_times(incidents: DataFrame, city: City, *events: str) -> DataFrame:
    times = {
        f"{name}_at": clock.parse(f"{name}_text", city.time_pattern) for name in events
    }
    raw_year = {"written_year": clock.written_year("alarm_text", city.time_pattern)}
    parsed_df = block_filter_pushdown(incidents.withColumns(times | raw_year), *times)
    return parsed_df.withColumn("year", clock.year_of("alarm_at"))


def with_alarm(incidents: DataFrame, city: City) -> DataFrame:
    """Add `alarm_at` and its `year`."""
    return _with_parsed_times(incidents, city, "alarm")


def with_response(incidents: DataFrame, city: City) -> DataFrame:
    """Add the `with_alarm` columns, `arrival_at` and `response_s` (alarm to arrival)."""
    parsed_df = _with_parsed_times(incidents, city, "alarm", "arrival")
    return parsed_df.withColumn(
        "response_s", clock.elapsed_seconds("alarm_at", "arrival_at")
    )


def with_durations(incidents: DataFrame, city: City) -> DataFrame:
    """Add the `with_response` columns, `cleared_at` and `handling_s` (arrival to cleared)."""
    return _with_parsed_times(
        incidents, city, "alarm", "arrival", "cleared"
    ).withColumns(
        {
            "response_s": clock.elapsed_seconds("alarm_at", "arrival_at"),
            "handling_s": clock.elapsed_seconds("arrival_at", "cleared_at"),
        }
    )


def adjust_durations_for_time_zone(
    incidents: DataFrame, time_zone: str | None
) -> DataFrame:
    """Recompute durations as DST-aware elapsed seconds in `time_zone`, if one is given."""
    spans = {
        "response_s": ("alarm_at", "arrival_at"),
        "handling_s": ("arrival_at", "cleared_at"),
    }
    elapsed = {
        duration: clock.to_instant(end, time_zone) - clock.to_instant(start, time_zone)
        for duration, (start, end) in spans.items()
        if time_zone and duration in incidents.columns
    }
    return incidents.withColumns(elapsed) if elapsed else incidents


def split_at_year(incidents: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Split incidents into those with an alarm before `year` and those from `year` onwards.

    The split filters on the raw year string, so each side parses only its own rows.
    """
    valid = incidents.filter("alarm_at IS NOT NULL")
    return valid.filter(f"written_year < '{year:04}'"), valid.filter(
        f"written_year >= '{year:04}'"
    )


def with_timestamps(df: DataFrame, *events: str) -> DataFrame:
    """Add a `timestamp_ntz` column `<event>_ts` for each `<event>_at` column."""
    return df.withColumns(
        {f"{name}_ts": clock.to_timestamp(f"{name}_at") for name in events}
    )


def filter_valid_readings(traffic: DataFrame) -> DataFrame:
    """Keep traffic readings with a non-negative volume and a valid time, added as `reading_at`."""
    parsed_df = traffic.filter("volume >= 0").withColumn(
        "reading_at", clock.from_fields("year", "month", "day", "hour", "minute")
    )
    return block_filter_pushdown(parsed_df, "reading_at").filter(
        "reading_at IS NOT NULL"
    )
