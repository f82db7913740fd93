"""Column expressions for wall-clock times stored as integers.

Dispatch systems record local times without a time zone. The library stores them as *clock seconds*:
seconds since 1970-01-01 00:00:00 local time, in columns named `*_at`. Durations and time buckets
use integer arithmetic, so results are independent of the session time zone. Published columns are
converted to `timestamp_ntz` and named `*_ts`. The source column `loaded_at` is already a timestamp
and keeps its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    substring,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SESSION_IS_UTC = (
    "date_format(timestamp_seconds(0), 'VV') IN ('UTC', 'Etc/UTC', 'GMT', 'Z')"
)


def parse(text: str, pattern: str) -> Column:
    """Parse a string to clock seconds using a fixed-width pattern such as `MM/dd/yyyy hh:mm:ss a`.

    Returns null if the string does not match the pattern or is not a valid time in years 1-9999.
    """
    width = len(pattern) + pattern.count("a")
    # The width check rejects signed years. Spark parses in the session time zone, so non-UTC
    # sessions need an explicit zone suffix, which is slower. The branch is chosen only once.
    return expr(f"""
        CASE WHEN octet_length({text}) = {width} AND NOT contains({text}, '0000')
        THEN unix_seconds(IF(
            {_SESSION_IS_UTC},
            try_to_timestamp({text}, '{pattern}'),
            try_to_timestamp(concat({text}, 'Z'), '{pattern}X')
        ))
        END""")


def written_year(text: str, pattern: str) -> Column:
    """Extract the four-character year from a timestamp string, assuming the string is valid."""
    return substring(text, pattern.index("yyyy") + 1, 4)


def from_fields(year: str, month: str, day: str, hour: str, minute: str) -> Column:
    """Convert calendar fields to clock seconds, or null if not a valid time in years 1-9999."""
    # Clamp the arguments because Spark may evaluate make_date before the range checks.
    month_start = f"make_date(least(greatest({year}, 1), 9999), least(greatest({month}, 1), 12), 1)"
    return expr(f"""
        CASE WHEN {year} >= 1 AND {year} <= 9999 AND {month} >= 1 AND {month} <= 12
              AND {day} >= 1 AND ({day} <= 28 OR {day} <= day(last_day({month_start})))
              AND {hour} >= 0 AND {hour} < 24 AND {minute} >= 0 AND {minute} < 60
        THEN (((unix_date({month_start}) - 1L + {day}) * 24 + {hour}) * 60 + {minute}) * 60
        END""")


def to_timestamp(seconds: str) -> Column:
    """Convert clock seconds to `timestamp_ntz`."""
    return expr(f"{_EPOCH} + CAST({seconds} AS INTERVAL SECOND)")


def floor_to(seconds: str, bucket_seconds: int) -> Column:
    """Round clock seconds down to a multiple of `bucket_seconds`."""
    return expr(f"{seconds} - pmod({seconds}, {bucket_seconds})")


def date_of(seconds: str) -> Column:
    """Convert clock seconds to a calendar date."""
    return expr(f"date_from_unix_date(int(floor({seconds} / {DAY})))")


def year_of(seconds: str) -> Column:
    """Extract the calendar year from clock seconds."""
    return F.year(date_of(seconds))


def weekday_of(seconds: str) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7), given that the epoch was a Thursday."""
    return expr(f"int(pmod({seconds} + {3 * DAY}, {7 * DAY}) div {DAY}) + 1")


def hour_of(seconds: str) -> Column:
    """Extract the hour of the day (0-23) from clock seconds."""
    return expr(f"int(pmod({seconds}, {DAY}) div {HOUR})")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the signed seconds from `start` to `end`, or null if either is null."""
    return expr(f"{end} - {start}")


def to_instant(seconds: str, time_zone: str) -> Column:
    """Convert clock seconds in `time_zone` to UTC epoch seconds.

    Times in a daylight-saving gap or overlap use the offset in effect before the transition.
    """
    return unix_seconds(to_utc_timestamp(timestamp_seconds(seconds), time_zone))
