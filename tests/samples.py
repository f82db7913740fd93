"""Synthetic test data, including many intentionally malformed rows."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from turnout.functions.labels import BOROUGH_LABELS, BOROUGHS, SEVERITY_LEVELS
from turnout.sources import layouts

LAYOUTS = {
    layout.name: layout
    for layout in (
        layouts.NYC_INCIDENTS,
        layouts.SF_INCIDENTS,
        layouts.TRAFFIC_COUNTS,
        layouts.EXPORT_LINES,
        layouts.NYC_FIREHOUSES,
        layouts.SF_STATIONS,
    )
}

NOON = datetime(2020, 6, 15, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to a Parquet file, mapping the library's column names to the source schema."""
    columns = {
        field.stored: pa.array(
            [row.get(field.name) for row in rows], _ARROW_TYPES[field.type]
        )
        for field in LAYOUTS[table].fields
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all source tables to a directory, leaving unspecified tables empty."""
    for table in LAYOUTS:
        write_file(data_dir / f"{table}.parquet", table, rows.get(table, ()))
    return str(data_dir)


def _format_incident_times(
    date_format: str, alarm: datetime, response: int, handling: int
) -> dict:
    offsets = {
        "alarm_text": 0,
        "arrival_text": response,
        "cleared_text": response + handling,
    }
    formatted = {}
    for name, seconds in offsets.items():
        timestamp = alarm + timedelta(seconds=seconds)
        formatted[name] = timestamp.strftime(
            f"{date_format} %I:%M:%S %p".replace("%Y", f"{timestamp.year:04}")
        )
    return formatted


def nyc(
    response: int = 300, handling: int = 600, alarm: datetime = NOON, **changes
) -> dict:
    """Build a New York incident row with valid defaults."""
    return {
        "incident_id": 1,
        "fire_box": "B1",
        "incident_type": "100 - Fire",
        "units": 2,
        "alarm_level": "11 - First Alarm",
        "zipcode": "01234",
        "borough_label": "2 - Bronx",
        "loaded_at": NOON,
        **_format_incident_times("%m/%d/%Y", alarm, response, handling),
        **changes,
    }


def sf(
    response: int = 300, handling: int = 600, alarm: datetime = NOON, **changes
) -> dict:
    """Build a San Francisco incident row with valid defaults."""
    return {
        "incident_id": 1,
        "address": "1 Sample Street",
        "zipcode": "94000",
        "station_area": 1,
        "incident_type": "100 - Fire",
        "longitude": -122.4,
        "latitude": 37.7,
        "loaded_at": NOON,
        **_format_incident_times("%Y/%m/%d", alarm, response, handling),
        **changes,
    }


def reading(timestamp: datetime = NOON, volume: int | None = 50, **changes) -> dict:
    """Build a traffic reading row with valid defaults."""
    time_fields = {
        name: getattr(timestamp, name)
        for name in ("year", "month", "day", "hour", "minute")
    }
    location_fields = {
        "request_id": 1,
        "borough": "Bronx",
        "segment_id": 1,
        "direction": "NB",
    }
    return {**location_fields, **time_fields, "volume": volume, **changes}


def make_csv_line_rows(file_name: str, *lines: str) -> list[dict]:
    """Build one row per line of an exported CSV file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


_EDGE_CASE_TIMES = (
    "00:10:00 AM",
    "13:00:00 PM",
    "01:60:00 AM",
    "11:59:60 PM",
    "12:00:00 am",
    "12:30:00 pM",
    "1:00:00 AM",
    " 1:00:00 AM",
    "01:00:00 AM ",
    "01:00:00 AM\n",
    "01:00:0٥ AM",
    "01:00:00",
)
_EDGE_CASE_DATES = (
    ("2021", "02", "29"),
    ("2020", "02", "29"),
    ("0000", "01", "01"),
    ("-202", "01", "01"),
)
_EDGE_CASE_ZIPS = (
    None,
    "",
    "99999",
    "99999-1",
    " 01234 ",
    "01234-12",
    "1234",
    "01234\n",
    "٠١٢٣٤",
    '",',
)
_HIGH_VOLUME_DATES = (
    datetime(2012, 12, 31, 22),
    datetime(2015, 1, 31, 21),
    datetime(2018, 11, 4),
    datetime(2021, 3, 14),
    datetime(2021, 12, 31, 22),
    datetime(2023, 12, 31, 22),
)
_EXTREME_DATES = (
    datetime(1, 6, 1),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23),
    datetime(9990, 1, 1),
)
_EDGE_CASE_POINTS = (
    (None, 1.0),
    (nan, nan),
    (0.0, -0.0),
    (0.0, 5.0),
    (180.0, 85.0),
    (-180.0, -90.0),
    (inf, 1.0),
)
_EDGE_CASE_TYPES = (None, "", "1 - ")


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with many ties, duplicates, hot keys, nulls and boundary values."""
    rng = random.Random(seed)

    def maybe_replace(default, alternatives: Sequence, probability: float = 0.08):
        return rng.choice(alternatives) if rng.random() < probability else default

    def random_timestamp(step: int) -> datetime:
        start = maybe_replace(rng.choice(_HIGH_VOLUME_DATES), _EXTREME_DATES, 0.03)
        return start + timedelta(seconds=step * rng.randrange(4 * 3600 // step))

    def random_incident(make_row, date_template: str, **columns) -> dict:
        row = make_row(
            response=maybe_replace(
                rng.randrange(120, 480), (0, -1, -30, 1, 5000, 86399, 40_000_000)
            ),
            handling=maybe_replace(
                rng.randrange(1, 50) * 60, (0, -5, 1, 80_000, 86_400, 90_000_000)
            ),
            alarm=random_timestamp(60),
            incident_id=maybe_replace(
                rng.randrange(1500), (None, -1, 7, 7, 7, 2**63 - 1), 0.15
            ),
            incident_type=maybe_replace(
                f"{rng.randrange(3)} - Type {rng.randrange(3)}", _EDGE_CASE_TYPES
            ),
            loaded_at=rng.choice(_HIGH_VOLUME_DATES)
            + timedelta(days=31, microseconds=rng.randrange(3)),
            **columns,
        )
        for name in ("alarm_text", "arrival_text", "cleared_text"):
            edge_case_date = date_template.format(*rng.choice(_EDGE_CASE_DATES))
            edge_case_timestamp = row[name][:11] + rng.choice(_EDGE_CASE_TIMES)
            replacements = (
                None,
                "",
                "n/a",
                f"{edge_case_date} 01:00:00 AM",
                edge_case_timestamp,
            )
            row[name] = maybe_replace(row[name], replacements, 0.04)
        return row

    def random_point(longitude: float, latitude: float) -> dict:
        valid_point = (
            longitude + rng.randrange(40) * 0.0013,
            latitude + rng.randrange(25) * 0.0017,
        )
        return dict(
            zip(
                ("longitude", "latitude"),
                maybe_replace(valid_point, _EDGE_CASE_POINTS, 0.05),
            )
        )

    def random_zipcode(*valid_zips: str) -> str | None:
        return maybe_replace(
            maybe_replace(valid_zips[0], valid_zips[1:], 0.25), _EDGE_CASE_ZIPS
        )

    def random_borough(names: Sequence[str]) -> str | None:
        return maybe_replace(
            rng.choice(names), (None, "", names[1].upper(), f"{names[1]} ")
        )

    levels = [level for group in SEVERITY_LEVELS.values() for level in group]
    nyc_rows = [
        random_incident(
            nyc,
            "{1}/{2}/{0}",
            fire_box=maybe_replace(
                f"B{rng.randrange(60)}", (None, "", "hot", "hot", "hot"), 0.2
            ),
            units=maybe_replace(rng.randrange(5), (None, -3, 2**31 - 1)),
            alarm_level=maybe_replace(
                rng.choice(levels), (None, "", "7 - signal 7-5", "9 - 1 - Odd")
            ),
            property_use=rng.choice((None, "House", "Shop")),
            zipcode=random_zipcode("01234", "10001", "10002", "94000"),
            borough_label=random_borough(BOROUGH_LABELS),
            remarks=maybe_replace(None, ('said "stop", twice\\', "two\nlines", "  ")),
        )
        for _ in range(2000)
    ]
    sf_rows = [
        random_incident(
            sf,
            "{0}/{1}/{2}",
            address=maybe_replace(
                f"{rng.randrange(300)} Sample Street", (None, "", " ")
            ),
            zipcode=random_zipcode("94000", "94001", "94002", "01234"),
            station_area=maybe_replace(rng.randrange(1, 6), (None, 99)),
            **random_point(-122.39, 37.7),
        )
        for _ in range(2400)
    ]
    readings = []
    for _ in range(1200):
        row = reading(
            random_timestamp(maybe_replace(900, (60,))),
            maybe_replace(rng.randrange(200), (None, -1, 0, 10**12)),
            request_id=maybe_replace(rng.randrange(3), (None,)),
            borough=random_borough(BOROUGHS),
            segment_id=maybe_replace(rng.randrange(2), (None,)),
            direction=maybe_replace("NB", (None, "", "SB"), 0.3),
        )
        field = rng.choice(("year", "month", "day", "hour", "minute"))
        readings.append(
            {
                **row,
                field: maybe_replace(row[field], (None, -1, 0, 24, 31, 60, 2**31 - 1)),
            }
        )

    for step in range(7):
        timestamp = datetime(2016, 2, 29, 23, 15) + timedelta(
            minutes=15 * step
        )  # Spans midnight.
        readings.append(reading(timestamp, 9 if step == 5 else 0, request_id=5))

    def add_duplicates(rows: list[dict]) -> list[dict]:
        reloaded_rows = [
            {**row, "loaded_at": datetime(2024, 3, 1)} for row in rng.sample(rows, 40)
        ]
        return rng.sample(rows + rng.sample(rows, 60) + reloaded_rows, len(rows) + 100)

    stations = [
        (3, -122.381, 37.711),
        (2, -122.381, 37.711),
        (1, -122.3502, 37.7303),
        (4, None, 37.7),
    ]
    return {
        "nyc_incidents": add_duplicates(nyc_rows),
        "sf_incidents": add_duplicates(sf_rows),
        "traffic_counts": add_duplicates(readings),
        "export_lines": _make_edge_case_exports(),
        "nyc_firehouses": [
            {
                "borough": random_borough(BOROUGHS[:4]),
                "zipcode": zipcode,
                **random_point(-74.0, 40.7),
            }
            for zipcode in (
                "01234",
                "01234",
                "01234",
                "10001",
                "10009",
                None,
                None,
                "",
                " 01234 ",
            )
        ],
        "sf_stations": [
            {
                "fire_station": n,
                "zipcode": f"9400{n % 3 * 2}",
                "longitude": x,
                "latitude": y,
            }
            for n, x, y in stations
        ],
    }


def _make_edge_case_exports() -> list[dict]:
    header = "IM_INCIDENT_KEY,INCIDENT_DATE_TIME,ZIP_CODE"
    return [
        *make_csv_line_rows(
            "plain.csv",
            header,
            "1,01/02/2020 12:00:05 AM,00123",
            '"2","01/02/2020 12:00:05 pm",""',
            "",
            header,
            "3,cut off",
            "4,,1,stray",
            '5,"open quote,1',
            '6,a"b,1',
            '7,"a"b,1',
            '8, "a",1',
            '1e3,02/30/2020 01:00:00 AM," 1,""x""\\"',
            "1234567890123456789,n/a,",
            ",,",
            '9,,"' + 'long, ""quoted"" ' * 3000 + '"',
        ),
        *make_csv_line_rows(
            "_other order+twice.csv",
            '"ZIP_CODE","BOROUGH_DESC",ZIP_CODE,"INCIDENT_DATE_TIME",incident_type_desc',
            '10001,"2 - Bronx",10002,12/31/1969 11:59:59 PM,x',
            '"""",,,03/14/2021 02:30:00 AM,',
        ),
        *make_csv_line_rows("header only.csv", header),
        *make_csv_line_rows("broken header.csv", f'"{header}', "1,2,3", f'"{header}'),
        *make_csv_line_rows("blank header.csv", "", "1", "", "1,2"),
        *make_csv_line_rows(
            "types.csv",
            "a,b,c,d,e,f,g,h,i",
            "2147483647,2147483648,9223372036854775807,9223372036854775808,1.,1e,,1,.",
            '-2147483648,+1,"-9223372036854775808",1,-.5E+3,1,"", 1,1',
            "+0000000000000000000000007,,,,,,,,",
        ),
    ]
