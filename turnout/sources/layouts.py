"""Each city's source schemas and their mapping to the library's canonical column names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """An input is missing required columns."""

    def __init__(
        self, origin: str, missing: Iterable[str], available: Iterable[str]
    ) -> None:
        super().__init__(
            f"{origin} lacks the column(s) {', '.join(missing)}; it has: {', '.join(available)}"
        )


class Field(NamedTuple):
    """A column's canonical name, data type, Parquet column name and CSV header."""

    name: str
    type: str
    stored: str
    header: str


@dataclass(frozen=True)
class Layout:
    """The schema of a source table or saved summary."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def conform(
        self, df: DataFrame, needed: Iterable[str] = (), origin: str | None = None
    ) -> DataFrame:
        """Resolve columns by Parquet name or CSV header, and apply canonical names and types.

        Values that cannot be cast become null. Only the columns in `needed` are required.
        """
        available = {column.lower(): column for column in df.columns}
        mapping = {
            f: available.get(f.stored) or available.get(f.header.lower())
            for f in self.fields
        }
        needed = set(needed)
        missing = [
            f.header for f, column in mapping.items() if not column and f.name in needed
        ]
        if missing:
            raise MissingColumnsError(origin or self.name, missing, df.columns)
        casts = (
            f"try_cast(`{mapping[f]}` AS {f.type}) AS {f.name}"
            for f in self.fields
            if mapping[f]
        )
        return df.selectExpr(*casts)

    def with_stored_names(self, df: DataFrame) -> DataFrame:
        """Rename canonical columns back to their Parquet names."""
        return df.withColumnsRenamed(
            {field.name: field.stored for field in self.fields}
        )

    def with_headers(self, df: DataFrame) -> DataFrame:
        """Select canonical columns in layout order, renamed to their CSV headers."""
        return df.selectExpr(
            *(f"{field.name} AS `{field.header}`" for field in self.fields)
        )


def _field(name: str, data_type: str, stored_name: str = "", header: str = "") -> Field:
    stored_name = stored_name or name
    return Field(name, data_type, stored_name, header or stored_name.upper())


NYC_INCIDENTS = Layout(
    "nyc_incidents",
    (
        _field("incident_id", "bigint", "im_incident_key"),
        _field("fire_box", "string"),
        _field("incident_type", "string", "incident_type_desc"),
        _field("alarm_text", "string", "incident_date_time"),
        _field("arrival_text", "string", "arrival_date_time"),
        _field("cleared_text", "string", "last_unit_cleared_date_time"),
        _field("units", "int", "units_onscene"),
        _field("alarm_level", "string", "highest_level_desc"),
        _field("property_use", "string", "property_use_desc"),
        _field("zipcode", "string", "zip_code"),
        _field("borough_label", "string", "borough_desc"),
        _field("remarks", "string"),
        _field("loaded_at", "timestamp_ntz"),
    ),
)

SF_INCIDENTS = Layout(
    "sf_incidents",
    (
        _field("incident_id", "bigint", "incident_number"),
        _field("address", "string"),
        _field("incident_date", "string", header="Incident Date"),
        _field("alarm_text", "string", "alarm_dttm", "Alarm DtTm"),
        _field("arrival_text", "string", "arrival_dttm", "Arrival DtTm"),
        _field("cleared_text", "string", "close_dttm", "Close DtTm"),
        _field("zipcode", "string", header="zipcode"),
        _field("station_area", "bigint"),
        _field("incident_type", "string", "primary_situation"),
        _field("longitude", "double", header="longitude"),
        _field("latitude", "double", header="latitude"),
        _field("loaded_at", "timestamp_ntz"),
    ),
)

NYC_FIREHOUSES = Layout(
    "nyc_firehouses",
    (
        _field("facility_name", "string"),
        _field("facility_address", "string"),
        _field("borough", "string", header="Borough"),
        _field("zipcode", "string", "postcode", "Postcode"),
        _field("longitude", "double"),
        _field("latitude", "double"),
    ),
)

SF_STATIONS = Layout(
    "sf_stations",
    (
        _field("fire_station", "bigint"),
        _field("zipcode", "string"),
        _field("longitude", "double"),
        _field("latitude", "double"),
    ),
)

TRAFFIC_COUNTS = Layout(
    "traffic_counts",
    (
        _field("request_id", "bigint"),
        _field("borough", "string", "boro", "Boro"),
        _field("year", "int", "yr", "Yr"),
        _field("month", "int", "m"),
        _field("day", "int", "d"),
        _field("hour", "int", "hh"),
        _field("minute", "int", "mm"),
        _field("volume", "bigint", "vol", "Vol"),
        _field("segment_id", "bigint"),
        _field("street", "string"),
        _field("direction", "string"),
    ),
)

EXPORT_LINES = Layout(
    "export_lines",
    (
        _field("file_name", "string"),
        _field("line_no", "bigint"),
        _field("line_text", "string"),
    ),
)

# The headers and column order of each city's published ZIP summary.
NYC_SUMMARY = Layout(
    "nyc_zip_summary",
    (
        _field("zipcode", "string", header="ZIP_CODE"),
        _field("mean_response_s", "double", header="avg (Response Time)"),
        _field("stddev_response_s", "double", header="stddev (Response Time)"),
        _field("mean_handling_s", "double", header="avg (Handling Time)"),
        _field("stddev_handling_s", "double", header="stddev (Handling Time)"),
        _field("incident_count", "bigint", header="Incident Count"),
        _field("station_count", "bigint", header="Number of Stations"),
        _field("longitude", "double", header="Longitude"),
        _field("latitude", "double", header="Latitude"),
    ),
)

SF_SUMMARY = Layout(
    "sf_zip_summary",
    (
        _field("zipcode", "string", header="zipcode"),
        _field("mean_response_s", "double", header="avg(Response Time)"),
        _field("stddev_response_s", "double", header="stddev_samp(Response Time)"),
        _field("mean_handling_s", "double", header="avg(Handling Time)"),
        _field("stddev_handling_s", "double", header="stddev_samp(Handling Time)"),
        _field("incident_count", "bigint", header="Incident Count"),
        _field("longitude", "double", header="avg(longitude)"),
        _field("latitude", "double", header="avg(latitude)"),
        _field("station_count", "bigint", header="Number of Stations"),
    ),
)


@dataclass(frozen=True)
class City:
    """City-specific source configuration. Define a new instance to add a city."""

    name: str
    incidents: Layout
    stations: Layout
    summary: Layout
    time_pattern: str
    zone: str


NYC = City(
    "nyc",
    NYC_INCIDENTS,
    NYC_FIREHOUSES,
    NYC_SUMMARY,
    "MM/dd/yyyy hh:mm:ss a",
    "America/New_York",
)
SF = City(
    "sf",
    SF_INCIDENTS,
    SF_STATIONS,
    SF_SUMMARY,
    "yyyy/MM/dd hh:mm:ss a",
    "America/Los_Angeles",
)
CITIES = (NYC, SF)
CITY_NAMES = tuple(city.name for city in CITIES)
