"""Comparing results with DuckDB's, and reading what the jobs wrote."""

from __future__ import annotations

import csv
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.samples import LAYOUTS
from turnout.plans.sql import WITH_SOURCES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """The result of a DuckDB statement over the tables of a data folder."""
    with duckdb.connect() as connection:
        for table in LAYOUTS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def query_source_rows(select: str, data_dir: str) -> pd.DataFrame:
    """Rows of the shared SQL definitions, as input for a brute-force computation."""
    return run_sql(f"{WITH_SOURCES} {select}", data_dir).to_pandas()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Same columns, types and rows in any order; doubles agree to nine digits."""
    found = actual.toArrow()
    assert found.column_names == expected.column_names, found.column_names
    assert found.schema.types == expected.schema.types, found.schema
    assert found.num_rows == expected.num_rows, (found.num_rows, expected.num_rows)
    doubles = {field.name for field in found.schema if pa.types.is_floating(field.type)}
    order = [
        (name, "ascending")
        for name in sorted(found.column_names, key=doubles.__contains__)
    ]
    found, expected = found.sort_by(order), expected.sort_by(order)
    for name in found.column_names:
        if name in doubles:
            assert found[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                found[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert found[name] == expected[name], name


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Some columns of a result as sorted tuples, nulls first."""
    return sort_nulls_first(
        tuple(row) for row in result.select(*(columns or result.columns)).collect()
    )


def sort_nulls_first(rows) -> list[tuple]:
    """Tuples sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_pandas(result: DataFrame) -> pd.DataFrame:
    """A result as a pandas frame."""
    return result.toArrow().to_pandas()


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """The records of a folder of headered CSV parts, in file order."""
    records = []
    for part in sorted(folder.glob("*.csv")):
        with part.open(newline="") as file:
            records.extend(csv.DictReader(file))
    return records


def quartiles(values) -> tuple[int, int]:
    """The values at ranks ceil(n/4) and ceil(3n/4)."""
    ordered = np.sort(values)
    return int(ordered[(len(ordered) - 1) // 4]), int(
        ordered[(3 * len(ordered) - 1) // 4]
    )


def within_iqr_fences(values, q1: int, q3: int):
    """Which values lie within 1.5 interquartile ranges of the quartiles."""
    return (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
