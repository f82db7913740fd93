"""Helpers for adding columns to DataFrames of any schema without name collisions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 64


def pack_rows(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack each input row into a struct named `row` and select `working_cols` alongside it."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unpack_rows(rows: DataFrame, added_cols: Sequence[str]) -> DataFrame:
    """Restore the original columns packed by `pack_rows`, together with `added_cols`."""
    struct_col = _temp_column_name()
    return _flatten_struct(
        rows.select("row.*", struct(*added_cols).alias(struct_col)), struct_col
    )


def filter_by_derived_columns(
    docs_df: DataFrame, derive_fn: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter documents by a SQL `condition` on columns from `derive_fn`, keeping the input schema."""
    derived_df = derive_fn(pack_rows(docs_df, doc_id=col("doc_id"), text=col("text")))
    return derived_df.where(condition).select("row.*")


def sanitize_utf8(text_col: str = "text") -> Column:
    """Replace invalid UTF-8 byte sequences in a text column with U+FFFD."""
    return make_valid_utf8(col(text_col).cast("string"))


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to Arrow slices of `input_col`.

    Only `input_col`, a string or array column, is sent to the Python workers.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                outputs = compute_fn(batch[batch_slice])
                arrays = [
                    pa.array(outputs[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    struct_col = _temp_column_name()
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it in a downstream filter.
    return _flatten_struct(
        rows.withColumn(struct_col, compute_udf.asNondeterministic()(input_col)),
        struct_col,
    )


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings or lists into contiguous row slices of size at most `limit` plus one value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, dtype=np.int64
    )
    boundaries = (np.flatnonzero(np.diff(end_offsets // limit)) + 1).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries, len(values)])
        if start < stop
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    names = rows.schema[struct_col].dataType.names
    return rows.withColumns({name: col(struct_col)[name] for name in names}).drop(
        struct_col
    )
