"""Strict CSV line parsing for detecting malformed records.

Spark's built-in CSV parser is lenient and tolerates unescaped and unclosed quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, lit, replace, substring, when

# A field is either fully quoted with inner quotes doubled, or has no quotes or commas. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"

# Type widening order: each type accepts all values of the preceding types.
VALUE_TYPES = ("int", "bigint", "double", "string")


def extract_leading_fields(line: str) -> Column:
    """Extract the fields before the first malformed one, preserving their quotes."""
    return expr(
        rf"regexp_extract_all(concat({line}, ','), r'\G({_FIELD_PATTERN}),', 1)"
    )


def is_well_formed(line: str, fields: str) -> Column:
    """Check whether the fields from `extract_leading_fields` cover the entire line."""
    return expr(f"concat_ws(',', {fields}) = {line}")


def unquote(field: Column) -> Column:
    """Strip enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def infer_type_rank(value: str) -> Column:
    """Return the `VALUE_TYPES` index of the narrowest type that fits a string, or null if empty."""
    return expr(f"""
        CASE WHEN {value} = '' THEN NULL
             WHEN {value} NOT RLIKE r'{_NUMBER_PATTERN}' THEN 3
             WHEN {value} NOT RLIKE r'{_INTEGER_PATTERN}' OR try_cast({value} AS BIGINT) IS NULL THEN 2
             WHEN try_cast({value} AS BIGINT) NOT BETWEEN {-(2**31)} AND {2**31 - 1} THEN 1
             ELSE 0
        END""")
