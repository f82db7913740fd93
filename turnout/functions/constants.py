"""Helpers for using nested Python values as Spark literals."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import ArrayType


def array_literal(values: list, data_type: str | ArrayType) -> Column:
    """Build an array literal from a list of numbers, strings, lists or dicts.

    Sends the values to the JVM in one call, whereas `lit` would make one call per element.
    """
    return from_json(lit(json.dumps(values)), data_type, {"mode": "FAILFAST"})


def is_in_integers(expression: str, values: Collection[int]) -> Column:
    """Build an integer IN predicate on a SQL expression that supports predicate pushdown."""
    return expr(
        f"{expression} IN ({', '.join(map(str, values))})" if values else "false"
    )
