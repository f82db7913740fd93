"""Data skew detection: find hot keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.turnout.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# A key with less than 1 / _SHARES of the rows cannot cause skew on any cluster.
_SHARES = 100_000


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit and the number of `tasks` each needs.

    The limit scales with the total row count, so there are always fewer than `_SHARES` hot keys and
    the result can be broadcast.
    """
    threshold = int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    candidates = materialize(rows.groupBy(*keys).count().filter(f"count > {threshold}"))
    row_limit = max(
        threshold, (candidates.agg(F.sum("count")).first()[0] or 0) / _SHARES
    )
    return candidates.selectExpr(
        *keys, f"int(ceil(count / {row_limit}D)) AS tasks"
    ).filter("tasks > 1")
