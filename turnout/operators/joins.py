"""Null-safe joins and lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from turnout.operators.skew import find_hot_keys
from turnout.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.turnout.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    return _join(left, right, keys, how, "<=>")


class LookupTable:
    """A table with a flat schema and at most a few rows per key, for joining to a large fact table.

    It is materialized once and its size is estimated. Within the broadcast threshold, it is
    broadcast to avoid shuffling the fact table. Otherwise both sides are shuffled, with each hot
    key of the fact table salted across as many tasks as its row count requires.
    """

    def __init__(self, rows: DataFrame) -> None:
        limit = rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.rows = materialize(rows)
        self.fits_in_memory = _estimate_size_in_bytes(self.rows) <= int(limit)

    def join_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        condition: str = "true",
    ) -> DataFrame:
        """Join to `facts` on `keys` and an additional SQL `condition`. Null keys never match.

        `how` is `inner`, `left`, `left_semi` or `left_anti`, with `facts` on the left.
        """
        if self.fits_in_memory:
            return _join(facts, broadcast(self.rows), keys, how, "=", condition)

        hot_keys = broadcast(
            find_hot_keys(facts, keys).withColumnRenamed("tasks", "_tasks")
        )
        # Salting by partition ID spreads even exact duplicates and is stable across task retries.
        salted = join_null_safe(facts, hot_keys, keys, "left").selectExpr(
            "* EXCEPT (_tasks)", "spark_partition_id() % coalesce(_tasks, 1) AS _salt"
        )
        replicated = join_null_safe(self.rows, hot_keys, keys, "left").selectExpr(
            "* EXCEPT (_tasks)",
            "explode(sequence(0, coalesce(_tasks, 1) - 1)) AS _salt",
        )
        joined = _join(
            salted, replicated.hint("merge"), [*keys, "_salt"], how, "=", condition
        )
        return joined.drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join `facts` to a single-use `LookupTable`."""
    return LookupTable(lookup).join_to(facts, keys, how, condition)


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate the join hash table size: 8 bytes per column, plus string data and row overhead."""
    sizes = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_size = " + ".join([str(8 * len(rows.columns) + 48), *sizes])
    return rows.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    equality_op: str,
    condition: str = "true",
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in aliases.items()
    )
    on = expr(f"{key_condition} AND ({condition})")
    return left.join(right.withColumnsRenamed(aliases), on, how).drop(*aliases.values())
