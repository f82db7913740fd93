"""Cumulative row offsets in hash order, computed without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from turnout.functions.constants import array_literal
from turnout.operators.skew import find_hot_keys
from turnout.workspace import materialize

_CELLS_PER_PARTITION = 4


def compute_offsets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the exclusive prefix sum of `size` per `line`, ordered by the 64-bit hash `draw`.

    Each `line` group is bucketed into cells by the leading bits of the hash, so a skewed group is
    spread across all partitions. Returns the rows with their `cell` and `offset_in_cell`, and a
    table of cells with `line`, `cell_start` and `cell_size`. Joining the two on `cell` does not
    reshuffle the rows, and the sum of both offsets is independent of the number of cells. A null
    `line` forms its own group. Rows with equal hashes are adjacent.
    """
    df = _with_hash_range(df)
    cell = struct("line", "stretch")

    group_window = Window.partitionBy("line").orderBy("stretch")
    cells = (
        df.groupBy("line", "stretch")
        .agg(F.sum("size").alias("cell_size"))
        .withColumn(
            "cell_start", F.sum("cell_size").over(group_window) - col("cell_size")
        )
        .select(cell.alias("cell"), "line", "cell_start", "cell_size")
    )
    cell_window = Window.partitionBy("cell").orderBy("draw", "size")
    bucketed = df.withColumn("cell", cell).drop("line", "stretch")
    offset = F.sum("size").over(
        cell_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    return bucketed.withColumn("offset_in_cell", offset), materialize(cells)


def count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements <= `value` in an ascending list of 64-bit integers, using binary search."""
    values_array = array_literal(sorted_values, "array<bigint>")
    steps = [2**bit for bit in range(len(sorted_values).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(values_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)


def _with_hash_range(df: DataFrame) -> DataFrame:
    """Add `stretch`, a range bucket that preserves hash order and is small enough for one task."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leading_bits = shiftright(
        "draw", 64 - (_CELLS_PER_PARTITION * num_partitions - 1).bit_length()
    )
    hot_keys = [row.draw for row in find_hot_keys(df, ["draw"]).collect()]
    if not hot_keys:
        return df.withColumn("stretch", leading_bits)
    # Salt hot hashes with the source partition id, and materialize to keep the salt stable.
    range_index = count_at_most(
        sorted(key + delta for key in hot_keys for delta in (0, 1)), col("draw")
    )
    salt = when(range_index % 2 == 1, spark_partition_id())
    return materialize(
        df.withColumn("stretch", struct(leading_bits, range_index, salt))
    )
