"""Running totals, ranks and lag/lead over groups that may be too large for one task.

A window function sorts each group in a single task. To avoid that, each group is split into
consecutive blocks. One window runs within each block, and a second runs over one summary row per
block and is joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, max_by, min_by

from turnout.operators.joins import join_null_safe
from turnout.workspace import materialize


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by `keys`, ordered by `order` and optionally split into blocks.

    `block` must be non-decreasing in `order`. Omit it to use a plain window for groups known to be
    small. With `block` set, the input is read twice. Spark reuses the shuffle of a plain `tally`
    across both reads; for other expensive inputs, set `checkpoint`.
    """

    keys: Sequence[str]
    order: str
    block: Column | None = None
    checkpoint: bool = False

    def running_total(self, df: DataFrame, column: str) -> DataFrame:
        """Add `running`, the inclusive cumulative sum of `column`, and the group's `total`."""
        running = F.sum(column).over(self._inside_block())
        group_window = Window.partitionBy(*self.keys)
        if self.block is None:
            return df.withColumns(
                {"running": running, "total": F.sum(column).over(group_window)}
            )
        totals = {
            "_earlier": self._earlier_sum(),
            "total": F.sum("_summary").over(group_window),
        }
        df = self._with_carried(df, F.sum(column), totals)
        return df.withColumn("running", running + col("_earlier")).drop(
            "_block", "_earlier"
        )

    def rank(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add each row's rank in its group: 1 plus the number of rows sorting strictly earlier."""
        rank = F.rank().over(self._inside_block())
        if self.block is not None:
            df = self._with_carried(df, count("*"), {"_earlier": self._earlier_sum()})
            rank = (rank + col("_earlier")).cast("int")
        return df.withColumn(output_column, rank).drop("_block", "_earlier")

    def previous(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the lag of `column`, which must be non-null. A group's first row gets null."""
        return self._neighbour(df, column, output_column, 1, max_by(column, self.order))

    def following(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the lead of `column`, which must be non-null. A group's last row gets null."""
        return self._neighbour(
            df, column, output_column, -1, min_by(column, self.order)
        )

    def _neighbour(
        self,
        df: DataFrame,
        column: str,
        output_column: str,
        offset: int,
        boundary_agg: Column,
    ) -> DataFrame:
        adjacent_value = lag(column, offset).over(self._inside_block())
        if self.block is not None:
            boundary_value = lag("_summary", offset).over(self._across_blocks())
            df = self._with_carried(df, boundary_agg, {"_edge": boundary_value})
            adjacent_value = coalesce(adjacent_value, "_edge")
        return df.withColumn(output_column, adjacent_value).drop("_block", "_edge")

    def _inside_block(self) -> WindowSpec:
        block_keys = [] if self.block is None else ["_block"]
        return Window.partitionBy(*self.keys, *block_keys).orderBy(self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")

    def _earlier_sum(self) -> Column:
        return F.sum("_summary").over(self._across_blocks()) - col("_summary")

    def _with_carried(
        self, df: DataFrame, summary: Column, cross_block_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add `_block` and `cross_block_columns`, which are computed from per-block summaries."""
        df = (materialize(df) if self.checkpoint else df).withColumn(
            "_block", self.block
        )
        blocks = df.groupBy(*self.keys, "_block").agg(summary.alias("_summary"))
        blocks = blocks.withColumns(cross_block_columns).drop("_summary")
        return join_null_safe(df, blocks, [*self.keys, "_block"])
