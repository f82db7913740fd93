"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many virtual nodes on a ring of 64-bit hashes. Rows are assigned in ring order to
the next node clockwise whose shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018).

All rows between two adjacent nodes share a probe sequence, so overflow can be computed from one
row count per arc. The number of counts depends on the ring size, not on the data size. The rows
themselves are counted, ranked and assigned using only DataFrame functions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, xxhash64

from turnout.functions.constants import array_literal
from turnout.llm.columns import pack_rows, unpack_rows
from turnout.llm.offsets import count_at_most, compute_offsets


class RingSegment(NamedTuple):
    """A contiguous range of rows on the ring that is assigned to one shard."""

    first_rank: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring of `shards` shards with `virtual_nodes` nodes each.

    Shard capacity is `1 + slack` times the mean load, rounded up. With zero slack, loads differ by
    at most one row. With more slack, fewer rows overflow and fewer move when the ring changes.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                f"A ring needs shards, points and a slack of 0 or more: {self}"
            )

    def points(self) -> list[tuple[int, int]]:
        """Return each node's (position, shard), sorted. Adding a shard moves no existing nodes."""

        def hash_node(shard: int, node: int) -> int:
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            return int.from_bytes(digest, "big", signed=True)

        nodes = range(self.virtual_nodes)
        return sorted(
            (hash_node(shard, n), shard) for shard in range(self.shards) for n in nodes
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return the capacity of each shard for a total of `num_rows` rows."""
        if self.slack:
            return [math.ceil(num_rows * (1 + self.slack) / self.shards)] * self.shards
        return [
            (num_rows + self.shards - 1 - shard) // self.shards
            for shard in range(self.shards)
        ]

    def runs(self, arc_counts: Mapping[int, int]) -> list[RingSegment]:
        """Assign row ranges to shards, given the row count of the arc ending at each node."""
        node_shards = [shard for _, shard in self.points()]
        capacities = self.capacities(sum(arc_counts.values()))
        loads = [0] * self.shards
        segments, rank = [], 0
        for node, remaining in sorted(arc_counts.items()):
            while remaining:
                shard = node_shards[node % len(node_shards)]
                if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                    segments.append(RingSegment(rank, shard, loads[shard]))
                    loads[shard] += num_assigned
                    rank += num_assigned
                    remaining -= num_assigned
                node += 1
        return segments


def assign_shards(
    df: DataFrame, ring: HashRing, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive zero-based row index within the shard.

    A row's ring position is the hash of its `keys`, which may be null. Rows with equal keys are
    adjacent, in unspecified order. They overflow like any other rows, so the load bound always
    holds, and a hot key is split across tasks. Load is measured in rows, regardless of text size.
    Existing columns with the output names are overwritten. Empty input gives an empty result.

    Requires three preliminary scans of the key columns and one shuffle of the full rows.
    """
    packed_df = pack_rows(df, line=lit(0), draw=xxhash64(*keys), size=lit(1))
    arc = count_at_most([position for position, _ in ring.points()], col("draw"))
    segments = ring.runs(dict(packed_df.groupBy(arc.alias("arc")).count().collect()))

    packed_df, cell_offsets_df = compute_offsets(packed_df)
    rank = col("cell_start") + col("offset_in_cell")
    assigned_df = (
        packed_df.join(cell_offsets_df, "cell")
        .withColumn(
            "run", count_at_most([seg.first_rank for seg in segments], rank) - 1
        )
        .withColumn(
            "shard",
            get(_bigint_array([seg.shard for seg in segments]), "run").cast("int"),
        )
        .withColumn(
            "lead",
            get(
                _bigint_array([seg.first_rank - seg.first_slot for seg in segments]),
                "run",
            ),
        )
        .withColumn("slot", rank - col("lead"))
    )
    return unpack_rows(assigned_df, ["shard", "slot"])


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as `shard=S/part=P`, sorted by slot."""
    parts_df = assigned_df.withColumn("part", expr(f"slot div {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _bigint_array(values: Sequence[int]) -> Column:
    return array_literal(values, "array<bigint>")
