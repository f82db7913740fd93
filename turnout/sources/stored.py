"""Parquet tables that are written incrementally, one batch at a time.

Each batch is a `batch=<id>` directory, committed once Spark writes its `_SUCCESS` marker. A job
that fails mid-batch therefore leaves the last committed state readable, and replaying a batch
after a restart is idempotent. Write cost scales with batch size rather than table size. Each
table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, shiftright, xxhash64

from turnout.functions.constants import is_in_integers
from turnout.operators.joins import LookupTable
from turnout.operators.summaries import get_max_row_per_key
from turnout.sources.folders import list_matching_paths
from turnout.sources.tables import create_literal_df

SNAPSHOT_EVERY = 32

# A partition holds 2 ** 5 zones: about a month, if zones are days.
_ZONE_BITS = 5


class BatchFolder(NamedTuple):
    """The directory for one partition of a batch. Unpartitioned tables have only part 0."""

    batch: int
    part: int
    path: str


class Partition(NamedTuple):
    """The directories of a partition's latest snapshot, if any, and of subsequent changes."""

    snapshot: list[BatchFolder]
    changes: list[BatchFolder]


def key_range_partition_expr(key: str) -> str:
    """Return a zone expression that buckets integer keys into ranges of 65,536, modulo 16,384."""
    return f"pmod(shiftright({key}, 16), 16384)"


class BatchTable:
    """An append-only table. The caller assigns batch IDs in increasing order.

    `zone` is an integer SQL expression of bounded cardinality, such as a day number. If set, each
    batch is partitioned by zone range and sorted by zone to enable data skipping.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, zone: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.zone = zone

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        markers = list_matching_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if batch_id in self.batch_ids():
            return
        writer = rows.write
        if self.zone:
            zone = expr(self.zone).cast("int")
            zoned_df = rows.withColumns(
                {"zone": zone, "part": shiftright(zone, _ZONE_BITS)}
            )
            sorted_df = zoned_df.hint("rebalance", "part").sortWithinPartitions(
                "part", "zone"
            )
            writer = sorted_df.write.partitionBy("part")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")

    def folders(self, before: int | None = None) -> list[BatchFolder]:
        """List the directories of committed batches, optionally only for IDs below `before`."""
        ids = {
            batch_id
            for batch_id in self.batch_ids()
            if before is None or batch_id < before
        }
        if not self.zone:
            return [
                BatchFolder(batch_id, 0, f"{self.path}/batch={batch_id}")
                for batch_id in ids
            ]
        paths = (
            list_matching_paths(self.spark, f"{self.path}/batch=*/part=*")
            if ids
            else []
        )
        parsed = (
            BatchFolder(*map(int, re.findall(r"=(-?\d+)", path)[-2:]), path)
            for path in paths
        )
        return [folder for folder in parsed if folder.batch in ids]

    def read_folders(
        self, folders: Sequence[BatchFolder], zones: Collection[int] | None = None
    ) -> DataFrame:
        """Read `folders`, including the `batch` column and optionally filtering to `zones`."""
        schema = f"{self.schema}, batch bigint"
        if not folders:
            return create_literal_df(self.spark, [], schema).limit(0)
        reader = self.spark.read.schema(f"{schema}, zone int").option(
            "basePath", self.path
        )
        rows = reader.parquet(*(folder.path for folder in folders))
        return (
            rows if zones is None else rows.filter(is_in_integers("zone", zones))
        ).drop("zone", "part")

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the given committed batches, including the `batch` column."""
        return self.read_folders(
            [folder for folder in self.folders() if folder.batch in batch_ids]
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_folders(self.folders()).drop("batch")


class CompactedTable:
    """An append-only table that stores each partition as a snapshot plus subsequent changes.

    Once `snapshot_every` batches have written to a partition, only that partition is compacted
    into a new snapshot, which keeps reads fast. Files are never deleted here: cleaning up data
    older than a partition's snapshot is left to a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        zone: str | None = None,
        snapshot_every: int | None = None,
    ) -> None:
        self.zone = zone
        self.snapshot_every = snapshot_every or SNAPSHOT_EVERY
        self.changes = BatchTable(spark, f"{path}/changes", schema, zone)
        self.snapshots = BatchTable(spark, f"{path}/snapshots", schema, zone)

    def batch_ids(self) -> list[int]:
        """Return the IDs of all applied batches, oldest first."""
        return sorted({*self.snapshots.batch_ids(), *self.changes.batch_ids()})

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, then compact eligible partitions."""
        self.changes.append(rows, batch_id)
        if len(self.changes.batch_ids()) >= self.snapshot_every:
            self.take_snapshot(self.snapshot_every)

    def take_snapshot(self, min_changes: int = 1) -> None:
        """Compact each partition with at least `min_changes` batches since its last snapshot."""
        eligible = [
            part
            for part in self._partitions().values()
            if len(part.changes) >= min_changes
        ]
        if eligible:
            self.snapshots.append(self._whole(eligible), self.batch_ids()[-1])

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state just prior to batch `before`.

        `matching` holds distinct values of key columns and must include those used by the zone
        expression. Other partitions are pruned, and non-matching rows are filtered at the scan.
        """
        parts = self._partitions(before)
        if matching is None or not parts:
            return self._whole(parts.values())
        key_lookup, zones = LookupTable(matching), None
        if self.zone:
            zones = [
                zone
                for (zone,) in key_lookup.rows.selectExpr(self.zone)
                .distinct()
                .collect()
            ]
            parts = {
                n: parts[n]
                for n in parts.keys() & {zone >> _ZONE_BITS for zone in zones}
            }
        rows = self._scan(parts.values(), zones)
        return self._current(key_lookup.join_to(rows, matching.columns, "left_semi"))

    def _partitions(self, before: int | None = None) -> dict[int, Partition]:
        parts = {
            f.part: Partition([f], []) for f in sorted(self.snapshots.folders(before))
        }
        for folder in self.changes.folders(before):
            part = parts.setdefault(folder.part, Partition([], []))
            if all(folder.batch > snapshot.batch for snapshot in part.snapshot):
                part.changes.append(folder)
        return parts

    def _scan(
        self, parts: Collection[Partition], zones: Sequence[int] | None = None
    ) -> DataFrame:
        snapshot_df = self.snapshots.read_folders(
            [f for part in parts for f in part.snapshot], zones
        )
        changes_df = self.changes.read_folders(
            [f for part in parts for f in part.changes], zones
        )
        return snapshot_df.unionByName(changes_df)

    def _whole(self, parts: Collection[Partition]) -> DataFrame:
        return self._current(self._scan(parts))

    def _current(self, rows: DataFrame) -> DataFrame:
        return rows.drop("batch")


class KeyedTable(CompactedTable):
    """A table with one current row per key. The zone expression must depend only on the key.

    The current version of a key is the one with the highest values in the `precedence` columns.
    On a tie, or without `precedence`, the version from the latest batch is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        zone: str | None = None,
        snapshot_every: int | None = None,
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, deleted boolean", zone, snapshot_every
        )
        self.keys = list(keys)
        self.precedence = list(precedence)

    def upsert(
        self, rows: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Atomically upsert `rows` and delete the keys in `deleted`.

        Each key may appear at most once across both inputs.
        """
        if deleted is not None:
            tombstones = deleted.select(*self.keys, lit(True).alias("deleted"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self.append(rows, batch_id)

    def _whole(self, parts: Collection[Partition]) -> DataFrame:
        """Read the current rows of `parts`, skipping deduplication where possible.

        Single-directory partitions are not shuffled. Neither are unchanged snapshot rows, provided
        the changed keys fit in memory.
        """
        single_folder = [
            part for part in parts if len(part.snapshot + part.changes) == 1
        ]
        changes_only = [
            part for part in parts if not part.snapshot and len(part.changes) > 1
        ]
        snapshot_with_changes = [
            part for part in parts if part.snapshot and part.changes
        ]
        unique_df = self._scan(single_folder)
        to_dedupe_df = self._scan(changes_only)
        if snapshot_with_changes:
            key_hash = xxhash64(*self.keys).alias("key_hash")
            changes_df = self._scan(
                [Partition([], part.changes) for part in snapshot_with_changes]
            )
            changed_keys = LookupTable(changes_df.select(key_hash).distinct())
            rows = self._scan(snapshot_with_changes)
            if changed_keys.fits_in_memory:
                hashed_df = rows.select("*", key_hash)
                rows, unchanged_df = (
                    changed_keys.join_to(hashed_df, ["key_hash"], how).drop("key_hash")
                    for how in ("left_semi", "left_anti")
                )
                unique_df = unique_df.unionByName(unchanged_df)
            to_dedupe_df = to_dedupe_df.unionByName(rows)
        return _drop_tombstones(unique_df).unionByName(self._current(to_dedupe_df))

    def _current(self, rows: DataFrame) -> DataFrame:
        """Deduplicate to the current version of each key and drop tombstones."""
        ordered_columns = dict.fromkeys([*self.precedence, "batch", *rows.columns])
        order_by = [column for column in ordered_columns if column not in self.keys]
        return _drop_tombstones(
            get_max_row_per_key(rows, self.keys, order_by).select(*rows.columns)
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("deleted IS NULL").drop("deleted", "batch")
