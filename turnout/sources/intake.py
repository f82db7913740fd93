"""Ingest each source file exactly once, regardless of its row timestamps or arrival time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from turnout.functions.constants import is_in_integers
from turnout.sources.stored import BatchTable
from turnout.sources.tables import spread
from turnout.workspace import cached, materialize

BATCHES = 3

# An overwritten file gets a new ID. Spark evaluates filters on this ID before opening the file.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

_LOAD_SECOND = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', loaded_at)"


class IngestionLedger:
    """A ledger of the source files that a job has ingested.

    Before applying any batch, a run records all new files atomically under the ID of the last
    batch they will produce. An interrupted run can therefore rebuild the same batches on restart.
    """

    def __init__(self, spark: SparkSession, ledger_path: str) -> None:
        schema = "file_id bigint, path string, first_second bigint, last_second bigint"
        self.ledger = BatchTable(spark, ledger_path, schema)

    def pending_batches(
        self,
        source_path: str,
        scan: Callable[[], DataFrame],
        parse: Callable[[DataFrame], DataFrame],
        applied_ids: Sequence[int],
        num_batches: int = BATCHES,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield `(batch_id, df)` for batches after `applied_ids`, plus `num_batches` for new files.

        `scan` reads `source_path`. It is called after the listing, so it misses no listed file, and
        each file is read once. `parse` receives the rows with their `file_id` and must preserve
        `loaded_at`, which orders the batches within a run.
        """

        def read_files(files: DataFrame) -> DataFrame:
            is_listed = is_in_integers(
                _FILE_ID, [row.file_id for row in files.select("file_id").collect()]
            )
            return parse(
                spread(scan().filter(is_listed).withColumn("file_id", expr(_FILE_ID)))
            )

        last_applied = max(applied_ids, default=-1)
        prev_id, last_id = [-1, -1, *self.ledger.batch_ids()][-2:]
        if last_applied < last_id:
            files = self.ledger.read_batches([last_id])
            with cached(read_files(files)) as df:
                bounds = files.select("first_second", "last_second").first()
                yield from _split_by_load_time(df, bounds, prev_id, last_id)[
                    last_applied - prev_id :
                ]

        listing = self.ledger.spark.read.load(
            source_path, "binaryFile", recursiveFileLookup=True
        )
        listing = listing.selectExpr(f"{_FILE_ID} AS file_id", "path")
        files = materialize(listing.join(self.ledger.read(), "file_id", "left_anti"))
        if not files.isEmpty():
            with cached(read_files(files)) as df:
                load_second = expr(_LOAD_SECOND)
                bounds = (
                    df.agg(F.min(load_second), F.max(load_second)).fillna(0).first()
                )
                bound_exprs = (
                    f"{bounds[0]}L AS first_second",
                    f"{bounds[1]}L AS last_second",
                )
                self.ledger.append(
                    files.selectExpr("*", *bound_exprs), last_id + num_batches
                )
                yield from _split_by_load_time(
                    df, bounds, last_id, last_id + num_batches
                )

    def latest_files(self) -> DataFrame:
        """Return the most recently ingested `file_id` for each path."""
        by_path = self.ledger.read_batches(self.ledger.batch_ids()).groupBy("path")
        return by_path.agg(max_by("file_id", "batch").alias("file_id")).drop("path")


def _split_by_load_time(
    df: DataFrame, bounds: Sequence[int], prev_id: int, last_id: int
) -> list[tuple[int, DataFrame]]:
    """Split rows into batches by equal-width load time buckets. Null load times go in the first."""
    bucket = f"nvl(width_bucket({_LOAD_SECOND}, {bounds[0]}, {bounds[1] + 1}, {last_id - prev_id}), 1)"
    return [
        (n, df.filter(f"{bucket} = {n - prev_id}"))
        for n in range(prev_id + 1, last_id + 1)
    ]
