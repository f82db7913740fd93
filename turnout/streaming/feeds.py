"""Read source tables as streams and write their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from turnout.sources.layouts import Layout
from turnout.sources.stored import KeyedTable

_MIN_STATE_PARTITIONS = 16


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limits and trigger interval for a streaming job.

    Batches are limited by `files_per_batch` if set, otherwise by `bytes_per_batch`. With an
    `interval` such as "1 minute", the job polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int = 2**40
    interval: str | None = None


def build_file_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    """Build a file stream reader that, unlike Spark's default, does not skip old files."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        return reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.option("maxBytesPerTrigger", trigger_config.bytes_per_batch)


def stream_table(
    spark: SparkSession, data_dir: str, layout: Layout, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a Parquet table in `data_dir` as a stream with the library's canonical column names."""
    # Spark only streams directories and globs; a glob lets the table also be a single file.
    pattern = f"{data_dir}/{{{layout.name}.parquet}}"
    schema = spark.read.parquet(f"{data_dir}/{layout.name}.parquet").schema
    return layout.conform(
        build_file_stream_reader(spark, trigger_config).schema(schema).parquet(pattern)
    )


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_config: TriggerConfig,
    aggregated: bool = False,
) -> None:
    """Run the stream, calling `process_batch` on each micro-batch.

    `process_batch` must be idempotent because the last batch may be replayed. If `aggregated` is
    set, the query runs in update mode and each batch contains only the groups that changed.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update" if aggregated else "append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    with _limit_state_partitions(stream.sparkSession) if aggregated else nullcontext():
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Cap the number of shuffle partitions for streams started within this context.

    Each shuffle partition has a state store that commits files on every batch, and Spark never
    coalesces them. For small state, that overhead would dominate at batch-job partition counts.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(conf_key)
    max_partitions = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    spark.conf.set(conf_key, min(int(original_partitions), max_partitions))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_partitions)


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    keys: list[str],
    folder: str,
    name: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Upsert a streaming aggregate into the table `folder/name` and return its contents.

    Running aggregates are kept in Spark's state store; each batch writes only the changed groups.
    """
    table = KeyedTable(
        aggregate_df.sparkSession, f"{folder}/{name}", aggregate_df.schema.toDDL(), keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batch_ids():
            # The state store only advances if the replayed batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    run_stream(
        aggregate_df,
        process_batch,
        f"{folder}/{name}_checkpoint",
        trigger_config,
        aggregated=True,
    )
    return table.read()
