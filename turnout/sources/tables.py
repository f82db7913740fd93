"""Read and write source tables (Parquet or CSV) using the library's canonical column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from turnout.functions.constants import array_literal
from turnout.sources.csv_files import read_csv
from turnout.sources.folders import (
    reserve_output_path,
    list_matching_paths,
    require_path,
)
from turnout.sources.layouts import Layout


def table_location(spark: SparkSession, data_dir: str, layout: Layout) -> str:
    """Return a table's path in `data_dir`, preferring `<name>.parquet` over `<name>.csv`."""
    for extension in ("parquet", "csv"):
        location = f"{data_dir}/{layout.name}.{extension}"
        if list_matching_paths(spark, location):
            return location
    raise FileNotFoundError(
        f"{data_dir} holds neither {layout.name}.parquet nor {layout.name}.csv"
    )


def read_parquet_or_csv(
    spark: SparkSession, location: str, csv_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a file or folder as Parquet if it ends in `.parquet`, otherwise as CSV with a header."""
    require_path(spark, location)
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location)
    return read_csv(spark, location, options=csv_options)


def read_source(
    spark: SparkSession,
    location: str,
    layout: Layout,
    needed: Iterable[str] = (),
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a source and map its columns to `layout` by name. Fails if a `needed` one is missing."""
    return layout.conform(
        read_parquet_or_csv(spark, location, csv_options), needed, origin=location
    )


def read_table(
    spark: SparkSession, data_dir: str, layout: Layout, needed: Iterable[str] = ()
) -> DataFrame:
    """Read the table described by `layout` from `data_dir`."""
    return read_source(spark, table_location(spark, data_dir, layout), layout, needed)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it would otherwise use fewer than half of them.

    Useful before parsing small or unsplittable files. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.select().rdd.getNumPartitions() * 2 >= parallelism:
        return df
    return df.repartition(parallelism)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as the Parquet table `folder/name` and return a DataFrame that reads it back.

    Overwrites a previous output of the same name. Raises `FileExistsError` if the path contains
    files that this library did not write.
    """
    path = reserve_output_path(df.sparkSession, folder, name)
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a station list, from Python numbers, strings and booleans.

    The rows are embedded in the query plan as literals. Unlike `createDataFrame`, this starts no
    Python workers and lets the optimizer see that the table is small.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(records, ArrayType(struct_type)))
    )
