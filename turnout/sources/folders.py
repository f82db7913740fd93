"""Path utilities built on the Hadoop FileSystem API, for local disks, HDFS and object stores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

# Subdirectory of an output directory with one marker file per output. Spark's readers skip it.
_OUTPUT_REGISTRY_DIR = "_outputs"


def require_path(spark: SparkSession, pattern: str) -> str:
    """Return the full URI of the first matching path, or raise `FileNotFoundError`."""
    matches = list_matching_paths(spark, pattern)
    if not matches:
        raise FileNotFoundError(f"Nothing found at {pattern}")
    return matches[0]


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a path or glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def list_empty_files(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's zero-byte files, which Spark's readers skip."""
    entries = _glob_statuses(spark, f"{directory}/[^._]*")
    return [
        entry.getPath().getName()
        for entry in entries
        if not entry.getLen() and entry.isFile()
    ]


def reserve_output_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Reserve and return `base_dir/name`, ensuring a write there overwrites no unrelated files.

    A marker is created before the first write, so a rerun can overwrite the output even if that
    write was interrupted. An existing path with no marker raises `FileExistsError` and is left
    untouched.
    """
    if name in ("", ".", "..", _OUTPUT_REGISTRY_DIR) or "/" in name:
        raise ValueError(f"An output needs the plain name of a subfolder, not {name!r}")
    location = f"{base_dir}/{name}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    output = hadoop_path(location)
    marker = hadoop_path(f"{base_dir}/{_OUTPUT_REGISTRY_DIR}/{name}")
    fs = output.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(marker):
        if fs.exists(output):
            raise FileExistsError(
                f"{location} was not written by a job; name another folder"
            )
        fs.create(marker).close()
    return location


def _glob_statuses(spark: SparkSession, pattern: str) -> Iterable:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()
