"""Read and write CSV files with headers and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from turnout.sources.folders import reserve_output_path, require_path
from turnout.sources.layouts import Layout, MissingColumnsError
from turnout.workspace import materialize

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Session config keys with this prefix become reader options for every CSV source in every job.
OPTION_PREFIX = "spark.turnout.csv."

# By default Spark reads a quoted empty string ("") as null. Setting nullValue to a sentinel that
# never occurs means only unquoted empty fields are read as null.
_READER_DEFAULTS = {**_DIALECT, "enforceSchema": "false", "nullValue": chr(0xFFFF)}

# Reader options for files whose quoted fields may contain line breaks. These are not splittable.
MULTI_LINE = {"multiLine": "true"}

# A multiline file is read by a single task, so cap the number of rows in each part file.
ROWS_PER_PART = 100_000


class MultilineRecordError(ValueError):
    """A CSV line ends inside a quoted field, so line-based parsing would drop or corrupt rows."""

    def __init__(self, path: str) -> None:
        super().__init__(
            f"A line of {path} ends inside a quoted field. Set the CSV option multiLine=true if"
            " fields hold line breaks, or multiLine=false to read line by line regardless."
        )


def read_csv(
    spark: SparkSession,
    path: str,
    dtypes: Mapping[str, str] | None = None,
    infer: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files.

    Columns are read as strings, preserving leading zeros in ZIP codes, unless `infer` enables
    schema inference, which costs an extra pass. `dtypes` selects columns by header and casts them;
    invalid values become null. Mismatched headers fail the job instead of misaligning columns.

    Large files are split on line boundaries. Unless `multiLine` is set explicitly, a validation
    pass runs first and raises `MultilineRecordError` if a line ends inside a quoted field.
    """
    session_options = {
        name.removeprefix(OPTION_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(OPTION_PREFIX)
    }
    merged = {
        **_READER_DEFAULTS,
        "inferSchema": infer,
        **session_options,
        **(options or {}),
    }
    reader_options = {name.lower(): value for name, value in merged.items()}
    if "multiline" not in reader_options:
        _reject_multiline_records(spark, path, reader_options)
    df = spark.read.options(**reader_options).csv(path)
    if dtypes is None:
        return df
    missing = [header for header in dtypes if header not in df.columns]
    if missing:
        raise MissingColumnsError(path, missing, df.columns)
    casts = (
        f"try_cast(`{header}` AS {dtype}) AS `{header}`"
        for header, dtype in dtypes.items()
    )
    return df.selectExpr(*casts)


def _reject_multiline_records(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> None:
    quoting_chars = options.get("quote", '"'), options["escape"] or '"'
    if not quoting_chars[0]:
        return
    separator = options.get("sep", options.get("delimiter", ",")).replace(r"\t", "\t")
    quote, escape, separator = (
        rf"\Q{token}\E" for token in (*quoting_chars, separator)
    )
    unclosed_field = (
        f"{quote}(?:[^{quote}{escape}]++|{escape}[{quote}{escape}]|[^{quote}])*+"
    )
    complete_field = f"(?:{unclosed_field}{quote}|(?!{quote}))(?>.*?{separator})"
    has_unclosed_quote = col("value").rlike(
        rf"(?s)^(?:{complete_field})*+{unclosed_field}\z"
    )
    lines = spark.read.options(**options).text(path)
    unclosed_lines = lines.filter(
        col("value").contains(quoting_chars[0]) & has_unclosed_quote
    )
    if first_path := unclosed_lines.agg(F.min("_metadata.file_path")).first()[0]:
        raise MultilineRecordError(first_path)


def write_csv(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write CSV part files to `output_dir/name`, with nulls as empty fields, and return the path.

    Each file has a header and at most `ROWS_PER_PART` rows, or `spark.sql.files.maxRecordsPerFile`
    if that is positive, so the output can be read in parallel even if fields contain line breaks.

    Overwrites a previous job output of the same name. Raises `FileExistsError` if the path exists
    but was not written by a job.
    """
    path = reserve_output_path(df.sparkSession, output_dir, name)
    max_records = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    writer = df.write.options(**_DIALECT, partitionOverwriteMode="static")
    writer = writer.option(
        "maxRecordsPerFile", max_records if max_records > 0 else ROWS_PER_PART
    )
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")
    return path


def publish_csv(
    report: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a report with `write_csv` and return the rows that were written.

    The report is materialized first, so a failure on bad data leaves the previous output intact.
    """
    report = materialize(report)
    write_csv(report, output_dir, name, partition_by)
    return report


def write_summary(summary: DataFrame, output_dir: str, layout: Layout) -> str:
    """Write a ZIP summary with city-specific headers and return its path."""
    return write_csv(layout.with_headers(summary), output_dir, layout.name)


def read_summary(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a saved ZIP summary, resolving columns by header and treating empty fields as null."""
    require_path(spark, path)
    df = read_csv(spark, path, options=MULTI_LINE)
    return layout.conform(df, needed=layout.columns, origin=path)
