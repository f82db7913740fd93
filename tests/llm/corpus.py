"""Helpers for building small test tables. All words, languages and toxic terms are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo ni pel do".split(),
    "bb": "sch un ge ach ör ti ka ben ze lo".split(),
    "cc": "да ни ко ру ст ле мо ва щи за".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS\n",
    "12345 !!! 678",
    "a\x00b \x1c c\xa0d e \x85 f",
    "İstanbul ǅ ß 漢字 🚒 é ▁mark",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "la " * 40,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "label",
    "draw",
    "line",
    "cell",
    "run",
    "count",
    "node",
    "text_hash",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate `n_words` random words, grouped into sentences."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    ).coalesce(3)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def labels(spark: SparkSession, column: str, values: Sequence[int | None]) -> DataFrame:
    """Create a labels DataFrame with sequential ids starting at 0."""
    return table(spark, list(enumerate(values)), f"doc_id long, {column} int")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns` as maps, which can't be hashed or compared."""
    return df.withColumns(
        {
            name: expr("map('mine', 1)")
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        }
    )


def conflicting_columns_preserved(rows: Sequence) -> bool:
    return all(row[name] == {"mine": 1} for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_by_id(df: DataFrame) -> list:
    return df.orderBy("doc_id").collect()


def run_sql(statement: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB statement against one table in `data_dir` and return an Arrow table."""
    path = Path(data_dir, f"{table_name}.parquet")
    with duckdb.connect() as connection:
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
