"""Test that rerunning a job overwrites only its own output."""

from __future__ import annotations

import pytest

from turnout.plans.loads.conformed import replace_partitions
from turnout.sources.csv_files import write_csv
from turnout.sources.tables import write_table

WRITERS = {
    "csv": lambda df, output_dir: write_csv(df, output_dir, "incidents"),
    "table": lambda df, output_dir: write_table(df, output_dir, "incidents"),
    "partitions": replace_partitions,
}


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_does_not_overwrite_unmanaged_files(spark, tmp_path, write):
    unmanaged_file = tmp_path / "incidents" / "city=sf" / "year=2020" / "part-00000.csv"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("someone's work")
    df = spark.range(1).selectExpr("id", "'sf' AS city", "2020 AS year")
    for _ in range(2):
        with pytest.raises(FileExistsError, match="incidents"):
            write(df, str(tmp_path))
    assert unmanaged_file.read_text() == "someone's work"


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "_outputs"])
def test_rejects_path_traversal_and_reserved_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain name"):
        write_table(spark.range(1), str(tmp_path / "inner" / "out"), name)


def test_rerun_overwrites_failed_and_completed_writes(spark, tmp_path):
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('interrupted'), id) AS id"
    )
    with pytest.raises(Exception, match="interrupted"):
        write_table(failing_df, str(tmp_path), "numbers")
    for count in (3, 2):
        assert (
            write_table(spark.range(count), str(tmp_path), "numbers").count() == count
        )
