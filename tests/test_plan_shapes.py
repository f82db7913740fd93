"""Test properties of the executed plans that affect job scalability."""

from __future__ import annotations

import re

import pytest

from turnout.catalog import all_jobs
from turnout.sources.stored import KeyedTable
from turnout.sources.tables import create_literal_df


def get_executed_plan(
    spark, data_dir: str, name: str, capsys, mode: str = "simple"
) -> str:
    result_df = all_jobs()[name](spark, data_dir)
    result_df.collect()
    result_df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("zip_response_percentiles", 2),
        ("response_histogram", 2),
        ("concurrent_load_response", 1),
        ("incident_traffic_at_alarm", 1),
        ("daily_rolling_response", 1),
        ("traffic_counter_gaps", 1),
    ],
)
def test_scans_sources_once_and_avoids_costly_operators(
    spark, awkward_dir, capsys, name, tables
):
    plan = get_executed_plan(spark, awkward_dir, name, capsys).split(
        "== Initial Plan =="
    )[0]
    assert plan.count("FileScan") == tables
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan
    )


def test_cleaning_pushes_down_filters_and_prunes_columns(spark, awkward_dir, capsys):
    plan = get_executed_plan(
        spark, awkward_dir, "borough_incidents_clean", capsys, "formatted"
    )
    assert "In(borough_desc" in re.search("PushedFilters: .*", plan)[0]
    assert not re.search("ReadSchema: .*(remarks|zip_code)", plan)


def test_filters_do_not_reparse_timestamps(spark, awkward_dir, capsys):
    plan = get_executed_plan(spark, awkward_dir, "sf_incidents_trimmed", capsys)
    assert not re.search(r"Filter .*(_text|_dttm)", plan)


def test_keyed_table_reads_only_files_for_requested_days(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), "day date", ["day"], zone="unix_date(day)")
    for batch_id, day in enumerate(["0001-01-01", "2020-01-02"]):
        table.upsert(create_literal_df(spark, [(day,)], "day date"), batch_id)
    result_df = table.read(
        matching=create_literal_df(spark, [("0001-01-01",)], "day date")
    )
    result_df.explain("formatted")
    assert "EqualTo(zone,-719162)" in capsys.readouterr().out
    assert result_df.count() == len(result_df.inputFiles()) == 1


def test_jobs_leave_nothing_cached(spark, awkward_dir):
    all_jobs()["cleaning_rule_comparison"](spark, awkward_dir).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
