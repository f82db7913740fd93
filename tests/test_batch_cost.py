"""Tests that a small incremental batch scans few historical rows, based on Spark scan metrics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

import pytest

from tests import samples
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from turnout.catalog import all_jobs
from turnout.plans.loads import sql as loads_sql
from turnout.sources import stored
from turnout.sources.tables import create_literal_df
from turnout.streaming import sql as streaming_sql

HISTORY_ROWS = 12_000


def make_event_time(row_index: int) -> datetime:
    """Return a row's event time, spaced so that the history spans almost three years."""
    return datetime(2015, 1, 1) + timedelta(hours=2 * row_index)


def make_incident_factory(make_row: Callable[..., dict]) -> Callable[..., dict]:
    return lambda n, **more: make_row(
        alarm=make_event_time(n), incident_id=3000 * n, **more
    )


def reading(n: int, **more) -> dict:
    return samples.reading(make_event_time(n), **more)


SOURCES = {
    "stream_incident_dedup": ("sf_incidents", make_incident_factory(samples.sf)),
    "stream_fire_box_episodes": ("nyc_incidents", make_incident_factory(samples.nyc)),
    "stream_traffic_totals": ("traffic_counts", reading),
    "incident_upsert_latest": ("nyc_incidents", make_incident_factory(samples.nyc)),
    "zip_summary_incremental": ("sf_incidents", make_incident_factory(samples.sf)),
}


def count_parquet_rows_read(spark, action: Callable[[], object]) -> int:
    """Run an action and sum the output row counts of the Parquet scans in its queries."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId() + 1

    spark.range(1).collect()
    first_execution_id = get_next_execution_id()
    action()
    row_counts = {}
    for execution_id in range(first_execution_id, get_next_execution_id()):
        metric_values = status_store.executionMetrics(execution_id).mkString("|")
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                for metric in as_java(node.metrics()):
                    _, found, rest = f"|{metric_values}".partition(
                        f"|{metric.accumulatorId()} -> "
                    )
                    if found and metric.name() == "number of output rows":
                        row_counts[execution_id, metric.accumulatorId()] = rest.split(
                            "|"
                        )[0].replace(",", "")
    return sum(map(int, row_counts.values()))


@pytest.mark.parametrize("name", SOURCES)
def test_small_batch_with_late_and_undated_rows_avoids_full_scan(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(stored, "SNAPSHOT_EVERY", 2)
    table, make_row = SOURCES[name]
    for source_table in samples.LAYOUTS:
        samples.write_file(
            tmp_path / f"{source_table}.parquet" / "empty.parquet", source_table, []
        )

    def run_job():
        return all_jobs()[name](spark, str(tmp_path), str(tmp_path / "out"))

    def ingest_and_count_rows_read(file_name: str, rows: list[dict]) -> int:
        samples.write_file(
            tmp_path / f"{table}.parquet" / f"{file_name}.parquet", table, rows
        )
        return count_parquet_rows_read(spark, run_job)

    history = [
        make_row(n) if n % 20 else make_row(n, alarm_text="n/a")
        for n in range(HISTORY_ROWS)
    ]
    assert ingest_and_count_rows_read("history", history) < 2.1 * HISTORY_ROWS
    # The first small batch triggers a snapshot of its partitions, which the second batch reads.
    for batch_id in (1, 2):
        batch = [
            make_row(HISTORY_ROWS + batch_id),
            make_row(batch_id, volume=99),
            make_row(40, alarm_text="n/a"),
        ]
        assert (
            0
            < ingest_and_count_rows_read(f"batch {batch_id}", batch)
            < HISTORY_ROWS / (2 if batch_id == 1 else 5)
        )
        assert list((tmp_path / "out").glob("*/snapshots/batch=*/part=*"))
    statement = getattr(streaming_sql, name.upper(), None) or getattr(
        loads_sql, name.upper()
    )
    assert_same_rows(run_job(), run_sql(statement, str(tmp_path)))


def test_compacts_only_frequently_updated_partitions(spark, tmp_path):
    schema = "day int, value int"
    table = stored.KeyedTable(
        spark, str(tmp_path), schema, ["day"], zone="day", snapshot_every=3
    )
    table.upsert(
        create_literal_df(spark, [(-100, 0), (0, 0), (1, 0), (100, 0)], schema), 0
    )
    for batch_id in (1, 2, 3):
        table.upsert(create_literal_df(spark, [(0, batch_id)], schema), batch_id)
    assert [snapshot_dir[:2] for snapshot_dir in table.snapshots.folders()] == [(2, 0)]
    assert collect_sorted_rows(table.read()) == [(-100, 0), (0, 3), (1, 0), (100, 0)]
    assert collect_sorted_rows(table.read(before=2)) == [
        (-100, 0),
        (0, 1),
        (1, 0),
        (100, 0),
    ]
