"""Tests that batching and restarts do not change the output of incremental and streaming jobs."""

from __future__ import annotations

import os
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests import samples
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from turnout.catalog import all_jobs
from turnout.plans.inputs import read_city_incidents
from turnout.plans.loads import sql as loads_sql
from turnout.plans.loads.incremental import (
    IncrementalZipSummary,
    zip_summary_incremental,
)
from turnout.plans.loads.revisions import (
    get_versions_as_of,
    current_incidents,
    incident_upsert_latest,
    keyless_incidents,
    build_revision_history,
    upsert_loads,
)
from turnout.sources.layouts import NYC, SF
from turnout.sources.stored import BatchTable, KeyedTable
from turnout.sources.tables import create_literal_df
from turnout.streaming import sql as streaming_sql
from turnout.streaming.episodes import stream_fire_box_episodes
from turnout.streaming.feeds import TriggerConfig
from turnout.streaming.landing import LandingIngest, ingest_landing_folder

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@contextmanager
def stopped_at(table: str, write: int = 2, complete: bool = True):
    """Inject a failure after the given write to `table`, left uncommitted unless `complete`."""
    original_append = BatchTable.append
    written_batch_ids = []

    def append_then_fail(self, df, batch_id):
        original_append(self, df, batch_id)
        if table in Path(self.path).parts:
            written_batch_ids.append(batch_id)
            if len(written_batch_ids) == write:
                if not complete:
                    Path(self.path, f"batch={batch_id}", "_SUCCESS").unlink()
                raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="for the test"
    ):
        patch.setattr(BatchTable, "append", append_then_fail)
        yield


@pytest.fixture(scope="module")
def parted_dir(tmp_path_factory) -> str:
    """Return a data directory with each edge-case table split round-robin across three files."""
    data_dir = tmp_path_factory.mktemp("parted")
    for table, rows in samples.generate_edge_case_tables().items():
        for part in range(3):
            path = data_dir / f"{table}.parquet" / f"{part}.parquet"
            samples.write_file(path, table, rows[part::3])
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "table", "complete"),
    [
        ("stream_zip_response", "zip_response", True),
        ("stream_borough_windows", "borough_windows", False),
        ("stream_incident_traffic_join", "hourly_view", True),
        ("stream_incident_dedup", "distinct_records", True),
        ("stream_incident_dedup", "distinct_records", False),
        ("stream_slow_response_alerts", "slow_response_alerts", True),
        ("stream_traffic_totals", "traffic_readings", True),
        ("stream_fire_box_episodes", "episodes", True),
    ],
)
def test_stream_resumes_after_failure(
    spark, parted_dir, tmp_path, name, table, complete
):
    streaming_job = all_jobs()[name]
    with stopped_at(table, complete=complete):
        streaming_job(spark, parted_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    expected = run_sql(getattr(streaming_sql, name.upper()), parted_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        streaming_job(spark, parted_dir, str(tmp_path), ONE_FILE_PER_BATCH), expected
    )


def test_late_event_merges_two_stored_episodes(spark, tmp_path):
    def ingest_events(file_name: str, *events: tuple[int, datetime]) -> list[tuple]:
        rows = [samples.nyc(alarm=alarm, incident_id=key) for key, alarm in events]
        samples.write_file(
            tmp_path / "nyc_incidents.parquet" / file_name, "nyc_incidents", rows
        )
        episodes_df = stream_fire_box_episodes(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_rows(
            episodes_df, "first_alarm_ts", "last_alarm_ts", "incident_count"
        )

    first_ts = datetime(2020, 1, 1, 23, 40)
    late_ts = datetime(2020, 1, 2, 0, 10)
    after_gap_ts = datetime(2020, 1, 2, 0, 40)
    last_ts = datetime(2020, 1, 2, 1)
    assert ingest_events(
        "0.parquet", (1, first_ts), (1, after_gap_ts), (2, last_ts)
    ) == [(after_gap_ts, last_ts, 2)]
    assert ingest_events("1.parquet", (3, late_ts)) == [(first_ts, last_ts, 3)]


def test_episode_can_span_months(spark, tables):
    alarms = [
        samples.NOON + timedelta(seconds=1800 * n + (n >= 3500)) for n in range(5000)
    ]
    incidents = [
        samples.nyc(alarm=alarm, incident_id=n % 7) for n, alarm in enumerate(alarms)
    ]
    episodes_df = stream_fire_box_episodes(spark, tables(nyc_incidents=incidents))
    expected = [(alarms[0], alarms[3499], 7), (alarms[3500], alarms[-1], 7)]
    assert (
        collect_sorted_rows(
            episodes_df, "first_alarm_ts", "last_alarm_ts", "incident_count"
        )
        == expected
    )


def test_landing_folder_ingests_each_file_exactly_once(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 8192)
    landing_dir = tmp_path / "landing zone"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    lines_by_file = defaultdict(list)
    for line in samples.generate_edge_case_tables()["export_lines"]:
        lines_by_file[line["file_name"].lstrip("_")].append(line["line_text"])
    lines_by_file["long.csv"] = [
        "IM_INCIDENT_KEY,ZIP_CODE",
        *(f"{n},00123" for n in range(2, 3000)),
    ]
    lines = [
        line
        for name, texts in lines_by_file.items()
        for line in samples.make_csv_line_rows(name, *texts)
    ]
    reference_dir = samples.write_tables(tmp_path / "tables", export_lines=lines)

    late_lines = lines_by_file.pop("plain.csv")
    for name, texts in lines_by_file.items():
        (landing_dir / name).write_text("\n".join(texts) + "\n")
    with stopped_at("landed_rejects"):
        ingest_landing_folder(
            spark, str(landing_dir), output_dir, TriggerConfig(files_per_batch=3)
        )
    (landing_dir / "plain.csv").write_text("\r\n".join(late_lines))
    os.utime(landing_dir / "plain.csv", (1e9, 1e9))
    ledger_df = ingest_landing_folder(spark, str(landing_dir), output_dir)

    assert_same_rows(
        ledger_df, run_sql(streaming_sql.STREAM_CSV_FOLDER_INGEST, reference_dir)
    )
    ingest = LandingIngest(spark, output_dir)
    ingest_subquery = f"({loads_sql.INCIDENT_CSV_INGEST})"
    accepted_query = (
        f"SELECT * EXCLUDE (status) FROM {ingest_subquery} WHERE status = 'ok'"
    )
    assert_same_rows(
        ingest.records.read().drop("path"), run_sql(accepted_query, reference_dir)
    )
    rejected_query = f"""SELECT file_name, line_no, status, line_text
        FROM {ingest_subquery} JOIN export_lines USING (file_name, line_no) WHERE status != 'ok'"""
    assert_same_rows(
        ingest.quarantine.read().drop("path"), run_sql(rejected_query, reference_dir)
    )


def test_empty_file_is_recorded_in_ledger(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    for name in ("first.csv", "second.csv"):
        (landing_dir / name).touch()
        (landing_dir / f"_{name}").touch()
        ledger_df = ingest_landing_folder(
            spark, str(landing_dir), str(tmp_path / "out")
        )
    assert collect_sorted_rows(ledger_df) == [
        (name, 0, 0, None, None) for name in ("first.csv", "second.csv")
    ]


def add_source_file(
    data_dir: Path, table: str, file_stem: str, rows: list[dict]
) -> str:
    """Write a Parquet file to a source table in `data_dir` and return the table path."""
    samples.write_file(
        data_dir / f"{table}.parquet" / f"{file_stem}.parquet", table, rows
    )
    return str(data_dir / f"{table}.parquet")


def assert_merge_matches_single_run(
    spark, current_df, data_dir: Path, output_dir: str
) -> None:
    assert_same_rows(
        current_df, run_sql(loads_sql.INCIDENT_UPSERT_LATEST, str(data_dir))
    )
    null_key_rows = run_sql(
        "FROM nyc_incidents WHERE im_incident_key IS NULL", str(data_dir)
    )
    assert_same_rows(keyless_incidents(spark, output_dir, NYC), null_key_rows)


@pytest.fixture
def inbox(tmp_path_factory) -> Path:
    """Return a data directory in which each source table is a Parquet directory with no rows."""
    data_dir = tmp_path_factory.mktemp("inbox")
    for table in samples.LAYOUTS:
        add_source_file(data_dir, table, "empty", [])
    return data_dir


@pytest.mark.parametrize("write", [1, 2])
def test_upsert_target_stays_readable_and_recovers_after_failure(
    spark, inbox, tmp_path, write
):
    rows = samples.generate_edge_case_tables()["nyc_incidents"]
    output_dir = str(tmp_path)
    source_path = add_source_file(inbox, "nyc_incidents", "a", rows[0::3])
    initial_rows = collect_sorted_rows(
        upsert_loads(spark, source_path, NYC, output_dir, batches=1)
    )
    add_source_file(inbox, "nyc_incidents", "b", rows[1::3])
    with stopped_at("current_incidents", write, complete=False):
        upsert_loads(spark, source_path, NYC, output_dir)
    assert (
        collect_sorted_rows(current_incidents(spark, output_dir).read()) == initial_rows
    ) == (write == 1)

    add_source_file(inbox, "nyc_incidents", "c", rows[2::3])
    for _ in range(2):
        current_df = upsert_loads(spark, source_path, NYC, output_dir, batches=2)
        assert_merge_matches_single_run(spark, current_df, inbox, output_dir)


def make_incremental_files(table: str) -> list[tuple[str, list[dict]]]:
    """Build two files of newer loads, then one of older loads, a duplicate and an overwrite."""
    rows = sorted(
        samples.generate_edge_case_tables()[table], key=lambda row: row["loaded_at"]
    )
    older = rows[: len(rows) // 2]
    newer = rows[len(rows) // 2 :]
    contents = [newer[::2], newer[1::2], older[::2], newer[::2], older]
    return list(zip(["a", "b", "c", "a again", "c"], contents))


def test_incremental_upsert_matches_single_run(spark, inbox, tmp_path):
    for file_stem, rows in make_incremental_files("nyc_incidents"):
        add_source_file(inbox, "nyc_incidents", file_stem, rows)
        current_df = incident_upsert_latest(spark, str(inbox), str(tmp_path))
        assert_merge_matches_single_run(spark, current_df, inbox, str(tmp_path))


def test_incremental_summary_matches_single_run(spark, inbox, tmp_path):
    for file_stem, rows in make_incremental_files("sf_incidents"):
        add_source_file(inbox, "sf_incidents", file_stem, rows)
        summary_df = zip_summary_incremental(spark, str(inbox), str(tmp_path))
        assert_same_rows(
            summary_df, run_sql(loads_sql.ZIP_SUMMARY_INCREMENTAL, str(inbox))
        )


def test_late_stale_version_does_not_retract_current_version(spark, inbox, tmp_path):
    stale_row = samples.sf(900, loaded_at=samples.NOON - timedelta(days=1))
    for file_stem, rows in ("a", [samples.sf(100)]), (
        "b",
        [samples.sf(300, incident_id=2), stale_row],
    ):
        add_source_file(inbox, "sf_incidents", file_stem, rows)
        summary_df = zip_summary_incremental(spark, str(inbox), str(tmp_path))
    assert collect_sorted_rows(summary_df, "incident_count", "mean_response_s") == [
        (2, 200.0)
    ]


def test_revision_history_reproduces_point_in_time_snapshot(spark, awkward_dir, tables):
    incidents_df = read_city_incidents(spark, awkward_dir, NYC)
    as_of = datetime(2018, 12, 5)
    rows = samples.generate_edge_case_tables()["nyc_incidents"]
    data_dir = tables(nyc_incidents=[row for row in rows if row["loaded_at"] <= as_of])
    snapshot_df = incident_upsert_latest(spark, data_dir).drop("loaded_at")
    assert collect_sorted_rows(
        get_versions_as_of(build_revision_history(incidents_df, NYC), as_of),
        *snapshot_df.columns,
    ) == collect_sorted_rows(snapshot_df)


def test_summary_recovers_from_failure_between_table_writes(
    spark, awkward_dir, tmp_path
):
    with stopped_at("counted_incidents"):
        zip_summary_incremental(spark, awkward_dir, str(tmp_path))
    summary = IncrementalZipSummary(spark, str(tmp_path), SF)
    for _ in range(2):
        summary.apply_loads(f"{awkward_dir}/sf_incidents.parquet", batches=2)
        assert_same_rows(
            summary.read(), run_sql(loads_sql.ZIP_SUMMARY_INCREMENTAL, awkward_dir)
        )


def test_snapshots_compact_updates_and_deletes(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    table.upsert(create_literal_df(spark, [("a", 9), ("b", 9), (None, 9)], schema), 0)
    deleted_keys_df = create_literal_df(spark, [("b",)], "key string")
    table.upsert(
        create_literal_df(spark, [("a", 1)], schema), 1, deleted=deleted_keys_df
    )
    table.upsert(create_literal_df(spark, [(None, None)], schema), 2)
    assert table.snapshots.batch_ids() == [1]
    assert collect_sorted_rows(table.read()) == [(None, None), ("a", 1)]
    assert collect_sorted_rows(table.read(before=2)) == [(None, 9), ("a", 1)]
    assert collect_sorted_rows(table.read(before=1)) == [(None, 9), ("a", 9), ("b", 9)]
