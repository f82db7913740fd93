"""Test that every job expressible in SQL returns the same rows as its reference query."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from turnout.catalog import all_jobs

JOBS = all_jobs()


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
REPORTS = [name for name in JOBS_WITH_SQL if ".steps." not in JOBS[name].__module__]


def check(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(get_reference_sql(name), data_dir)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark) -> dict[tuple[str, str], Future]:
    """Return a future per selected comparison, run concurrently as small jobs are mostly idle."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (name, folder): pool.submit(
                check, spark, name, request.getfixturevalue(folder)
            )
            for name, folder in selected
        }


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        *((name, "awkward_dir") for name in JOBS_WITH_SQL),
        *(
            (name, folder)
            for name in REPORTS
            for folder in ("delivered_dir", "empty_dir")
        ),
    ],
)
def test_job_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize(
    "name",
    [
        "incident_csv_ingest",
        "incident_revision_history",
        "incident_traffic_at_alarm",
        "nearest_station_response",
        "placeholder_zip_repair",
        "zip_response_percentiles",
    ],
)
def test_job_matches_sql_with_hot_keys_and_no_broadcasts(
    spark, awkward_dir, as_if_huge, name
):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["response_cube", "sf_zip_dispersion", "zip_local_outlier_trim"]
)
def test_job_recovers_from_lost_shuffle_files_and_caches(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df, run_sql(get_reference_sql(name), awkward_dir))


EMPTY_INPUT_ROW_COUNTS = {
    "monthly_incident_forecast": 60,
    "response_driver_regression": 6,
    "traffic_causal_delay": 5,
}


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
