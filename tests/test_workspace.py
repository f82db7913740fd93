"""Tests for intermediate storage locations and concurrent execution."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from turnout.workspace import resolve_output_folder, get_shared_folder, run_concurrently


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", None))


def test_default_output_folders_are_unique_and_under_shared_folder(spark):
    first = resolve_output_folder(spark)
    second = resolve_output_folder(spark)
    assert first != second and first.startswith(get_shared_folder(spark))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
