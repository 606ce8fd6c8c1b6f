"""Tests for scratch paths, materialization and concurrent execution."""

import threading
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from whalewake.operators.ledger import skipped_blocks
from whalewake.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    scratch_path,
)
from whalewake.sources.tables import read_table


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession with a fake master and checkpoint directory."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = mock_session("yarn", "hdfs:///shared/")
    first = scratch_path(session, "store")
    second = scratch_path(session, "store")
    assert first.startswith("hdfs:///shared/whalewake/store-") and first != second
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_session("yarn", None), "store")


def test_metrics_are_returned_in_argument_order(spark):
    df, *metrics = materialize_with_metrics(
        spark.range(5), F.max("id"), F.count("*"), F.min("id")
    )
    assert (df.count(), metrics) == (5, [4, 5, 0])


def test_checkpoint_joins_to_source_without_adaptive_execution(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fetches = read_table(session, small_dir, "block_fetches")
    skipped = materialize(skipped_blocks(fetches))
    assert not fetches.join(skipped, "block_number", "left_semi").isEmpty()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, fail, lambda: finished.append(failed.wait(10)))
    assert finished == [True]
