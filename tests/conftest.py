"""Shared pytest fixtures, including the Spark session and test data paths."""

import os
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from whalewake.model import answers
from whalewake.operators import joins
from whalewake.runtime import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable broadcast joins to simulate production-scale lookup tables."""
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def watched(spark):
    """Provide a helper that returns an instrumented DataFrame and a getter for its scan count."""

    def track_scans(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
        rows_read = spark.sparkContext.accumulator(0)
        row_count = df.count()

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count

    return track_scans


@pytest.fixture
def scored_wallets(monkeypatch):
    """Record the number of wallets scored by each call to ``answers.wallet_profiles``."""
    wallet_counts = []
    original_wallet_profiles = answers.wallet_profiles

    def wallet_profiles_spy(*args):
        profiles = original_wallet_profiles(*args)
        wallet_counts.append(profiles.size)
        return profiles

    monkeypatch.setattr(answers, "wallet_profiles", wallet_profiles_spy)
    return wallet_counts


@pytest.fixture
def stop_at(monkeypatch):
    """Provide a context manager that injects a failure into a method and expects the job to fail.

    The optional ``first`` callback runs before the exception is raised.
    """

    @contextmanager
    def inject_failure(target, method_name, first=None):
        def raise_error(*args, **kwargs):
            if first:
                first(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, method_name, raise_error)
            yield

    return inject_failure
