"""Compare each plan that has reference SQL with DuckDB on sample, edge-case and empty tables."""

import importlib

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same, physical_plan, run_sql
from tests.odd_tables import write_edge_case_tables
from whalewake.plans.catalogue import PLANS
from whalewake.sources.models import read_or_none
from whalewake.sources.tables import SCHEMAS, table_path


def get_plan_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{PLANS[name].__module__}_sql"), name.upper(), None
    )


PLANS_WITH_SQL = [name for name in PLANS if get_plan_sql(name)]
PLANS_USING_MODEL = [
    name for name in PLANS_WITH_SQL if "risk_models" in get_plan_sql(name)
]


def copy_tables(source_dir: str, target_dir, empty_tables) -> str:
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        pq.write_table(
            table[:0] if name in empty_tables else table, table_path(target_dir, name)
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def odd_dir(small_dir, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), small_dir, seed=1)


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    return copy_tables(small_dir, tmp_path_factory.mktemp("empty"), SCHEMAS)


@pytest.fixture(scope="module")
def modelless_dir(small_dir, tmp_path_factory):
    empty_tables = ["risk_models", "model_trees"]
    return copy_tables(small_dir, tmp_path_factory.mktemp("modelless"), empty_tables)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql(spark, small_dir, name):
    result = PLANS[name](spark, small_dir)
    plan = physical_plan(result)
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
    )
    assert_same(result, run_sql(get_plan_sql(name), small_dir))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_same(PLANS[name](spark, odd_dir), run_sql(get_plan_sql(name), odd_dir))


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    result = PLANS[name](spark, empty_dir)
    if name in PLANS_WITH_SQL:
        assert_same(result, run_sql(get_plan_sql(name), empty_dir))
    else:
        assert result.collect() == []


@pytest.mark.parametrize("name", PLANS_USING_MODEL)
def test_plan_matches_sql_without_saved_model(spark, modelless_dir, name):
    assert_same(
        PLANS[name](spark, modelless_dir), run_sql(get_plan_sql(name), modelless_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "backfill_ingest",
        "feature_drift",
        "flagged_exposure",
        "point_in_time_risk",
        "reconcile_store",
        "wallet_lookup",
        "wallet_risk",
        "whale_sender_risk",
    ],
)
def test_plan_matches_sql_without_broadcast(spark, small_dir, no_broadcast, name):
    assert_same(PLANS[name](spark, small_dir), run_sql(get_plan_sql(name), small_dir))


def test_service_responds_without_model_or_metadata_files(spark, small_dir, tmp_path):
    for name in ("transfers", "risk_requests"):
        pq.write_table(
            pq.read_table(table_path(small_dir, name)), table_path(tmp_path, name)
        )
    responses = PLANS["wallet_risk"](spark, str(tmp_path))
    assert responses.select("status").distinct().collect() == [("model_offline",)]
    assert (
        PLANS["service_stats"](spark, str(tmp_path)).first().model_version == "unknown"
    )


@pytest.mark.parametrize("damage", ["garbled", "emptied"])
def test_corrupt_model_raises_or_reports_model_offline(
    spark, small_dir, tmp_path, damage
):
    data_dir = copy_tables(small_dir, tmp_path, ["model_trees"])
    if damage == "garbled":
        (tmp_path / "model_trees.parquet").write_text(
            "damage that is made up for the test"
        )
    for name in ("anomaly_scores", "flagged_exposure"):
        with pytest.raises(Exception, match="model_trees|no trees"):
            PLANS[name](spark, data_dir)
    responses = PLANS["wallet_risk"](spark, data_dir)
    assert responses.select("status").distinct().collect() == [("model_offline",)]


def test_transient_failure_is_not_treated_as_missing_model(spark):
    failing_df = spark.range(1).selectExpr("raise_error('executor lost')")
    with pytest.raises(Exception, match="executor lost"):
        read_or_none("a model", failing_df.collect)


def test_new_transfers_pushes_down_block_range_filter(spark, small_dir):
    plan = physical_plan(PLANS["new_transfers"](spark, small_dir))
    assert "GreaterThanOrEqual(block_number" in plan
