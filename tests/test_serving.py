"""Check that optimized serving queries return the same results as a full scan."""

import pytest

from tests.comparing import assert_same, run_sql
from tests.rows import request, requests_frame, values
from whalewake.jobs import serving
from whalewake.operators.whales import whale_alerts
from whalewake.plans import dashboard_sql, risk_sql
from whalewake.plans.workspace import AS_OF, load_current_model, create_populated_store
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.models import ModelFolder
from whalewake.sources.tables import read_table


@pytest.fixture(scope="module")
def store(spark, small_dir):
    return create_populated_store(spark, small_dir)


@pytest.mark.parametrize(
    ("threshold", "limit"), [(0, 3), (50_000, 0), (50_000, 5), (50_000, 500)]
)
def test_alerts_from_recent_blocks_match_full_scan(store, threshold, limit):
    expected = whale_alerts(store.scan(), threshold, limit)
    assert_same(serving.whale_alerts(store, threshold, limit), expected)


def test_older_partitions_are_pruned_when_latest_has_enough_alerts(store):
    assert all(
        "block_era=49" in path
        for path in serving.whale_alerts(store, 0, 1).inputFiles()
    )


def test_serving_from_feature_table_matches_full_scan(
    spark, small_dir, store, tmp_path
):
    features = FeatureTable(spark, tmp_path / "features")
    features.merge(store.scan())
    models = ModelFolder(spark, tmp_path / "model")
    metadata = run_sql(
        "select body from metadata_files order by file_id desc", small_dir
    )
    models.save(load_current_model(spark, small_dir), metadata["body"][0].as_py())
    requests = read_table(spark, small_dir, "risk_requests")
    responses = serving.wallet_risk(requests, store, models, AS_OF, features)
    assert_same(responses, run_sql(risk_sql.WALLET_RISK, small_dir))
    stats = serving.service_stats(store, models, AS_OF, features)
    assert_same(stats, run_sql(dashboard_sql.SERVICE_STATS, small_dir))


@pytest.mark.parametrize("with_features", [False, True])
def test_one_request_scores_one_wallet(
    spark, small_dir, store, tmp_path, no_broadcast, scored_wallets, with_features
):
    features = FeatureTable(spark, tmp_path / "features")
    models = ModelFolder(spark, tmp_path)
    features.merge(store.scan())
    models.save(load_current_model(spark, small_dir))
    requests = requests_frame(spark, [request(1, store.scan().first().sender_address)])
    feature_source = features if with_features else None
    responses = serving.wallet_risk(requests, store, models, features=feature_source)
    assert (values(responses, "status"), scored_wallets) == (["ok"], [1])
