"""Tests for model training, saving and retraining, using a brute-force isolation forest."""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql
from tests.rows import (
    START,
    request,
    requests_frame,
    transfer,
    transfers_frame,
    values,
    wallet,
)
from whalewake.jobs import training
from whalewake.model import answers
from whalewake.model.scaler import scaler_statistics
from whalewake.model.scoring import STANDARD, SUSPICIOUS, score_wallets
from whalewake.operators.metadata import ModelInfo
from whalewake.plans import streams_sql
from whalewake.plans import training as plans
from whalewake.runtime import CountedFrame
from whalewake.settings import FEATURES, ModelSettings
from whalewake.sources.journal import Journal
from whalewake.sources.models import ModelFolder

SMALL_SETTINGS = ModelSettings(trees=20)


def brute_force_scores(train_df: pd.DataFrame, eval_df: pd.DataFrame) -> pd.Series:
    """Compute reference scores with a naive recursive isolation forest (scale-invariant)."""
    rng = random.Random(0)
    rows = train_df.to_numpy().tolist()
    points = eval_df.to_numpy()
    sample_size = min(256, len(rows))
    n_trees = 600
    path_sums = np.zeros(len(points))

    def avg_path_length(n):
        return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649 - 1 + 1 / n)

    def isolate(sample, indices, depth):
        candidates = [
            (f, xs)
            for f, xs in enumerate(zip(*sample, strict=True))
            if min(xs) < max(xs)
        ]
        if not candidates or depth == math.ceil(math.log2(sample_size)):
            path_sums[indices] += depth + avg_path_length(len(sample))
            return
        feature, xs = rng.choice(candidates)
        split = rng.uniform(min(xs), max(xs))
        left = points[indices, feature] <= split
        isolate(
            [row for row in sample if row[feature] <= split], indices[left], depth + 1
        )
        isolate(
            [row for row in sample if row[feature] > split], indices[~left], depth + 1
        )

    for _ in range(n_trees):
        isolate(rng.sample(rows, sample_size), np.arange(len(points)), 0)
    return pd.Series(
        -(2 ** (-path_sums / n_trees / avg_path_length(sample_size))), eval_df.index
    )


def aggregate_activity(
    transfers: pd.DataFrame, group_col: str = "sender_address"
) -> pd.DataFrame:
    usd = transfers.adjusted_amount.astype(float)
    return usd.groupby(transfers[group_col]).agg(["count", "sum", "mean"])


def eligible(senders: pd.DataFrame) -> pd.DataFrame:
    return senders[senders["count"] >= 2]


def collect_by_wallet(df) -> pd.DataFrame:
    return df.toPandas().set_index("wallet_address").sort_index()


def assert_close_to_brute_force(scores: pd.Series, expected: pd.Series):
    assert list(scores.index) == list(expected.index)
    errors = abs(scores.to_numpy() - expected.to_numpy())
    assert scores.between(-1, 0, inclusive="left").all()
    assert errors.max() < 0.1 and errors.mean() < 0.02


def assert_calibrated(result: pd.DataFrame, training_scores: pd.Series):
    assert list(result.threshold.unique()) == [
        pytest.approx(training_scores.quantile(0.05), 1e-12)
    ]
    assert (result.threat_alert == (result.risk_score < result.threshold)).all()


def transfers_with_outlier(spark, n_wallets: int):
    """Build two small transfers per wallet, plus 100 large ones that make wallet 1 an outlier."""
    rows = [
        transfer(n, sender=1 + n // 2, usd=str(10 + n % 37))
        for n in range(2 * n_wallets)
    ]
    return transfers_frame(
        spark, rows + [transfer(-n, usd="900000") for n in range(1, 101)]
    )


@pytest.fixture(scope="module")
def transfers(medium_dir):
    return run_sql("from transfers", medium_dir).to_pandas()


@pytest.fixture(scope="module")
def first_fit(spark, tmp_path_factory):
    models = ModelFolder(spark, tmp_path_factory.mktemp("model"))
    return (
        training.train_risk_model(
            transfers_with_outlier(spark, 50), models, SMALL_SETTINGS, START
        ),
        models,
    )


@pytest.fixture
def models(spark, tmp_path, first_fit):
    """Create a per-test model store whose active model was trained on 50 wallets."""
    fit, source_store = first_fit
    store = ModelFolder(spark, tmp_path)
    store.save(fit.model, source_store.metadata(), START)
    return store


@pytest.mark.parametrize("plan", [plans.train_risk_model, plans.retrain_if_stale])
def test_trained_scores_match_brute_force(spark, medium_dir, transfers, plan):
    wallets = eligible(aggregate_activity(transfers))
    result = collect_by_wallet(plan(spark, medium_dir))
    np.testing.assert_allclose(result[list(FEATURES)], wallets)
    assert_close_to_brute_force(result.risk_score, brute_force_scores(wallets, wallets))
    assert_calibrated(result, result.risk_score)
    assert result.groupby(list(FEATURES)).risk_score.nunique().max() == 1


def test_backtest_trains_on_early_blocks_only(spark, medium_dir, transfers):
    train = eligible(aggregate_activity(transfers[transfers.block_number < 49_000_000]))
    result = collect_by_wallet(plans.risk_model_backtest(spark, medium_dir))
    np.testing.assert_allclose(result[list(FEATURES)], aggregate_activity(transfers))
    assert list(result.index[result.in_training]) == list(train.index)
    assert_close_to_brute_force(
        result.training_score.dropna(), brute_force_scores(train, train)
    )
    assert_close_to_brute_force(
        result.risk_score, brute_force_scores(train, aggregate_activity(transfers))
    )
    assert_calibrated(result, result.training_score)


def test_two_sided_model_uses_six_features(spark, medium_dir, transfers):
    sides = [
        aggregate_activity(transfers),
        aggregate_activity(transfers, "receiver_address"),
    ]
    wallets = pd.concat(sides, axis=1).fillna(0).sort_index()
    wallets = wallets[wallets["count"].sum(axis=1) >= 2]
    result = collect_by_wallet(plans.two_sided_risk_model(spark, medium_dir))
    np.testing.assert_allclose(result.iloc[:, :6], wallets)
    assert_close_to_brute_force(result.risk_score, brute_force_scores(wallets, wallets))
    assert_calibrated(result, result.risk_score)


def test_logs_to_wallet_risk_end_to_end(spark, medium_dir):
    senders = aggregate_activity(
        run_sql(streams_sql.STREAM_INGEST, medium_dir).to_pandas()
    )
    result = plans.logs_to_wallet_risk(spark, medium_dir).toPandas()
    address = result.wallet_address.fillna("")
    lookup_status = np.where(address.str.lower().isin(senders.index), "ok", "not_found")
    is_valid = address.str.fullmatch("0x[0-9a-fA-F]{40}")
    assert len(result) == len(run_sql("from risk_requests", medium_dir))
    assert list(result.status) == list(
        np.where(is_valid, lookup_status, "invalid_address")
    )
    assert result[result.status != "ok"].iloc[:, 3:].isna().all(axis=None)

    scored = result.set_index(address.str.lower()).query("status == 'ok'")
    features = senders.loc[scored.index]
    np.testing.assert_allclose(scored.iloc[:, 3:6], features)
    assert_close_to_brute_force(
        scored.risk_score, brute_force_scores(eligible(senders), features)
    )
    is_flagged = scored.risk_score < scored.threshold
    assert list(scored.ai_classification) == list(
        np.where(is_flagged, SUSPICIOUS, STANDARD)
    )


def test_model_metadata_describes_training_run(spark, medium_dir, transfers):
    (record,) = plans.model_metadata(spark, medium_dir).collect()
    assert record[:4] == (
        "v20260619_0019",
        "2026-06-19T00:19:11+00:00",
        len(eligible(aggregate_activity(transfers))),
        list(FEATURES),
    )
    assert tuple(record.hyperparams) == (
        "IsolationForest",
        "RobustScaler",
        0.05,
        200,
        42,
    )
    assert record.known_limitations


def test_model_version_uses_utc_and_rejects_naive_datetime():
    local = datetime(2026, 1, 1, 1, 30, tzinfo=timezone(timedelta(hours=9)))
    assert (
        training.build_training_record(50, now=local)["model_version"]
        == "v20251231_1630"
    )
    with pytest.raises(ValueError, match="time zone"):
        training.build_training_record(50, now=local.replace(tzinfo=None))


def test_scaler_interpolates_quantiles_and_handles_constant_feature(spark):
    wallets = spark.createDataFrame(
        [(n, 7) for n in (1, 2, 4, 10)], "spread long, constant long"
    )
    fitted = scaler_statistics(CountedFrame(wallets, 4), ["spread", "constant"])
    assert values(fitted, "feature", "center", "scale") == [
        ("constant", 7, 1),
        ("spread", 3, 3.75),
    ]


def test_injected_outlier_scores_lowest_before_and_after_saving(first_fit):
    fit, models = first_fit
    ranked = values(fit.scored, "risk_score", "wallet_address", "threat_alert")
    assert ranked[0][1:] == (wallet(1), True)
    rescored = score_wallets(fit.scored, models.load())
    assert values(rescored, "risk_score", "wallet_address", "threat_alert") == ranked
    assert [row.wallet_count for row in fit.summary] == [50, 50, 50]
    assert json.loads(models.metadata())["hyperparams"]["n_estimators"] == 20


def test_training_with_too_few_wallets_keeps_active_model(spark, models):
    assert (
        training.train_risk_model(
            transfers_with_outlier(spark, 49), models, SMALL_SETTINGS
        ).model
        is None
    )
    assert models.info() == ModelInfo("v20260301_0000", START.isoformat(), 50)


def test_interrupted_save_keeps_active_model(models, first_fit, stop_at):
    with stop_at(Journal, "record"):
        models.save(first_fit[0].model, '{"row_count": 70}')
    assert (models.load().model_id, models.info().model_wallets_trained_on) == (1, 50)


@pytest.mark.parametrize(
    ("wallets", "action", "version", "model_id"),
    [(60, "kept", "v20260301_0000", 1), (61, "retrained", "v20260401_0000", 2)],
)
def test_retrains_only_when_model_is_stale(
    spark, models, wallets, action, version, model_id
):
    now = datetime(2026, 4, 1, tzinfo=UTC)
    transfers_df = transfers_with_outlier(spark, wallets)
    result = training.retrain_if_stale(
        transfers_df, models, settings=SMALL_SETTINGS, now=now
    )
    assert values(result, "action", "model_version") == [(action, version)] * wallets
    assert models.load().model_id == model_id
    assert len(models.tables(versions=5).newest()) == model_id


def test_scores_are_null_with_no_model_and_too_few_wallets(spark, tmp_path):
    result = training.retrain_if_stale(
        transfers_with_outlier(spark, 3), ModelFolder(spark, tmp_path)
    )
    columns = "action", "model_version", "risk_score", "threshold", "threat_alert"
    assert values(result, *columns) == [("kept", "unknown", None, None, None)] * 3


@pytest.mark.parametrize("damaged", ["model_trees.parquet/*.parquet", "journal/*.json"])
def test_corrupt_model_loads_as_none_until_next_save(
    models, first_fit, tmp_path, damaged
):
    for path in tmp_path.rglob(damaged):
        path.write_text("damage that is made up for the test")
    assert models.load() is None
    models.save(first_fit[0].model)
    assert models.load().model_id == 2


def test_response_status_reports_first_failed_check(spark, first_fit):
    transfers = transfers_frame(spark, [transfer(1, sender=0xAB, receiver=2, usd="20")])
    uppercase = "0x" + wallet(0xAB)[2:].upper()
    rows = [
        request(1, uppercase),
        request(2, wallet(2)),
        request(3, None),
        request(4, uppercase),
    ]
    requests = requests_frame(spark, rows)
    responses = answers.wallet_risk(requests, transfers, first_fit[0].model)
    assert values(
        responses, "request_id", "wallet_address", "status", "transaction_count"
    ) == [
        (1, uppercase, "ok", 1),
        (2, wallet(2), "not_found", None),
        (3, None, "invalid_address", None),
        (4, uppercase, "ok", 1),
    ]
    assert (
        values(answers.wallet_risk(requests, transfers, None), "status")
        == ["model_offline"] * 4
    )


def test_point_in_time_risk_uses_model_and_transfers_as_of_request(spark, models):
    transfers = transfers_frame(
        spark, [transfer(n, minute=m) for n, m in enumerate([1, 1, 5])]
    )
    requests = requests_frame(
        spark, [request(m, wallet(1), minute=m) for m in (-1, 0, 1, 4, 5)]
    )
    responses = answers.point_in_time_risk(requests, transfers, [models.load()])
    assert values(
        responses, "request_id", "model_id", "status", "transaction_count"
    ) == [
        (-1, None, "model_offline", None),
        (0, 1, "not_found", None),
        (1, 1, "ok", 2),
        (4, 1, "ok", 2),
        (5, 1, "ok", 3),
    ]
