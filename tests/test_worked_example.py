"""Tests that check each report against hand-computed results for six synthetic transfers."""

import math
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.rows import (
    BLOCK,
    START,
    fetch,
    fetches_frame,
    log,
    logs_frame,
    request,
    requests_frame,
    transfer,
    transfers_frame,
    tx_hash,
    values,
    wallet,
)
from whalewake.model import investigation, monitoring
from whalewake.model.forest import Forest
from whalewake.model.scaler import Scaler, robust_scale
from whalewake.model.scoring import STANDARD, SUSPICIOUS, RiskModel
from whalewake.operators import audit, features, flows, ledger, lookups, stats, timeline
from whalewake.operators.metadata import ModelInfo
from whalewake.runtime import CountedFrame
from whalewake.schemas import FOREST

A, B, C, WHALE = map(wallet, (1, 2, 3, 4))
DAY_1, DAY_2 = date(2026, 3, 1), date(2026, 3, 2)

# Sender totals: A has 2 transfers ($40), B has 3 ($12) and WHALE has 1 ($60,000).
ROWS = [
    transfer(1, 1, 2, "10", BLOCK),
    transfer(2, 1, 3, "30", BLOCK + 1),
    transfer(3, 2, 3, "2", BLOCK + 1),
    transfer(4, 2, 2, "4", BLOCK + 2, minute=1_440),
    transfer(5, 2, 1, "6", BLOCK + 2, minute=1_440),
    transfer(6, 4, 3, "60000", BLOCK + 3, minute=1_440),
]

# A single split at $20 of volume: lower volumes score -0.25 (path length 2), higher ones -0.5.
_NODES = [
    {"node_id": 1, "feature": 1, "split_value": 0.0, "n_samples": 3},
    {"node_id": 2, "n_samples": 2},
    {"node_id": 3, "n_samples": 1},
]
_TREES = pa.Table.from_pylist(
    [{"tree_id": 0, "nodes": _NODES}], to_arrow_schema(FOREST)
)
MODEL = RiskModel(
    Scaler((2.0, 20.0, 10.0), (1.0, 4.0, 2.0)), Forest(_TREES, 2), threshold=-0.4
)


@pytest.fixture(scope="module")
def transfers(spark):
    return transfers_frame(spark, ROWS)


@pytest.fixture(scope="module")
def logs(spark):
    """Build logs to reconcile: matching, mismatched, missed (duplicated), malformed, two newer."""
    rows = [
        log(BLOCK, tx=1, units=10_000_000),
        log(BLOCK + 1, tx=2, receiver=3, units=31_000_000),
        *[log(BLOCK + 1, index=1, tx=7)] * 2,
        log(BLOCK + 1, index=2, tx=8, data="zz"),
        log(BLOCK + 5, tx=9),
        log(BLOCK + 5, index=1, address=wallet(9)),
    ]
    return logs_frame(spark, rows)


def table(df) -> list[tuple]:
    return values(df, *df.columns)


def test_summary_stats(transfers):
    assert stats.total_records(transfers).first() == (6,)
    assert stats.eligible_wallets(transfers).first() == (2,)
    assert stats.training_readiness(transfers).first() == (2, 48, False)
    summary = stats.service_stats(
        features.sender_totals(transfers), ModelInfo("v", "t", 9), START
    )
    assert table(summary) == [(6, 2, "v", "t", 9, START)]


def test_daily_reports(transfers):
    assert table(timeline.daily_transfer_metrics(transfers)) == [
        (DAY_1, 3, 42, 30, 0, 0, 2, 2),
        (DAY_2, 3, 60_010, 60_000, 1, 60_000, 2, 3),
    ]
    largest = timeline.largest_transfers(transfers, top=2)
    assert values(largest, "position", "transfer_id") == [
        (1, 2),
        (1, 6),
        (2, 1),
        (2, 5),
    ]
    assert table(timeline.eligible_wallet_growth(transfers, min_wallets=2)) == [
        (DAY_1, 3, 1, 1, False, 0),
        (DAY_2, 6, 2, 1, True, 2),
    ]


def test_features(spark, transfers):
    eligible = features.wallet_features(transfers)
    assert table(features.feature_matrix(eligible)) == [(A, 2, 40, 20), (B, 3, 12, 4)]
    assert table(features.wallets_by_activity(eligible)) == [
        (1, B, 3, 12, 4),
        (2, A, 2, 40, 20),
    ]
    summary = features.feature_summary(CountedFrame.of(eligible)).where(
        "feature = 'avg_tx_size'"
    )
    assert summary.first()[1:] == (
        2,
        12,
        pytest.approx(math.sqrt(128)),
        4,
        8,
        12,
        16,
        20,
    )
    assert table(robust_scale(transfers)) == [
        (A, True, -1, 1, 1),
        (B, True, 1, -1, -1),
        (WHALE, False, -3, (60_000 - 26) / 14, (60_000 - 12) / 8),
    ]
    requests = requests_frame(spark, [request(1, B), request(2, C), request(3, "0x")])
    assert table(lookups.wallet_lookup(requests, transfers)) == [
        (1, B, 3, 12, 4),
        (2, C, 0, 0, 0),
    ]


def test_flows(transfers):
    assert table(flows.wallet_flows(transfers))[:3] == [
        (A, 2, 40, 1, 6, -34, 2, BLOCK, BLOCK + 2),
        (B, 3, 12, 2, 14, 2, 2, BLOCK, BLOCK + 2),
        (C, 0, 0, 3, 60_032, 60_032, 3, BLOCK + 1, BLOCK + 3),
    ]
    assert table(flows.top_counterparties(transfers, top=1)) == [
        (A, 1, C, 1, 30, 0.75),
        (B, 1, A, 1, 6, 0.5),
        (WHALE, 1, C, 1, 60_000, 1),
    ]


def test_reconciles_logs_with_store(spark, transfers, logs):
    assert table(audit.ingest_report(logs, transfers)) == [
        (BLOCK, 1, 0, 1, 0, 2),
        (BLOCK + 1, 4, 1, 3, 1, 2),
        (BLOCK + 5, 1, 0, 1, 1, 2),
    ]
    assert values(
        audit.reconcile_store(logs, transfers), "transaction_hash", "verdict"
    ) == [
        (tx_hash(1), "same"),
        (tx_hash(2), "differs"),
        (tx_hash(3), "no_log"),
        (tx_hash(7), "missed"),
        (tx_hash(9), "pending"),
    ]
    fetches = fetches_frame(spark, [fetch(1, tip=BLOCK + 5)])
    assert table(ledger.next_block_batch(transfers, fetches, logs)) == [
        (BLOCK + 4, BLOCK + 3, BLOCK + 5, 2, 0, 0),
        (BLOCK + 5, BLOCK + 3, BLOCK + 5, 2, 2, 1),
    ]


def test_store_audit_counts_data_quality_issues_by_type(spark):
    invalid_rows = [
        transfer(7, transaction_hash=tx_hash(1)[2:]),
        transfer(8, receiver_address="0xabc", amount_usd=Decimal("1.000001")),
        transfer(9, raw_amount=1),
    ]
    report = audit.store_audit(transfers_frame(spark, ROWS + invalid_rows))
    assert report.collect() == [(50, 9, BLOCK, BLOCK + 3, 1, 1, 1, 2)]


def test_ingest_lag_per_interval(spark):
    rows = [
        *[fetch(1, tip=BLOCK + 1, error="")] * 2,
        fetch(2, tip=BLOCK + 4, second=119),
        fetch(3, tip=BLOCK - 2, second=120),
    ]
    assert table(ledger.ingest_lag(fetches_frame(spark, rows))) == [
        (START, 2, 1, 1, 4, 2.5),
        (START + timedelta(minutes=2), 1, 0, 1, -2, -2),
    ]


def test_calibration_and_drift(transfers):
    thresholds = monitoring.anomaly_thresholds(transfers, MODEL, percents=[10])
    assert thresholds.collect() == [(10, pytest.approx(-0.475), 2, 1, 40)]
    classes = monitoring.recalibrated_classes(transfers, MODEL)
    assert values(classes, "wallet_address", "ai_classification", "threshold") == [
        (A, SUSPICIOUS, pytest.approx(-0.4875)),
        (B, STANDARD, pytest.approx(-0.4875)),
    ]
    assert table(monitoring.feature_drift(transfers, MODEL.scaler)) == [
        (50, "avg_tx_size", 2, 12, 8, 1, 4),
        (50, "total_volume_usd", 2, 26, 14, 1.5, 3.5),
        (50, "tx_count", 2, 2.5, 0.5, 0.5, 0.5),
    ]
    lenient_model = replace(MODEL, scaler=Scaler((2.0, 100.0, 10.0), (1.0, 1.0, 1.0)))
    assert table(monitoring.model_comparison(transfers, MODEL, lenient_model)) == [
        (A, -0.25, -0.5, "raised"),
        (B, -0.25, -0.25, "none"),
        (WHALE, -0.5, -0.5, "kept"),
    ]


def test_alert_investigation(transfers):
    assert table(investigation.explain_threat_alerts(transfers, MODEL))[:3] == [
        (A, "avg_tx_size", 20, -0.5, -0.5, False),
        (A, "total_volume_usd", 40, -0.5, -0.25, True),
        (A, "tx_count", 2, -0.5, -0.5, False),
    ]
    assert investigation.whale_sender_risk(transfers, MODEL).collect() == [
        (6, BLOCK + 3, tx_hash(6), WHALE, C, 60_000, -0.5, True, None, None)
    ]
    assert table(investigation.flagged_exposure(transfers, MODEL)) == [
        (A, 6, 0, 0, 0),
        (B, 10, 10, 1, 1),
        (C, 60_032, 60_030, 2, 60_030 / 60_032),
    ]
