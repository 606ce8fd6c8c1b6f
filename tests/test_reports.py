"""Boundary tests for the alert, wallet and ledger reports."""

from decimal import Decimal

import pytest

from tests.comparing import physical_plan
from tests.rows import (
    BLOCK,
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
from whalewake.operators import flows, ledger, lookups, stats, timeline, whales
from whalewake.operators.metadata import ModelInfo
from whalewake.plans.catalogue import PLANS
from whalewake.settings import USDC


def test_alerts_return_latest_transfers_at_or_above_threshold(spark):
    rows = [
        transfer(9, usd="9000000", block=BLOCK - 1),
        transfer(2, usd="50000"),
        transfer(3, usd="60000"),
        transfer(4, usd="49999.999999", block=BLOCK + 1),
    ]
    alerts = whales.whale_alerts(transfers_frame(spark, rows))
    assert values(alerts, "position", "transaction_hash") == [
        (1, tx_hash(3)),
        (2, tx_hash(2)),
        (3, tx_hash(9)),
    ]


@pytest.mark.parametrize(("first_units", "block"), [(10**11, BLOCK + 1), (1, BLOCK)])
def test_alerts_use_older_logs_when_deduplication_drops_latest_whales(
    spark, first_units, block
):
    later_logs = [log(BLOCK + 1, index, units=10**11) for index in range(1, 300)]
    rows = [log(units=10**11), log(BLOCK + 1, units=first_units), *later_logs]
    alerts = whales.alerts_from_logs(logs_frame(spark, rows), limit=1)
    assert values(alerts, "block_number") == [block]


def test_alert_limit_is_capped_and_rejects_negative_values(spark):
    transfers = transfers_frame(spark, [transfer(n, usd="50000") for n in range(120)])
    counts = [
        whales.whale_alerts(transfers, limit=limit).count() for limit in (0, 25, 101)
    ]
    assert counts == [0, 25, 100]
    with pytest.raises(ValueError, match="negative"):
        whales.whale_alerts(transfers, limit=-1)


def test_address_validation_requires_exact_format(spark):
    valid = "0x" + "aB" * 20
    invalid = [
        None,
        "",
        valid + "\n",
        " " + valid,
        valid[:-1],
        valid + "0",
        valid.upper(),
    ]
    addresses = [valid, *invalid, "0x" + "٣" * 40]
    validated = lookups.validate_addresses(
        requests_frame(
            spark, [request(n, address) for n, address in enumerate(addresses)]
        )
    )
    expected = [(False, None)] * 8 + [(True, valid.lower())]
    assert values(validated, "is_valid", "lookup_address") == expected


@pytest.mark.parametrize(
    ("trained", "gap", "retrain"),
    [(0, None, True), (49, 11 / 49, True), (50, 0.2, False), (2**63 - 1, -1.0, False)],
)
def test_retrain_signal_triggers_strictly_above_20_percent_growth(
    spark, trained, gap, retrain
):
    transfers = transfers_frame(spark, [transfer(n, sender=n // 2) for n in range(121)])
    signal = stats.retrain_signal(
        transfers, ModelInfo(model_wallets_trained_on=trained)
    ).first()
    assert tuple(signal) == (60, trained, True, pytest.approx(gap), retrain)


def test_daily_metrics_split_at_midnight_utc(spark):
    transfers = transfers_frame(
        spark, [transfer(1, minute=-1), transfer(2), transfer(3, minute=1)]
    )
    days = values(
        timeline.daily_transfer_metrics(transfers), "ingest_date", "transfer_count"
    )
    assert [(str(day), count) for day, count in days] == [
        ("2026-02-28", 1),
        ("2026-03-01", 2),
    ]


def test_velocity_finds_peak_window_at_any_block_offset(spark):
    starts = range(330)
    rows = [
        transfer(10 * start + n, sender=start, block=start + offset, usd=str(2**n))
        for start in starts
        for n, offset in enumerate([0, 1, 5, 5, 6])
    ]
    peaks = flows.wallet_velocity(transfers_frame(spark, rows), stretch_blocks=5)
    columns = (
        "wallet_address",
        "tx_count",
        "peak_count",
        "peak_end_block",
        "peak_volume_usd",
    )
    assert values(peaks, *columns) == [
        (wallet(start), 5, 3, start + 5, 14) for start in starts
    ]


def test_statement_preserves_precision_and_orders_self_transfer_outflow_first(spark):
    max_amount = "99999999999999.999999"
    rows = [
        transfer(2, 3, 1, max_amount),
        transfer(3, 3, 1, max_amount),
        transfer(1, 1, 1, "5", BLOCK + 1),
    ]
    statement = flows.wallet_statement(transfers_frame(spark, rows))
    wallet_entries = statement.filter(statement.wallet_address == wallet(1))
    assert values(wallet_entries, "transfer_id", "direction", "running_net_usd") == [
        (1, "in", 2 * Decimal(max_amount)),
        (1, "out", 2 * Decimal(max_amount) - 5),
        (2, "in", Decimal(max_amount)),
        (3, "in", 2 * Decimal(max_amount)),
    ]


def test_block_gaps_include_leading_and_trailing_ranges(spark):
    first = USDC.first_block
    tip = USDC.first_block + 10**15
    stored = [
        transfer(n, block=b) for n, b in enumerate([5, first + 2, first + 3, tip + 9])
    ]
    fetches = [
        fetch(1, first + 3, tip, error="stored anyway"),
        fetch(2, first + 5, tip),
        fetch(3, tip, tip - 1, error=""),
        fetch(4, tip, tip, error=""),
    ]
    gaps = ledger.block_gaps(
        transfers_frame(spark, stored), fetches_frame(spark, fetches)
    )
    assert values(gaps, "first_block", "last_block", "failed_blocks") == [
        (first, first + 1, 0),
        (first + 4, first + 4, 0),
        (first + 6, tip, 1),
    ]


def test_failed_fetch_after_success_does_not_mark_block_failed(spark):
    fetches = [
        fetch(1),
        fetch(2, error="tied, lower id", second=9),
        fetch(3, error="", second=9),
        fetch(3, error="", second=9),
        fetch(4, BLOCK + 1, error="down"),
    ]
    logs = [log(), log(), log(BLOCK + 1), log(BLOCK + 2, address=None)]
    entries = ledger.block_ledger(
        fetches_frame(spark, fetches), logs_frame(spark, logs)
    )
    assert values(entries, *entries.columns) == [
        (BLOCK, "ok", 3, 2, 1, ""),
        (BLOCK + 1, "failed", 1, 1, 0, "down"),
        (BLOCK + 2, "empty", 0, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("name", "expected", "shuffles"),
    [
        ("decode_transfers", "FileScan", 0),
        ("whale_transfers", "GreaterThanOrEqual(adjusted_amount,50000", 0),
        ("whale_alerts", "TakeOrderedAndProject(limit=25", 0),
        ("logs_to_whale_alerts", "partial_min", 1),
        (
            "wallet_features",
            "ReadSchema: struct<sender_address:string,adjusted_amount:dec",
            1,
        ),
        ("anomaly_scores", "ArrowEvalPython", 1),
        ("largest_transfers", "row_number(), 25, Partial", 1),
        ("top_counterparties", "row_number(), 3, Partial", 3),
    ],
)
def test_rows_are_reduced_before_shuffle(spark, small_dir, name, expected, shuffles):
    plan = physical_plan(PLANS[name](spark, small_dir))
    assert expected in plan
    assert plan.count("- Exchange") == shuffles
