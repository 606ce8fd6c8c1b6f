"""Check sketch estimates against exact results, within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pytest

from tests.comparing import physical_plan, run_sql
from whalewake.model.scaler import approx_scaler_statistics
from whalewake.operators import sketches
from whalewake.operators.features import wallet_features
from whalewake.plans import risk, risk_sql


@pytest.fixture(scope="module")
def transfers(spark):
    """Generate synthetic transfers with date gaps and sender cardinality above sketch capacity."""
    return spark.range(150_000, numPartitions=8).selectExpr(
        "47000000 + id * 13 as block_number",
        "timestamp_seconds(1772323200 + 86400 * array(0, 1, 6, 7, 20)[id % 5]) as ingested_at",
        "string(floor(if(id % 3 = 0, 100 * pow(rand(1), 2), 60000 * rand(2)))) as sender_address",
        "string(floor(90000 * rand(3))) as receiver_address",
        "cast(exp(12 * rand(4)) as decimal(20, 6)) as adjusted_amount",
    )


@pytest.fixture(scope="module")
def exact(transfers):
    pdf = transfers.toArrow().to_pandas()
    return pdf.assign(
        day=pdf.ingested_at.dt.tz_convert("UTC").dt.date,
        era=pdf.block_number // 1_000_000,
        usd=pdf.adjusted_amount.astype(float),
    )


def assert_rank_within_tolerance(estimate, values, probability):
    values = np.asarray(values)
    epsilon = 1e-9 * abs(estimate)
    assert (values < estimate - epsilon).sum() <= (probability + 0.001) * len(
        values
    ) + 1
    assert (values <= estimate + epsilon).sum() >= (probability - 0.001) * len(
        values
    ) - 1


def test_active_wallets_are_within_five_percent(transfers, exact):
    rows = sketches.approx_active_wallets(transfers).collect()
    assert {row.ingest_date: row.transfer_count for row in rows} == dict(
        exact.day.value_counts()
    )
    for row in rows:
        estimates = {0: row.day_wallets, 6: row.week_wallets, 99: row.total_wallets}
        for days, estimate in estimates.items():
            period = exact[
                exact.day.between(row.ingest_date - timedelta(days), row.ingest_date)
            ]
            wallets = {*period.sender_address, *period.receiver_address}
            assert estimate == pytest.approx(len(wallets), rel=0.05)


def test_amount_quantiles_are_within_rank_error(transfers, exact):
    rows = sketches.approx_amount_quantiles(transfers).collect()
    assert len(rows) == 5
    for day, count, *estimates in rows:
        amounts = exact.usd[exact.day == day]
        assert count == len(amounts)
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_rank_within_tolerance(estimate, amounts, probability)


def test_heavy_senders_include_all_heavy_hitters_and_exclude_infrequent_senders(
    transfers, exact
):
    rows = sketches.approx_heavy_senders(transfers).collect()
    for era, era_transfers in exact.groupby("era"):
        counts, total = era_transfers.sender_address.value_counts(), len(era_transfers)
        reported = {row.sender_address: row for row in rows if row.block_era == era}
        required, allowed = (
            set(counts.index[counts >= share * total]) for share in (0.005, 0.004)
        )
        assert set() < required <= set(reported) <= allowed
        for sender, row in reported.items():
            assert row.era_transfers == total
            assert abs(row.estimated_count - counts[sender]) <= 0.001 * total


@pytest.mark.parametrize(
    "name", ["active_wallets", "amount_quantiles", "heavy_senders"]
)
def test_sketches_do_not_coalesce_input_partitions(transfers, name):
    estimator = getattr(sketches, f"approx_{name}")
    assert "Coalesce" not in physical_plan(estimator(transfers))


def test_scaler_quartiles_are_within_rank_error(transfers, exact):
    senders = exact.groupby("sender_address").usd.agg(
        tx_count="count", total_volume_usd="sum", avg_tx_size="mean"
    )
    eligible = senders[senders.tx_count >= 2]
    rows = approx_scaler_statistics(wallet_features(transfers)).collect()
    assert {row.feature for row in rows} == set(eligible)
    for row in rows:
        assert (row.wallet_count, row.scale) == (len(eligible), row.q75 - row.q25 or 1)
        for estimate, probability in [(row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)]:
            assert_rank_within_tolerance(estimate, eligible[row.feature], probability)


def test_approx_threshold_flags_about_five_percent_of_wallets(spark, medium_dir):
    scored = run_sql(risk_sql.ANOMALY_SCORES, medium_dir).to_pandas()
    scores = scored.risk_score[scored.tx_count >= 2]
    count, threshold, flagged_count = risk.approx_anomaly_threshold(
        spark, medium_dir
    ).first()
    assert_rank_within_tolerance(threshold, scores, 0.05)
    assert (count, flagged_count) == (len(scores), (scores < threshold - 1e-12).sum())
