"""Check that the largest table is scanned at most twice, even when no lookup can be broadcast."""

import pytest

from whalewake.model.answers import point_in_time_risk
from whalewake.model.investigation import flagged_exposure, whale_sender_risk
from whalewake.operators.flows import wallet_statement
from whalewake.plans.workspace import load_current_model
from whalewake.sources.tables import read_table

REPORTS = {
    "whale_sender_risk": lambda transfers, model, requests: whale_sender_risk(
        transfers, model
    ),
    "flagged_exposure": lambda transfers, model, requests: flagged_exposure(
        transfers, model
    ),
    "point_in_time": lambda transfers, model, requests: point_in_time_risk(
        requests, transfers, [model]
    ),
    "wallet_statement": lambda transfers, model, requests: wallet_statement(transfers),
}


@pytest.mark.parametrize("name", REPORTS)
def test_transfers_are_scanned_at_most_twice(
    spark, small_dir, no_broadcast, watched, name
):
    transfers, scan_count = watched(read_table(spark, small_dir, "transfers"))
    requests = read_table(spark, small_dir, "risk_requests")
    assert REPORTS[name](
        transfers, load_current_model(spark, small_dir), requests
    ).collect()
    assert 1 <= scan_count() <= 2
