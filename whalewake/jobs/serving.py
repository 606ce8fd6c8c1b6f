"""Serving queries: whale alerts, summary statistics and wallet risk.

These are polled frequently, so each provides a way to avoid a full scan of the store.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from whalewake.functions.blocks import BlockRange
from whalewake.model import answers
from whalewake.operators import stats, whales
from whalewake.operators.features import sender_totals
from whalewake.operators.lookups import requested_wallets
from whalewake.settings import DEFAULT_ALERT_LIMIT, MAX_ALERT_LIMIT, WHALE_THRESHOLD_USD
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.models import ModelFolder
from whalewake.sources.store import TransferStore

# Lookback windows of roughly 30 minutes, one day and one month.
_LOOKBACK_BLOCKS = (1_000, 40_000, 1_200_000)


def whale_alerts(
    store: TransferStore,
    threshold: int | Decimal = WHALE_THRESHOLD_USD,
    limit: int = DEFAULT_ALERT_LIMIT,
) -> DataFrame:
    """Return the latest whale transfers, scanning older blocks only if too few are found."""
    latest_block = store.highest_block()
    for lookback in _LOOKBACK_BLOCKS:
        recent_transfers = store.scan(BlockRange(first=latest_block - lookback))
        alerts = whales.whale_alerts(recent_transfers, threshold, limit)
        if alerts.count() == min(limit, MAX_ALERT_LIMIT):
            return alerts
    return whales.whale_alerts(store.scan(), threshold, limit)


def service_stats(
    store: TransferStore,
    models: ModelFolder,
    now: datetime | None = None,
    features: FeatureTable | None = None,
) -> DataFrame:
    """Return the store size (as of the last ``features`` merge, if given) and model version."""
    senders = features.read() if features else sender_totals(store.scan())
    return stats.service_stats(senders, models.info(), now)


def wallet_risk(
    requests: DataFrame,
    store: TransferStore,
    models: ModelFolder,
    now: datetime | None = None,
    features: FeatureTable | None = None,
) -> DataFrame:
    """Score requested wallets with the active model, as of the last ``features`` merge if given."""
    if features:
        senders = features.lookup(requested_wallets(requests))
        return answers.risk_of_senders(requests, senders, models.load(), now)
    return answers.wallet_risk(requests, store.scan(), models.load(), now)
