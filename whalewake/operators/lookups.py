"""Validate requested wallet addresses and look up their activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.identifiers import is_wallet_address, lookup_address
from whalewake.operators.features import sender_features
from whalewake.operators.joins import can_broadcast, join_lookup
from whalewake.runtime import CountedFrame

# Maps internal feature names to response column names.
RESPONSE_COLUMN_NAMES = {
    "tx_count": "transaction_count",
    "total_volume_usd": "total_volume_usd",
    "avg_tx_size": "average_transaction_size",
}


def validate_addresses(requests: DataFrame) -> DataFrame:
    """Return each request's raw address, a validity flag, and the normalized address if valid."""
    return requests.select(
        "request_id",
        "wallet_address",
        is_wallet_address("wallet_address").alias("is_valid"),
        lookup_address("wallet_address").alias("lookup_address"),
    )


def requested_wallets(requests: DataFrame) -> CountedFrame:
    """Return the distinct valid addresses in the requests as ``sender_address``."""
    addresses = requests.select(
        lookup_address("wallet_address").alias("sender_address")
    )
    return CountedFrame.of(addresses.dropna().distinct())


def prefilter_requested_transfers(
    requests: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return a superset of the transfers sent by the requested wallets.

    If the wallets can be broadcast, other transfers are dropped during the scan. Otherwise
    filtering would need an extra shuffle, and it is cheaper to aggregate all transfers.
    """
    wallets = requested_wallets(requests)
    if not can_broadcast(wallets):
        return transfers
    return join_lookup(transfers, wallets, "sender_address", "left_semi")


def requested_sender_features(requests: DataFrame, transfers: DataFrame) -> DataFrame:
    """Compute features for only the requested wallets that have outgoing transfers."""
    wallets = requested_wallets(requests)
    if can_broadcast(wallets):
        return sender_features(
            join_lookup(transfers, wallets, "sender_address", "left_semi")
        )
    return sender_features(transfers).join(
        wallets.frame.toDF("wallet_address"), "wallet_address"
    )


def activity_columns() -> list[Column]:
    """Return the wallet join key and the feature columns aliased to their response names."""
    features = [
        F.col(feature).alias(name) for feature, name in RESPONSE_COLUMN_NAMES.items()
    ]
    return [F.col("wallet_address").alias("lookup_address"), *features]


def wallet_lookup(requests: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return outgoing activity for each valid request, with zeros for wallets that sent nothing."""
    senders = requested_sender_features(requests, transfers)
    valid_requests = validate_addresses(requests).filter("is_valid")
    return (
        join_lookup(
            valid_requests,
            CountedFrame.of(senders.select(activity_columns())),
            "lookup_address",
        )
        .select("request_id", "wallet_address", *RESPONSE_COLUMN_NAMES.values())
        .fillna(0, list(RESPONSE_COLUMN_NAMES.values()))
    )
