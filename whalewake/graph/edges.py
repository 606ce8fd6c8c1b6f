"""Vertices and edges of the payment graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.settings import ZERO_ADDRESS


def all_wallets(transfers: DataFrame) -> DataFrame:
    """Return the distinct sender and receiver addresses."""
    addresses = F.explode(F.array("sender_address", "receiver_address"))
    return transfers.select(addresses.alias("wallet_address")).distinct()


def payment_edges(transfers: DataFrame) -> DataFrame:
    """Return positive-amount transfers between different wallets as ``source``/``target`` edges.

    Mints and burns are excluded because the zero address would connect unrelated wallets.
    """
    source, target = F.col("source"), F.col("target")
    between_wallets = (
        (source != target) & (source != ZERO_ADDRESS) & (target != ZERO_ADDRESS)
    )
    edges = transfers.withColumnsRenamed(
        {"sender_address": "source", "receiver_address": "target"}
    )
    return edges.filter(between_wallets & (F.col("adjusted_amount") > 0))
