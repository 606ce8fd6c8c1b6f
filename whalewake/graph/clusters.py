"""Wallet clusters: the connected components of the undirected payment graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.graph.components import LINKS_PER_CHUNK, connected_components
from whalewake.graph.edges import all_wallets, payment_edges
from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame, materialize
from whalewake.settings import ZERO_ADDRESS


def wallet_clusters(
    transfers: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each wallet with its cluster's ID (the minimum address) and size.

    A task holds at most ``links_per_chunk`` edges in memory at once, regardless of partition size.
    """
    wallets = all_wallets(transfers).filter(F.col("wallet_address") != ZERO_ADDRESS)
    edges = payment_edges(transfers).select("source", "target")
    components = connected_components(edges, links_per_chunk).toDF(
        "wallet_address", "label"
    )
    members = materialize(
        wallets.join(components, "wallet_address", "left").select(
            "wallet_address", F.coalesce("label", "wallet_address").alias("label")
        )
    )
    clusters = members.groupBy("label").agg(
        F.min("wallet_address").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_lookup(members, CountedFrame.of(clusters), "label").drop("label")
