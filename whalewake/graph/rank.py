"""Weighted PageRank on the payment graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.functions.amounts import safe_ratio, usd_sum
from whalewake.operators.flows import pair_totals, explode_transfer_directions
from whalewake.operators.joins import ReusableSkewJoiner, join_lookup
from whalewake.runtime import CountedFrame, materialize, materialize_with_metrics


def wallet_flow_rank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank weighted by USD sent. Exchanges and protocols rank highest; ranks sum to 1.

    Each wallet's rank is ``base_rank * (1 + boost)``, where ``base_rank`` is the same for all
    wallets and ``boost`` comes from its inflow. Because ranks sum to 1, the next base rank follows
    from the total inflow, which is collected as a metric during materialisation. Dangling nodes
    (wallets that send nothing) therefore need no separate pass, and each iteration is one join
    and one aggregation, both on numeric IDs.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    wallets, edges = _weighted_graph(transfers)
    uniform_rank = 1 / max(wallets.size, 1)
    base_rank = uniform_rank
    boosts = CountedFrame(wallets.frame.selectExpr("id", "0D as boost").limit(0), 0)
    relative_rank = F.expr("1 + coalesce(boost, 0)")
    inflow = F.sum(relative_rank * F.col("weight")).alias("inflow")
    metrics = F.count("*"), F.expr("coalesce(sum(inflow), 0)")
    with ReusableSkewJoiner(edges, "id") as edge_joiner:
        for _ in range(iterations):
            inflows = (
                edge_joiner.join(boosts, "left").groupBy("receiver_id").agg(inflow)
            )
            inflows, num_receivers, total_inflow = materialize_with_metrics(
                inflows, *metrics
            )
            damped_base_rank = damping * base_rank
            base_rank = (1 - damped_base_rank * total_inflow) * uniform_rank
            boost = F.col("inflow") * (damped_base_rank / base_rank)
            boosts = CountedFrame(inflows.select("receiver_id", boost), num_receivers)
            boosts = boosts.renamed("id", "boost")
    ranked = join_lookup(wallets.frame, boosts, "id")
    return ranked.select(
        "wallet_address", (base_rank * relative_rank).alias("flow_rank")
    )


def _weighted_graph(transfers: DataFrame) -> tuple[CountedFrame, DataFrame]:
    """Return wallets with a numeric ``id``, and edges weighted by their share of sender outflow."""
    pairs = materialize(pair_totals(transfers).drop("transfer_count"))
    is_payment = F.expr("volume_usd > 0 and sender_address != receiver_address")
    outflow = usd_sum(
        F.when(is_payment & (F.col("direction") == "out"), F.col("volume_usd"))
    )
    wallets = CountedFrame.of(
        explode_transfer_directions(pairs)
        .groupBy("wallet_address")
        .agg(outflow.alias("paid_out"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    senders = wallets.renamed("sender_address", "paid_out", "id")
    receivers = wallets.select("wallet_address", "id").renamed(
        "receiver_address", "receiver_id"
    )
    weighted_pairs = materialize(
        join_lookup(pairs.filter(is_payment), senders, "sender_address").select(
            "id",
            "receiver_address",
            safe_ratio("volume_usd", "paid_out").alias("weight"),
        )
    )
    edges = join_lookup(weighted_pairs, receivers, "receiver_address").drop(
        "receiver_address"
    )
    return wallets, materialize(edges)
