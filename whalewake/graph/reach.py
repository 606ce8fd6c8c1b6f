"""Downstream reachability from flagged wallets and whale transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.amounts import is_whale
from whalewake.graph.edges import payment_edges
from whalewake.graph.search import (
    DEFAULT_PACING,
    SearchTuning,
    PropagationRules,
    propagate_min_labels,
)
from whalewake.runtime import materialize
from whalewake.settings import ZERO_ADDRESS


def hops_from(
    sources: DataFrame, transfers: DataFrame, tuning: SearchTuning = DEFAULT_PACING
) -> DataFrame:
    """Return each wallet reachable from ``sources``, with its nearest source and hop count."""

    def make_label(hops: Column, nearest_source: Column) -> Column:
        return F.struct(hops.alias("hops"), nearest_source.alias("nearest_flagged"))

    rules = PropagationRules(
        extend=lambda label, hops: make_label(
            label["hops"] + hops, label["nearest_flagged"]
        ),
        chain=lambda first, second: first + second,
        may_improve=lambda label, hops: F.lit(False),
    )
    wallet = F.col("wallet_address")
    seeds = sources.filter(wallet != ZERO_ADDRESS).select(
        wallet, make_label(F.lit(0), wallet).alias("label")
    )
    pairs = materialize(payment_edges(transfers).select("source", "target").distinct())
    edges = pairs.withColumn("leg", F.lit(1))
    return propagate_min_labels(seeds, edges, rules, tuning).select(
        "wallet_address", "label.*"
    )


def whale_fund_trace(
    transfers: DataFrame, tuning: SearchTuning = DEFAULT_PACING
) -> DataFrame:
    """Find the earliest block at which funds from a whale transfer could have reached each wallet.

    Funds can only be forwarded in a later block than the one they arrived in. ``direct`` marks the
    wallets that received a whale transfer themselves in that earliest block.
    """

    def make_label(block: Column, relayed: bool) -> Column:
        return F.struct(block.alias("block"), F.lit(relayed).alias("relayed"))

    def make_leg(start_block: Column, end_block: Column) -> Column:
        return F.struct(start_block.alias("departs"), end_block.alias("arrives"))

    def extend(label: Column, leg: Column) -> Column:
        return F.when(
            label["block"] < leg["departs"], make_label(leg["arrives"], relayed=True)
        )

    def chain(first: Column, second: Column) -> Column:
        is_chronological = first["arrives"] < second["departs"]
        return F.when(is_chronological, make_leg(first["departs"], second["arrives"]))

    def may_improve(label: Column, leg: Column) -> Column:
        return leg["arrives"] < label["block"]

    payments = payment_edges(transfers)
    block = F.col("block_number")
    seeds = (
        payments.filter(is_whale())
        .groupBy(F.col("target").alias("wallet_address"))
        .agg(make_label(F.min(block), relayed=False).alias("label"))
    )
    edges = payments.select("source", "target", make_leg(block, block).alias("leg"))
    return propagate_min_labels(
        seeds, edges, PropagationRules(extend, chain, may_improve), tuning
    ).select(
        "wallet_address",
        F.col("label.block").alias("earliest_block"),
        (~F.col("label.relayed")).alias("direct"),
    )
