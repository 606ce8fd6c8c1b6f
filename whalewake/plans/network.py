"""Multi-hop graph analytics on the payment network."""

from pyspark.sql import DataFrame, SparkSession

from whalewake.graph import clusters, rank, reach
from whalewake.model.investigation import flagged_wallets
from whalewake.plans.workspace import load_current_model
from whalewake.sources.tables import read_table


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets into the connected components of the payment graph."""
    return clusters.wallet_clusters(read_table(spark, data_dir, "transfers"))


def hops_from_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wallet reachable from a flagged wallet, with its minimum hop count."""
    transfers = read_table(spark, data_dir, "transfers")
    return reach.hops_from(
        flagged_wallets(transfers, load_current_model(spark, data_dir)), transfers
    )


def whale_fund_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest block at which whale transfer funds could have reached each wallet."""
    return reach.whale_fund_trace(read_table(spark, data_dir, "transfers"))


def wallet_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wallets using PageRank weighted by transfer volume."""
    return rank.wallet_flow_rank(read_table(spark, data_dir, "transfers"))
