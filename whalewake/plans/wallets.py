"""Model-independent wallet plans: features, flows and address lookups."""

from pyspark.sql import DataFrame, SparkSession

from whalewake.operators import features, flows, lookups
from whalewake.plans.decoding import new_transfers
from whalewake.runtime import CountedFrame, scratch_path
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.tables import read_table, read_tables


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every submitted address and normalize the valid ones for lookup."""
    return lookups.validate_addresses(read_table(spark, data_dir, "risk_requests"))


def wallet_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the wallet's outgoing activity for each request with a valid address."""
    return lookups.wallet_lookup(
        *read_tables(spark, data_dir, "risk_requests", "transfers")
    )


def wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer count, volume and mean size for each sender with at least two transfers."""
    return features.wallet_features(read_table(spark, data_dir, "transfers"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sender's three features as doubles, in model input order."""
    senders = features.sender_features(read_table(spark, data_dir, "transfers"))
    return features.feature_matrix(senders)


def wallets_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all eligible wallets by outgoing transfer count."""
    return features.wallets_by_activity(wallet_features(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each training feature."""
    return features.feature_summary(CountedFrame.of(wallet_features(spark, data_dir)))


def upsert_wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from stored transfers, then merge in new transfers from the logs."""
    table = FeatureTable(spark, scratch_path(spark, "features"))
    table.merge(read_table(spark, data_dir, "transfers"))
    return table.merge_batch(new_transfers(spark, data_dir), "raw_logs")


def wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each wallet's inflows, outflows, counterparty count and active block range."""
    return flows.wallet_flows(read_table(spark, data_dir, "transfers"))


def wallet_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's full transfer history with its running net flow."""
    return flows.wallet_statement(read_table(spark, data_dir, "transfers"))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's top three receivers by volume."""
    return flows.top_counterparties(read_table(spark, data_dir, "transfers"))


def wallet_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each eligible wallet's busiest 1,800-block rolling window to detect activity bursts."""
    return flows.wallet_velocity(read_table(spark, data_dir, "transfers"))
