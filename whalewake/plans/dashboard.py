"""Dashboard plans: whale alerts, summary counts and daily metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from whalewake.operators import sketches, stats, timeline, whales
from whalewake.operators.features import sender_totals
from whalewake.plans.workspace import AS_OF, load_model_info
from whalewake.sources.tables import read_table


def whale_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored transfers of at least 50,000 USD."""
    return whales.whale_transfers(read_table(spark, data_dir, "transfers"))


def whale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 latest whale transfers in the store."""
    return whales.whale_alerts(read_table(spark, data_dir, "transfers"))


def logs_to_whale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 latest whale transfers directly from the raw logs."""
    return whales.alerts_from_logs(read_table(spark, data_dir, "raw_logs"))


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored transfers."""
    return stats.total_records(read_table(spark, data_dir, "transfers"))


def eligible_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the senders with at least two transfers."""
    return stats.eligible_wallets(read_table(spark, data_dir, "transfers"))


def service_stats(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report the record count, number of wallets eligible for training, and model version."""
    totals = sender_totals(read_table(spark, data_dir, "transfers"))
    return stats.service_stats(totals, load_model_info(spark, data_dir), now)


def daily_transfer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume and counts of transfers, whale transfers, senders and receivers."""
    return timeline.daily_transfer_metrics(read_table(spark, data_dir, "transfers"))


def largest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 25 largest transfers."""
    return timeline.largest_transfers(read_table(spark, data_dir, "transfers"))


def eligible_wallet_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report eligible wallet growth and the days on which retraining would have been due."""
    return timeline.eligible_wallet_growth(read_table(spark, data_dir, "transfers"))


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative active wallet counts."""
    return sketches.approx_active_wallets(read_table(spark, data_dir, "transfers"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of transfer amounts."""
    return sketches.approx_amount_quantiles(read_table(spark, data_dir, "transfers"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent senders (heavy hitters) per block era, with estimated counts."""
    return sketches.approx_heavy_senders(read_table(spark, data_dir, "transfers"))
