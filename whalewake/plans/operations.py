"""Operational reports on ingest progress, failures, gaps and store data quality."""

from pyspark.sql import DataFrame, SparkSession

from whalewake.operators import audit, ledger
from whalewake.plans.workspace import create_empty_store
from whalewake.sources.tables import read_table, read_tables


def ingest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkpoint block after which ingest resumes."""
    return ledger.ingest_checkpoint(read_table(spark, data_dir, "transfers"))


def next_block_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next five blocks to ingest, with their landed log counts."""
    tables = read_tables(spark, data_dir, "transfers", "block_fetches", "raw_logs")
    return ledger.next_block_batch(*tables)


def block_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one status row per block, so that failed blocks can be found and replayed."""
    table = create_empty_store(spark).ledger
    table.upsert(
        ledger.block_ledger(*read_tables(spark, data_dir, "block_fetches", "raw_logs"))
    )
    return table.read()


def block_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the block ranges that were neither stored nor fetched and need backfilling."""
    return ledger.block_gaps(
        *read_tables(spark, data_dir, "transfers", "block_fetches")
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch failures and lag behind the chain tip per two-minute window."""
    return ledger.ingest_lag(read_table(spark, data_dir, "block_fetches"))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per block that a log replay would read, reject, attempt and insert."""
    return audit.ingest_report(*read_tables(spark, data_dir, "raw_logs", "transfers"))


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store against the landed logs by transaction."""
    return audit.reconcile_store(*read_tables(spark, data_dir, "raw_logs", "transfers"))


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate transactions, malformed identifiers and amount mismatches per block era."""
    return audit.store_audit(read_table(spark, data_dir, "transfers"))
