"""End-to-end ingest and repair plans, each run against an isolated store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.functions.blocks import BlockRange
from whalewake.jobs import ingest, maintenance
from whalewake.plans.workspace import (
    AS_OF,
    ON_CHAIN_COLUMNS,
    create_populated_store,
    create_empty_store,
)
from whalewake.runtime import scratch_path
from whalewake.schemas import STRING
from whalewake.sources.logs import LandedLogs, RecordedNode
from whalewake.sources.tables import read_table, read_tables

SCANNED_TRANSFERS = BlockRange(47_500_000, 48_999_999)


def write_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transfers to a new store partitioned by block era, and read them back."""
    return create_populated_store(spark, data_dir).scan()


def scan_transfers(
    spark: SparkSession, data_dir: str, blocks: BlockRange = SCANNED_TRANSFERS
) -> DataFrame:
    """Read an inclusive block range from the store, pruning partitions outside the range."""
    return create_populated_store(spark, data_dir).scan(blocks)


def append_transfers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Append new transactions from the logs to the store and return the inserted rows."""
    store = create_populated_store(spark, data_dir)
    last_id = store.last_id()
    ingest.ingest_logs(read_table(spark, data_dir, "raw_logs"), store, now=now)
    return store.scan().filter(F.col("transfer_id") > last_id)


def incremental_ingest(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Ingest from the store's checkpoint to the chain tip, skipping failed blocks."""
    store = create_populated_store(spark, data_dir)
    ingest.catch_up(_read_landed_logs(spark, data_dir), store, now=now)
    return store.scan().select(*ON_CHAIN_COLUMNS, "block_era")


def live_node_ingest(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Ingest incrementally from a recorded node, skipping blocks without a valid reply.

    A run fails without writing while the node is unreachable, so the result matches a run at the
    last successful poll. If no poll succeeded, the store is unchanged.
    """
    replies, polls = read_tables(spark, data_dir, "node_replies", "tip_polls")
    store = create_populated_store(spark, data_dir)
    ok_polls = polls.filter("chain_tip is not null")
    if not ok_polls.isEmpty():
        ingest.catch_up(RecordedNode(replies, ok_polls), store, now=now)
    return store.scan().select(*ON_CHAIN_COLUMNS, "block_era")


def backfill_ingest(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Backfill the store from all landed blocks; ``is_new`` marks the inserted transfers."""
    store = create_populated_store(spark, data_dir)
    is_new = F.col("transfer_id") > store.last_id()
    ingest.backfill(_read_landed_logs(spark, data_dir), store, now=now)
    return store.scan().select(*ON_CHAIN_COLUMNS, is_new.alias("is_new"))


def node_reply_ingest(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build a store from recorded node replies, skipping blocks without a valid reply."""
    store = create_empty_store(spark)
    ingest.ingest_replies(read_table(spark, data_dir, "node_replies"), store, now)
    return store.scan().select(*ON_CHAIN_COLUMNS, "block_era")


def mixed_form_ingest(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build a single store from both hex-encoded and binary logs."""
    store = create_empty_store(spark, seen_in=STRING)
    text_logs, binary_logs = read_tables(spark, data_dir, "raw_logs", "binary_logs")
    ingest.ingest_mixed_forms(text_logs, binary_logs, store, now)
    return store.scan().select(*ON_CHAIN_COLUMNS, "seen_in")


def ingest_all_events(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build a store of every Transfer event, not only the first of each transaction."""
    store = create_empty_store(spark, every_event=True)
    ingest.ingest_logs(read_table(spark, data_dir, "raw_logs"), store, now=now)
    return store.scan().select(*ON_CHAIN_COLUMNS, "log_index", "block_era")


def replay_failed_blocks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Ingest skipped blocks that were later fetched, and report every skipped block's status."""
    store = create_populated_store(spark, data_dir)
    return ingest.replay_skipped_blocks(_read_landed_logs(spark, data_dir), store, now)


def repair_transfer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the transfers with normalised hashes, deduplicating on the normalised key."""
    transfers = read_table(spark, data_dir, "transfers")
    repaired = maintenance.repair_transfer_keys(transfers, scratch_path(spark, "store"))
    return repaired.scan().drop("block_era")


def _read_landed_logs(spark: SparkSession, data_dir: str) -> LandedLogs:
    return LandedLogs(*read_tables(spark, data_dir, "raw_logs", "block_fetches"))
