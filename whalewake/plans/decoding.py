"""Plans for each step of decoding landed logs and node replies into transfers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from whalewake.functions.blocks import BlockRange, block_era, in_block_ranges
from whalewake.operators import logs, replies, transactions
from whalewake.plans.workspace import (
    AS_OF,
    read_transfers_from_logs,
    create_empty_store,
)
from whalewake.runtime import materialize, scratch_path
from whalewake.schemas import TRANSFERS
from whalewake.sources import logs as landing
from whalewake.sources.block_table import affected_block_ranges
from whalewake.sources.tables import read_table

SCANNED_LOGS = BlockRange(49_999_991, 51_999_994)


def scan_logs(
    spark: SparkSession, data_dir: str, blocks: BlockRange = SCANNED_LOGS
) -> DataFrame:
    """Write all logs to a landing path as JSON Lines and read back an inclusive block range."""
    path = scratch_path(spark, "landing")
    landing.land_logs(read_table(spark, data_dir, "raw_logs"), path)
    return landing.scan_logs(spark, path, blocks)


def parse_node_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid node replies into raw logs and quarantine the invalid replies."""
    parsed = materialize(
        replies.parse_replies(read_table(spark, data_dir, "node_replies"))
    )
    create_empty_store(spark).bad_replies.append_unseen(
        replies.rejected_replies(parsed)
    )
    return replies.reply_logs(parsed)


def filter_transfer_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token's Transfer logs unchanged, filtering out other contracts and events."""
    return logs.filter_transfer_logs(read_table(spark, data_dir, "raw_logs"))


def normalize_tx_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the transaction hashes of text and binary logs to the format used in keys."""
    all_logs = read_table(spark, data_dir, "raw_logs").unionByName(
        logs.hex_encode_logs(read_table(spark, data_dir, "binary_logs"))
    )
    return logs.normalize_hashes(all_logs).select(
        "block_number", "log_index", "transaction_hash"
    )


def decode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender, receiver and normalised hash of every log, regardless of contract."""
    return logs.decode_addresses(read_table(spark, data_dir, "raw_logs"))


def decode_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every log's data field as an exact unsigned 256-bit amount."""
    return logs.decode_amounts(read_table(spark, data_dir, "raw_logs"))


def scale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact USD amount of each of the token's Transfer logs, where available."""
    return logs.scale_amounts(filter_transfer_logs(spark, data_dir))


def decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every Transfer log that fits the store schema."""
    return logs.decode_transfers(read_table(spark, data_dir, "raw_logs"))


def rejected_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Transfer logs that cannot be decoded or stored, with a rejection reason."""
    quarantine = create_empty_store(spark).quarantine
    quarantine.append_unseen(
        logs.rejected_logs(read_table(spark, data_dir, "raw_logs"))
    )
    return quarantine.read().drop("block_era")


def dedup_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each transaction's first valid log, with the count and USD volume of dropped events."""
    return transactions.dedup_transfers(decode_transfers(spark, data_dir))


def new_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in the logs that are not stored yet, comparing normalised hashes."""
    block_ranges = affected_block_ranges(read_table(spark, data_dir, "raw_logs"))
    stored = read_table(spark, data_dir, "transfers").filter(
        in_block_ranges(block_ranges)
    )
    return transactions.new_transfers(read_transfers_from_logs(spark, data_dir), stored)


def conform_transfers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Conform decoded transfers to the store schema, adding the ID, USD amount and ingest time."""
    conformed = transactions.conform_transfers(
        read_transfers_from_logs(spark, data_dir), now
    )
    return conformed.frame.select(*TRANSFERS.names, block_era())
