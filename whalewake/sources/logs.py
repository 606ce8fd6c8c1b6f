"""The log source interface used for ingestion, and its table-backed implementations."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.functions.blocks import ALL_BLOCKS, BlockRange, in_block_ranges
from whalewake.operators import replies
from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame, materialize
from whalewake.schemas import RAW_LOGS
from whalewake.settings import ERA_BLOCKS
from whalewake.sources.block_table import affected_block_ranges
from whalewake.sources.folders import append_writer


@dataclass(frozen=True)
class LogBatch:
    """The logs and fetch attempts for a set of complete blocks.

    ``fetches`` holds the blocks' full fetch history, or only new attempts if ``new_attempts``.
    """

    logs: DataFrame
    fetches: DataFrame
    bad_replies: DataFrame | None = None
    new_attempts: bool = False

    @classmethod
    def from_replies(
        cls,
        node_replies: DataFrame,
        now: datetime | None = None,
        new_attempts: bool = False,
    ) -> Self:
        """Build a batch from each block's first valid reply, reading and parsing replies once."""
        rejected_body = F.when(F.isnotnull("reason"), F.col("body"))
        parsed_df = materialize(
            replies.parse_replies(node_replies).withColumn("body", rejected_body)
        )
        outcomes = materialize(parsed_df.drop("entries"))
        return cls(
            replies.reply_logs(replies.first_valid_replies(parsed_df, outcomes)).drop(
                "reply_id"
            ),
            replies.replies_to_fetches(outcomes, now),
            replies.rejected_replies(outcomes),
            new_attempts,
        )


class LogSource(Protocol):
    """A source of event logs. Every method raises if the source is unreachable."""

    # Blocks per run when catching up. At most this many are reprocessed after an interruption.
    catch_up_blocks: int

    def tip(self, after: int) -> int | None:
        """Return the latest available block. May return None if there is none above ``after``."""

    def next_block(self, after: int) -> int | None:
        """Return the first block above ``after`` for which the source may have data."""

    def available(self, block_range: BlockRange) -> DataFrame:
        """Return each available ``block_number`` in the range, possibly with duplicates."""

    def deliver(self, block_range: BlockRange) -> LogBatch:
        """Fetch all available data for a block range."""

    def deliver_blocks(self, blocks: DataFrame) -> LogBatch:
        """Fetch all available data for the individual blocks in a ``block_number`` column."""


@dataclass(frozen=True)
class LandedLogs:
    """A log source backed by a fetcher's landing table and its fetch attempt history.

    The fetcher must write each block's logs atomically.
    """

    logs: DataFrame
    fetches: DataFrame
    catch_up_blocks: int = ERA_BLOCKS

    def tip(self, after: int) -> int | None:
        """Return the latest landed block up to the chain tip, which the fetcher usually lags."""
        chain_tip = self.fetches.agg(F.max("chain_tip")).scalar()
        landed_df = self.available(BlockRange(after + 1)).filter(
            F.col("block_number") <= chain_tip
        )
        return landed_df.agg(F.max("block_number")).first()[0]

    def next_block(self, after: int) -> int | None:
        return (
            self.available(BlockRange(after + 1)).agg(F.min("block_number")).first()[0]
        )

    def available(self, block_range: BlockRange) -> DataFrame:
        block_numbers = self.logs.select("block_number").union(
            self.fetches.select("block_number")
        )
        return block_numbers.filter(block_range.contains())

    def deliver(self, block_range: BlockRange) -> LogBatch:
        return LogBatch(
            self.logs.filter(block_range.contains()),
            self.fetches.filter(block_range.contains()),
        )

    def deliver_blocks(self, blocks: DataFrame) -> LogBatch:
        return LogBatch(*_filter_to_blocks(blocks, self.logs, self.fetches))


@dataclass(frozen=True)
class RecordedNode:
    """A log source that replays a node's recorded block ``replies`` and chain tip ``polls``.

    The node is treated as unreachable if the latest poll got no response.
    """

    replies: DataFrame
    polls: DataFrame
    catch_up_blocks: int = ERA_BLOCKS

    def tip(self, after: int) -> int | None:
        """Return the highest tip reported so far, since the reported tip can decrease."""
        latest_tip_expr = F.max_by("chain_tip", F.struct("polled_at", "poll_id"))
        latest_tip, max_tip = self.polls.agg(
            latest_tip_expr, F.max("chain_tip")
        ).first()
        if latest_tip is None:
            raise ConnectionError("the node did not report its newest block")
        return max_tip

    def next_block(self, after: int) -> int | None:
        return (
            self.available(BlockRange(after + 1)).agg(F.min("block_number")).first()[0]
        )

    def available(self, block_range: BlockRange) -> DataFrame:
        return self.replies.select("block_number").filter(block_range.contains())

    def deliver(self, block_range: BlockRange) -> LogBatch:
        return LogBatch.from_replies(self.replies.filter(block_range.contains()))

    def deliver_blocks(self, blocks: DataFrame) -> LogBatch:
        return LogBatch.from_replies(*_filter_to_blocks(blocks, self.replies))


def land_logs(
    logs: DataFrame, path: str, file_format: str = "json", num_files: int | None = None
) -> None:
    """Append logs to a landing folder, as JSON Lines by default.

    Set ``num_files`` if the folder feeds a stream. The logs are then range-partitioned into files
    of roughly equal size, each holding a narrow range of complete blocks.
    """
    if num_files:
        logs = logs.repartitionByRange(num_files, "block_number")
    append_writer(logs.select(RAW_LOGS.names)).format(file_format).save(path)


def scan_logs(
    spark: SparkSession,
    path: str,
    block_range: BlockRange = ALL_BLOCKS,
    file_format: str = "json",
) -> DataFrame:
    """Read the landed logs in a block range. Fails on a missing folder or a malformed record."""
    reader = spark.read.schema(RAW_LOGS).format(file_format).option("mode", "FAILFAST")
    return reader.load(path).filter(block_range.contains())


def _filter_to_blocks(blocks: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Filter each table to the given distinct blocks, scanning only the ranges that cover them."""
    block_keys = CountedFrame.of(blocks.select("block_number"))
    in_ranges = in_block_ranges(affected_block_ranges(block_keys.frame))
    return [
        join_lookup(df.filter(in_ranges), block_keys, "block_number", "left_semi")
        for df in tables
    ]
