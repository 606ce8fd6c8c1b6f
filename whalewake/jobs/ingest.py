"""Ingest logs into the transfer store: incremental loads, backfills and failure recovery."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.amounts import usd_sum
from whalewake.functions.blocks import ALL_BLOCKS, BlockRange, in_block_ranges
from whalewake.operators import ledger
from whalewake.operators.logs import (
    classify_logs,
    filter_transfer_logs,
    hex_encode_logs,
    split_classified_logs,
)
from whalewake.operators.transactions import EVENT_KEY, dedup_events, first_logs
from whalewake.runtime import (
    CountedFrame,
    run_concurrently,
    empty_frame,
    materialize,
    materialize_with_metrics,
)
from whalewake.schemas import TRANSFERS
from whalewake.settings import BLOCKS_PER_RUN, ERA_BLOCKS
from whalewake.sources.block_table import affected_block_ranges
from whalewake.sources.logs import LogBatch, LandedLogs, LogSource
from whalewake.sources.store import TransferStore

logger = logging.getLogger(__name__)

# Lookback window that every run checks for late-arriving blocks: about one day of blocks.
LATE_BLOCKS = 43_200


@dataclass(frozen=True)
class IngestRun:
    """The block range processed and the number of rows written by one incremental run."""

    blocks: BlockRange
    rows_written: int


def ingest_logs(
    logs: DataFrame,
    store: TransferStore,
    *aggregates: Column,
    now: datetime | None = None,
) -> CountedFrame:
    """Quarantine invalid Transfer logs, and write and return the new transfers.

    ``logs`` is read once and must contain complete blocks, or a later log could be mistaken for a
    transaction's first. ``aggregates`` run per transaction and populate the store's extra columns.
    """
    return _DecodedBatch.of(filter_transfer_logs(logs, store.token), store).write(
        aggregates, now
    )


def ingest_delivery(
    batch: LogBatch,
    store: TransferStore,
    now: datetime | None = None,
    status: str | None = None,
) -> CountedFrame:
    """Ingest a batch of logs, skipping failed blocks, and return the transfers written.

    Each block's outcome, or ``status`` if given, is committed to the ledger only after the
    transfers have been written successfully.
    """
    fetches = batch.fetches
    bad_replies = batch.bad_replies
    decoded = _DecodedBatch.of(ledger.drop_failed_blocks(batch.logs, fetches), store)

    def stage_ledger() -> Callable[[], None]:
        entries = ledger.block_ledger_from_classified(fetches, decoded.classified)
        if store.ledger:
            existing = store.ledger.read().filter(
                in_block_ranges([*decoded.blocks, *affected_block_ranges(fetches)])
            )
            entries = ledger.merge_ledger_entries(entries, existing, batch.new_attempts)
        if status:
            entries = entries.withColumn("status", F.lit(status))
        return store.ledger.stage(entries)

    def write_bad_replies() -> None:
        if bad_replies is not None:
            store.bad_replies.append_unseen(
                bad_replies, affected_block_ranges(bad_replies)
            )

    new_transfers, commit_ledger, _ = run_concurrently(
        fetches.sparkSession,
        lambda: decoded.write((), now),
        stage_ledger,
        write_bad_replies,
    )
    commit_ledger()
    return new_transfers


def ingest_next_blocks(
    source: LogSource,
    store: TransferStore,
    max_blocks: int = BLOCKS_PER_RUN,
    now: datetime | None = None,
) -> IngestRun | None:
    """Ingest the next block range after the checkpoint; return None if there is nothing to do.

    The checkpoint never advances past the source's latest block. Recent late-arriving blocks
    behind the checkpoint are also ingested and count towards the rows written.
    """
    checkpoint = current_checkpoint(store)
    blocks = ledger.next_block_range(
        checkpoint, source.tip(after=checkpoint), max_blocks
    )
    late_run = ingest_late_blocks(source, store, LATE_BLOCKS, now)
    if not blocks:
        return late_run
    run = _ingest_range(source, store, blocks, now)
    return (
        IngestRun(blocks, run.rows_written + late_run.rows_written) if late_run else run
    )


def catch_up(
    source: LogSource,
    store: TransferStore,
    max_blocks: int | None = None,
    now: datetime | None = None,
) -> list[IngestRun]:
    """Ingest batches up to the tip observed at the start. Batch size defaults to the source's."""
    max_blocks = source.catch_up_blocks if max_blocks is None else max_blocks
    checkpoint = current_checkpoint(store)
    tip = source.tip(after=checkpoint)
    late_run = ingest_late_blocks(source, store, LATE_BLOCKS, now)
    runs = [late_run] if late_run else []
    while blocks := ledger.next_block_range(checkpoint, tip, max_blocks):
        runs.append(_ingest_range(source, store, blocks, now))
        checkpoint = blocks.last
        if checkpoint < tip and not runs[-1].rows_written:
            # Skip gaps in the source to avoid running a series of empty batches.
            checkpoint = min(source.next_block(after=checkpoint) or tip, tip) - 1
    return runs


def ingest_late_blocks(
    source: LogSource,
    store: TransferStore,
    lookback: int | None = None,
    now: datetime | None = None,
) -> IngestRun | None:
    """Ingest late-arriving blocks now available in the source; return None if there are none.

    A block is late if incremental ingestion has passed it and it has no ledger entry. Only the
    last ``lookback`` blocks are checked, or by default all blocks since the first run.
    """
    if not store.runs:
        return None
    start = store.runs.entry(1)["checkpoint"]
    checkpoint = current_checkpoint(store)
    lower_bound = start if lookback is None else max(start, checkpoint - lookback)
    lookback_range = BlockRange(lower_bound + 1, checkpoint)
    entries = store.ledger.read().filter(lookback_range.contains())
    late_df = (
        source.available(lookback_range)
        .distinct()
        .join(entries, "block_number", "left_anti")
    )
    if isinstance(source, LandedLogs):
        # A block appears empty if its fetch record arrives before its logs.
        logs = source.deliver_blocks(entries.filter("status = 'empty'")).logs
        late_df = late_df.union(
            filter_transfer_logs(logs, store.token).select("block_number").distinct()
        )
    late_df, late_count = materialize_with_metrics(late_df, F.count("*"))
    if not late_count:
        return None
    rows_written = ingest_delivery(source.deliver_blocks(late_df), store, now).size
    logger.info("%d late blocks: %d transfers written", late_count, rows_written)
    return IngestRun(lookback_range, rows_written)


def current_checkpoint(store: TransferStore) -> int:
    """Return the last block processed by incremental ingestion.

    Before the first run, this is the highest stored block. After that, the run journal is the
    source of truth: the highest stored block does not advance on empty or failed blocks, and can
    be too far ahead after an interrupted write.
    """
    last_run = store.runs.latest()
    return last_run["checkpoint"] if last_run else store.highest_block()


def backfill(
    source: LogSource,
    store: TransferStore,
    blocks: BlockRange = ALL_BLOCKS,
    now: datetime | None = None,
) -> int:
    """Replay a block range regardless of the checkpoint; return the number of transfers added."""
    return ingest_delivery(source.deliver(blocks), store, now).size


def ingest_replies(
    replies: DataFrame, store: TransferStore, now: datetime | None = None
) -> int:
    """Ingest logs from recorded node responses and return the number of transfers written."""
    return ingest_delivery(LogBatch.from_replies(replies, now), store, now).size


def ingest_mixed_forms(
    text_logs: DataFrame,
    binary_logs: DataFrame,
    store: TransferStore,
    now: datetime | None = None,
) -> int:
    """Ingest hex-encoded and binary logs together, so a transaction in both gets a single key.

    If the store has a ``seen_in`` column, it records which formats contained the transaction.
    """
    combined_logs = text_logs.withColumn("form", F.lit("text")).unionByName(
        hex_encode_logs(binary_logs).withColumn("form", F.lit("bytes"))
    )
    seen_in = F.when(F.min("form") == F.max("form"), F.min("form")).otherwise("both")
    return ingest_logs(combined_logs, store, seen_in.alias("seen_in"), now=now).size


def replay_skipped_blocks(
    source: LandedLogs, store: TransferStore, now: datetime | None = None
) -> DataFrame:
    """Load blocks whose first fetch failed but a retry succeeded; return a per-block report.

    Logs are read only around recovered blocks that the ledger does not yet mark as loaded.
    """
    skipped = materialize(ledger.skipped_blocks(source.fetches))
    loaded = store.ledger.read().filter("status != 'failed'")
    pending, recovered_count, failed_count = materialize_with_metrics(
        skipped.join(loaded, "block_number", "left_anti"),
        F.count_if(F.col("status") == "recovered"),
        F.count_if(F.col("status") == "failed"),
    )
    new_transfers = empty_frame(skipped.sparkSession, TRANSFERS)
    if recovered_count:
        batch = source.deliver_blocks(pending.filter("status = 'recovered'"))
        new_transfers = ingest_delivery(batch, store, now, "recovered").frame
    if failed_count:
        fetches_only = LandedLogs(source.logs.limit(0), source.fetches)
        ingest_delivery(
            fetches_only.deliver_blocks(pending.filter("status = 'failed'")), store, now
        )

    block_totals = new_transfers.groupBy("block_number").agg(
        F.count("*").alias("transfers_added"),
        usd_sum("adjusted_amount").alias("volume_usd"),
    )
    report = skipped.join(block_totals, "block_number", "left")
    return report.fillna(0, ["transfers_added", "volume_usd"])


def refetch_failed_blocks(
    source: LogSource, store: TransferStore, now: datetime | None = None
) -> int:
    """Refetch and ingest every block that the ledger marks as failed."""
    failed_blocks = store.ledger.read().filter("status = 'failed'")
    return ingest_delivery(source.deliver_blocks(failed_blocks), store, now).size


def _ingest_range(
    source: LogSource, store: TransferStore, blocks: BlockRange, now: datetime | None
) -> IngestRun:
    if not store.runs:
        store.runs.record({"checkpoint": blocks.first - 1})
    rows_written = ingest_delivery(source.deliver(blocks), store, now).size
    store.runs.record(
        {
            "first_block": blocks.first,
            "checkpoint": blocks.last,
            "rows_written": rows_written,
        }
    )
    logger.info(
        "blocks %d to %d: %d transfers written", blocks.first, blocks.last, rows_written
    )
    return IngestRun(blocks, rows_written)


@dataclass(frozen=True)
class _DecodedBatch:
    """A batch of logs, decoded once and materialized, with the block ranges it covers."""

    classified: DataFrame
    blocks: list[BlockRange]
    n_usable: int
    n_rejected: int
    store: TransferStore

    @classmethod
    def of(cls, logs: DataFrame, store: TransferStore) -> Self:
        classified, first, last, *counts = materialize_with_metrics(
            classify_logs(logs, store.token),
            F.min("block_number"),
            F.max("block_number"),
            F.count("decoded"),
            F.count("rejected"),
        )
        is_small_range = first is not None and last - first < ERA_BLOCKS
        blocks = (
            [BlockRange(first, last)]
            if is_small_range
            else affected_block_ranges(classified)
        )
        return cls(classified, blocks, *counts, store)

    def write(self, aggregates: Sequence[Column], now: datetime | None) -> CountedFrame:
        """Append valid transfers, quarantine rejected logs, and return the transfers written."""
        store = self.store
        spark = self.classified.sparkSession
        decoded, rejected = split_classified_logs(self.classified, store.token)

        def append_transfers() -> CountedFrame:
            if not self.n_usable:
                return CountedFrame(empty_frame(spark, store.transfers.schema), 0)
            if store.key == EVENT_KEY:
                return store.append(dedup_events(decoded), self.blocks, now)
            return store.append(first_logs(decoded, *aggregates), self.blocks, now)

        def quarantine_rejected_logs() -> None:
            if self.n_rejected:
                store.quarantine.append_unseen(rejected, self.blocks)

        return run_concurrently(spark, append_transfers, quarantine_rejected_logs)[0]
