"""Streaming dashboard and operational metrics: summary counts, volume, and fetch status."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from whalewake.operators.ledger import fetch_status
from whalewake.operators.metadata import ModelInfo
from whalewake.operators.stats import with_retrain_flag
from whalewake.operators.timeline import volume_windows
from whalewake.runtime import empty_frame
from whalewake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, USD_TOTAL, struct
from whalewake.sources.folders import Folder
from whalewake.sources.journal import Journal
from whalewake.sources.keyed_table import KeyedTable
from whalewake.streaming.runner import Schedule

_STATS_SCHEMA = struct(
    total_records=LONG,
    eligible_wallets=LONG,
    highest_block=LONG,
    trained_wallets=LONG,
    retrain=BOOLEAN,
)
_VOLUME_WINDOWS_SCHEMA = struct(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    transfer_count=LONG,
    volume_usd=USD_TOTAL,
    whale_count=LONG,
    whale_volume_usd=USD_TOTAL,
)
_FETCH_STATUS_SCHEMA = struct(
    block_number=LONG,
    status=STRING,
    attempts=LONG,
    failed_attempts=LONG,
    first_success_at=TIMESTAMP,
    last_attempt_at=TIMESTAMP,
)


def read_latest_stats(journal: Journal) -> DataFrame:
    """Return the latest row published by :func:`stream_service_stats`."""
    return journal.latest_frame(_STATS_SCHEMA)


def stream_service_stats(
    transfers: DataFrame,
    get_model_info: Callable[[], ModelInfo],
    journal: Journal,
    config: Schedule,
) -> StreamingQuery:
    """Publish the summary counts and the retrain flag after each micro-batch.

    The state store holds per-sender counts and a grand total, and a batch updates only the affected
    counts. Newly eligible senders are added to the last published count. ``get_model_info`` is
    called for every batch, so the flag clears once the model has been retrained.
    """

    def publish_stats(updated_counts: DataFrame) -> None:
        previous = journal.latest() or {"total_records": -1, "eligible_wallets": 0}
        summary = updated_counts.agg(
            F.coalesce(F.max("tx_count"), F.lit(0)).alias("total_records"),
            (F.count_if("newly_eligible") + previous["eligible_wallets"]).alias(
                "eligible_wallets"
            ),
            F.max("last_block").alias("highest_block"),
        )
        current = with_retrain_flag(summary, get_model_info()).first().asDict()
        # Skip replayed batches, which add no records beyond those already published.
        if current["total_records"] > previous["total_records"]:
            journal.record(current)

    running_counts = _compute_running_counts(transfers)
    if not journal:
        publish_stats(empty_frame(transfers.sparkSession, running_counts.schema))
    return config.start(running_counts, publish_stats, "update")


def _compute_running_counts(transfers: DataFrame) -> DataFrame:
    """Compute running counts per sender and overall, flagging senders that just reached two rows.

    Each row is tagged with its batch timestamp, which is stable across replays. A sender had at
    most one row before this batch if and only if all of its timestamps, except possibly the
    earliest or the latest, equal the current batch timestamp.
    """
    batch_ts = F.unix_millis(F.current_timestamp()).cast("decimal(15, 0)")
    min_ts = F.min("stamp")
    max_ts = F.max("stamp")
    count = F.count("*")
    had_at_most_one = batch_ts.isin(min_ts, max_ts) & (
        F.sum("stamp") == min_ts + max_ts + (count - 2) * batch_ts
    )
    return (
        transfers.withColumn("stamp", batch_ts)
        .rollup("sender_address")
        .agg(
            count.alias("tx_count"),
            F.max("block_number").alias("last_block"),
            ((F.grouping_id() == 0) & (count >= 2) & had_at_most_one).alias(
                "newly_eligible"
            ),
        )
    )


def volume_windows_table(folder: Folder) -> KeyedTable:
    """Return the sink table for :func:`stream_volume_windows`."""
    return KeyedTable(folder, _VOLUME_WINDOWS_SCHEMA, "window_start")


def stream_volume_windows(
    transfers: DataFrame,
    windows_table: KeyedTable,
    config: Schedule,
) -> StreamingQuery:
    """Upsert the one-hour sliding windows updated by each batch. State grows by 96 rows a day."""
    return config.start(volume_windows(transfers), windows_table.upsert, "update")


def fetch_status_table(folder: Folder) -> KeyedTable:
    """Return the sink table for :func:`stream_fetch_status`."""
    return KeyedTable(folder, _FETCH_STATUS_SCHEMA, "block_number")


def stream_fetch_status(
    fetches: DataFrame,
    status_table: KeyedTable,
    config: Schedule,
) -> StreamingQuery:
    """Upsert each block's status as its fetches arrive; a successful retry clears a failure."""
    return config.start(fetch_status(fetches), status_table.upsert, "update")
