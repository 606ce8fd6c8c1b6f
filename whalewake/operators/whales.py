"""Filter high-value ("whale") transfers and build alert lists from them."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewake.functions.amounts import is_whale
from whalewake.functions.blocks import ALL_BLOCKS, BlockRange
from whalewake.operators.logs import (
    decode_transfers,
    filter_transfer_logs,
    scale_amounts,
)
from whalewake.operators.transactions import LOG_ORDER, first_logs
from whalewake.runtime import CountedFrame
from whalewake.settings import (
    DEFAULT_ALERT_LIMIT,
    MAX_ALERT_LIMIT,
    USDC,
    WHALE_THRESHOLD_USD,
    Token,
)


def whale_transfers(
    transfers: DataFrame, threshold: int | Decimal = WHALE_THRESHOLD_USD
) -> DataFrame:
    """Return an alert for every stored or newly decoded transfer of at least ``threshold`` USD."""
    return transfers.filter(is_whale(threshold)).select(_alert_columns(transfers))


def whale_alerts(
    transfers: DataFrame,
    threshold: int | Decimal = WHALE_THRESHOLD_USD,
    limit: int = DEFAULT_ALERT_LIMIT,
    recency: Sequence[str] = ("block_number", "transfer_id"),
) -> DataFrame:
    """Return the latest whale transfers, ranked from 1 by recency. ``limit`` is capped at 100.

    Each task keeps only its own latest rows, which avoids a full table sort.
    """
    if limit < 0:
        raise ValueError("the alert limit must not be negative")
    newest_first = [F.desc(name) for name in recency]
    position = F.row_number().over(Window.orderBy(*newest_first))
    return (
        transfers.filter(is_whale(threshold))
        .orderBy(*newest_first)
        .limit(min(limit, MAX_ALERT_LIMIT))
        .select(position.alias("position"), *_alert_columns(transfers))
    )


def alerts_from_logs(
    logs: DataFrame,
    threshold: int | Decimal = WHALE_THRESHOLD_USD,
    limit: int = DEFAULT_ALERT_LIMIT,
    token: Token = USDC,
) -> DataFrame:
    """Compute :func:`whale_alerts` from raw logs, using each transaction's first valid log.

    A shuffle-free pass finds the latest whale logs, and only blocks from the oldest of those
    onwards are deduplicated. Falls back to all blocks if too few alerts remain after deduplication.
    """

    def build_alerts(block_range: BlockRange) -> DataFrame:
        deduped = first_logs(
            decode_transfers(logs.filter(block_range.contains()), token)
        )
        return whale_alerts(deduped, threshold, limit, recency=LOG_ORDER)

    amounts = scale_amounts(filter_transfer_logs(logs, token), token)
    whale_blocks = amounts.filter(is_whale(threshold)).select("block_number")
    latest = whale_blocks.orderBy(F.desc("block_number")).head(2 * MAX_ALERT_LIMIT)
    recent_alerts = build_alerts(
        BlockRange(latest[-1].block_number if latest else ALL_BLOCKS.last)
    )
    if len(latest) < 2 * MAX_ALERT_LIMIT:
        return recent_alerts
    alerts = CountedFrame.of(recent_alerts)
    return (
        alerts.frame
        if alerts.size == min(limit, MAX_ALERT_LIMIT)
        else build_alerts(ALL_BLOCKS)
    )


def _alert_columns(transfers: DataFrame) -> list[Column | str]:
    """Return the alert columns. Transfers that are not stored yet have no ``ingested_at``."""
    return [
        "block_number",
        "transaction_hash",
        "sender_address",
        "receiver_address",
        F.col("adjusted_amount").cast("double").alias("amount_usd"),
        *(["ingested_at"] if "ingested_at" in transfers.columns else []),
    ]
