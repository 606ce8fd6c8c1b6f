"""Deduplicate decoded logs by transaction key and identify transactions that are not stored yet.

Deduplication uses an aggregation rather than a window, so duplicate logs are combined map-side
before the shuffle, however many there are.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.amounts import usd_sum
from whalewake.functions.clock import timestamp_literal
from whalewake.operators.logs import normalize_hashes
from whalewake.operators.ordering import with_row_numbers
from whalewake.runtime import CountedFrame
from whalewake.schemas import TRANSFERS

TRANSACTION_KEY = ("block_number", "transaction_hash")
EVENT_KEY = (*TRANSACTION_KEY, "log_index")
PAYMENT_COLUMNS = (
    "sender_address",
    "receiver_address",
    "raw_amount",
    "adjusted_amount",
)
LOG_ORDER = ("block_number", "log_index", "transaction_hash")


def first_logs(decoded: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each transaction's lowest-index log, with optional aggregates over all of its logs.

    Ties on log index are broken by the lowest sender, receiver and amount, so the result does not
    depend on row order.
    """
    return _min_row_per_key(
        decoded, TRANSACTION_KEY, ("log_index", *PAYMENT_COLUMNS), *aggregates
    )


def dedup_events(decoded: DataFrame) -> DataFrame:
    """Deduplicate by transaction and log index, breaking ties as in :func:`first_logs`."""
    return _min_row_per_key(decoded, EVENT_KEY, PAYMENT_COLUMNS)


def dedup_transfers(decoded: DataFrame) -> DataFrame:
    """Keep each transaction's first log, with the count and USD volume of the dropped events."""
    deduped = first_logs(
        dedup_events(decoded),
        F.count("*").alias("events"),
        usd_sum("adjusted_amount").alias("usd"),
    )
    return deduped.select(
        *TRANSACTION_KEY,
        *PAYMENT_COLUMNS,
        "log_index",
        (F.col("events") - 1).alias("dropped_events"),
        (F.col("usd") - F.col("adjusted_amount")).alias("dropped_usd"),
    )


def new_transfers(
    batch: DataFrame, stored: DataFrame, key_columns: Sequence[str] = TRANSACTION_KEY
) -> DataFrame:
    """Return a deduplicated batch's rows whose key is not stored yet, in any hash format."""
    return batch.join(stored_keys(stored, key_columns), list(key_columns), "left_anti")


def stored_keys(
    stored: DataFrame, key_columns: Sequence[str] = TRANSACTION_KEY
) -> DataFrame:
    """Return the distinct keys of stored transfers, with normalised hashes."""
    return normalize_hashes(stored.select(*key_columns)).distinct()


def conform_transfers(
    batch: DataFrame, now: datetime | None = None, first_id: int = 1
) -> CountedFrame:
    """Add the remaining columns of the store schema to a deduplicated batch.

    IDs are assigned sequentially from ``first_id`` in log order. The token is pegged to USD, so
    ``amount_usd`` equals the adjusted amount.
    """
    return with_row_numbers(batch, LOG_ORDER, "transfer_id", first_id).select(
        "*",
        F.col("adjusted_amount").alias("amount_usd"),
        timestamp_literal(now).alias("ingested_at"),
    )


def dedup_by_normalized_hash(transfers: DataFrame) -> DataFrame:
    """Keep the first stored row per normalised transaction key, with the count in ``copies``."""
    value_cols = [
        name
        for name in TRANSFERS.names
        if name not in ("transfer_id", *TRANSACTION_KEY)
    ]
    deduped = _min_row_per_key(
        normalize_hashes(transfers),
        TRANSACTION_KEY,
        ("transfer_id", *value_cols),
        F.count("*").alias("copies"),
    )
    return deduped.select(*TRANSFERS.names, "copies")


def _min_row_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    min_rows = df.groupBy(*key_columns).agg(
        F.min(F.struct(*columns)).alias("_least"), *aggregates
    )
    return min_rows.select("*", "_least.*").drop("_least")
