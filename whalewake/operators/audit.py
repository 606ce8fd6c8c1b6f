"""Data quality checks for the transfer store, and reconciliation against its source logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.blocks import block_era
from whalewake.functions.identifiers import is_canonical_hex, normalized_hash
from whalewake.operators.joins import join_lookup
from whalewake.operators.logs import decode_transfers, is_transfer_log, normalize_hashes
from whalewake.operators.transactions import TRANSACTION_KEY, first_logs, stored_keys
from whalewake.runtime import CountedFrame, materialize
from whalewake.schemas import TRANSFERS
from whalewake.settings import MAX_ADDRESS_LENGTH, MAX_HASH_LENGTH, USDC, Token

_MAX_STRING_LENGTHS = {
    "transaction_hash": MAX_HASH_LENGTH,
    "sender_address": MAX_ADDRESS_LENGTH,
    "receiver_address": MAX_ADDRESS_LENGTH,
}
_NON_NEGATIVE_COLUMNS = ("block_number", "raw_amount", "adjusted_amount", "amount_usd")


def schema_violation_counts() -> list[Column]:
    """Return one aggregate expression per store column that counts its schema violations.

    Violations are nulls, strings over the length limit, negative block numbers and amounts, and
    numbers that cannot be cast losslessly to the column's type.
    """
    counts = []
    for field in TRANSFERS:
        name = field.name
        is_valid = f"try_cast({name} as {field.dataType.simpleString()}) = {name}"
        if name in _MAX_STRING_LENGTHS:
            is_valid += f" and length({name}) <= {_MAX_STRING_LENGTHS[name]}"
        if name in _NON_NEGATIVE_COLUMNS:
            is_valid += f" and {name} >= 0"
        counts.append(F.expr(f"count_if(({is_valid}) is not true) as {name}"))
    return counts


def store_audit(transfers: DataFrame, token: Token = USDC) -> DataFrame:
    """Count duplicate transactions, malformed hashes/addresses and amount mismatches per era."""
    transaction_count = F.count_distinct(
        "block_number", normalized_hash("transaction_hash")
    )
    has_valid_addresses = is_canonical_hex("sender_address", 40) & is_canonical_hex(
        "receiver_address", 40
    )
    amount = F.col("adjusted_amount")
    amounts_match = (amount * 10**token.decimals == F.col("raw_amount")) & (
        amount == F.col("amount_usd")
    )
    return transfers.groupBy(block_era()).agg(
        F.count("*").alias("row_count"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        (F.count("*") - transaction_count).alias("duplicate_rows"),
        F.count_if(~is_canonical_hex("transaction_hash", 64)).alias("odd_hashes"),
        F.count_if(~has_valid_addresses).alias("odd_addresses"),
        F.count_if(~amounts_match).alias("amount_mismatches"),
    )


def ingest_report(
    logs: DataFrame, transfers: DataFrame, token: Token = USDC
) -> DataFrame:
    """Report per-block counts for a dry-run log replay, with total inserts in ``run_inserted``.

    ``attempted`` counts valid logs and ``inserted`` counts only new transactions, so conflicts
    with existing rows are not reported as writes.
    """
    existing_keys = stored_keys(_filter_to_log_block_range(transfers, logs)).withColumn(
        "stored", F.lit(True)
    )
    insert_counts = (
        decode_transfers(logs, token)
        .groupBy(*TRANSACTION_KEY)
        .count()
        .join(existing_keys, list(TRANSACTION_KEY), "left")
        .groupBy("block_number")
        .agg(
            F.sum("count").alias("attempted"),
            F.count_if(F.isnull("stored")).alias("inserted"),
        )
    )
    block_counts = materialize(
        logs.groupBy("block_number")
        .agg(F.count_if(is_transfer_log(token)).alias("events"))
        .join(insert_counts, "block_number", "left")
        .fillna(0, ["attempted", "inserted"])
    )
    return block_counts.select(
        "block_number",
        "events",
        (F.col("events") - F.col("attempted")).alias("rejected"),
        "attempted",
        "inserted",
        block_counts.agg(F.sum("inserted")).scalar().alias("run_inserted"),
    )


def reconcile_store(
    logs: DataFrame, transfers: DataFrame, token: Token = USDC
) -> DataFrame:
    """Reconcile the store against the logs for every transaction in the landed blocks.

    ``verdict`` is ``same`` or ``differs`` if both sides have the transaction, and ``no_log`` if
    only the store does. A transaction found only in the logs is ``missed``, or ``pending`` if its
    block is above the highest stored block.
    """
    compared_fields = F.struct("sender_address", "receiver_address", "raw_amount")
    logged = first_logs(decode_transfers(logs, token)).select(
        *TRANSACTION_KEY, compared_fields.alias("logged")
    )
    landed_blocks = CountedFrame.of(logs.select("block_number").distinct())
    transfers_in_range = _filter_to_log_block_range(transfers, landed_blocks.frame)
    stored = (
        normalize_hashes(
            join_lookup(transfers_in_range, landed_blocks, "block_number", "left_semi")
        )
        .groupBy(*TRANSACTION_KEY)
        .agg(F.min_by(compared_fields, "transfer_id").alias("stored"))
    )
    max_stored_block = transfers.agg(F.max("block_number")).scalar()
    status = (
        F.when(F.isnull("logged"), "no_log")
        .when(F.col("logged") == F.col("stored"), "same")
        .when(F.isnotnull("stored"), "differs")
        .when(F.col("block_number") <= max_stored_block, "missed")
        .otherwise("pending")
    )
    return logged.join(stored, list(TRANSACTION_KEY), "full").select(
        *TRANSACTION_KEY,
        status.alias("verdict"),
        F.col("logged.raw_amount").alias("log_raw_amount"),
        F.col("stored.raw_amount").alias("stored_raw_amount"),
    )


def _filter_to_log_block_range(transfers: DataFrame, logs: DataFrame) -> DataFrame:
    """Filter transfers to the logs' block range, using literal bounds for predicate pushdown."""
    min_block, max_block = logs.agg(
        F.min("block_number"), F.max("block_number")
    ).first()
    return transfers.filter(
        F.col("block_number").between(F.lit(min_block), F.lit(max_block))
    )
