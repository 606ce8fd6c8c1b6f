"""Decode raw event logs into transfers, and assign rejection reasons to invalid logs.

None of these operators shuffle, so they all support streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions import amounts
from whalewake.functions.identifiers import (
    hex_prefix_length,
    hex_text,
    normalized_hash,
    topic_address,
)
from whalewake.schemas import REJECTED_LOGS
from whalewake.settings import MAX_HASH_LENGTH, USDC, Token

_LOG_POSITION_COLUMNS = ("block_number", "log_index")


def hex_encode_logs(binary_logs: DataFrame) -> DataFrame:
    """Convert logs from a client that returns bytes to the hex strings the decoders expect."""
    return binary_logs.withColumns(
        {
            "transaction_hash": hex_text("transaction_hash"),
            "topics": F.transform("topics", hex_text),
            "data": hex_text("data"),
        }
    )


def is_transfer_log(token: Token = USDC) -> Column:
    """Return a case-insensitive predicate that matches the token's Transfer events."""
    matches_contract = F.lower("address") == token.contract.lower()
    return matches_contract & (
        F.lower(F.get("topics", 0)) == token.transfer_topic.lower()
    )


def filter_transfer_logs(logs: DataFrame, token: Token = USDC) -> DataFrame:
    """Return the token's Transfer logs unchanged, including any that cannot be decoded."""
    return logs.filter(is_transfer_log(token))


def normalize_hashes(df: DataFrame) -> DataFrame:
    """Normalize the ``transaction_hash`` column of logs or transfers."""
    return df.withColumn("transaction_hash", normalized_hash("transaction_hash"))


def decode_addresses(logs: DataFrame) -> DataFrame:
    """Extract each log's normalized hash, sender and receiver; missing fields are null."""
    return logs.select(*_LOG_POSITION_COLUMNS, *_identifier_columns())


def scale_amounts(logs: DataFrame, token: Token = USDC) -> DataFrame:
    """Return each log's raw and dollar amounts, or nulls if the data is not hex or overflows."""
    return _with_checked_amounts(logs, token).select(
        *_LOG_POSITION_COLUMNS, "raw_amount", "adjusted_amount"
    )


def decode_amounts(logs: DataFrame, token: Token = USDC) -> DataFrame:
    """Like :func:`scale_amounts`, with the full 256-bit value as a string in ``amount_digits``."""
    fits_uint256 = amounts.is_below("_bytes", amounts.WORD_LIMIT)
    uint256_string = F.when(fits_uint256, amounts.bytes_to_decimal_string("_bytes"))
    return _with_checked_amounts(logs, token).select(
        *_LOG_POSITION_COLUMNS,
        F.isnotnull("_bytes").alias("is_hex"),
        F.coalesce(F.col("raw_amount").cast("string"), uint256_string).alias(
            "amount_digits"
        ),
        "raw_amount",
        "adjusted_amount",
    )


def split_logs(logs: DataFrame, token: Token = USDC) -> tuple[DataFrame, DataFrame]:
    """Split the token's Transfer logs into decoded transfers and rejected logs with a reason.

    Zero amounts, self-transfers and the zero address are valid.
    """
    amount_bytes = amounts.hex_to_bytes("data")
    validated_logs = filter_transfer_logs(logs, token).withColumn(
        "reason", _rejection_reason(amount_bytes, token)
    )
    decoded_df = (
        validated_logs.filter("reason is null")
        .withColumn("raw_amount", amounts.raw_amount(amount_bytes))
        .select(*_LOG_POSITION_COLUMNS, *_identifier_columns(), "raw_amount")
        .withColumn(
            "adjusted_amount",
            amounts.scaled_amount(F.col("raw_amount"), token.decimals),
        )
    )
    return decoded_df, validated_logs.filter("reason is not null")


def classify_logs(logs: DataFrame, token: Token = USDC) -> DataFrame:
    """Classify logs into the compact form that ingest materializes once for all its outputs.

    ``is_transfer`` flags the token's Transfer logs. Valid ones populate ``decoded``; invalid ones
    populate ``rejected``, including the reason. Columns outside the log schema are passed through.
    """
    amount_bytes = amounts.hex_to_bytes("data")
    is_transfer = F.col("is_transfer")
    decoded = F.struct(
        *_identifier_columns(), amounts.raw_amount(amount_bytes).alias("raw_amount")
    )
    return (
        logs.withColumn("is_transfer", is_transfer_log(token))
        .withColumn(
            "reason", F.when(is_transfer, _rejection_reason(amount_bytes, token))
        )
        .select(
            *_LOG_POSITION_COLUMNS,
            is_transfer,
            F.when(is_transfer & F.isnull("reason"), decoded).alias("decoded"),
            F.when(F.isnotnull("reason"), F.struct(*REJECTED_LOGS.names)).alias(
                "rejected"
            ),
            *[name for name in logs.columns if name not in REJECTED_LOGS.names],
        )
    )


def split_classified_logs(
    classified_logs: DataFrame, token: Token = USDC
) -> tuple[DataFrame, DataFrame]:
    """Split :func:`classify_logs` output into the same two DataFrames as :func:`split_logs`."""
    decoded_df = (
        classified_logs.filter("decoded is not null")
        .select("*", "decoded.*")
        .drop("is_transfer", "decoded", "rejected")
        .withColumn(
            "adjusted_amount",
            amounts.scaled_amount(F.col("raw_amount"), token.decimals),
        )
    )
    return decoded_df, classified_logs.filter("rejected is not null").select(
        "rejected.*"
    )


def decode_transfers(logs: DataFrame, token: Token = USDC) -> DataFrame:
    """Return one decoded row per valid Transfer log."""
    return split_logs(logs, token)[0]


def rejected_logs(logs: DataFrame, token: Token = USDC) -> DataFrame:
    """Return Transfer logs that cannot be decoded or stored, with their first rejection reason."""
    return split_logs(logs, token)[1]


def _rejection_reason(amount_bytes: Column, token: Token) -> Column:
    """Return the first validation failure for a Transfer log, or null if it is valid."""
    topic_missing = F.isnull(F.get("topics", 1)) | F.isnull(F.get("topics", 2))
    hash_length = (
        F.length(F.lower("transaction_hash"))
        - hex_prefix_length("transaction_hash")
        + 2
    )
    return (
        F.when(topic_missing, "missing_topic")
        .when(F.isnull(amount_bytes), "bad_data")
        .when(
            F.isnull("transaction_hash") | (hash_length > MAX_HASH_LENGTH), "bad_hash"
        )
        .when(~amounts.is_below(amount_bytes, token.amount_limit), "amount_too_large")
    )


def _identifier_columns() -> list[Column]:
    return [
        normalized_hash("transaction_hash").alias("transaction_hash"),
        topic_address(F.get("topics", 1)).alias("sender_address"),
        topic_address(F.get("topics", 2)).alias("receiver_address"),
    ]


def _with_checked_amounts(logs: DataFrame, token: Token) -> DataFrame:
    in_range = amounts.is_below("_bytes", amounts.RAW_AMOUNT_LIMIT)
    return (
        logs.withColumn("_bytes", amounts.hex_to_bytes("data"))
        .withColumn("raw_amount", F.when(in_range, amounts.raw_amount("_bytes")))
        .withColumn(
            "adjusted_amount",
            amounts.scaled_amount(F.col("raw_amount"), token.decimals),
        )
    )
