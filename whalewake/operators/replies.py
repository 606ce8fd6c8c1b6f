"""Validate a node's JSON-RPC replies to ``eth_getLogs`` and extract their logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from whalewake.functions.clock import timestamp_literal
from whalewake.functions.documents import parse_document, parsed_object
from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame
from whalewake.schemas import REJECTED_REPLIES, STRING, struct

_LOG_ENTRY_SCHEMA = struct(
    address=STRING, transactionHash=STRING, topics=ArrayType(STRING), data=STRING
)
_REPLY_SCHEMA = struct(result=ArrayType(_LOG_ENTRY_SCHEMA), error=STRING)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse replies, adding ``entries`` to valid ones and a rejection ``reason`` to the rest.

    A valid reply is a JSON object whose ``result`` is an array of logs, possibly empty. Truncated
    bodies are rejected entirely, since a partial block would look like a complete one.
    """
    reply = parsed_object(F.col("_parsed"))
    reason = (
        F.when(reply["result"].isNotNull(), F.lit(None))
        .when(F.coalesce(F.octet_length("body"), F.lit(0)) == 0, "empty_body")
        .when(reply.isNull(), "malformed")
        .when(reply["error"].isNotNull(), "node_error")
        .otherwise("no_result")
    )
    # The explode blocks predicate pushdown, which would repeat the parsing in every pushed filter.
    return (
        replies.withColumn(
            "_parsed", F.explode(F.array(parse_document("body", _REPLY_SCHEMA)))
        )
        .withColumns(
            {"entries": reply["result"], "error": reply["error"], "reason": reason}
        )
        .drop("_parsed")
    )


def rejected_replies(parsed_replies: DataFrame) -> DataFrame:
    """Return invalid replies verbatim, with their rejection reason."""
    return parsed_replies.filter(F.isnotnull("reason")).select(REJECTED_REPLIES.names)


def first_valid_replies(
    parsed_replies: DataFrame, outcomes: DataFrame | None = None
) -> DataFrame:
    """Deduplicate valid replies by block, keeping the lowest ID.

    Finding that ID shuffles only IDs, not logs. ``outcomes`` may provide the same replies without
    their entries, which makes them cheaper to scan.
    """
    duplicate_blocks = (
        (parsed_replies if outcomes is None else outcomes)
        .filter("reason is null")
        .groupBy("block_number")
        .agg(F.min("reply_id").alias("first_id"), F.count("*").alias("replies"))
        .filter("replies > 1")
        .drop("replies")
    )
    valid_replies = join_lookup(
        parsed_replies.filter("reason is null"),
        CountedFrame.of(duplicate_blocks),
        "block_number",
    )
    return valid_replies.filter("first_id is null or reply_id = first_id").drop(
        "first_id"
    )


def reply_logs(parsed_replies: DataFrame) -> DataFrame:
    """Explode valid replies into raw logs, using each entry's position as its ``log_index``."""
    entries = parsed_replies.select(
        "reply_id", "block_number", F.posexplode("entries").alias("log_index", "entry")
    )
    return entries.select(
        "reply_id",
        "block_number",
        "log_index",
        "entry.address",
        F.col("entry.transactionHash").alias("transaction_hash"),
        "entry.topics",
        "entry.data",
    )


def replies_to_fetches(
    parsed_replies: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Convert replies to fetch attempts for the block ledger. Invalid replies count as failures."""
    error_text = F.when(F.isnotnull("reason"), F.concat_ws(": ", "reason", "error"))
    return parsed_replies.select(
        F.col("reply_id").alias("fetch_id"),
        "block_number",
        timestamp_literal(now).alias("fetched_at"),
        error_text.alias("error_text"),
    )
