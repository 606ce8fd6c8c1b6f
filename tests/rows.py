"""Row and DataFrame builders for tests. All addresses, hashes and transfers are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from whalewake import schemas
from whalewake.runtime import local_frame
from whalewake.settings import USDC

START = datetime(2026, 3, 1, tzinfo=UTC)
BLOCK = 50_000_000


def wallet(number: int) -> str:
    return f"0x{number:040x}"


def tx_hash(number: int) -> str:
    return f"0x{number:064x}"


def topic(number: int) -> str:
    return f"0x{number:064x}"


def log(
    block=BLOCK, index=0, tx=1, sender=1, receiver=2, units=1_000_000, **overrides
) -> dict:
    return {
        "block_number": block,
        "log_index": index,
        "address": USDC.contract,
        "transaction_hash": tx_hash(tx),
        "topics": [USDC.transfer_topic, topic(sender), topic(receiver)],
        "data": f"0x{units:064x}",
        **overrides,
    }


def transfer(
    number, sender=1, receiver=2, usd="1", block=BLOCK, minute=0, **overrides
) -> dict:
    amount = Decimal(usd)
    return {
        "transfer_id": number,
        "block_number": block,
        "transaction_hash": tx_hash(number),
        "sender_address": wallet(sender),
        "receiver_address": wallet(receiver),
        "raw_amount": int(amount * 1_000_000),
        "adjusted_amount": amount,
        "amount_usd": amount,
        "ingested_at": START + timedelta(minutes=minute),
        **overrides,
    }


def fetch(number, block=BLOCK, tip=BLOCK + 100, error=None, second=None) -> dict:
    return {
        "fetch_id": number,
        "block_number": block,
        "chain_tip": tip,
        "fetched_at": START + timedelta(seconds=number if second is None else second),
        "error_text": error,
    }


def request(number, address, minute=0) -> dict:
    requested_at = START + timedelta(minutes=minute)
    return {
        "request_id": number,
        "wallet_address": address,
        "requested_at": requested_at,
    }


def reply_body(*logs: dict) -> str:
    entries = [
        {"transactionHash": entry["transaction_hash"], **entry} for entry in logs
    ]
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": entries})


def logs_frame(spark, rows):
    return local_frame(spark, rows, schemas.RAW_LOGS)


def transfers_frame(spark, rows):
    return local_frame(spark, rows, schemas.TRANSFERS)


def fetches_frame(spark, rows):
    return local_frame(spark, rows, schemas.BLOCK_FETCHES)


def requests_frame(spark, rows):
    return local_frame(spark, rows, schemas.RISK_REQUESTS)


def replies_frame(spark, blocks_and_bodies):
    rows = [
        {"reply_id": reply_id, "block_number": block, "body": body}
        for reply_id, (block, body) in enumerate(blocks_and_bodies)
    ]
    return local_frame(spark, rows, schemas.NODE_REPLIES)


def values(df, *columns) -> list:
    """Collect sorted column values: tuples for multiple columns, scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]
