"""Streaming jobs that process raw logs into the transfer store and the whale feed.

Blocks may arrive out of order and more than once, but all rows of a block must be in the same
micro-batch, so input files must contain whole blocks. Rows are deduplicated against the sink,
pruned to the batch's blocks, so these queries are stateless however long they run.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from whalewake.jobs.ingest import ingest_logs
from whalewake.operators.logs import decode_transfers
from whalewake.operators.transactions import TRANSACTION_KEY, first_logs
from whalewake.operators.whales import whale_transfers
from whalewake.runtime import cached
from whalewake.schemas import DOUBLE, LONG, STRING, struct
from whalewake.settings import USDC, WHALE_THRESHOLD_USD, Token
from whalewake.sources.block_table import BlockTable, affected_block_ranges
from whalewake.sources.folders import Folder
from whalewake.sources.store import TransferStore
from whalewake.streaming.runner import Schedule

_WHALE_FEED = struct(
    block_number=LONG,
    transaction_hash=STRING,
    sender_address=STRING,
    receiver_address=STRING,
    amount_usd=DOUBLE,
)


def stream_ingest(
    logs: DataFrame,
    store: TransferStore,
    config: Schedule,
    now: datetime | None = None,
) -> StreamingQuery:
    """Ingest a stream of logs using the same logic as the batch job."""
    return config.start(logs, lambda batch: ingest_logs(batch, store, now=now))


def whale_feed_table(folder: Folder) -> BlockTable:
    """Return the sink table for :func:`stream_whale_feed`."""
    return BlockTable(folder, _WHALE_FEED)


def stream_whale_feed(
    logs: DataFrame,
    feed: BlockTable,
    config: Schedule,
    threshold: int | Decimal = WHALE_THRESHOLD_USD,
    token: Token = USDC,
) -> StreamingQuery:
    """Append one alert for each transaction whose first valid log is a whale transfer."""

    def append_alerts(transfers: DataFrame) -> None:
        with cached(whale_transfers(first_logs(transfers), threshold)) as alerts:
            feed.append_unseen(alerts, affected_block_ranges(alerts), TRANSACTION_KEY)

    return config.start(decode_transfers(logs, token), append_alerts)
