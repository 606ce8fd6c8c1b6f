"""Fetch logs directly from a blockchain node, distributing requests across the executors."""

import http.client
import itertools
import json
import time
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.functions.blocks import ALL_BLOCKS, BlockRange
from whalewake.settings import USDC, Token
from whalewake.sources.logs import LogBatch

_RESPONSE_SCHEMA = pa.schema({"block_number": pa.int64(), "body": pa.string()})
_RESPONSES_PER_BATCH = 200
_NETWORK_ERRORS = (OSError, http.client.HTTPException)


class Node(Protocol):
    """A blockchain node client. Instances are pickled and called on the executors."""

    def tip(self) -> int:
        """Return the latest block number. Raises ``ConnectionError`` if it is unavailable."""

    def get_logs(
        self, block_numbers: Sequence[int], token: Token
    ) -> Iterator[tuple[int, str | None]]:
        """Request each block's Transfer logs, yielding ``(block_number, body)`` for every attempt.

        Raises ``ConnectionError`` as soon as the node itself fails, rather than a single block.
        """


@dataclass(frozen=True)
class JsonRpcNode:
    """A client for an Ethereum JSON-RPC endpoint.

    The URL usually contains an API key, so it is never included in messages or stored responses.
    """

    url: str = field(repr=False)
    timeout_seconds: float = 30.0
    attempts: int = 3
    pause_seconds: float = 1.0

    def tip(self) -> int:
        *_, (body, _) = self._call("eth_blockNumber", [])
        result = _parse_rpc_result(body)
        if not isinstance(result, str):
            raise ConnectionError("the node did not report its newest block")
        return int(result, 16)

    def get_logs(
        self, block_numbers: Sequence[int], token: Token
    ) -> Iterator[tuple[int, str | None]]:
        event_filter = {"address": token.contract, "topics": [token.transfer_topic]}
        for block in block_numbers:
            log_filter = {
                **event_filter,
                "fromBlock": hex(block),
                "toBlock": hex(block),
            }
            for body, responded in self._call("eth_getLogs", [log_filter]):
                yield block, body
            if not responded:
                # One block can time out on a healthy node; this health check raises if it is down.
                self.tip()

    def _call(self, method: str, params: list) -> Iterator[tuple[str, bool]]:
        """Yield each attempt's outcome until one has a result, using exponential backoff."""
        payload = json.dumps(
            {"jsonrpc": "2.0", "id": 1, "method": method, "params": params}
        )
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            body, responded = self._post(payload)
            yield body, responded
            if _parse_rpc_result(body) is not None:
                return

    def _post(self, payload: str) -> tuple[str, bool]:
        """POST the payload; return ``(body, True)``, or ``(error, False)`` on a transport error."""
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(self.url, payload.encode(), headers)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.read().decode(errors="replace"), True
        except _NETWORK_ERRORS as error:
            error_details = {
                "code": getattr(error, "code", None),
                "message": type(error).__name__,
            }
            return json.dumps({"error": error_details}), False


@dataclass(frozen=True)
class NodeLogs:
    """A log source backed by a node. ``connections`` limits the number of concurrent requests.

    A block that the node cannot serve is marked as failed. If the node is unreachable after the
    blocks are fetched, the whole batch fails with ``ConnectionError``.
    """

    spark: SparkSession
    node: Node
    token: Token = USDC
    connections: int = 8
    catch_up_blocks: int = 2_000

    def tip(self, after: int) -> int | None:
        return self.node.tip()

    def next_block(self, after: int) -> int | None:
        return after + 1

    def available(self, block_range: BlockRange) -> DataFrame:
        """Return the range's block numbers, by default from the token's first block to the tip."""
        first = (
            self.token.first_block
            if block_range.first == ALL_BLOCKS.first
            else block_range.first
        )
        last = (
            self.node.tip() if block_range.last == ALL_BLOCKS.last else block_range.last
        )
        num_partitions = max(1, min(self.connections, last - first + 1))
        return self.spark.range(first, last + 1, numPartitions=num_partitions).toDF(
            "block_number"
        )

    def deliver(self, block_range: BlockRange) -> LogBatch:
        return self._fetch(self.available(block_range))

    def deliver_blocks(self, blocks: DataFrame) -> LogBatch:
        block_numbers = blocks.select("block_number")
        return self._fetch(block_numbers.repartition(self.connections, "block_number"))

    def _fetch(self, blocks: DataFrame) -> LogBatch:
        node, token = self.node, self.token

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                responses = node.get_logs(batch.column(0).to_pylist(), token)
                for chunk in itertools.batched(responses, _RESPONSES_PER_BATCH):
                    rows = [
                        {"block_number": block, "body": body} for block, body in chunk
                    ]
                    yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)

        responses = blocks.mapInArrow(fetch_partition, "block_number long, body string")
        responses_with_ids = responses.withColumn(
            "reply_id", F.monotonically_increasing_id()
        )
        try:
            return LogBatch.from_replies(responses_with_ids, new_attempts=True)
        finally:
            # Report a node outage even if the fetch succeeded or raised a different error.
            node.tip()


def _parse_rpc_result(body: str) -> Any:
    try:
        response = json.loads(body)
    except ValueError:
        return None
    return response.get("result") if isinstance(response, dict) else None
