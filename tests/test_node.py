"""Tests for ingesting from a blockchain node. The nodes, URL and API key are fake."""

import io
import json
import urllib.error
import urllib.parse
import urllib.request

import pytest

from tests.rows import START, log, replies_frame, reply_body, values
from whalewake.jobs import ingest
from whalewake.runtime import local_frame
from whalewake.schemas import TIP_POLLS
from whalewake.settings import USDC
from whalewake.sources.logs import RecordedNode
from whalewake.sources.node import JsonRpcNode, NodeLogs
from whalewake.sources.store import TransferStore

FIRST_BLOCK = USDC.first_block
NODE = JsonRpcNode("https://node.invalid/made-up-key", pause_seconds=0)


def make_fake_node(bodies: dict[int, str | None]):
    """Return a fake node serving ``bodies``. The class is local so it is pickled with the task."""

    class FakeNode:
        def tip(self):
            return max(bodies)

        def get_logs(self, blocks, token):
            return ((block, bodies[block]) for block in blocks)

    return FakeNode()


@pytest.fixture
def answer_with(monkeypatch):
    """Stub ``urlopen`` with a sequence of responses and errors, and record the requests."""

    def patch_urlopen(*outcomes):
        sent_requests, remaining = [], iter(outcomes)

        def fake_urlopen(request, timeout):
            sent_requests.append(json.loads(request.data))
            outcome = next(remaining)
            if isinstance(outcome, Exception):
                raise outcome
            return io.BytesIO(outcome.encode())

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return sent_requests

    return patch_urlopen


def test_failed_block_is_skipped_and_refetched_later(spark, tmp_path):
    store = TransferStore.create(spark, tmp_path)
    bodies = {
        FIRST_BLOCK: None,
        FIRST_BLOCK + 1: reply_body(log()),
        FIRST_BLOCK + 2: reply_body(),
    }
    assert (
        ingest.ingest_next_blocks(
            NodeLogs(spark, make_fake_node(bodies)), store
        ).rows_written
        == 1
    )
    assert values(store.ledger.read(), "block_number", "status") == [
        (FIRST_BLOCK, "failed"),
        (FIRST_BLOCK + 1, "ok"),
        (FIRST_BLOCK + 2, "empty"),
    ]
    recovered_source = NodeLogs(spark, make_fake_node({FIRST_BLOCK: reply_body(log())}))
    assert ingest.refetch_failed_blocks(recovered_source, store) == 1
    assert values(store.scan(), "block_number") == [FIRST_BLOCK, FIRST_BLOCK + 1]
    assert store.ledger.read().filter("status = 'failed'").isEmpty()


def test_failed_refetch_preserves_ok_status_and_increments_attempts(spark, tmp_path):
    store = TransferStore.create(spark, tmp_path)
    for body in (reply_body(log()), None):
        ingest.backfill(NodeLogs(spark, make_fake_node({FIRST_BLOCK: body})), store)
    assert store.ledger.read().collect() == [(FIRST_BLOCK, "ok", 2, 1, 1, "empty_body")]


@pytest.mark.parametrize("raises", [False, True])
def test_node_outage_after_tip_request_fails_run(spark, tmp_path, raises):
    class FailingNode:
        tips = [FIRST_BLOCK + 9]

        def tip(self):
            if not self.tips:
                raise ConnectionError("gone")
            return self.tips.pop()

        def get_logs(self, blocks, token):
            if raises:
                raise ConnectionError("gone")
            return ((block, None) for block in blocks)

    store = TransferStore.create(spark, tmp_path)
    with pytest.raises(ConnectionError):
        ingest.catch_up(NodeLogs(spark, FailingNode()), store)
    assert ingest.current_checkpoint(store) == FIRST_BLOCK - 1
    assert store.ledger.read().isEmpty()


def test_client_tolerates_block_timeout_but_raises_on_unreachable_node(answer_with):
    answer_with(*[TimeoutError()] * 3, '{"result": "0x11"}', '{"result": []}')
    assert [block for block, _ in NODE.get_logs([16, 17], USDC)] == [16, 16, 16, 17]
    sent_requests = answer_with(*[ConnectionRefusedError()] * 6)
    with pytest.raises(ConnectionError):
        list(NODE.get_logs(range(1_000), USDC))
    assert len(sent_requests) == 6


def test_recorded_node_is_unreachable_during_outage(spark, tmp_path):
    tips = [FIRST_BLOCK + 1, None, FIRST_BLOCK]
    rows = [
        {"poll_id": n, "polled_at": START, "chain_tip": tip}
        for n, tip in enumerate(tips)
    ]
    polls = local_frame(spark, rows, TIP_POLLS)
    store = TransferStore.create(spark, tmp_path)
    bodies = ["<html>", reply_body(log()), reply_body(log())]
    replies = replies_frame(spark, enumerate(bodies, FIRST_BLOCK))
    with pytest.raises(ConnectionError):
        ingest.catch_up(RecordedNode(replies, polls.filter("poll_id < 2")), store)
    ingest.catch_up(RecordedNode(replies, polls), store)
    assert values(store.ledger.read(), "block_number", "status") == [
        (FIRST_BLOCK, "failed"),
        (FIRST_BLOCK + 1, "ok"),
    ]


def test_json_rpc_client_runs_on_executors(spark, answer_with):
    answer_with('{"result": "0x1"}')
    # A data URL returns its embedded content for every request, so no network access is needed.
    node = JsonRpcNode(
        "data:application/json," + urllib.parse.quote(reply_body(log(), log()))
    )
    blocks = spark.range(FIRST_BLOCK, FIRST_BLOCK + 2).toDF("block_number")
    batch = NodeLogs(spark, node).deliver_blocks(blocks)
    expected = [
        (block, index) for block in (FIRST_BLOCK, FIRST_BLOCK + 1) for index in (0, 1)
    ]
    assert values(batch.logs, "block_number", "log_index") == expected


def test_unreachable_node_fails_run_without_advancing_checkpoint(
    spark, tmp_path, answer_with
):
    answer_with(*[urllib.error.URLError(NODE.url)] * 3)
    store = TransferStore.create(spark, tmp_path)
    with pytest.raises(ConnectionError) as exc_info:
        ingest.ingest_next_blocks(NodeLogs(spark, NODE), store)
    assert "made-up-key" not in f"{exc_info.value} {NODE}"
    assert ingest.current_checkpoint(store) == FIRST_BLOCK - 1


def test_tip_is_parsed_as_hex(answer_with):
    sent_requests = answer_with("<html>", '{"result": "0x2faf080"}')
    assert NODE.tip() == 50_000_000
    assert [call["method"] for call in sent_requests] == ["eth_blockNumber"] * 2


def test_get_logs_filters_server_side_and_reports_every_attempt(answer_with):
    rate_limit_error = urllib.error.HTTPError(NODE.url, 429, "slow down", {}, None)
    sent_requests = answer_with(
        rate_limit_error, '{"result": []}', TimeoutError(), "{}", '{"result": null}'
    )
    attempts = list(NODE.get_logs([16, 17], USDC))
    assert [block for block, _ in attempts] == [16, 16, 17, 17, 17]
    assert json.loads(attempts[0][1]) == {
        "error": {"code": 429, "message": "HTTPError"}
    }
    assert sent_requests[0]["params"] == [
        {
            "address": USDC.contract,
            "topics": [USDC.transfer_topic],
            "fromBlock": "0x10",
            "toBlock": "0x10",
        }
    ]
