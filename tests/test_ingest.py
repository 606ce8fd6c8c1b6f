"""Tests for batch ingest and maintenance jobs, including crash recovery and idempotency."""

import pytest

from tests.rows import (
    BLOCK,
    START,
    fetch,
    fetches_frame,
    log,
    logs_frame,
    replies_frame,
    reply_body,
    transfer,
    transfers_frame,
    tx_hash,
    values,
    wallet,
)
from whalewake.functions.blocks import BlockRange
from whalewake.jobs import ingest, maintenance
from whalewake.sources.block_table import BlockTable
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.logs import LandedLogs
from whalewake.sources.store import TransferStore


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with its checkpoint at ``BLOCK`` and a last transfer ID of 100."""
    transfer_store = TransferStore.create(spark, tmp_path / "store")
    transfer_store.load(transfers_frame(spark, [transfer(100)]))
    return transfer_store


def landed(spark, logs, fetches):
    return LandedLogs(logs_frame(spark, logs), fetches_frame(spark, fetches))


def stored_offsets(store):
    return [block - BLOCK for block in values(store.scan(), "block_number")]


def test_ingest_processes_five_blocks_and_skips_failed_block(spark, store):
    logs = [log(BLOCK + offset) for offset in range(-1, 8)] + [
        log(BLOCK + 3, index=1, data="zz")
    ]
    fetches = [
        fetch(1, BLOCK + 1, error=""),
        fetch(2, BLOCK + 2),
        fetch(3, BLOCK + 2, error="503"),
    ]
    run = ingest.ingest_next_blocks(landed(spark, logs, fetches), store, now=START)

    assert run == ingest.IngestRun(BlockRange(BLOCK + 1, BLOCK + 5), rows_written=4)
    assert values(
        store.scan(), "transfer_id", "block_number", "amount_usd", "ingested_at"
    ) == [
        (100 + n, BLOCK + offset, 1, START) for n, offset in enumerate([0, 2, 3, 4, 5])
    ]
    assert values(store.quarantine.read(), "block_number", "reason") == [
        (BLOCK + 3, "bad_data")
    ]
    assert values(store.ledger.read().filter("status = 'failed'"), "block_number") == [
        BLOCK + 1
    ]


@pytest.mark.parametrize(
    "fetches", [[], [fetch(1, tip=BLOCK)], [fetch(1, tip=BLOCK - 5)]]
)
def test_ingest_is_noop_when_caught_up_or_tip_is_unknown(spark, store, fetches):
    assert (
        ingest.ingest_next_blocks(landed(spark, [log(BLOCK + 1)], fetches), store)
        is None
    )
    assert stored_offsets(store) == [0]


def test_empty_blocks_do_not_stall_ingest(spark, store):
    source = landed(spark, [log(BLOCK + 6)], [fetch(1)])
    assert [
        ingest.ingest_next_blocks(source, store).rows_written for _ in range(2)
    ] == [0, 1]


def make_landed_logs(spark, offsets, tip):
    logs = [log(BLOCK + offset) for offset in offsets]
    return landed(spark, logs, [fetch(n, BLOCK + n, tip=BLOCK + tip) for n in offsets])


@pytest.mark.parametrize("job", [ingest.ingest_next_blocks, ingest.catch_up])
@pytest.mark.parametrize("first_to_land", [[1], [1, 4]])
def test_late_blocks_behind_tip_are_ingested_on_next_run(
    spark, store, job, first_to_land
):
    job(make_landed_logs(spark, first_to_land, tip=5), store)
    assert ingest.current_checkpoint(store) == BLOCK + max(first_to_land)
    job(make_landed_logs(spark, range(1, 7), tip=6), store)
    assert stored_offsets(store) == list(range(7))


def test_logs_arriving_after_fetch_record_are_ingested(spark, store):
    fetches = [fetch(1, BLOCK + 1)]
    assert (
        ingest.ingest_next_blocks(landed(spark, [], fetches), store).rows_written == 0
    )
    source = landed(spark, [log(BLOCK + 1)], fetches)
    assert ingest.ingest_next_blocks(source, store).rows_written == 1
    assert values(store.ledger.read(), "status", "attempts", "events") == [("ok", 1, 1)]


def test_block_outside_late_arrival_window_can_be_replayed(spark, store):
    tip_offset = 2 * ingest.LATE_BLOCKS
    ingest.catch_up(make_landed_logs(spark, [tip_offset], tip=tip_offset), store)
    source = make_landed_logs(spark, [-1, 1, tip_offset], tip=tip_offset)
    assert ingest.catch_up(source, store) == []
    assert ingest.ingest_late_blocks(source, store).rows_written == 1
    assert ingest.ingest_late_blocks(source, store) is None
    assert stored_offsets(store) == [0, 1, tip_offset]


def test_backfill_scans_logs_once(spark, store, watched):
    logs, scan_count = watched(
        logs_frame(spark, [log(7), log(BLOCK + 1), log(data="zz")])
    )
    assert (
        ingest.backfill(LandedLogs(logs, fetches_frame(spark, [fetch(1)])), store) == 2
    )
    assert (
        scan_count(),
        store.quarantine.read().count(),
        store.ledger.read().count(),
    ) == (1, 1, 3)


def test_catch_up_skips_large_gaps_and_stops_at_tip(spark, store):
    tip_offset = 10**12
    logs = [
        log(BLOCK + offset) for offset in (tip_offset - 2, tip_offset, tip_offset + 1)
    ]
    runs = ingest.catch_up(
        landed(spark, logs, [fetch(1, tip=BLOCK + tip_offset)]), store, max_blocks=2
    )
    assert [run.rows_written for run in runs] == [0, 1, 1]
    assert stored_offsets(store) == [0, tip_offset - 2, tip_offset]
    assert ingest.current_checkpoint(store) == BLOCK + tip_offset


def test_ingest_recovers_from_partial_write_without_loss_or_duplicates(
    spark, store, stop_at
):
    logs = [
        log(BLOCK + 1),
        log(BLOCK + 2),
        log(BLOCK + 3),
        log(BLOCK + 3, index=1, data=None),
    ]
    source = landed(spark, logs, [fetch(1)])

    def write_last_block_only(df):
        BlockTable.append(store.transfers, df.filter(f"block_number = {BLOCK + 3}"))

    with stop_at(store.transfers, "append", first=write_last_block_only):
        ingest.ingest_next_blocks(source, store)
    reopened = TransferStore(spark, store.folder.path)
    assert ingest.ingest_next_blocks(source, reopened).rows_written == 2
    assert stored_offsets(reopened) == [0, 1, 2, 3]
    assert len(set(values(reopened.scan(), "transfer_id"))) == 4
    assert reopened.quarantine.read().count() == 1


def test_backfill_inserts_missing_transfers_once_and_preserves_existing_rows(
    spark, store
):
    logs = [log(BLOCK - 9), log(BLOCK - 1), log(tx=100, units=5), log(tx=7, units=0)]
    source = landed(spark, logs, [])
    assert ingest.backfill(source, store, BlockRange(first=BLOCK - 1)) == 2
    assert ingest.backfill(source, store) == 1
    assert values(
        store.scan(BlockRange(first=BLOCK)), "transaction_hash", "amount_usd"
    ) == [
        (tx_hash(7), 0),
        (tx_hash(100), 1),
    ]


def test_replay_loads_recovered_blocks_once_and_updates_ledger(spark, store, watched):
    fetches = [
        fetch(1, BLOCK - 1, error="busy"),
        fetch(2, BLOCK - 1),
        fetch(3, BLOCK - 2, error="busy"),
        fetch(4, BLOCK - 3),
    ]
    logs, scan_count = watched(
        logs_frame(spark, [log(BLOCK - offset) for offset in (1, 2, 3)])
    )
    source = LandedLogs(logs, fetches_frame(spark, fetches))
    report = ingest.replay_skipped_blocks(source, store)
    assert values(report, "status", "transfers_added") == [
        ("failed", 0),
        ("recovered", 1),
    ]
    assert values(ingest.replay_skipped_blocks(source, store), "transfers_added") == [
        0,
        0,
    ]
    assert scan_count() == 1
    assert values(store.ledger.read(), "block_number", "status") == [
        (BLOCK - 2, "failed"),
        (BLOCK - 1, "recovered"),
    ]


def test_ingest_replies_records_failed_blocks_and_is_idempotent(spark, tmp_path):
    store = TransferStore.create(spark, tmp_path)
    # The truncated body and the error are synthetic test data.
    bodies = [
        (BLOCK, reply_body(log(tx=9))[:-2]),
        (BLOCK, reply_body(log(data="zz"), log(tx=2))),
        (BLOCK + 1, '{"error": "busy"}'),
    ]
    replies = replies_frame(spark, bodies)
    assert [ingest.ingest_replies(replies, store) for _ in range(2)] == [1, 0]
    assert values(store.scan(), "transaction_hash") == [tx_hash(2)]
    assert values(store.bad_replies.read(), "reason") == ["malformed", "node_error"]
    assert values(store.ledger.read(), "block_number", "status", "last_error") == [
        (BLOCK, "ok", "malformed"),
        (BLOCK + 1, "failed", "node_error: busy"),
    ]


def test_interrupted_repair_completes_on_rerun(spark, tmp_path, stop_at):
    rows = [
        transfer(11),
        transfer(5, transaction_hash=tx_hash(11).upper()),
        transfer(12),
    ]
    transfers = transfers_frame(spark, rows)
    original_append = BlockTable.append
    with stop_at(
        BlockTable,
        "append",
        first=lambda table, df: original_append(table, df.limit(1)),
    ):
        maintenance.repair_transfer_keys(transfers, tmp_path)
    repaired = maintenance.repair_transfer_keys(transfers, tmp_path)
    assert values(repaired.scan(), "transfer_id", "transaction_hash", "copies") == [
        (5, tx_hash(11), 2),
        (12, tx_hash(12), 1),
    ]


def test_feature_merge_counts_each_stored_transfer_once(spark, store, tmp_path):
    table = FeatureTable(spark, tmp_path / "features")
    table.merge(store.scan())
    ingest.ingest_logs(
        logs_frame(spark, [log(BLOCK - 7, units=2_000_000), log(sender=3)]), store
    )
    columns = "wallet_address", "tx_count", "avg_tx_size", "merge_action"
    assert values(table.merge(store.scan()), *columns) == [
        (wallet(1), 2, 1.5, "updated"),
        (wallet(3), 1, 1.0, "inserted"),
    ]
    assert values(table.merge(store.scan()), *columns) == [
        (wallet(1), 2, 1.5, "unchanged"),
        (wallet(3), 1, 1.0, "unchanged"),
    ]


def test_feature_merge_includes_row_loaded_with_lower_id(spark, store, tmp_path):
    table = FeatureTable(spark, tmp_path / "features")
    table.merge(store.scan())
    store.load(transfers_frame(spark, [transfer(5)]))
    assert values(table.merge(store.scan()), "tx_count", "added_transfers") == [(2, 1)]


def test_merge_batch_is_idempotent_per_batch_name(spark, tmp_path):
    table = FeatureTable(spark, tmp_path)
    batch = transfers_frame(spark, [transfer(1)])
    assert [values(table.merge_batch(batch, name), "tx_count") for name in "aab"] == [
        [1],
        [1],
        [2],
    ]
    with pytest.raises(ValueError, match="merge_batch"):
        table.merge(batch)
