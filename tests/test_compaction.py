"""Tests that compaction changes a store's file layout without changing its data."""

from itertools import pairwise

import pytest

from tests.comparing import assert_same
from tests.rows import BLOCK, log, logs_frame, transfer, transfers_frame, values
from whalewake.jobs import ingest
from whalewake.jobs.maintenance import compact_store
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.journal import Journal
from whalewake.sources.store import TransferStore


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with one fragmented era partition and one single-row partition.

    Era 50 has 60 rows in six files with overlapping block ranges, with about a third of the rows
    in one block. Era 7 has one row.
    """
    transfer_store = TransferStore.create(spark, tmp_path / "store")
    rows = [transfer(i, block=BLOCK + max(i, 20) // 2) for i in range(60)]
    fragmented = transfers_frame(
        spark, [*rows, transfer(60, block=7_000_000)]
    ).repartition(6)
    transfer_store.load(fragmented, as_partitioned=True)
    return transfer_store


def list_store_files(store) -> list[tuple]:
    """Return sorted (min block, max block, row count, file name) tuples, one per data file."""
    rows = store.transfers.read(with_files=True).toPandas()
    by_file = rows.groupby("data_file").block_number
    return sorted(
        (blocks.min(), blocks.max(), len(blocks), name) for name, blocks in by_file
    )


def test_compacts_only_fragmented_partitions_into_non_overlapping_files(store):
    before = store.scan().toArrow()
    old_files = list_store_files(store)
    assert compact_store(store, rows_per_file=15) == [50]
    files = list_store_files(store)
    assert_same(store.scan(), before)
    assert [n_rows for _, _, n_rows, _ in files] == [1, 22, 8, 16, 14] and files[
        0
    ] == old_files[0]
    assert all(previous[1] < current[0] for previous, current in pairwise(files))
    replaced_paths = [
        f"{store.transfers.folder.path}/{name}" for *_, name in old_files[1:]
    ]
    assert store.transfers.superseded_paths() == sorted(replaced_paths)
    assert (
        compact_store(store, rows_per_file=15) == []
        and list_store_files(store) == files
    )


def test_interrupted_compaction_leaves_store_unchanged(store, stop_at):
    before = list_store_files(store)
    with stop_at(Journal, "record"):
        compact_store(store)
    assert list_store_files(store) == before


def test_ingest_and_feature_merge_stay_incremental_after_compaction(
    spark, store, tmp_path
):
    features = FeatureTable(spark, tmp_path)
    checkpoint = ingest.current_checkpoint(store)
    features.merge(store.scan())
    compact_store(store)
    assert ingest.current_checkpoint(store) == checkpoint
    overlapping_batch = logs_frame(
        spark, [log(BLOCK + 10, tx=0), log(BLOCK + 10, tx=99)]
    )
    assert ingest.ingest_logs(overlapping_batch, store).size == 1
    assert values(features.merge(store.scan()), "tx_count", "added_transfers") == [
        (62, 1)
    ]
    assert compact_store(store) == [50]
    assert values(features.merge(store.scan()), "tx_count", "added_transfers") == [
        (62, 0)
    ]
    assert len(store.transfers.superseded_paths()) == 6 + 1 + 1
