"""Tests for the transfer store and its underlying tables and journals."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparing import assert_same, physical_plan
from tests.rows import (
    BLOCK,
    log,
    logs_frame,
    transfer,
    transfers_frame,
    tx_hash,
    values,
)
from whalewake.functions.blocks import BlockRange
from whalewake.runtime import CountedFrame, local_frame
from whalewake.schemas import LONG, RAW_LOGS, STRING, struct
from whalewake.sources.block_table import BlockTable, affected_block_ranges
from whalewake.sources.folders import Folder
from whalewake.sources.journal import Journal
from whalewake.sources.keyed_table import KeyedTable
from whalewake.sources.logs import land_logs, scan_logs
from whalewake.sources.store import TransferStore

BLOCKS = [47_999_999, 48_000_000, 48_999_999, 52_000_000]
KEY_VALUE_SCHEMA = struct(key=LONG, value=STRING)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = TransferStore.create(spark, tmp_path_factory.mktemp("store"))
    store.load(
        transfers_frame(spark, [transfer(n, block=b) for n, b in enumerate(BLOCKS, 1)])
    )
    return store


def test_store_is_partitioned_by_era(loaded):
    assert loaded.transfers.eras() == [47, 48, 52]
    assert values(loaded.scan(), "block_era") == [47, 48, 48, 52]
    assert loaded.highest_block() == 52_000_000


@pytest.mark.parametrize(
    ("blocks", "expected"),
    [
        (BlockRange(47_999_999, 48_000_000), BLOCKS[:2]),
        (BlockRange(first=48_000_001), BLOCKS[2:]),
        (BlockRange(last=47_999_999), BLOCKS[:1]),
        (BlockRange(48_999_999, 48_000_000), []),
    ],
)
def test_scan_bounds_are_inclusive(loaded, blocks, expected):
    assert values(loaded.scan(blocks), "block_number") == expected


def test_scan_prunes_partitions_and_pushes_down_range_filter(loaded):
    scan = loaded.scan(BlockRange(48_000_000, 48_000_010))
    assert all("block_era=48" in path for path in scan.inputFiles())
    assert "GreaterThanOrEqual(block_number,48000000)" in physical_plan(scan)


def test_load_skips_duplicates_and_rejects_conflicting_ids(spark, loaded):
    loaded.load(transfers_frame(spark, [transfer(1, block=BLOCKS[0], usd="9")]))
    with pytest.raises(ValueError, match="id that is already stored"):
        loaded.load(transfers_frame(spark, [transfer(1, transaction_hash=tx_hash(99))]))
    assert values(loaded.scan(), "transfer_id", "amount_usd") == [
        (n, 1) for n in (1, 2, 3, 4)
    ]


def test_load_rejects_schema_violations_before_writing(spark, tmp_path):
    store = TransferStore.create(spark, tmp_path)
    rows = [
        transfer(1),
        transfer(2, sender_address=None),
        transfer(3, transaction_hash="a" * 67),
    ]
    invalid_df = transfers_frame(spark, rows).withColumn(
        "amount_usd", F.lit(Decimal("0.0000001"))
    )
    expected_counts = "'transaction_hash': 1, 'sender_address': 1, 'amount_usd': 3"
    with pytest.raises(ValueError, match=expected_counts):
        store.load(invalid_df)
    assert store.scan().collect() == []
    assert store.highest_block() == 47_025_285


def test_missing_store_raises_and_create_preserves_existing_layout(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TransferStore(spark, tmp_path)
    TransferStore.create(spark, tmp_path, every_event=True)
    assert "log_index" in TransferStore.create(spark, tmp_path).key


def test_landed_json_logs_round_trip(spark, tmp_path):
    rows = [
        log(),
        log(),
        log(topics=[], data=""),
        log(topics=[None, " Ä\n"]),
        log(topics=None),
    ]
    land_logs(logs_frame(spark, [*rows, log(BLOCK + 1)]), str(tmp_path))
    assert_same(
        scan_logs(spark, str(tmp_path), BlockRange(last=BLOCK)), logs_frame(spark, rows)
    )
    with pytest.raises(AnalysisException):
        scan_logs(spark, str(tmp_path / "missing"))


def test_append_is_idempotent_and_keeps_duplicates_within_batch(spark, tmp_path):
    table = BlockTable(Folder(spark, tmp_path), RAW_LOGS)
    batch = logs_frame(
        spark, [log(data=None, topics=[None]), log(data=None, topics=[None])]
    )
    for _ in range(2):
        table.append_unseen(batch, affected_block_ranges(batch))
    assert table.read().count() == 2


def test_uncommitted_task_output_is_never_visible(spark, tmp_path):
    batch = logs_frame(spark, [log()])
    # Simulate the output of a finished task whose application was killed before the job commit.
    batch.write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_0001_m_000000" / "block_era=50")
    )
    table = BlockTable(Folder(spark, tmp_path), RAW_LOGS)
    table.append_unseen(batch)
    assert table.read().count() == 1


def test_late_block_does_not_widen_other_block_ranges(spark):
    ranges = affected_block_ranges(
        logs_frame(spark, [log(7), log(BLOCK), log(BLOCK + 4)])
    )
    assert set(ranges) == {BlockRange(7, 7), BlockRange(BLOCK, BLOCK + 4)}
    many_eras_df = logs_frame(spark, [log(era * 1_000_000) for era in range(1, 101)])
    assert affected_block_ranges(many_eras_df) == [BlockRange(1_000_000, 100_000_000)]


def test_journal_returns_latest_entry_at_any_length(spark, tmp_path):
    journal = Journal(Folder(spark, tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(1, 19):
        journal.record({"number": number})
        assert (len(journal), journal.latest()) == (number, {"number": number})


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "première"


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(Folder(spark, tmp_path), KEY_VALUE_SCHEMA, "key", buckets=2)
    expected = {}
    for change in [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {1: "d"},
        {2: "e", 3: None},
        {},
        {},
        {},
    ]:
        rows = [{"key": key, "value": value} for key, value in change.items()]
        table.upsert(
            local_frame(spark, rows, KEY_VALUE_SCHEMA), removed=F.isnull("value")
        )
        expected = {key: value for key, value in (expected | change).items() if value}
        assert dict(table.read().collect()) == expected
    active_files = table.read().inputFiles()
    assert table.superseded_parts()
    assert not any(
        part in path for part in table.superseded_parts() for path in active_files
    )


def test_upsert_avoids_full_rewrite_and_lookup_pushes_down_bucket_filter(
    spark, tmp_path
):
    table = KeyedTable(Folder(spark, tmp_path), KEY_VALUE_SCHEMA, "key", buckets=4)
    for version, size in enumerate([1_000, *[1] * 8]):
        table.upsert(
            spark.range(size).selectExpr("id as key", f"'v{version}' as value")
        )
    later_parts = sorted((tmp_path / "parts").iterdir())[1:]
    assert max(pq.read_table(part).num_rows for part in later_parts) < 300
    assert dict(table.read().groupBy("value").count().collect()) == {"v0": 999, "v8": 1}

    matched_df = table.lookup(CountedFrame(spark.range(1), 1))
    assert matched_df.collect() == [(0, "v8")]
    assert "EqualTo(_bucket," in physical_plan(matched_df)
    assert table.lookup(CountedFrame(spark.range(500, 1_500), 1_000)).count() == 500


def test_upsert_interrupted_before_journal_commit_is_not_visible(
    spark, tmp_path, stop_at
):
    table = KeyedTable(Folder(spark, tmp_path), KEY_VALUE_SCHEMA, "key")
    table.upsert(
        local_frame(spark, [{"key": 1, "value": "old"}], KEY_VALUE_SCHEMA),
        note={"batch": 1},
    )
    with stop_at(Journal, "record"):
        table.upsert(
            local_frame(spark, [{"key": 1, "value": "new"}], KEY_VALUE_SCHEMA),
            note={"batch": 2},
        )
    assert (values(table.read(), "value"), table.note()) == (["old"], {"batch": 1})
