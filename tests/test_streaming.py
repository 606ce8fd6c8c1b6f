"""Tests that streams match the batch results despite small batches, late data and crashes."""

import os

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same, run_sql
from tests.rows import (
    BLOCK,
    log,
    logs_frame,
    request,
    requests_frame,
    transfer,
    transfers_frame,
    values,
    wallet,
)
from whalewake.jobs.ingest import ingest_logs
from whalewake.operators.metadata import ModelInfo
from whalewake.plans import decoding_sql, streams
from whalewake.plans import streams_sql as sql
from whalewake.plans.workspace import (
    ON_CHAIN_COLUMNS,
    load_current_model,
    load_model_info,
)
from whalewake.schemas import RISK_REQUESTS, TRANSFERS
from whalewake.sources.answer_table import AnswerTable
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.folders import Folder
from whalewake.sources.journal import Journal
from whalewake.sources.store import TransferStore
from whalewake.sources.tables import SCHEMAS, read_table, table_path
from whalewake.streaming import logs, metrics, wallets
from whalewake.streaming.risk_service import RiskService
from whalewake.streaming.runner import Schedule, read_stream


class CrashingSchedule(Schedule):
    """Stream config that fails after writing the first batch, before Spark commits it."""

    def start(self, stream, handle_batch, output_mode="append"):
        assert output_mode != "complete"

        def handle_then_fail(batch):
            handle_batch(batch)
            raise RuntimeError("stopped by the test")

        return super().start(stream, handle_then_fail, output_mode)


@pytest.fixture
def sink(spark, tmp_path):
    return Folder(spark, tmp_path / "sink")


@pytest.fixture
def run_roughly(spark, small_dir, tmp_path):
    """Stream a table to a job one file per batch, crashing and restarting after the first batch."""

    def run(table_name, start_query, split_by=None, redeliver=False):
        table = pq.read_table(table_path(small_dir, table_name))
        keys = table[split_by].to_pylist() if split_by else range(len(table))
        source = tmp_path / "source"
        checkpoint_dir = str(tmp_path / "progress")
        source.mkdir()
        for index, parity in enumerate([1, 0, 1] if redeliver else [1, 0]):
            batch = table.filter([key % 2 == parity for key in keys])
            pq.write_table(batch, source / f"{index}.parquet")
        stream = read_stream(spark, str(source), SCHEMAS[table_name], bytes_per_batch=1)
        with pytest.raises(Exception, match="stopped by the test"):
            start_query(
                stream, CrashingSchedule(checkpoint_dir, None)
            ).awaitTermination()
        query = start_query(stream, Schedule(checkpoint_dir, None))
        query.awaitTermination()
        assert len(query.recentProgress) >= 2
        state_operators = query.lastProgress.stateOperators
        assert all(
            "rocksdbSstFileSize" in operator.customMetrics
            for operator in state_operators
        )

    return run


def test_ingest(spark, small_dir, sink, run_roughly):
    store = TransferStore.create(spark, sink.path)
    run_roughly(
        "raw_logs",
        lambda df, config: logs.stream_ingest(df, store, config),
        split_by="block_number",
        redeliver=True,
    )
    stored = store.scan()
    on_chain = stored.select(*ON_CHAIN_COLUMNS, "block_era")
    assert_same(on_chain, run_sql(sql.STREAM_INGEST, small_dir))
    assert values(stored, "transfer_id") == list(range(1, stored.count() + 1))
    quarantined = store.quarantine.read().drop("block_era")
    assert_same(quarantined, run_sql(decoding_sql.REJECTED_LOGS, small_dir))


def test_whale_feed(small_dir, sink, run_roughly):
    feed = logs.whale_feed_table(sink)
    run_roughly(
        "raw_logs",
        lambda df, config: logs.stream_whale_feed(df, feed, config),
        split_by="block_number",
        redeliver=True,
    )
    assert_same(
        feed.read().drop("block_era"), run_sql(sql.STREAM_WHALE_FEED, small_dir)
    )


@pytest.mark.parametrize("files", [1, 12])
def test_logs_stream_in_bounded_block_aligned_batches(
    spark, small_dir, tmp_path, monkeypatch, files
):
    raw_logs_df = read_table(spark, small_dir, "raw_logs")
    path = table_path(tmp_path, "raw_logs")
    raw_logs_df.repartition(files).write.parquet(path)
    batch_sizes = []

    def ingest_spy(batch, *args, **kwargs):
        batch_sizes.append(batch.count())
        ingest_logs(batch, *args, **kwargs)

    monkeypatch.setattr(logs, "ingest_logs", ingest_spy)
    stored = streams.stream_ingest(spark, str(tmp_path), bytes_per_batch=30_000)
    assert_same(stored, run_sql(sql.STREAM_INGEST, small_dir))
    assert max(batch_sizes) < 0.7 * sum(batch_sizes)


def test_wallet_features(small_dir, sink, run_roughly):
    table = wallets.live_features_table(sink)
    run_roughly(
        "transfers",
        lambda df, config: wallets.stream_wallet_features(df, table, config),
    )
    assert_same(table.read(), run_sql(sql.STREAM_WALLET_FEATURES, small_dir))


def test_wallet_risk(spark, small_dir, sink, run_roughly, tmp_path):
    transfers = read_table(spark, small_dir, "transfers")
    model = load_current_model(spark, small_dir)
    features = FeatureTable(spark, tmp_path / "features")
    responses = AnswerTable(sink)

    def start_query(df, config):
        return wallets.stream_wallet_risk(
            df, lambda: transfers, features, model, responses, config
        )

    run_roughly("risk_requests", start_query, redeliver=True)
    assert_same(responses.read(), run_sql(sql.STREAM_WALLET_RISK, small_dir))


def test_new_wallet_is_scored_incrementally_without_restart(
    spark, small_dir, sink, tmp_path, no_broadcast, scored_wallets
):
    store = TransferStore.create(spark, tmp_path / "store")
    source = tmp_path / "requests"
    source.mkdir()
    query = wallets.stream_wallet_risk(
        read_stream(spark, str(source), RISK_REQUESTS),
        store.scan,
        FeatureTable(spark, tmp_path / "features"),
        load_current_model(spark, small_dir),
        AnswerTable(sink),
        Schedule(str(tmp_path / "progress"), cadence_seconds=0),
    )
    try:
        for n in (1, 2):
            store.load(transfers_frame(spark, [transfer(n, sender=n)]))
            requests_frame(spark, [request(n, wallet(2))]).write.parquet(
                str(source), "append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    responses = values(AnswerTable(sink).read(), "request_id", "status")
    assert (responses, sum(scored_wallets)) == ([(1, "not_found"), (2, "ok")], 1)


def test_risk_service_handles_either_stream_lagging(
    spark, small_dir, sink, tmp_path, stop_at
):
    def make_file_stream(name, dfs, schema):
        for index, df in enumerate(dfs):
            path = tmp_path / name / f"{index}.parquet"
            path.parent.mkdir(exist_ok=True)
            pq.write_table(df.toArrow(), path)
            os.utime(path, (index + 1, index + 1))
        return read_stream(spark, str(tmp_path / name), schema, bytes_per_batch=1)

    # Event times per file, in minutes: the request stream leads first, then the transfer stream.
    tx_batches = [[transfer(n, minute=n) for n in mins] for mins in ([1, 3], [3, 4, 9])]
    req_batches = [
        [request(n, wallet(1), minute=n) for n in mins]
        for mins in ([0, 1, 3], [5], [8, 9])
    ]
    transfers = make_file_stream(
        "sent", [transfers_frame(spark, rows) for rows in tx_batches], TRANSFERS
    )
    requests = make_file_stream(
        "asked", [requests_frame(spark, rows) for rows in req_batches], RISK_REQUESTS
    )
    profiles = FeatureTable(spark, tmp_path / "profiles")
    responses = AnswerTable(sink)
    model = load_current_model(spark, small_dir)
    checkpoint_dir = str(tmp_path / "progress")
    service = RiskService(model, profiles, responses, Schedule(checkpoint_dir, None))
    crashing_service = RiskService(
        model, profiles, responses, CrashingSchedule(checkpoint_dir, None)
    )

    with stop_at(profiles, "add"):
        service.start(transfers, requests).awaitTermination()
    with pytest.raises(Exception, match="stopped by the test"):
        crashing_service.start(transfers, requests).awaitTermination()
    assert values(responses.read(), "request_id") == [0, 1]
    service.start(transfers, requests).awaitTermination()
    service.finish()
    tx_counts = values(responses.read(), "request_id", "transaction_count")
    assert tx_counts == [(0, None), (1, 1), (3, 3), (5, 4), (8, 4), (9, 5)]
    assert values(profiles.read(), "tx_count") == [5]


def test_risk_service_matches_reference_with_small_batches(spark, small_dir):
    responses = streams.live_risk_service(spark, small_dir, bytes_per_batch=60_000)
    assert_same(responses, run_sql(sql.LIVE_RISK_SERVICE, small_dir))


def test_threat_watchlist(spark, small_dir, sink, run_roughly):
    model = load_current_model(spark, small_dir)
    table = wallets.watchlist_table(sink)
    run_roughly(
        "transfers",
        lambda df, config: wallets.stream_threat_watchlist(df, model, table, config),
    )
    assert_same(table.read(), run_sql(sql.STREAM_THREAT_WATCHLIST, small_dir))


def test_service_stats(spark, small_dir, sink, run_roughly):
    info = load_model_info(spark, small_dir)
    journal = Journal(sink)
    run_roughly(
        "transfers",
        lambda df, config: metrics.stream_service_stats(
            df, lambda: info, journal, config
        ),
    )
    assert_same(
        metrics.read_latest_stats(journal), run_sql(sql.STREAM_SERVICE_STATS, small_dir)
    )


def test_eligible_sender_is_counted_once_across_batches(spark, sink, tmp_path):
    source = str(tmp_path / "source")
    journal = Journal(sink)
    config = Schedule(str(tmp_path / "progress"), None)
    published = []
    for senders in ([1, 2, 2, 3], [1, 1, 2, 4], [1, 3]):
        batch = transfers_frame(
            spark, [transfer(0, sender=sender) for sender in senders]
        )
        batch.write.parquet(source, "append")
        stream = read_stream(spark, source, TRANSFERS)
        metrics.stream_service_stats(
            stream, ModelInfo, journal, config
        ).awaitTermination()
        published.append(metrics.read_latest_stats(journal).first()[:2])
    assert published == [(4, 1), (8, 2), (10, 3)]


def test_volume_windows(small_dir, sink, run_roughly):
    table = metrics.volume_windows_table(sink)
    run_roughly(
        "transfers", lambda df, config: metrics.stream_volume_windows(df, table, config)
    )
    assert_same(table.read(), run_sql(sql.STREAM_VOLUME_WINDOWS, small_dir))


def test_block_fetch_status(small_dir, sink, run_roughly):
    table = metrics.fetch_status_table(sink)
    run_roughly(
        "block_fetches",
        lambda df, config: metrics.stream_fetch_status(df, table, config),
        redeliver=True,
    )
    assert_same(table.read(), run_sql(sql.STREAM_BLOCK_LEDGER, small_dir))


def test_watchlist_removes_wallet_that_is_no_longer_anomalous(
    spark, small_dir, sink, tmp_path
):
    store = TransferStore.create(spark, tmp_path / "store")
    model = load_current_model(spark, small_dir)
    table = wallets.watchlist_table(sink)
    stream = read_stream(spark, store.transfers.folder.path, TRANSFERS)
    config = Schedule(str(tmp_path / "progress"), cadence_seconds=0)
    query = wallets.stream_threat_watchlist(stream, model, table, config)
    try:
        store.load(transfers_frame(spark, [transfer(1, usd="40000")]))
        query.processAllAvailable()
        assert values(table.read(), "wallet_address") == [wallet(1)]
        ingest_logs(logs_frame(spark, [log(BLOCK + 1, tx=n) for n in range(3)]), store)
        query.processAllAvailable()
        assert table.read().isEmpty()
    finally:
        query.stop()


def test_read_stream_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path / "missing"), TRANSFERS)
