"""Plans that run each streaming job until all available input has been processed."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from whalewake.operators.logs import filter_transfer_logs
from whalewake.plans.workspace import (
    AS_OF,
    ON_CHAIN_COLUMNS,
    load_current_model,
    load_model_info,
    create_scratch_folder,
    create_empty_store,
)
from whalewake.runtime import scratch_path
from whalewake.sources.answer_table import AnswerTable
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.folders import Folder
from whalewake.sources.journal import Journal
from whalewake.sources.logs import land_logs
from whalewake.sources.tables import SCHEMAS, read_table, table_path
from whalewake.streaming import logs, metrics, wallets
from whalewake.streaming.risk_service import RiskService
from whalewake.streaming.runner import MAX_BYTES_PER_BATCH, Schedule, read_stream

_LANDED_FILE_BYTES = 128 << 20


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    now: datetime = AS_OF,
) -> DataFrame:
    """Stream the logs into an empty store, deduplicating by transaction."""
    log_stream = _read_log_stream(spark, data_dir, bytes_per_batch)
    store = create_empty_store(spark)
    logs.stream_ingest(
        log_stream, store, _available_now_schedule(spark), now
    ).awaitTermination()
    return store.scan().select(*ON_CHAIN_COLUMNS, "block_era")


def stream_whale_feed(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream whale alerts from the logs, at most one per transaction."""
    log_stream = _read_log_stream(spark, data_dir, bytes_per_batch)
    feed = logs.whale_feed_table(create_scratch_folder(spark, "whale-feed"))
    logs.stream_whale_feed(
        log_stream, feed, _available_now_schedule(spark)
    ).awaitTermination()
    return feed.read().drop("block_era")


def stream_wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each sender's features as transfers arrive."""
    transfers = _read_table_stream(spark, data_dir, "transfers")
    table = wallets.live_features_table(create_scratch_folder(spark, "features"))
    wallets.stream_wallet_features(
        transfers, table, _available_now_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_wallet_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate risk requests as they arrive."""
    requests = _read_table_stream(spark, data_dir, "risk_requests")
    transfers = read_table(spark, data_dir, "transfers")
    model = load_current_model(spark, data_dir)
    feature_table = FeatureTable(spark, scratch_path(spark, "features"))
    response_table = AnswerTable(create_scratch_folder(spark, "answers"))
    wallets.stream_wallet_risk(
        requests,
        lambda: transfers,
        feature_table,
        model,
        response_table,
        _available_now_schedule(spark),
    ).awaitTermination()
    return response_table.read()


def live_risk_service(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Replay transfers and requests in event-time order, scoring on point-in-time features."""
    service = RiskService(
        load_current_model(spark, data_dir),
        FeatureTable(spark, scratch_path(spark, "profiles")),
        AnswerTable(create_scratch_folder(spark, "answers")),
        _available_now_schedule(spark),
    )
    transfers = _replay_in_time_order(
        spark, data_dir, "transfers", "ingested_at", bytes_per_batch
    )
    requests = _replay_in_time_order(
        spark, data_dir, "risk_requests", "requested_at", bytes_per_batch
    )
    service.start(transfers, requests).awaitTermination()
    service.finish()
    return service.answers.read()


def stream_threat_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watchlist of flagged wallets, rescoring senders as their transfers arrive."""
    transfers = _read_table_stream(spark, data_dir, "transfers")
    model = load_current_model(spark, data_dir)
    table = wallets.watchlist_table(create_scratch_folder(spark, "watchlist"))
    wallets.stream_threat_watchlist(
        transfers, model, table, _available_now_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_service_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the summary counts and retraining signal as transfers arrive."""
    transfers = _read_table_stream(spark, data_dir, "transfers")
    model_info = load_model_info(spark, data_dir)
    journal = Journal(create_scratch_folder(spark, "stats"))
    metrics.stream_service_stats(
        transfers, lambda: model_info, journal, _available_now_schedule(spark)
    ).awaitTermination()
    return metrics.read_latest_stats(journal)


def stream_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer and whale volume over one-hour windows that slide every 15 minutes."""
    transfers = _read_table_stream(spark, data_dir, "transfers")
    table = metrics.volume_windows_table(create_scratch_folder(spark, "windows"))
    metrics.stream_volume_windows(
        transfers, table, _available_now_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_block_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each block's fetch status as fetch attempts arrive."""
    fetches = _read_table_stream(spark, data_dir, "block_fetches")
    table = metrics.fetch_status_table(create_scratch_folder(spark, "fetch-status"))
    metrics.stream_fetch_status(
        fetches, table, _available_now_schedule(spark)
    ).awaitTermination()
    return table.read()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def _read_log_stream(
    spark: SparkSession, data_dir: str, bytes_per_batch: int
) -> DataFrame:
    """Stream the token's transfer logs in size-limited micro-batches of complete blocks.

    A block may span several source files, so the logs are first rewritten to a landing directory
    in the layout a fetcher would produce: files of complete blocks, well below the batch size.
    """
    raw_logs = read_table(spark, data_dir, "raw_logs")
    landing_path = scratch_path(spark, "landing")
    num_files = _landing_file_count(spark, data_dir, "raw_logs", bytes_per_batch)
    land_logs(filter_transfer_logs(raw_logs), landing_path, "parquet", num_files)
    return read_stream(
        spark, landing_path, raw_logs.schema, bytes_per_batch=bytes_per_batch
    )


def _replay_in_time_order(
    spark: SparkSession, data_dir: str, name: str, time: str, bytes_per_batch: int
) -> DataFrame:
    """Range-partition a table into files by the ``time`` column and stream them in that order."""
    df = read_table(spark, data_dir, name)
    folder = create_scratch_folder(spark, name)
    num_files = _landing_file_count(spark, data_dir, name, bytes_per_batch)
    df.repartitionByRange(num_files, time, df.columns[0]).write.parquet(folder.path)
    for file_name in folder.names():
        if file_name.startswith("part-"):
            folder.set_modified(file_name, 1_000 * (1 + int(file_name.split("-")[1])))
    return read_stream(spark, folder.path, df.schema, bytes_per_batch=bytes_per_batch)


def _landing_file_count(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int
) -> int:
    """Return a file count that keeps files well below the batch size, at least one per core."""
    table_bytes = Folder(spark, table_path(data_dir, name)).size()
    num_files_by_size = math.ceil(
        table_bytes / min(bytes_per_batch / 2, _LANDED_FILE_BYTES)
    )
    return max(num_files_by_size, spark.sparkContext.defaultParallelism)


def _available_now_schedule(spark: SparkSession) -> Schedule:
    return Schedule(scratch_path(spark, "progress"), cadence_seconds=None)
