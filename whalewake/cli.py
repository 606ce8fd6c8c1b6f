"""Ingest token transfers, list whale alerts, and train and apply the wallet risk model."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from whalewake import schemas, settings
from whalewake.functions.blocks import ALL_BLOCKS, BlockRange
from whalewake.jobs import ingest, maintenance, serving, training
from whalewake.operators.transactions import TRANSACTION_KEY
from whalewake.plans.catalogue import PLANS
from whalewake.runtime import build_session, local_frame
from whalewake.sources.answer_table import AnswerTable
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.folders import Folder
from whalewake.sources.journal import Journal
from whalewake.sources.logs import LandedLogs, scan_logs
from whalewake.sources.models import ModelFolder
from whalewake.sources.node import JsonRpcNode, NodeLogs
from whalewake.sources.store import TransferStore
from whalewake.streaming import logs, metrics, wallets
from whalewake.streaming.risk_service import RiskService
from whalewake.streaming.runner import MAX_BYTES_PER_BATCH, Schedule, read_stream

logger = logging.getLogger(__name__)

# The URL usually contains an access key, so it stays off the command line.
NODE_URL_ENV_VAR = "WHALEWAKE_NODE_URL"

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | None]

_STREAM_SCHEMAS = {
    "ingest": schemas.RAW_LOGS,
    "whale-feed": schemas.RAW_LOGS,
    "wallet-features": schemas.TRANSFERS,
    "watchlist": schemas.TRANSFERS,
    "stats": schemas.TRANSFERS,
    "volume": schemas.TRANSFERS,
    "risk": schemas.RISK_REQUESTS,
    "ledger": schemas.BLOCK_FETCHES,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A table result is previewed, or written whole to ``--output``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("whalewake").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(settings.MAX_ALERT_LIMIT, truncate=False)


def _init(spark: SparkSession, args: Args) -> None:
    """Set up a transfer store, and load existing transfers into it."""
    store = TransferStore.create(spark, args.store, every_event=args.every_event)
    if args.transfers:
        store.load(spark.read.parquet(args.transfers))


def _ingest(spark: SparkSession, args: Args) -> None:
    """Ingest the blocks after the checkpoint."""
    source, store = _source_and_store(spark, args)
    job = ingest.catch_up if args.catch_up else ingest.ingest_next_blocks
    size = {} if args.max_blocks is None else {"max_blocks": args.max_blocks}
    if not job(source, store, now=args.now, **size):
        logger.info("the store is at the chain tip")


def _backfill(spark: SparkSession, args: Args) -> None:
    """Replay a block range, adding the transfers that the store lacks."""
    blocks = BlockRange(args.first, args.last)
    written = ingest.backfill(*_source_and_store(spark, args), blocks, args.now)
    logger.info("%d transfers written", written)


def _replay(spark: SparkSession, args: Args) -> DataFrame | None:
    """Recover the blocks that ingest had to skip, and those that arrived long after it passed."""
    source, store = _source_and_store(spark, args)
    ingest.ingest_late_blocks(source, store, now=args.now)
    if isinstance(source, LandedLogs):
        return ingest.replay_skipped_blocks(source, store, args.now)
    logger.info(
        "%d transfers written", ingest.refetch_failed_blocks(source, store, args.now)
    )
    return None


def _replies(spark: SparkSession, args: Args) -> None:
    """Ingest a table of recorded node replies."""
    replies = spark.read.schema(schemas.NODE_REPLIES).parquet(args.replies)
    written = ingest.ingest_replies(replies, TransferStore(spark, args.store), args.now)
    logger.info("%d transfers written", written)


def _repair(spark: SparkSession, args: Args) -> None:
    """Rewrite a store into a new one, with normalised and merged hashes."""
    store = TransferStore(spark, args.store)
    if store.key != TRANSACTION_KEY:
        raise SystemExit(
            "a repair keeps one row per transaction, but this store holds every event"
        )
    maintenance.repair_transfer_keys(store.scan(), args.target, store.token)


def _compact(spark: SparkSession, args: Args) -> None:
    """Merge a store's small files, and print the paths that this has made superfluous."""
    store = TransferStore(spark, args.store)
    logger.info(
        "eras rewritten: %s", maintenance.compact_store(store, args.rows_per_file)
    )
    for path in store.transfers.superseded_paths():
        print(path)


def _features(spark: SparkSession, args: Args) -> DataFrame:
    """Merge the newly stored transfers into a wallet feature table."""
    return FeatureTable(spark, args.features).merge(_read_transfers(spark, args))


def _scan(spark: SparkSession, args: Args) -> DataFrame:
    """Read a block range from the store."""
    return TransferStore(spark, args.store).scan(BlockRange(args.first, args.last))


def _whales(spark: SparkSession, args: Args) -> DataFrame:
    """List the newest high-value transfers."""
    return serving.whale_alerts(
        TransferStore(spark, args.store), args.threshold, args.limit
    )


def _stats(spark: SparkSession, args: Args) -> DataFrame:
    """Report the store's size and the model's version."""
    store = TransferStore(spark, args.store)
    models = ModelFolder(spark, args.model)
    return serving.service_stats(store, models, args.now, _feature_table(spark, args))


def _train(spark: SparkSession, args: Args) -> DataFrame | None:
    """Train the wallet risk model, and put it in force."""
    transfers = _read_transfers(spark, args)
    models = ModelFolder(spark, args.model)
    chosen = settings.ModelSettings(
        args.trees, args.sample_size, args.contamination, args.seed
    )
    if args.if_stale is not None:
        return training.retrain_if_stale(
            transfers, models, args.if_stale, chosen, args.now
        )
    training.train_risk_model(transfers, models, chosen, args.now)
    return None


def _risk(spark: SparkSession, args: Args) -> DataFrame:
    """Score a table of risk requests, or some wallets."""
    if args.requests:
        requests = spark.read.schema(schemas.RISK_REQUESTS).parquet(args.requests)
    else:
        rows = [
            {"request_id": n, "wallet_address": w}
            for n, w in enumerate(args.wallets, 1)
        ]
        requests = local_frame(spark, rows, schemas.RISK_REQUESTS)
    store = TransferStore(spark, args.store)
    models = ModelFolder(spark, args.model)
    return serving.wallet_risk(
        requests, store, models, args.now, _feature_table(spark, args)
    )


def _stream(spark: SparkSession, args: Args) -> None:
    """Run a streaming job from a folder of arriving files into a sink."""
    schema = _STREAM_SCHEMAS[args.job]
    rows = read_stream(spark, args.source, schema, args.format, args.bytes_per_batch)
    schedule = Schedule(args.progress, None if args.once else args.cadence)
    _start_stream(rows, Folder(spark, args.sink), schedule, args).awaitTermination()


def _serve(spark: SparkSession, args: Args) -> None:
    """Follow arriving transfers and requests, and answer each request as of its own time."""
    service = RiskService(
        ModelFolder(spark, args.model).tables().current(),
        FeatureTable(spark, args.profiles),
        AnswerTable(Folder(spark, args.answers)),
        Schedule(args.progress, None if args.once else args.cadence),
    )
    sources = (args.transfers, schemas.TRANSFERS), (
        args.requests,
        schemas.RISK_REQUESTS,
    )
    streams = [
        read_stream(spark, *source, args.format, args.bytes_per_batch)
        for source in sources
    ]
    service.start(*streams).awaitTermination()
    if args.once:
        service.finish()


def _plan(spark: SparkSession, args: Args) -> DataFrame:
    """Run a ready-made plan over a folder of input tables."""
    return PLANS[args.name](spark, args.data_dir)


def _start_stream(
    rows: DataFrame, sink: Folder, schedule: Schedule, args: Args
) -> StreamingQuery:
    spark = rows.sparkSession
    match args.job:
        case "ingest":
            store = TransferStore.create(spark, sink.path)
            return logs.stream_ingest(rows, store, schedule, args.now)
        case "whale-feed":
            return logs.stream_whale_feed(rows, logs.whale_feed_table(sink), schedule)
        case "wallet-features":
            return wallets.stream_wallet_features(
                rows, wallets.live_features_table(sink), schedule
            )
        case "volume":
            return metrics.stream_volume_windows(
                rows, metrics.volume_windows_table(sink), schedule
            )
        case "ledger":
            return metrics.stream_fetch_status(
                rows, metrics.fetch_status_table(sink), schedule
            )
        case "stats" if args.model:
            model_info = ModelFolder(spark, args.model).info
            return metrics.stream_service_stats(
                rows, model_info, Journal(sink), schedule
            )
        case "watchlist" if args.model:
            model = ModelFolder(spark, args.model).tables().current()
            watchlist = wallets.watchlist_table(sink)
            return wallets.stream_threat_watchlist(rows, model, watchlist, schedule)
        case "risk" if args.model and args.store and args.features:
            model = ModelFolder(spark, args.model).tables().current()
            store = TransferStore(spark, args.store)
            features = FeatureTable(spark, args.features)
            answers = AnswerTable(sink)
            return wallets.stream_wallet_risk(
                rows, store.scan, features, model, answers, schedule
            )
    raise SystemExit(
        "stats, watchlist and risk need --model; risk also --store and --features"
    )


def _read_transfers(spark: SparkSession, args: Args) -> DataFrame:
    return TransferStore(spark, args.store).scan()


def _feature_table(spark: SparkSession, args: Args) -> FeatureTable | None:
    return FeatureTable(spark, args.features) if args.features else None


def _source_and_store(
    spark: SparkSession, args: Args
) -> tuple[LandedLogs | NodeLogs, TransferStore]:
    store = TransferStore(spark, args.store)
    if args.logs and args.fetches:
        fetches = spark.read.schema(schemas.BLOCK_FETCHES).parquet(args.fetches)
        return (
            LandedLogs(scan_logs(spark, args.logs, file_format=args.format), fetches),
            store,
        )
    if args.logs or args.fetches or NODE_URL_ENV_VAR not in os.environ:
        raise SystemExit(
            f"give both --logs and --fetches, or neither and set {NODE_URL_ENV_VAR}"
        )
    node = JsonRpcNode(os.environ[NODE_URL_ENV_VAR])
    return NodeLogs(spark, node, store.token, args.connections), store


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="whalewake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        about = command.__doc__
        added = commands.add_parser(
            command.__name__.lstrip("_"), help=about, description=about
        )
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(path)
        added.add_argument(
            "--now", type=datetime.fromisoformat, help="the clock, with an offset"
        )
        added.add_argument(
            "--output", help="write a table result to this new Parquet folder"
        )
        return added

    init = add(_init, "store")
    init.add_argument("--transfers", help="Parquet transfers to load")
    init.add_argument(
        "--every-event", action="store_true", help="keep all logs of a transaction"
    )

    incremental = add(_ingest, "store")
    backfill = add(_backfill, "store")
    incremental.add_argument(
        "--catch-up", action="store_true", help="repeat up to the chain tip"
    )
    incremental.add_argument(
        "--max-blocks", type=int, help="per run: 5, and more to catch up"
    )
    for fetching in (incremental, backfill, add(_replay, "store")):
        fetching.add_argument(
            "--logs", help=f"landed logs; else ask the node, {NODE_URL_ENV_VAR}"
        )
        fetching.add_argument("--fetches", help="the Parquet record of fetch attempts")
        fetching.add_argument(
            "--format", default="parquet", choices=["parquet", "json"]
        )
        fetching.add_argument("--connections", type=int, default=NodeLogs.connections)
    for ranged in (backfill, add(_scan, "store")):
        ranged.add_argument("--first", type=int, default=ALL_BLOCKS.first)
        ranged.add_argument("--last", type=int, default=ALL_BLOCKS.last)

    add(_replies, "store", "replies")
    add(_repair, "store", "target")
    add(_features, "store", "features")
    compact = add(_compact, "store")
    compact.add_argument("--rows-per-file", type=int, default=maintenance.ROWS_PER_FILE)

    whales = add(_whales, "store")
    whales.add_argument(
        "--threshold", type=Decimal, default=settings.WHALE_THRESHOLD_USD
    )
    whales.add_argument("--limit", type=int, default=settings.DEFAULT_ALERT_LIMIT)

    train = add(_train, "store", "model")
    default = settings.DEFAULT_MODEL
    train.add_argument("--trees", type=int, default=default.trees)
    train.add_argument("--sample-size", type=int, default=default.sample_size)
    train.add_argument("--contamination", type=float, default=default.contamination)
    train.add_argument("--seed", type=int, default=default.seed)
    train.add_argument(
        "--if-stale",
        type=float,
        nargs="?",
        const=settings.RETRAIN_GAP,
        metavar="GAP",
        help="only if the eligible wallets have grown by more than this share (0.2)",
    )

    risk = add(_risk, "store", "model")
    for served in (risk, add(_stats, "store", "model")):
        served.add_argument(
            "--features", help="a feature table to read instead of the store"
        )
    asked = risk.add_mutually_exclusive_group(required=True)
    asked.add_argument("--requests", help="a Parquet table of requests")
    asked.add_argument("--wallets", nargs="+", metavar="ADDRESS")

    stream = add(_stream)
    stream.add_argument("job", choices=list(_STREAM_SCHEMAS))
    for path in ("source", "sink", "progress"):
        stream.add_argument(path)
    for option in ("--model", "--store", "--features"):
        stream.add_argument(option)
    serve = add(
        _serve, "transfers", "requests", "model", "profiles", "answers", "progress"
    )
    for job in (stream, serve):
        job.add_argument("--format", default="parquet", choices=["parquet", "json"])
        job.add_argument("--bytes-per-batch", type=int, default=MAX_BYTES_PER_BATCH)
        job.add_argument(
            "--cadence", type=int, default=settings.CADENCE_SECONDS, help="in seconds"
        )
        job.add_argument(
            "--once", action="store_true", help="stop after what has arrived"
        )

    plan = add(_plan)
    plan.add_argument(
        "name", choices=sorted(PLANS), metavar="name", help="one of %(choices)s"
    )
    plan.add_argument("data_dir")
    return parser
