"""Streaming jobs for wallet features, the threat watchlist, and risk requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from whalewake.model.answers import risk_of_senders
from whalewake.model.scoring import RiskModel, score_wallets
from whalewake.operators.features import is_eligible, sender_totals, totals_to_features
from whalewake.operators.lookups import requested_wallets
from whalewake.runtime import CountedFrame, cached
from whalewake.schemas import BOOLEAN, DOUBLE, LONG, STRING, struct
from whalewake.sources.answer_table import AnswerTable
from whalewake.sources.feature_table import FeatureTable
from whalewake.sources.folders import Folder
from whalewake.sources.keyed_table import KeyedTable
from whalewake.streaming.runner import Schedule

_FEATURES_SCHEMA = struct(
    wallet_address=STRING, tx_count=LONG, total_volume_usd=DOUBLE, avg_tx_size=DOUBLE
)


def live_features_table(folder: Folder) -> KeyedTable:
    """Return the sink table for :func:`stream_wallet_features`."""
    schema = struct(_FEATURES_SCHEMA, last_block=LONG, eligible=BOOLEAN)
    return KeyedTable(folder, schema, "wallet_address")


def stream_wallet_features(
    transfers: DataFrame,
    feature_table: KeyedTable,
    config: Schedule,
) -> StreamingQuery:
    """Upsert the features of the senders in each micro-batch."""
    totals = sender_totals(transfers, F.max("block_number").alias("last_block"))
    features = totals_to_features(totals).withColumn("eligible", is_eligible())
    return config.start(features, feature_table.upsert, "update")


def watchlist_table(folder: Folder) -> KeyedTable:
    """Return the sink table for :func:`stream_threat_watchlist`."""
    return KeyedTable(
        folder, struct(_FEATURES_SCHEMA, risk_score=DOUBLE), "wallet_address"
    )


def stream_threat_watchlist(
    transfers: DataFrame,
    model: RiskModel | None,
    watchlist: KeyedTable,
    config: Schedule,
) -> StreamingQuery:
    """Rescore each batch's senders: upsert flagged wallets and delete those no longer flagged."""

    def update_watchlist(updated_features: DataFrame) -> None:
        with cached(updated_features):
            # count() also consumes every row, which Spark requires to commit the batch's state.
            senders = CountedFrame(
                updated_features.select("wallet_address"), updated_features.count()
            )
            if model is None:
                return
            watchlisted = watchlist.lookup(senders).selectExpr(
                "wallet_address", "true as listed"
            )
            scored = score_wallets(updated_features, model).join(
                watchlisted, "wallet_address", "left"
            )
            watchlist.upsert(
                scored.filter("threat_alert or listed"), ~F.col("threat_alert")
            )

    features = totals_to_features(sender_totals(transfers))
    return config.start(features, update_watchlist, "update")


def stream_wallet_risk(
    requests: DataFrame,
    read_transfers: Callable[[], DataFrame],
    feature_table: FeatureTable,
    model: RiskModel | None,
    response_table: AnswerTable,
    config: Schedule,
) -> StreamingQuery:
    """Respond to each request exactly once, using the transfers stored at processing time.

    Before each micro-batch, new files from ``read_transfers`` are merged into the feature table.
    Only the wallets requested in that batch are then looked up and scored.
    """

    def process_requests(batch: DataFrame) -> None:
        feature_table.merge(read_transfers())
        with cached(batch), cached(
            response_table.unanswered(batch)
        ) as pending_requests:
            sender_features = feature_table.lookup(requested_wallets(pending_requests))
            response_table.append(
                risk_of_senders(pending_requests, sender_features, model)
            )

    return config.start(requests, process_requests)
