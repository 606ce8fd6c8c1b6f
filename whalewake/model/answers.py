"""Build responses to wallet risk requests from current or point-in-time data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.clock import timestamp_literal
from whalewake.functions.identifiers import lookup_address
from whalewake.model.scoring import (
    RiskModel,
    classify_wallets,
    score_wallets,
    with_threat_alert,
)
from whalewake.operators.joins import join_lookup
from whalewake.operators.lookups import (
    RESPONSE_COLUMN_NAMES,
    activity_columns,
    requested_sender_features,
    prefilter_requested_transfers,
)
from whalewake.operators.ordering import with_running_totals
from whalewake.runtime import CountedFrame

_VERDICT = ("ai_classification", "risk_score", "threat_alert")


def wallet_profiles(senders: DataFrame, model: RiskModel | None) -> CountedFrame:
    """Return each sender's activity and verdict, scored once regardless of its request count."""
    scored = classify_wallets(score_wallets(senders, model))
    return CountedFrame.of(scored.select(*activity_columns(), *_VERDICT))


def answer_requests(
    requests: DataFrame, profiles: CountedFrame, model_online: bool
) -> DataFrame:
    """Return one response per request, echoing the raw address. Only ``ok`` rows have metrics."""
    keyed = requests.withColumn("lookup_address", lookup_address("wallet_address"))
    status = _request_status(
        F.lit(model_online), F.isnotnull("lookup_address"), F.isnotnull("risk_score")
    )
    return join_lookup(keyed, profiles, "lookup_address").select(
        "request_id",
        "wallet_address",
        status,
        *RESPONSE_COLUMN_NAMES.values(),
        *_VERDICT
    )


def wallet_risk(
    requests: DataFrame,
    transfers: DataFrame,
    model: RiskModel | None,
    now: datetime | None = None,
) -> DataFrame:
    """Score a table of requests using the current transfers."""
    return risk_of_senders(
        requests, requested_sender_features(requests, transfers), model, now
    )


def risk_of_senders(
    requests: DataFrame,
    senders: DataFrame,
    model: RiskModel | None,
    now: datetime | None = None,
) -> DataFrame:
    """Score a table of requests using the features of the requested senders."""
    profiles = wallet_profiles(senders, model)
    responses = answer_requests(requests, profiles, model_online=model is not None)
    return responses.withColumn("evaluated_at", timestamp_literal(now))


def point_in_time_risk(
    requests: DataFrame, transfers: DataFrame, models: Sequence[RiskModel]
) -> DataFrame:
    """Score each request using only the transfers and the model available at request time."""
    model_id = F.lit(None).cast("long")
    score = threshold = F.lit(None).cast("double")
    count = F.col("transaction_count")
    volume = F.col("total_volume_usd")
    for model in sorted(models, key=lambda m: m.model_id):
        is_available = F.col("time") >= timestamp_literal(model.saved_at)
        model_id = F.when(is_available, model.model_id).otherwise(model_id)
        # Null features make a model skip the requests assigned to another model.
        is_active = F.col("model_id") == model.model_id
        model_score = model.score(
            [F.when(is_active, count), volume, F.try_divide(volume, count)]
        )
        score = F.coalesce(model_score, score)
        threshold = F.when(is_active, model.threshold).otherwise(threshold)

    status = _request_status(
        F.isnotnull("model_id"), F.col("wallet") != "", F.col("sent_count") > 0
    )
    is_ok = F.col("status") == "ok"
    return (
        _activity_as_of(requests, transfers)
        .withColumn("model_id", model_id)
        .withColumn("status", status)
        .select(
            F.col("id").alias("request_id"),
            "model_id",
            "status",
            F.when(is_ok, F.col("sent_count")).alias("transaction_count"),
            F.when(is_ok, F.col("sent_usd").cast("double")).alias("total_volume_usd"),
        )
        .withColumn("risk_score", score)
        .withColumn("threat_alert", F.col("risk_score") < threshold)
    )


def risk_as_of(
    requests: DataFrame,
    prior_totals: DataFrame,
    transfers: DataFrame,
    model: RiskModel | None,
) -> DataFrame:
    """Score each request using its wallet's ``prior_totals`` and transfers up to request time."""
    count = F.col("transaction_count")
    volume = F.col("total_volume_usd")
    is_ok = F.col("status") == "ok"
    mean = F.try_divide(volume, count)
    status = _request_status(
        F.lit(model is not None), F.col("wallet") != "", F.col("sent_count") > 0
    )
    score = model.score([count, volume, mean]) if model else F.lit(None).cast("double")
    scored = (
        _activity_as_of(requests, transfers, prior_totals)
        .withColumn("status", status)
        .select(
            F.col("id").alias("request_id"),
            "status",
            F.when(is_ok, F.col("sent_count")).alias("transaction_count"),
            F.when(is_ok, F.col("sent_usd").cast("double")).alias("total_volume_usd"),
        )
        .withColumns({"average_transaction_size": mean, "risk_score": score})
    )
    verdicts = classify_wallets(
        with_threat_alert(scored, model.threshold if model else 0.0)
    )
    return requests.select("request_id", "wallet_address").join(verdicts, "request_id")


def _activity_as_of(
    requests: DataFrame, transfers: DataFrame, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Return each request with its wallet's outgoing transfer count and sum as of request time.

    A join would pair every request for a high-volume wallet with each of its transfers. Instead,
    both are unioned into one timeline per wallet, and each request takes the running totals at its
    position. A wallet's ``prior_totals``, if any, seed its running totals.
    """
    transfer_events = prefilter_requested_transfers(requests, transfers).selectExpr(
        "sender_address as wallet",
        "ingested_at as time",
        "false as is_request",
        "transfer_id as id",
        "1 as transfers",
        "adjusted_amount as usd",
    )
    if prior_totals is not None:
        seed_events = prior_totals.selectExpr(
            "wallet_address",
            "timestamp '0001-01-02'",
            "false",
            "0",
            "tx_count",
            "volume_usd",
        )
        transfer_events = transfer_events.union(seed_events)
    request_events = requests.withColumn(
        "wallet", lookup_address("wallet_address")
    ).selectExpr(
        "coalesce(wallet, '') as wallet",
        "requested_at as time",
        "true as is_request",
        "request_id as id",
        "0 as transfers",
        "0 as usd",
    )
    totals = {"sent_count": "transfers", "sent_usd": "usd"}
    order_cols = ["time", "is_request", "id"]
    return with_running_totals(
        transfer_events.unionByName(request_events), "wallet", order_cols, totals
    ).filter("is_request")


def _request_status(
    has_model: Column, is_valid: Column, has_transfers: Column
) -> Column:
    """Return the status of the first failed check, or ``ok`` if all pass."""
    return (
        F.when(~has_model, "model_offline")
        .when(~is_valid, "invalid_address")
        .when(~has_transfers, "not_found")
        .otherwise("ok")
        .alias("status")
    )
