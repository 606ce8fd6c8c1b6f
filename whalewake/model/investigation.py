"""Alert investigation: per-feature explanations and counterparty risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.functions.amounts import is_whale, safe_ratio, usd_sum
from whalewake.model.scoring import RiskModel, score_wallets
from whalewake.operators.features import feature_value, sender_features
from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame, materialize, materialize_with_metrics
from whalewake.settings import FEATURES


def flagged_wallets(transfers: DataFrame, model: RiskModel | None) -> DataFrame:
    """Return the senders flagged by the model, with their features and scores."""
    return score_wallets(sender_features(transfers), model).filter("threat_alert")


def explain_threat_alerts(transfers: DataFrame, model: RiskModel | None) -> DataFrame:
    """Rescore each flagged wallet with one feature at a time replaced by its training median."""
    values = F.array(*[feature_value(name) for name in FEATURES])
    centers = model.scaler.centers if model else [0.0] * len(FEATURES)
    replacements = {
        name: F.when(F.col("feature") == name, center).otherwise(feature_value(name))
        for name, center in zip(FEATURES, centers, strict=True)
    }
    counterfactuals = (
        flagged_wallets(transfers, model)
        .withColumnRenamed("risk_score", "actual_score")
        .select("*", F.posexplode(F.lit(list(FEATURES))).alias("index", "feature"))
        .withColumns({"feature_value": F.get(values, "index"), **replacements})
    )
    return score_wallets(counterfactuals, model).select(
        "wallet_address",
        "feature",
        "feature_value",
        F.col("actual_score").alias("risk_score"),
        F.col("risk_score").alias("score_if_typical"),
        (~F.col("threat_alert")).alias("clears_alert"),
    )


def whale_sender_risk(transfers: DataFrame, model: RiskModel | None) -> DataFrame:
    """Enrich whale transfers with sender and receiver scores and alerts, where available."""
    scored = score_wallets(sender_features(transfers), model)
    scores = CountedFrame.of(
        scored.select("wallet_address", "risk_score", "threat_alert")
    )
    whale_transfers = materialize(
        transfers.filter(is_whale()).select(
            "transfer_id",
            "block_number",
            "transaction_hash",
            "sender_address",
            "receiver_address",
            F.col("adjusted_amount").cast("double").alias("amount_usd"),
        )
    )
    enriched = whale_transfers
    for party in ("sender", "receiver"):
        key = f"{party}_address"
        score_col = f"{party}_score"
        alert_col = f"{party}_alert"
        key_counts = whale_transfers.groupBy(key).count()
        joined = join_lookup(
            enriched, scores.renamed(key, score_col, alert_col), key, sizes=key_counts
        )
        enriched = joined.select(*enriched.columns, score_col, alert_col)
    return enriched


def flagged_exposure(transfers: DataFrame, model: RiskModel | None) -> DataFrame:
    """Compute each wallet's direct inflow from flagged senders, excluding self-transfers."""
    sender = F.col("wallet_address")
    scored = score_wallets(sender_features(transfers), model)
    senders, alert_count = materialize_with_metrics(
        scored.select(sender, "tx_count", "threat_alert"), F.count_if("threat_alert")
    )
    flagged = CountedFrame(senders.filter("threat_alert"), alert_count).select(
        sender.alias("sender_address"), sender.alias("flagged_sender")
    )
    inflows = transfers.filter("sender_address != receiver_address")
    flagged_amount = F.when(F.isnotnull("flagged_sender"), F.col("adjusted_amount"))
    return (
        join_lookup(
            inflows, flagged, "sender_address", sizes=senders.select(sender, "tx_count")
        )
        .groupBy(F.col("receiver_address").alias("wallet_address"))
        .agg(
            usd_sum("adjusted_amount").alias("received_usd"),
            usd_sum(flagged_amount).alias("flagged_usd"),
            F.count_distinct("flagged_sender").alias("flagged_senders"),
        )
        .withColumn("flagged_share", safe_ratio("flagged_usd", "received_usd"))
    )
