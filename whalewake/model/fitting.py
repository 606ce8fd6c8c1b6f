"""Model training on wallet features, and experiments that train their own models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from whalewake.functions.amounts import usd_sum
from whalewake.model.forest import Forest, forest_nodes, grow_trees
from whalewake.model.scaler import Scaler, scaler_statistics
from whalewake.model.scoring import (
    RiskModel,
    score_wallets,
    threshold_column,
    with_threat_alert,
)
from whalewake.operators.features import (
    TWO_SIDED_FEATURES,
    feature_matrix,
    feature_value,
    is_eligible,
    sender_totals,
    totals_to_features,
    two_sided_features,
)
from whalewake.operators.quantiles import exact_quantiles
from whalewake.runtime import CountedFrame, empty_frame, materialize
from whalewake.schemas import FOREST
from whalewake.settings import DEFAULT_MODEL, FEATURES, ModelSettings


@dataclass(frozen=True)
class FitResult:
    """Training result. With too few wallets, the model is None and summary and scored are empty."""

    wallet_count: int
    model: RiskModel | None
    summary: list[Row]
    scored: DataFrame


def fit_model(
    wallets: CountedFrame,
    settings: ModelSettings = DEFAULT_MODEL,
    features: Sequence[str] = FEATURES,
) -> FitResult:
    """Fit the scaler and forest, and set the threshold to the contamination quantile of the scores.

    Quantiles and scores are computed over all wallets; only the fitted model is collected.
    """
    if wallets.size < settings.min_wallets:
        return FitResult(wallets.size, None, [], score_wallets(wallets.frame, None))
    summary = scaler_statistics(wallets, features).collect()
    scaler = Scaler.from_statistics(summary, features)
    trees = grow_trees(_scaled_points(wallets, scaler, features), settings)
    forest = Forest(trees.toArrow(), min(settings.sample_size, wallets.size))
    score = forest.score(scaler.scale([feature_value(name) for name in features]))
    scored = CountedFrame.of(wallets.frame.withColumn("risk_score", score))
    probabilities = {"threshold": settings.contamination}
    (threshold,) = exact_quantiles(scored, [], "risk_score", probabilities).first()
    model = RiskModel(scaler, forest, threshold)
    return FitResult(
        wallets.size, model, summary, with_threat_alert(scored.frame, threshold)
    )


def isolation_forest_nodes(
    wallets: CountedFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Return the nodes of the forest :func:`fit_model` trains, or no rows with too few wallets."""
    if wallets.size < settings.min_wallets:
        return forest_nodes(empty_frame(wallets.frame.sparkSession, FOREST))
    scaler = Scaler.from_statistics(scaler_statistics(wallets).collect(), FEATURES)
    return forest_nodes(grow_trees(_scaled_points(wallets, scaler, FEATURES), settings))


def two_sided_scores(
    transfers: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Fit and score on incoming and outgoing activity, to also detect anomalous receivers."""
    result = fit_model(
        CountedFrame.of(two_sided_features(transfers)), settings, TWO_SIDED_FEATURES
    )
    return result.scored.select(
        "wallet_address",
        *TWO_SIDED_FEATURES,
        "risk_score",
        threshold_column(result.model),
        "threat_alert",
    )


def backtest(
    transfers: DataFrame, cutoff_block: int, settings: ModelSettings = DEFAULT_MODEL
) -> DataFrame:
    """Train on transfers before ``cutoff_block`` and score every sender on its full history.

    ``training_score`` is a wallet's score at training time. Comparing it with ``risk_score`` shows
    how alerts increase as a model ages. Totals for both periods are computed in a single scan.
    """
    training_amount = F.when(
        F.col("block_number") < cutoff_block, F.col("adjusted_amount")
    )
    totals = materialize(
        sender_totals(
            transfers,
            F.count(training_amount).alias("early_count"),
            usd_sum(training_amount).alias("early_usd"),
        )
    )
    training_totals = totals.selectExpr(
        "wallet_address", "early_count tx_count", "early_usd volume_usd"
    )
    result = fit_model(
        CountedFrame.of(totals_to_features(training_totals).filter(is_eligible())),
        settings,
    )
    training_scores = result.scored.select(
        "wallet_address", F.col("risk_score").alias("training_score")
    )
    return (
        score_wallets(totals_to_features(totals), result.model)
        .join(training_scores, "wallet_address", "left")
        .select(
            "wallet_address",
            *FEATURES,
            F.isnotnull("training_score").alias("in_training"),
            "training_score",
            "risk_score",
            threshold_column(result.model),
            "threat_alert",
        )
    )


def _scaled_points(
    wallets: CountedFrame, scaler: Scaler, features: Sequence[str]
) -> CountedFrame:
    scaled = dict(
        zip(features, scaler.scale([F.col(name) for name in features]), strict=True)
    )
    return CountedFrame(
        feature_matrix(wallets.frame, features).withColumns(scaled), wallets.size
    )
