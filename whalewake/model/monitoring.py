"""Model monitoring: threshold calibration, version comparison and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.functions.amounts import usd_sum
from whalewake.functions.blocks import block_era
from whalewake.functions.estimates import approx_quantiles
from whalewake.model.scaler import Scaler
from whalewake.model.scoring import (
    RiskModel,
    classify_wallets,
    score_wallets,
    with_threat_alert,
)
from whalewake.operators.features import (
    unpivot_features,
    is_eligible,
    sender_features,
    sender_totals,
    totals_to_features,
)
from whalewake.operators.quantiles import QUARTILES, exact_quantiles
from whalewake.runtime import CountedFrame
from whalewake.settings import DEFAULT_MODEL, FEATURES


def anomaly_thresholds(
    transfers: DataFrame,
    model: RiskModel | None,
    percents: Sequence[int] = (1, 2, 5, 10),
) -> DataFrame:
    """Compute the exact threshold and alert volume on current wallets per contamination rate."""
    scored = _eligible_scores(transfers, model)
    thresholds = _score_quantiles(scored, [percent / 100 for percent in percents])
    alert_metrics = []
    for percent, threshold in zip(percents, thresholds, strict=True):
        is_flagged = F.col("risk_score") < threshold
        alert_metrics.append(
            F.struct(
                F.lit(percent).alias("contamination_pct"),
                F.lit(threshold).alias("threshold"),
                F.count("*").alias("wallet_count"),
                F.count_if(is_flagged).alias("flagged_wallets"),
                usd_sum(F.when(is_flagged, F.col("exact_usd"))).alias(
                    "flagged_volume_usd"
                ),
            )
        )
    report = scored.frame.agg(F.array(*alert_metrics).alias("loads")).select(
        F.inline("loads")
    )
    return report.filter("wallet_count > 0")


def approx_anomaly_threshold(
    transfers: DataFrame,
    model: RiskModel | None,
    contamination: float = DEFAULT_MODEL.contamination,
) -> DataFrame:
    """Return one row with a sketch-estimated threshold and the exact number of wallets it flags."""
    scored = _eligible_scores(transfers, model).frame
    estimate = scored.agg(approx_quantiles(F.col("risk_score"), [contamination])[0])
    threshold = F.lit(estimate.first()[0]).cast("double")
    return scored.agg(
        F.count("*").alias("wallet_count"),
        threshold.alias("threshold"),
        F.count_if(F.col("risk_score") < threshold).alias("flagged_wallets"),
    ).filter("wallet_count > 0")


def recalibrated_classes(
    transfers: DataFrame,
    model: RiskModel | None,
    contamination: float = DEFAULT_MODEL.contamination,
) -> DataFrame:
    """Classify eligible wallets by a threshold recomputed from their scores, not the saved one."""
    scored = _eligible_scores(transfers, model)
    (threshold,) = _score_quantiles(scored, [contamination])
    scores = scored.frame.drop("exact_usd").withColumn("threshold", F.lit(threshold))
    return classify_wallets(with_threat_alert(scores, threshold))


def model_comparison(
    transfers: DataFrame,
    current: RiskModel | None = None,
    previous: RiskModel | None = None,
) -> DataFrame:
    """Compare each sender's score and alert status under the current and previous models."""
    previous_scores = score_wallets(
        sender_features(transfers), previous
    ).withColumnsRenamed(
        {"risk_score": "previous_score", "threat_alert": "previous_alert"}
    )
    was_flagged = F.col("previous_alert")
    is_flagged = F.col("threat_alert")
    alert_change = (
        F.when(was_flagged & is_flagged, "kept")
        .when(is_flagged, "raised")
        .when(was_flagged, "cleared")
        .otherwise("none")
    )
    return score_wallets(previous_scores, current).select(
        "wallet_address",
        "previous_score",
        F.col("risk_score").alias("current_score"),
        alert_change.alias("alert_change"),
    )


def feature_drift(transfers: DataFrame, scaler: Scaler | None) -> DataFrame:
    """Measure median and IQR drift per era and feature, in units of the model's scale."""
    totals = sender_totals(transfers, within=[block_era()]).filter(is_eligible())
    wallets = CountedFrame.of(totals_to_features(totals).drop("wallet_address"))
    era_quartiles = exact_quantiles(
        CountedFrame(
            unpivot_features(wallets.frame, keep=["block_era"]),
            wallets.size * len(FEATURES),
        ),
        ["block_era", "feature"],
        "value",
        QUARTILES,
        F.count("*").alias("wallet_count"),
    )
    center = scale = F.lit(None).cast("double")
    if scaler:
        index = (
            F.array_position(F.lit(list(FEATURES)), F.col("feature")).cast("int") - 1
        )
        center, scale = (
            F.get(F.lit(list(xs)), index) for xs in (scaler.centers, scaler.scales)
        )
    median = F.col("q50")
    iqr = F.col("q75") - F.col("q25")
    return era_quartiles.select(
        "block_era",
        "feature",
        "wallet_count",
        median.alias("era_median"),
        iqr.alias("era_iqr"),
        ((median - center) / scale).alias("median_shift"),
        (iqr / scale).alias("spread_ratio"),
    )


def _eligible_scores(transfers: DataFrame, model: RiskModel | None) -> CountedFrame:
    totals = sender_totals(transfers).filter(is_eligible())
    wallets = totals_to_features(totals.withColumn("exact_usd", F.col("volume_usd")))
    scored = score_wallets(wallets, model)
    return CountedFrame.of(scored.select("wallet_address", "risk_score", "exact_usd"))


def _score_quantiles(
    scored: CountedFrame, probabilities: Sequence[float]
) -> Sequence[float]:
    if not scored.size:
        return [0.0] * len(probabilities)
    quantile_levels = {
        f"q{index}": probability for index, probability in enumerate(probabilities)
    }
    return exact_quantiles(scored, [], "risk_score", quantile_levels).first()
