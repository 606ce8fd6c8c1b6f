"""The fitted risk model and functions to score and classify wallets."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.model.forest import Forest
from whalewake.model.scaler import Scaler
from whalewake.operators.features import feature_value
from whalewake.settings import FEATURES

# Downstream consumers of risk responses depend on these exact labels.
SUSPICIOUS = "SUSPICIOUS_HIGH_VELOCITY_ANOMALY"
STANDARD = "STANDARD_RETAIL_USER"


@dataclass(frozen=True)
class RiskModel:
    """A fitted scaler, forest and alert threshold. The ID and timestamp are assigned on save."""

    scaler: Scaler
    forest: Forest
    threshold: float
    model_id: int | None = None
    saved_at: datetime | None = None

    def score(self, values: Sequence[Column]) -> Column:
        """Score unscaled features. Scores range from -1 to 0; lower is more anomalous."""
        return self.forest.score(self.scaler.scale(values))


def score_wallets(
    wallets: DataFrame, model: RiskModel | None, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``risk_score`` and ``threat_alert``. Return no rows if ``model`` is None."""
    if model is None:
        return with_threat_alert(
            wallets.limit(0).withColumn("risk_score", F.lit(0.0)), 0.0
        )
    score = model.score([feature_value(name) for name in features])
    return with_threat_alert(wallets.withColumn("risk_score", score), model.threshold)


def with_threat_alert(scored: DataFrame, threshold: float) -> DataFrame:
    """Add ``threat_alert``: whether the score is strictly below the threshold."""
    return scored.withColumn("threat_alert", F.col("risk_score") < threshold)


def classify_wallets(scored: DataFrame) -> DataFrame:
    """Add the ``ai_classification`` label derived from ``threat_alert``."""
    alert = F.col("threat_alert")
    return scored.withColumn(
        "ai_classification", F.when(alert, SUSPICIOUS).when(~alert, STANDARD)
    )


def threshold_column(model: RiskModel | None) -> Column:
    """Return the model's threshold as a ``threshold`` column, or null if ``model`` is None."""
    return F.lit(model.threshold if model else None).cast("double").alias("threshold")
