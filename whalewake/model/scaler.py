"""Robust scaling by median and interquartile range (IQR), which are insensitive to outliers.

MLlib's ``RobustScaler`` is unsuitable here. Its quantiles are approximate and not interpolated, and
it maps a feature with zero IQR to 0, which removes the outliers the model needs to detect.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from whalewake.functions.estimates import approx_quantiles
from whalewake.operators.features import (
    unpivot_features,
    feature_summary,
    feature_value,
    is_eligible,
    sender_features,
)
from whalewake.operators.quantiles import QUARTILES
from whalewake.runtime import CountedFrame, materialize_with_metrics
from whalewake.settings import FEATURES


@dataclass(frozen=True)
class Scaler:
    """The center and the scale of each feature, in feature order."""

    centers: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_statistics(
        cls, statistics: Sequence[Row], features: Sequence[str]
    ) -> Self:
        """Build a scaler from the collected rows of :func:`scaler_statistics`."""
        rows = sorted(statistics, key=lambda row: features.index(row.feature))
        return cls(tuple(row.center for row in rows), tuple(row.scale for row in rows))

    def scale(self, values: Sequence[Column]) -> list[Column]:
        """Center and scale the features without clipping."""
        return [
            (value - center) / scale
            for value, center, scale in zip(
                values, self.centers, self.scales, strict=True
            )
        ]


def scaler_statistics(
    wallets: CountedFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the feature summary with exact ``center`` and ``scale``; no rows for empty input."""
    summary = feature_summary(wallets, features).filter("wallet_count > 0")
    return summary.withColumns({"center": F.col("q50"), "scale": _iqr_scale()})


def approx_scaler_statistics(
    wallets: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate each feature's quartiles and scale in a single pass over the wallets."""
    sketch = approx_quantiles(F.col("value"), list(QUARTILES.values()))
    quartiles = [sketch[index].alias(name) for index, name in enumerate(QUARTILES)]
    return (
        unpivot_features(wallets, features)
        .groupBy("feature")
        .agg(F.count("*").alias("wallet_count"), *quartiles)
        .withColumn("scale", _iqr_scale())
    )


def robust_scale(transfers: DataFrame) -> DataFrame:
    """Scale every sender's features using statistics from eligible senders only."""
    senders, eligible_count = materialize_with_metrics(
        sender_features(transfers), F.count_if(is_eligible())
    )
    if eligible_count:
        statistics = scaler_statistics(
            CountedFrame(senders.filter(is_eligible()), eligible_count)
        )
        scaler = Scaler.from_statistics(statistics.collect(), FEATURES)
    else:
        senders = senders.limit(0)
        scaler = Scaler((0.0,) * len(FEATURES), (1.0,) * len(FEATURES))
    scaled = scaler.scale([feature_value(name) for name in FEATURES])
    return senders.select(
        "wallet_address",
        is_eligible().alias("in_training"),
        *[
            value.alias(f"scaled_{name}")
            for name, value in zip(FEATURES, scaled, strict=True)
        ],
    )


def _iqr_scale() -> Column:
    """Return the interquartile range, or 1 if it is zero or null."""
    return F.coalesce(F.nullif(F.col("q75") - F.col("q25"), F.lit(0.0)), F.lit(1.0))
