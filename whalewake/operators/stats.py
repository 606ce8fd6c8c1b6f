"""Service summary statistics and the model retraining rule."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.amounts import safe_ratio
from whalewake.functions.clock import timestamp_literal
from whalewake.operators.features import is_eligible, sender_totals
from whalewake.operators.metadata import ModelInfo
from whalewake.settings import DEFAULT_MODEL, RETRAIN_GAP


def exceeds_retrain_gap(
    eligible_count: Column | int,
    trained_count: Column | int,
    allowed_gap: float = RETRAIN_GAP,
) -> Column | bool:
    """Return whether relative growth in eligible wallets since training exceeds ``allowed_gap``.

    Accepts columns or integers. The comparison is strict, and uses decimals for an exact boundary.
    """
    return eligible_count > trained_count * (1 + Decimal(str(allowed_gap)))


def total_records(transfers: DataFrame) -> DataFrame:
    """Return one row with the number of stored transfers."""
    return transfers.agg(F.count("*").alias("total_records"))


def summary_counts(totals: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per-sender totals into one row with ``total_records`` and ``eligible_wallets``."""
    return totals.agg(
        F.coalesce(F.sum("tx_count"), F.lit(0)).alias("total_records"),
        F.count_if(is_eligible()).alias("eligible_wallets"),
        *aggregates,
    )


def eligible_wallets(transfers: DataFrame) -> DataFrame:
    """Return one row with the number of senders eligible for model training."""
    return summary_counts(sender_totals(transfers)).select("eligible_wallets")


def training_readiness(
    transfers: DataFrame, min_wallets: int = DEFAULT_MODEL.min_wallets
) -> DataFrame:
    """Return one row showing whether enough wallets are eligible to train, and any shortfall."""
    shortfall = F.greatest(min_wallets - F.col("eligible_wallets"), F.lit(0))
    return eligible_wallets(transfers).withColumns(
        {"missing_wallets": shortfall, "ready": shortfall == 0}
    )


def service_stats(
    totals: DataFrame, model: ModelInfo, now: datetime | None = None
) -> DataFrame:
    """Aggregate per-sender totals into one row of summary counts, and add the model metadata."""
    return summary_counts(totals).withColumns(
        {
            "model_version": F.lit(model.model_version),
            "model_trained_at": F.lit(model.model_trained_at),
            "model_wallets_trained_on": F.lit(model.model_wallets_trained_on).cast(
                "long"
            ),
            "reported_at": timestamp_literal(now),
        }
    )


def with_retrain_flag(
    counts: DataFrame, model: ModelInfo, allowed_gap: float = RETRAIN_GAP
) -> DataFrame:
    """Add ``trained_wallets`` and ``retrain``. An unknown training set size always sets the flag."""
    trained_count = F.lit(model.model_wallets_trained_on).cast("long")
    needs_retrain = (trained_count == 0) | exceeds_retrain_gap(
        F.col("eligible_wallets"), trained_count, allowed_gap
    )
    return counts.withColumns(
        {"trained_wallets": trained_count, "retrain": needs_retrain}
    )


def retrain_signal(
    transfers: DataFrame,
    model: ModelInfo,
    allowed_gap: float = RETRAIN_GAP,
    min_wallets: int = DEFAULT_MODEL.min_wallets,
) -> DataFrame:
    """Return one row with training readiness, wallet growth since training and the retrain flag."""
    growth = F.col("eligible_wallets").cast("double") - F.col("trained_wallets")
    return with_retrain_flag(
        training_readiness(transfers, min_wallets), model, allowed_gap
    ).select(
        "eligible_wallets",
        "trained_wallets",
        "ready",
        safe_ratio(growth, "trained_wallets").alias("gap"),
        "retrain",
    )
