"""Per-wallet features for anomaly model training and scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.amounts import usd_sum
from whalewake.operators.flows import direction_aggregates, explode_transfer_directions
from whalewake.operators.ordering import with_row_numbers
from whalewake.operators.quantiles import QUARTILES, exact_quantiles
from whalewake.runtime import CountedFrame, local_frame
from whalewake.settings import FEATURES, MIN_TRANSFERS

TWO_SIDED_FEATURES = (
    "sent_count",
    "sent_usd",
    "sent_avg",
    "received_count",
    "received_usd",
    "received_avg",
)


def sender_totals(
    transfers: DataFrame, *aggregates: Column, within: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate ``tx_count`` and exact ``volume_usd`` by sender and any ``within`` grouping keys.

    These totals are exactly additive, so incremental jobs keep them as state. Accepts batch or
    streaming input. Map-side aggregation limits a hot sender to one shuffled row per task.
    """
    return transfers.groupBy(
        *within, F.col("sender_address").alias("wallet_address")
    ).agg(
        F.count("*").alias("tx_count"),
        usd_sum("adjusted_amount").alias("volume_usd"),
        *aggregates,
    )


def totals_to_features(totals: DataFrame) -> DataFrame:
    """Convert exact sender totals to the model's three features, followed by any other columns."""
    volume = F.col("volume_usd").cast("double")
    extra_cols = [
        c
        for c in totals.columns
        if c not in ("wallet_address", "tx_count", "volume_usd")
    ]
    return totals.select(
        "wallet_address",
        "tx_count",
        volume.alias("total_volume_usd"),
        F.try_divide(volume, "tx_count").alias("avg_tx_size"),
        *extra_cols,
    )


def is_eligible() -> Column:
    """Check whether a sender has enough transfers for training. Scoring requires only one."""
    return F.col("tx_count") >= MIN_TRANSFERS


def sender_features(transfers: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of each sender's outgoing transfers."""
    return totals_to_features(sender_totals(transfers))


def wallet_features(transfers: DataFrame) -> DataFrame:
    """Compute features for the senders that are eligible for training."""
    return sender_features(transfers).filter(is_eligible())


def two_sided_features(transfers: DataFrame) -> DataFrame:
    """Compute count, sum and mean per direction for wallets with enough transfers in total."""
    totals = (
        explode_transfer_directions(transfers)
        .groupBy("wallet_address")
        .agg(*direction_aggregates())
    )
    columns = []
    for prefix in ("sent", "received"):
        count = F.col(f"{prefix}_count")
        usd = F.col(f"{prefix}_usd").cast("double")
        mean = F.coalesce(F.try_divide(usd, count), F.lit(0.0))
        columns += [count, usd.alias(f"{prefix}_usd"), mean.alias(f"{prefix}_avg")]
    has_min_transfers = F.col("sent_count") + F.col("received_count") >= MIN_TRANSFERS
    return totals.filter(has_min_transfers).select("wallet_address", *columns)


def feature_matrix(wallets: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Select each wallet's features as doubles in model order, filling nulls with 0."""
    return wallets.select(
        "wallet_address", *[feature_value(n).alias(n) for n in features]
    )


def feature_value(name: str) -> Column:
    """Cast a feature to double and fill nulls with 0, as the model expects."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def unpivot_features(
    wallets: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row of ``feature`` and ``value`` per wallet and feature."""
    values = [feature_value(name).alias(name) for name in features]
    return wallets.unpivot(list(keep), values, "feature", "value")


def feature_summary(
    wallets: CountedFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per feature."""
    summary = exact_quantiles(
        CountedFrame(
            unpivot_features(wallets.frame, features), wallets.size * len(features)
        ),
        ["feature"],
        "value",
        QUARTILES,
        F.count("*").alias("wallet_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select(
        "feature",
        "wallet_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )
    if wallets.size:
        return summary
    zero_count_rows = [{"feature": name, "wallet_count": 0} for name in features]
    return local_frame(summary.sparkSession, zero_count_rows, summary.schema)


def wallets_by_activity(wallets: DataFrame) -> DataFrame:
    """Add a ``position`` rank by descending transfer count, breaking ties by ascending address."""
    ranked = with_row_numbers(
        wallets, [F.desc("tx_count"), "wallet_address"], "position"
    )
    return ranked.frame.select("position", *wallets.columns)
