"""Dashboard metrics by ingest time: per UTC day, and over a sliding window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewake.functions.amounts import is_whale, usd_sum
from whalewake.functions.clock import ingest_date
from whalewake.operators.stats import exceeds_retrain_gap
from whalewake.settings import (
    DEFAULT_ALERT_LIMIT,
    DEFAULT_MODEL,
    MIN_TRANSFERS,
    RETRAIN_GAP,
)


def daily_transfer_metrics(transfers: DataFrame) -> DataFrame:
    """Aggregate daily transfer and whale metrics and exact distinct sender and receiver counts."""
    return transfers.groupBy(ingest_date()).agg(
        *_transfer_aggregates(),
        F.max("adjusted_amount").alias("max_amount_usd"),
        *_whale_aggregates(),
        F.count_distinct("sender_address").alias("senders"),
        F.count_distinct("receiver_address").alias("receivers"),
    )


def volume_windows(
    transfers: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate transfer and whale volume per sliding window, for batch or streaming input."""
    return (
        transfers.groupBy(F.window("ingested_at", window_duration, slide_duration))
        .agg(*_transfer_aggregates(), *_whale_aggregates())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )


def largest_transfers(
    transfers: DataFrame, top: int = DEFAULT_ALERT_LIMIT
) -> DataFrame:
    """Return each day's largest transfers. Each task keeps only its top rows before the shuffle."""
    rank_window = Window.partitionBy("ingest_date").orderBy(
        F.desc("adjusted_amount"), F.desc("block_number"), F.desc("transfer_id")
    )
    return (
        transfers.select("*", ingest_date())
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(
            "ingest_date",
            "position",
            "transfer_id",
            "block_number",
            "transaction_hash",
            "sender_address",
            "receiver_address",
            "adjusted_amount",
        )
    )


def eligible_wallet_growth(
    transfers: DataFrame,
    allowed_gap: float = RETRAIN_GAP,
    min_wallets: int = DEFAULT_MODEL.min_wallets,
) -> DataFrame:
    """Return daily running totals of records and eligible wallets, and whether retraining was due.

    Every window runs over daily aggregates, so its size is bounded by the number of days.
    """
    daily_count = F.col("count")
    cum_count = F.sum(daily_count).over(
        Window.partitionBy("sender_address").orderBy("ingest_date")
    )
    is_newly_eligible = (cum_count >= MIN_TRANSFERS) & (
        cum_count - daily_count < MIN_TRANSFERS
    )
    daily_totals = (
        transfers.groupBy("sender_address", ingest_date())
        .count()
        .withColumn("qualifies", is_newly_eligible)
        .groupBy("ingest_date")
        .agg(
            F.sum(daily_count).alias("records"),
            F.count_if("qualifies").alias("newly_eligible"),
        )
    )

    def update_trained(trained: Column, eligible: Column) -> Column:
        is_due = (eligible >= min_wallets) & exceeds_retrain_gap(
            eligible, trained, allowed_gap
        )
        return F.when(is_due, eligible).otherwise(trained)

    date_window = Window.orderBy("ingest_date")
    history = F.sort_array(F.collect_list("eligible_wallets").over(date_window))
    trained = F.col("trained_wallets")
    return (
        daily_totals.withColumn(
            "eligible_wallets", F.sum("newly_eligible").over(date_window)
        )
        .withColumn(
            "trained_wallets",
            F.aggregate(history, F.lit(0).cast("long"), update_trained),
        )
        .select(
            "ingest_date",
            F.sum("records").over(date_window).alias("total_records"),
            "eligible_wallets",
            "newly_eligible",
            (trained != F.lag(trained, default=0).over(date_window)).alias("retrain"),
            trained,
        )
    )


def _transfer_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transfer_count"),
        usd_sum("adjusted_amount").alias("volume_usd"),
    ]


def _whale_aggregates() -> list[Column]:
    amount = F.when(is_whale(), F.col("adjusted_amount"))
    return [
        F.count(amount).alias("whale_count"),
        usd_sum(amount).alias("whale_volume_usd"),
    ]
