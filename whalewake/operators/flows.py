"""Per-wallet inflows, outflows, counterparties and transfer velocity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewake.functions.amounts import safe_ratio, usd_sum
from whalewake.operators.ordering import with_running_totals
from whalewake.settings import MIN_TRANSFERS

# About one hour, at one block every two seconds.
VELOCITY_WINDOW_BLOCKS = 1_800
_WINDOWS_PER_SEGMENT = 32


def explode_transfer_directions(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a sender ``out`` row and a receiver ``in`` row, in one scan."""

    def build_entry(direction: str, wallet_col: str, counterparty_col: str) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            F.col(wallet_col).alias("wallet_address"),
            F.col(counterparty_col).alias("counterparty"),
        )

    outgoing = build_entry("out", "sender_address", "receiver_address")
    incoming = build_entry("in", "receiver_address", "sender_address")
    return transfers.select("*", F.inline(F.array(outgoing, incoming)))


def direction_aggregates() -> list[Column]:
    """Return sent and received count and USD aggregates for :func:`explode_transfer_directions`."""
    aggregates = []
    for direction, prefix in (("out", "sent"), ("in", "received")):
        amount = F.when(F.col("direction") == direction, F.col("adjusted_amount"))
        aggregates += [
            F.count(amount).alias(f"{prefix}_count"),
            usd_sum(amount).alias(f"{prefix}_usd"),
        ]
    return aggregates


def wallet_flows(transfers: DataFrame) -> DataFrame:
    """Summarize each wallet's sent and received totals, distinct counterparties and block range."""
    sent_count, sent_usd, received_count, received_usd = direction_aggregates()
    return (
        explode_transfer_directions(transfers)
        .groupBy("wallet_address")
        .agg(
            sent_count,
            sent_usd,
            received_count,
            received_usd,
            (received_usd - sent_usd).alias("net_usd"),
            F.count_distinct(F.nullif("counterparty", "wallet_address")).alias(
                "counterparties"
            ),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )


def wallet_statement(transfers: DataFrame) -> DataFrame:
    """Return each wallet's transfers with its running net flow in chain order.

    The running total starts at 0 because opening balances are unknown. For a self-transfer, the
    outgoing entry precedes the incoming one.
    """
    is_incoming = F.col("direction") == "in"
    amount = F.col("adjusted_amount")
    entries = explode_transfer_directions(transfers).select(
        "transfer_id",
        "direction",
        "wallet_address",
        "counterparty",
        "block_number",
        F.when(is_incoming, amount).otherwise(-amount).alias("change_usd"),
        is_incoming.alias("incoming"),
    )
    order_by = ["block_number", "transfer_id", "incoming"]
    totals = {"running_net_usd": "change_usd"}
    return with_running_totals(entries, "wallet_address", order_by, totals).drop(
        "incoming"
    )


def pair_totals(transfers: DataFrame) -> DataFrame:
    """Aggregate the transfer count and exact volume for each sender-receiver pair."""
    return transfers.groupBy("sender_address", "receiver_address").agg(
        F.count("*").alias("transfer_count"),
        usd_sum("adjusted_amount").alias("volume_usd"),
    )


def top_counterparties(transfers: DataFrame, top: int = 3) -> DataFrame:
    """Return each sender's top receivers by volume, with their share of its total sent volume.

    The rank filter lets each task keep only its local top pairs before the shuffle. Sender totals
    are aggregated separately because a window sum would need all of a sender's pairs in one task.
    """
    rank_window = Window.partitionBy("sender_address").orderBy(
        F.desc("volume_usd"), "receiver_address"
    )
    sent_totals = transfers.groupBy("sender_address").agg(
        usd_sum("adjusted_amount").alias("sent_usd")
    )
    return (
        pair_totals(transfers)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .join(sent_totals, "sender_address")
        .select(
            "sender_address",
            "position",
            "receiver_address",
            "transfer_count",
            "volume_usd",
            safe_ratio("volume_usd", "sent_usd").alias("volume_share"),
        )
    )


def wallet_velocity(
    transfers: DataFrame, stretch_blocks: int = VELOCITY_WINDOW_BLOCKS
) -> DataFrame:
    """Find each eligible sender's block window with the most transfers, the earliest on ties.

    The sliding window runs over one row per sender and block, partitioned into fixed-size block
    segments to bound partition size. The last blocks of each segment are duplicated into the next
    so that windows spanning a segment boundary are complete.
    """
    block = F.col("block_number")
    segment_blocks = stretch_blocks * _WINDOWS_PER_SEGMENT
    primary_segment = F.expr(f"block_number div {segment_blocks}")
    overlaps_next = block % segment_blocks > segment_blocks - stretch_blocks
    segments = F.sequence(primary_segment, primary_segment + overlaps_next.cast("int"))
    window_spec = Window.partitionBy("wallet_address", "segment").orderBy(block)

    def rolling_sum(name: str) -> Column:
        # Two cumulative frames cost one addition per row; a sliding frame is recomputed per row.
        running_sum = F.sum(name).over(
            window_spec.rangeBetween(Window.unboundedPreceding, 0)
        )
        lagged_sum = F.sum(name).over(
            window_spec.rangeBetween(Window.unboundedPreceding, -stretch_blocks)
        )
        return running_sum - F.coalesce(lagged_sum, F.lit(0))

    window_stats = F.struct(
        rolling_sum("transfers").alias("count"),
        (-block).alias("earliness"),
        rolling_sum("usd").alias("usd"),
    )
    return (
        transfers.groupBy(F.col("sender_address").alias("wallet_address"), block)
        .agg(F.count("*").alias("transfers"), usd_sum("adjusted_amount").alias("usd"))
        .withColumn("segment", F.explode(segments))
        .withColumn("stretch", window_stats)
        .filter(F.col("segment") == primary_segment)
        .groupBy("wallet_address")
        .agg(F.sum("transfers").alias("tx_count"), F.max("stretch").alias("peak"))
        .filter(F.col("tx_count") >= MIN_TRANSFERS)
        .select(
            "wallet_address",
            "tx_count",
            F.col("peak.count").alias("peak_count"),
            (-F.col("peak.earliness")).alias("peak_end_block"),
            F.col("peak.usd").alias("peak_volume_usd"),
        )
    )
