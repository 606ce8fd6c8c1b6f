"""Approximate aggregations that scan the input once and shuffle only mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from whalewake.functions.blocks import block_era
from whalewake.functions.clock import ingest_date
from whalewake.functions.estimates import SKETCH_SIZE, quantile_sketch, sketch_quantiles

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_HLL_BITS = 15
# With this many counters, the error in a sender's count is under 0.04% of its era's rows.
_TRACKED_SENDERS = 10_000
_HEAVY_SHARE = 0.0045
_MERGE_GROUPS = 256


def approx_active_wallets(transfers: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative active wallet counts for each day.

    One sketch is built per calendar day; the longer periods are unions of those sketches.
    """
    sender_sketch = F.hll_sketch_agg("sender_address", _HLL_BITS)
    receiver_sketch = F.hll_sketch_agg("receiver_address", _HLL_BITS)
    daily_sketches = _partially_merge_sketches(
        transfers, ingest_date(), F.hll_union(sender_sketch, receiver_sketch)
    ).agg(
        F.sum("rows").alias("transfer_count"),
        F.hll_union_agg("sketch").alias("wallets"),
    )
    date_window = Window.orderBy(F.unix_date("ingest_date"))
    merged = F.hll_union_agg("wallets")
    return daily_sketches.select(
        "ingest_date",
        "transfer_count",
        F.hll_sketch_estimate("wallets").alias("day_wallets"),
        F.hll_sketch_estimate(merged.over(date_window.rangeBetween(-6, 0))).alias(
            "week_wallets"
        ),
        F.hll_sketch_estimate(merged.over(date_window)).alias("total_wallets"),
    )


def approx_amount_quantiles(transfers: DataFrame) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of transfer amounts."""
    percentiles = (50, 90, 99)
    merged = F.kll_merge_agg_double("sketch", SKETCH_SIZE)
    estimates = sketch_quantiles(
        merged, [percentile / 100 for percentile in percentiles]
    )
    return _partially_merge_sketches(
        transfers, ingest_date(), quantile_sketch(F.col("adjusted_amount"))
    ).agg(
        F.sum("rows").alias("transfer_count"),
        *[
            estimates[index].alias(f"p{percentile}_usd")
            for index, percentile in enumerate(percentiles)
        ],
    )


def approx_heavy_senders(transfers: DataFrame) -> DataFrame:
    """Find heavy hitters per era: all senders with at least 0.5% of the rows, and none below 0.4%.

    The threshold is midway between the two, so the margin on each side exceeds the sketch's error.
    """
    top_k = math.ceil(1 / _HEAVY_SHARE) * 2
    sender_sketch = F.expr(
        f"approx_top_k_accumulate(sender_address, {_TRACKED_SENDERS})"
    )
    merged = f"approx_top_k_combine(sketch, {_TRACKED_SENDERS})"
    top_senders = F.expr(f"approx_top_k_estimate({merged}, {top_k})")
    return (
        _partially_merge_sketches(transfers, block_era(), sender_sketch)
        .agg(F.sum("rows").alias("era_transfers"), top_senders.alias("leaders"))
        .select(
            "block_era",
            F.inline("leaders").alias("sender_address", "estimated_count"),
            "era_transfers",
        )
        .filter(F.col("estimated_count") >= _HEAVY_SHARE * F.col("era_transfers"))
    )


def _partially_merge_sketches(
    transfers: DataFrame, key: Column, sketch: Column
) -> GroupedData:
    """Return partial ``sketch`` and ``rows`` aggregates, grouped by key for the final merge.

    The scan keeps its input partitioning. Per-partition sketches are first merged into a fixed
    number of groups, which bounds the sketches per key in the final merge for any table size.
    """
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    grouped = transfers.withColumn("_group", merge_group).groupBy(key, "_group")
    sketches = grouped.agg(F.count("*").alias("rows"), sketch.alias("sketch"))
    return sketches.groupBy(sketches.columns[0])
