"""Track ingest progress, failed fetches and gaps in block coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.blocks import BlockRange
from whalewake.operators.joins import join_lookup
from whalewake.operators.logs import is_transfer_log
from whalewake.operators.ordering import with_running_totals
from whalewake.operators.quantiles import exact_quantiles
from whalewake.runtime import CountedFrame, materialize
from whalewake.settings import BLOCKS_PER_RUN, CADENCE_SECONDS, USDC, Token


def ingest_checkpoint(transfers: DataFrame, token: Token = USDC) -> DataFrame:
    """Return one row with the highest stored block, defaulting to ``token.first_block - 1``."""
    max_block = F.nullif(F.max("block_number"), F.lit(0))
    initial_checkpoint = F.lit(token.first_block - 1)
    return transfers.agg(
        F.coalesce(max_block, initial_checkpoint).alias("checkpoint_block")
    )


def chain_tip(fetches: DataFrame) -> int | None:
    """Return the highest block the node has reported, or None if there are no fetches."""
    return fetches.agg(F.max("chain_tip")).first()[0]


def next_block_range(
    checkpoint: int, tip: int | None, max_blocks: int
) -> BlockRange | None:
    """Return the block range for the next ingest run, or None if there is nothing to ingest."""
    if max_blocks < 1:
        raise ValueError("a run needs at least one block")
    if tip is None or checkpoint >= tip:
        return None
    return BlockRange(checkpoint + 1, min(tip, checkpoint + max_blocks))


def next_block_batch(
    transfers: DataFrame,
    fetches: DataFrame,
    logs: DataFrame,
    max_blocks: int = BLOCKS_PER_RUN,
    token: Token = USDC,
) -> DataFrame:
    """Return one row per block of the next ingest run, with its landed row counts."""
    (checkpoint,) = ingest_checkpoint(transfers, token).first()
    tip = chain_tip(fetches) or 0
    block_range = next_block_range(checkpoint, tip, max_blocks) or BlockRange(1, 0)
    landed_counts = (
        logs.filter(block_range.contains())
        .groupBy("block_number")
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if(is_transfer_log(token)).alias("transfer_rows"),
        )
    )
    planned_blocks = logs.sparkSession.range(
        block_range.first, block_range.last + 1
    ).select(
        F.col("id").alias("block_number"),
        F.lit(checkpoint).cast("long").alias("checkpoint_block"),
        F.lit(tip).cast("long").alias("chain_tip"),
        F.lit(tip - checkpoint).cast("long").alias("blocks_behind"),
    )
    return planned_blocks.join(landed_counts, "block_number", "left").fillna(
        0, ["landed_rows", "transfer_rows"]
    )


def fetch_status(fetches: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per block, with status ``fetched`` if any attempt succeeded, else ``failed``.

    Attempts are deduplicated by ``fetch_id``. Supports batch and streaming input.
    """
    succeeded = F.isnull("error_text")
    return (
        fetches.dropDuplicates(["fetch_id"])
        .groupBy("block_number")
        .agg(
            F.when(F.bool_or(succeeded), "fetched").otherwise("failed").alias("status"),
            F.count("*").alias("attempts"),
            F.count("error_text").alias("failed_attempts"),
            F.min(F.when(succeeded, F.col("fetched_at"))).alias("first_success_at"),
            F.max("fetched_at").alias("last_attempt_at"),
            *aggregates,
        )
    )


def drop_failed_blocks(logs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Drop logs from blocks whose fetches all failed, since those blocks may be incomplete."""
    failed_blocks = (
        fetches.groupBy("block_number")
        .agg(F.bool_and(F.isnotnull("error_text")).alias("failed"))
        .filter("failed")
        .select("block_number")
    )
    return join_lookup(
        logs, CountedFrame.of(failed_blocks), "block_number", "left_anti"
    )


def block_ledger(fetches: DataFrame, logs: DataFrame, token: Token = USDC) -> DataFrame:
    """Return one row per block with fetches or logs, marked ``ok``, ``empty`` or ``failed``."""
    return block_ledger_from_classified(
        fetches, logs.withColumn("is_transfer", is_transfer_log(token))
    )


def block_ledger_from_classified(fetches: DataFrame, logs: DataFrame) -> DataFrame:
    """Build the :func:`block_ledger` from logs that already have an ``is_transfer`` column."""
    failure_order = F.when(
        F.isnotnull("error_text"), F.struct("fetched_at", "fetch_id")
    )
    fetch_summary = fetch_status(
        fetches, F.max_by("error_text", failure_order).alias("last_error")
    )
    transfer_index = F.when(F.col("is_transfer"), F.col("log_index"))
    event_counts = logs.groupBy("block_number").agg(
        F.count_distinct(transfer_index).alias("events")
    )
    failed = F.col("status") == "failed"
    status = F.when(failed, "failed").when(F.col("events") > 0, "ok").otherwise("empty")
    return (
        fetch_summary.join(event_counts, "block_number", "full")
        .fillna(0, ["attempts", "failed_attempts", "events"])
        .select(
            "block_number",
            status.alias("status"),
            "attempts",
            "failed_attempts",
            F.when(failed, 0).otherwise(F.col("events")).alias("events"),
            "last_error",
        )
    )


def merge_ledger_entries(
    updates: DataFrame, existing: DataFrame, incremental: bool
) -> DataFrame:
    """Merge ledger updates with the existing entries. A failure never overwrites a success.

    If ``incremental``, attempt counts are summed. Otherwise the updates cover each block's full
    history, and the larger count is kept.
    """
    count_template = (
        "{0} + coalesce(old.{0}, 0) as {0}"
        if incremental
        else "greatest({0}, old.{0}) as {0}"
    )
    old_entries = existing.selectExpr("block_number", "struct(*) as old")
    return updates.join(old_entries, "block_number", "left").selectExpr(
        "block_number",
        "if(status != 'ok' and old.status != 'failed', old.status, status) as status",
        count_template.format("attempts"),
        count_template.format("failed_attempts"),
        "greatest(events, old.events) as events",
        "coalesce(last_error, old.last_error) as last_error",
    )


def skipped_blocks(fetches: DataFrame) -> DataFrame:
    """Return blocks whose first fetch failed, marked ``recovered`` if a retry succeeded."""
    first_failed = F.min_by(
        F.isnotnull("error_text"), F.struct("fetched_at", "fetch_id")
    )
    return (
        fetch_status(fetches, first_failed.alias("skipped"))
        .filter("skipped")
        .select(
            "block_number",
            F.when(F.col("status") == "fetched", "recovered")
            .otherwise("failed")
            .alias("status"),
            "attempts",
            F.col("first_success_at").alias("recovered_at"),
        )
    )


def block_gaps(
    transfers: DataFrame, fetches: DataFrame, token: Token = USDC
) -> DataFrame:
    """Return maximal ranges of blocks, up to the tip, neither stored nor successfully fetched.

    To avoid enumerating the chain, gaps are numbered by a running count of covered blocks: the
    k-th covered block closes gap k - 1 and opens gap k, and a failed block falls in the open gap.
    """
    block_range = BlockRange(token.first_block, chain_tip(fetches) or -1)
    observed_blocks = transfers.select(
        "block_number", F.lit(1).alias("covered")
    ).unionByName(
        fetches.select(
            "block_number", F.isnull("error_text").cast("int").alias("covered")
        )
    )
    start_sentinel = transfers.sparkSession.range(1).select(
        F.lit(block_range.first - 1).cast("long").alias("block_number"),
        F.lit(1).alias("covered"),
    )
    coverage_df = materialize(
        observed_blocks.filter(block_range.contains())
        .unionByName(start_sentinel)
        .groupBy("block_number")
        .agg(F.max("covered").alias("covered"))
    )
    numbered_df = with_running_totals(
        coverage_df, None, ["block_number"], {"open_gap": "covered"}
    )
    block = F.col("block_number")
    covered = F.col("covered")
    open_gap = F.col("open_gap")
    closes_gap = F.col("gap") < open_gap
    first_block = F.max(F.when((covered == 1) & ~closes_gap, block + 1))
    last_block = F.coalesce(
        F.max(F.when(closes_gap, block - 1)), F.lit(block_range.last)
    )
    return (
        numbered_df.withColumn(
            "gap", F.explode(F.sequence(open_gap - covered, open_gap))
        )
        .groupBy("gap")
        .agg(
            first_block.alias("first_block"),
            last_block.alias("last_block"),
            (last_block - first_block + 1).alias("block_count"),
            F.count_if(covered == 0).alias("failed_blocks"),
        )
        .filter("block_count > 0")
        .drop("gap")
    )


def ingest_lag(
    fetches: DataFrame, interval_seconds: int = CADENCE_SECONDS
) -> DataFrame:
    """Return fetch counts, failure counts and lag behind the chain tip per ingest interval."""
    epoch_seconds = F.unix_seconds("fetched_at")
    window_start = F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
    )
    attempts = CountedFrame.of(
        fetches.select(
            "fetch_id",
            window_start.alias("window_start"),
            F.when(F.isnull("error_text"), F.col("block_number")).alias(
                "fetched_block"
            ),
            (F.col("chain_tip") - F.col("block_number")).alias("lag"),
        ).distinct()
    )
    counts = attempts.frame.groupBy("window_start").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.isnull("fetched_block")).alias("failed_attempts"),
        F.count_distinct("fetched_block").alias("blocks_fetched"),
        F.max("lag").alias("max_lag_blocks"),
    )
    medians = exact_quantiles(
        attempts, ["window_start"], "lag", {"median_lag_blocks": 0.5}
    )
    return counts.join(medians, "window_start")
