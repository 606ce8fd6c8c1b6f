"""Row numbers and running totals that never sort a whole table or group in one task."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewake.operators.balance import HotKeys
from whalewake.runtime import CountedFrame, materialize, parallelism


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> CountedFrame:
    """Add consecutive global row numbers sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and materialized with their position within the partition. Only
    per-partition statistics are collected, to convert those positions to global row numbers. The
    result stays sorted, so it can be written without another shuffle.
    """
    indexed_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_part": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_part").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start + total_rows - first_id
        total_rows += row_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_part")
    return CountedFrame(
        indexed_df.withColumn(output_col, F.col(output_col) + offset).drop("_part"),
        total_rows,
    )


def with_running_totals(
    df: DataFrame, key: str | None, order_by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums per key, or globally; ``totals`` maps output columns to source columns.

    A plain window would send a busy wallet's full history to one task, so it is only used for
    non-hot keys. Rows with hot keys are range-partitioned, and the window runs within each
    partition. The sum of the preceding partitions is then added from a broadcast offset table,
    whose row count is at most the number of partitions plus the number of hot keys. If a key is
    given, ``df`` is computed only once.

    Key, sort and source columns must not be null, and ``order_by`` must have no ties within a key.
    """
    if key is None:
        return _range_partitioned_running_totals(df, [], order_by, totals)
    df = materialize(df)
    is_hot = HotKeys.of(df, key).is_hot(key)
    non_hot_df = _window_running_totals(df.filter(~is_hot), [key], order_by, totals)
    return non_hot_df.unionByName(
        _range_partitioned_running_totals(df.filter(is_hot), [key], order_by, totals)
    )


def _window_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(source).over(window) for name, source in totals.items()}
    )


def _range_partitioned_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to ensure both uses below see the same partitions.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    checkpointed_df = materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        checkpointed_df.groupBy("_slice", *keys)
        .agg(*[F.sum(source).alias(name) for name, source in totals.items()])
        .select(
            "_slice",
            *keys,
            *[F.sum(n).over(preceding_window).alias(f"_carried_{n}") for n in totals],
        )
    )
    repartitioned_df = checkpointed_df.repartitionById(
        parallelism(df.sparkSession), "_slice"
    )
    return (
        _window_running_totals(repartitioned_df, ["_slice", *keys], order_by, totals)
        .join(F.broadcast(offsets), ["_slice", *keys], "left")
        .selectExpr(
            *df.columns, *[f"coalesce({n} + _carried_{n}, {n}) as {n}" for n in totals]
        )
    )
