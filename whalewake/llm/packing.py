"""Pack sequences into training batches, using length bucketing to minimize padding."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.llm.texts import text_or_empty
from whalewake.operators.ordering import with_row_numbers
from whalewake.runtime import materialize

MAX_LENGTH = 2_048
N_BUCKETS = 16
TOKEN_BUDGET = 65_536


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words without a tokenizer. Null text counts as 0."""
    return F.regexp_count(text_or_empty(text), F.lit(r"(?U)\S+"))


def pack_batches(
    docs: DataFrame,
    n_tokens: Column | str = "n_tokens",
    doc_id: str = "doc_id",
    token_ids: str | None = None,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Pack all document tokens into batches of at most ``token_budget`` tokens, including padding.

    Each document is split into sequences of ``max_length`` tokens plus a remainder. A histogram of
    sequence lengths determines the ``n_buckets`` bucket lengths that minimize padding, and each
    sequence is assigned to the smallest bucket that fits it. Within a bucket, sequences are
    randomly ordered using ``seed`` and batched sequentially, so only the last batch can be partial.

    Returns one row per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket_length``, and
    zero-based ``batch_id`` and ``slot``. If ``token_ids`` names an array column, the sequence's
    slice is also included for :func:`padded_batches`. A document with a null or non-positive length
    yields one row with 0 tokens and no bucket or batch. Duplicate and null ids are packed normally.
    Only the histogram (at most ``max_length`` rows) is collected to the driver.
    """
    if not (0 < max_length <= token_budget and n_buckets > 0):
        raise ValueError("need 0 < max_length <= token_budget and at least one bucket")
    token_cols = [F.col(token_ids).alias("token_ids")] if token_ids else []
    start = F.col("token_start")
    total = F.col("total")
    start_offsets = F.sequence(
        F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(max_length)
    )
    sequences_df = (
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.greatest(n_tokens, F.lit(0)).cast("long").alias("total"),
            *token_cols,
        )
        .withColumn("token_start", F.explode(start_offsets))
        .withColumn("n_tokens", F.least(total - start, F.lit(max_length)))
    )
    if token_ids:
        token_slice = F.slice("token_ids", (start + 1).cast("int"), max_length)
        sequences_df = sequences_df.withColumn("token_ids", token_slice)
    sequences_df = materialize(sequences_df.drop("total"))

    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    # Bucket 0 holds empty documents and produces no batches.
    lengths = [0, *optimal_bucket_lengths(histogram, n_buckets)]
    counts = [
        sum(count for length, count in histogram.items() if lower < length <= upper)
        for lower, upper in pairwise([-1, *lengths])
    ]
    batch_sizes = [token_budget // length for length in lengths[1:]]
    batch_counts = [
        math.ceil(n / size) for n, size in zip(counts[1:], batch_sizes, strict=True)
    ]

    bucket = sum(
        ((F.col("n_tokens") > length).cast("int") for length in lengths), F.lit(0)
    )
    bucketed_df = sequences_df.withColumns(
        {
            "bucket": bucket,
            "draw": F.xxhash64("doc_id", start, F.lit(seed)),
            "copy": F.monotonically_increasing_id(),
        }
    )
    sort_cols = ["bucket", "draw", "doc_id", "token_start", "n_tokens", "copy"]
    index_in_bucket = F.col("number") - _lookup_by_bucket(list(accumulate(counts)))
    batch_size = _lookup_by_bucket(batch_sizes)
    first_batch_id = _lookup_by_bucket(list(accumulate(batch_counts, initial=0)))
    return with_row_numbers(bucketed_df, sort_cols, "number", start=0).frame.select(
        "doc_id",
        "token_start",
        "n_tokens",
        _lookup_by_bucket(lengths[1:]).alias("bucket_length"),
        (first_batch_id + F.call_function("div", index_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (index_in_bucket % batch_size).alias("slot"),
        *(["token_ids"] if token_ids else []),
    )


def padded_batches(packed_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per batch, with its sequence ``lengths`` and padded ``input_ids``.

    ``packed_df`` is :func:`pack_batches` output with token ids. No row exceeds the token budget.
    """
    padding = F.array_repeat(F.lit(pad_id), F.expr("int(bucket_length - n_tokens)"))
    padded_sequence = F.struct(
        "slot", "n_tokens", F.concat("token_ids", padding).alias("ids")
    )
    return (
        packed_df.filter("batch_id is not null")
        .groupBy("batch_id", "bucket_length")
        .agg(F.sort_array(F.collect_list(padded_sequence)).alias("rows"))
        .withColumns(
            {"lengths": F.col("rows.n_tokens"), "input_ids": F.col("rows.ids")}
        )
        .drop("rows")
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending bucket lengths that minimize padding for a sequence length histogram.

    Uses dynamic programming, with every bucket ending at an observed length. ``cost[b, j]`` is the
    minimum token count, including padding, for the ``j`` shortest lengths in ``b`` buckets: the
    minimum of ``cost[b - 1, i] + length[j] * (sequences in i+1..j)`` over all split points ``i``.
    """
    lengths = sorted(length for length in histogram if length > 0)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    infinite_cost = np.iinfo(np.int64).max // 2
    cost = np.full((n_buckets + 1, len(lengths) + 1), infinite_cost)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end] = split_costs.min(axis=1).clip(max=infinite_cost)
        backpointers[1:, end] = split_costs.argmin(axis=1)

    bucket_lengths, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        bucket_lengths.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return bucket_lengths[::-1]


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    """Look up the value for each row's bucket, where ``values[0]`` corresponds to bucket 1."""
    return F.get(F.lit(list(values)).cast("array<long>"), F.col("bucket") - 1)
