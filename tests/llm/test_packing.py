"""Test that bucket lengths match exhaustive search and batches contain each token exactly once."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import frame
from whalewake.llm.packing import (
    optimal_bucket_lengths,
    pack_batches,
    padded_batches,
    word_count,
)

SMALL_SETTINGS = {"max_length": 20, "n_buckets": 3, "token_budget": 50}


def padded_size(histogram, buckets) -> int:
    return sum(
        n * min(b for b in buckets if b >= length) for length, n in histogram.items()
    )


def min_padded_size(histogram, n_buckets) -> int:
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    return min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_lengths_minimize_padding(histogram, n_buckets):
    buckets = optimal_bucket_lengths(histogram, n_buckets)
    assert buckets == sorted(set(buckets)) and len(buckets) <= n_buckets
    assert padded_size(histogram, buckets) == min_padded_size(histogram, n_buckets)


def test_batches_fill_token_budget_and_cover_all_tokens(spark):
    rng = random.Random(0)
    lengths = [rng.choice([7, rng.randint(1, 70)]) for _ in range(600)]
    docs = frame(spark, "doc_id long, n_tokens int", enumerate(lengths))
    packed_rows = pack_batches(docs, **SMALL_SETTINGS).collect()
    assert sorted(row[:3] for row in packed_rows) == [
        (doc_id, start, min(20, length - start))
        for doc_id, length in enumerate(lengths)
        for start in range(0, length, 20)
    ]
    histogram = Counter(row.n_tokens for row in packed_rows)
    assert sum(row.bucket_length for row in packed_rows) == min_padded_size(
        histogram, 3
    )

    batch_slots = defaultdict(list)
    for row in packed_rows:
        batch_slots[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batch_slots) == list(
        range(len(batch_slots))
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in batch_slots.values()
    )
    free_slots = [
        (length, 50 // length - len(slots))
        for (_, length), slots in batch_slots.items()
    ]
    assert min(n_free for _, n_free in free_slots) == 0
    assert max(Counter(length for length, n_free in free_slots if n_free).values()) == 1
    assert sorted(
        pack_batches(docs.repartition(5), **SMALL_SETTINGS).collect()
    ) == sorted(packed_rows)


def test_padded_batches_preserve_token_ids(spark):
    docs = frame(
        spark, "doc_id long, ids array<int>", [(1, [1, 2, 3, 4, 5]), (2, []), (3, None)]
    )
    packed_df = pack_batches(
        docs, F.size("ids"), token_ids="ids", max_length=3, n_buckets=1
    )
    (batch,) = padded_batches(packed_df, pad_id=-1).collect()
    assert sorted(zip(batch.lengths, batch.input_ids)) == [
        (2, [4, 5, -1]),
        (3, [1, 2, 3]),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "a\N{EM SPACE}b"),
        (4, "c d"),
        (4, "c d"),
        (5, "e " * 41),
    ]
    docs = frame(spark, "doc_id long, text string", rows).selectExpr(
        "*", "0 bucket", "0 total"
    )
    packed_rows = pack_batches(docs, word_count("text"), **SMALL_SETTINGS).collect()
    assert Counter((row.doc_id, row.n_tokens, row.batch_id) for row in packed_rows) == {
        (1, 0, None): 1,
        (2, 0, None): 1,
        (5, 1, 0): 1,
        (None, 2, 1): 1,
        (4, 2, 1): 2,
        (5, 20, 2): 2,
    }
    with pytest.raises(ValueError, match="token_budget"):
        pack_batches(docs, word_count("text"), max_length=10, token_budget=9)
