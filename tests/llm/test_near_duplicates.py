"""Test near-duplicate clustering against brute-force pairwise alignment, using synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import apply_random_edits, frame, prose
from whalewake.llm.bucket_links import SimilarityLinker
from whalewake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from whalewake.llm.order_minhash import OrderMinHash, aligns_in_band

DOCS_SCHEMA = "doc_id long, text string"
METHOD = OrderMinHash()


def lcs_length(left, right) -> int:
    """Compute the longest common subsequence length using unbanded dynamic programming."""
    row = np.zeros(len(right) + 1, int)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return int(row[-1])


def brute_force_classes(texts: list[str]) -> list[int]:
    def hash_shingles(text):
        words = text.lower().split()
        return np.array(
            [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        )

    sequences, class_ids = list(map(hash_shingles, texts)), list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(sequences), 2):
        if class_ids[a] != class_ids[b] and set(left) & set(right):
            lcs_len = lcs_length(left, right)
            if 5 * lcs_len >= 4 * (len(left) + len(right) - lcs_len):
                min_id, max_id = sorted([class_ids[a], class_ids[b]])
                class_ids = [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
    return class_ids


@pytest.fixture(scope="module")
def corpus():
    """Return test texts and their expected class IDs.

    A third of the texts are variants of one base text. The rest are a chain of successive edits,
    texts with a shared passage, near-duplicate pairs and singletons.
    """
    rng = random.Random(0)
    base_text = prose(rng, 90)
    passage = prose(rng, 70)
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    unrelated_texts = [prose(rng, rng.randint(1, 60)) for _ in range(50)]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(70)),
        *edit_chain,
        *(f"{passage} {prose(rng, rng.randint(5, 30))}" for _ in range(30)),
        *unrelated_texts,
        *(f"{text.upper()} more" for text in unrelated_texts[:25]),
    ]
    rng.shuffle(texts)
    return texts, brute_force_classes(texts)


@pytest.mark.parametrize(
    ("block_bytes", "lookups"), [(1 << 22, None), (8_000, "no_broadcast")]
)
def test_clusters_match_brute_force(spark, request, corpus, block_bytes, lookups):
    if lookups:
        request.getfixturevalue(lookups)
    texts, expected = corpus
    docs = frame(spark, DOCS_SCHEMA, enumerate(texts))
    clustered_df = near_duplicate_classes(docs, block_bytes=block_bytes)
    rows = clustered_df.orderBy("doc_id").collect()
    sizes = Counter(expected)
    assert [(row.class_id, row.class_size) for row in rows] == [
        (c, sizes[c]) for c in expected
    ]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows assigned to tiles in each verification step."""
    row_counts = []
    original_verified = SimilarityLinker._verified

    def verified_spy(linker, tiles, payloads):
        row_counts.append(tiles.count())
        return original_verified(linker, tiles, payloads)

    monkeypatch.setattr(SimilarityLinker, "_verified", verified_spy)
    return row_counts


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, tile_rows):
    rng = random.Random(3)
    passage = prose(rng, 150)
    texts = [f"{passage} {prose(rng, 50)}" for _ in range(600)]
    docs = frame(spark, DOCS_SCHEMA, enumerate([*texts, f"{texts[7]} more"]))
    duplicates_df = near_duplicate_classes(docs, block_bytes=16_000).filter(
        "class_size > 1"
    )
    assert sorted(row.doc_id for row in duplicates_df.collect()) == [7, 600]
    assert sum(tile_rows) < 8 * len(texts)


def test_links_variants_of_one_original_in_single_verification_step(spark, tile_rows):
    rng = random.Random(4)
    original = prose(rng, 200)
    texts = [*(apply_random_edits(rng, original, 4) for _ in range(400)), original]
    clustered_df = near_duplicate_classes(
        frame(spark, DOCS_SCHEMA, enumerate(texts)), block_bytes=16_000
    )
    assert clustered_df.select("class_id").distinct().collect() == [(0,)]
    assert len(tile_rows) == 1


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = prose(rng, 150_000)
    short_text = prose(rng, 30)
    rows = [
        *[(1, short_text)] * 3,
        (None, short_text),
        (1, "same id"),
        *[(None, "no id")] * 2,
        (2, None),
        (3, ""),
        (4, " \n"),
        (6, long_text),
        (5, apply_random_edits(rng, long_text, 300)),
    ]
    docs = frame(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "1 class_id", "2 _key", "map(1, 2) `a.label`"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(1, short_text), (1, "same id"), (None, "no id"), (2, None), rows[-1]]
    assert Counter(row[:4] for row in deduped_df.collect()) == {
        (*row, 1, 2): 1 for row in expected
    }


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 400), st.integers(2, 50))
def test_banded_alignment_matches_exact_lcs(seed, length, alphabet_size):
    rng = np.random.default_rng(seed)
    left = rng.integers(alphabet_size, size=length)
    shifted = np.roll(left, rng.integers(length // 4 + 1))
    right = np.insert(
        shifted, rng.integers(length, size=rng.integers(length // 5 + 1)), 0
    )
    lcs_len = lcs_length(left, right)
    assert aligns_in_band(
        left, right, lcs_len, len(left) - lcs_len, len(right) - lcs_len
    )
    assert not aligns_in_band(left, right, lcs_len + 1, len(left), len(right))
    is_similar = 5 * lcs_len >= 4 * (len(left) + len(right) - lcs_len)
    assert (
        METHOD.are_similar(left, right) == METHOD.are_similar(right, left) == is_similar
    )


def sketch_match_rate(left: str, right: str) -> float:
    minhash = OrderMinHash(miss_rate=1e-200)
    left_sketches, right_sketches = map(
        minhash.sketches, minhash.shingles(pa.array([left, right]))
    )
    return np.mean(left_sketches == right_sketches)


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(2)
    first, second = prose(rng, 500), prose(rng, 500)
    assert sketch_match_rate(f"{first} {second}", f"{first.upper()}\n{second}") == 1
    assert sketch_match_rate(f"{first} {second}", f"{second} {first}") < 0.06
    assert sketch_match_rate(first, f"{first} {first}") < 0.03


@pytest.mark.parametrize("n_shingles", [5, 10, 500])
def test_sketch_match_rate_meets_lower_bound_at_similarity_threshold(n_shingles):
    words = [str(n) for n in range(n_shingles + 4)]
    assert (
        sketch_match_rate(" ".join(words), " ".join(words[: -n_shingles // 5]))
        > 0.9 * 0.8**6
    )
