"""Test BPE encoding and decoding against the tokenizers package and a naive merge loop."""

import json
import random
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import frame, prose
from whalewake.llm import bpe

# Synthetic inputs covering tokenization edge cases.
EDGE_CASE_TEXTS = [
    "",
    " \t\n ",
    "It's THEY'LL   1234 a_b...!?\r\n\r\n  x ",
    "ΟΔΟΣ İstanbul ǅ ẞ e\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE} Ⅷ ½",
    "a\x00b\x1cc\x85d\xa0e\N{ZERO WIDTH SPACE}f\N{IDEOGRAPHIC SPACE}g",
    "日本語 한국어 👩‍👩‍👧 𝔘𐐀",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "ab" * 20_000,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return bpe.tokenizer_path(request.param)


@pytest.fixture(scope="module")
def assert_like_library(path):
    codec = bpe.Codec(bpe.read_tables(path))
    reference = Tokenizer.from_file(path)

    def assert_matches_reference(text):
        ids = codec.encode(text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == reference.decode(
            ids.tolist(), skip_special_tokens=False
        )

    return assert_matches_reference


def test_matches_reference_on_edge_cases(assert_like_library):
    for text in EDGE_CASE_TEXTS:
        assert_like_library(text)


@settings(deadline=None, max_examples=300)
@given(st.text())
def test_matches_reference_on_arbitrary_text(assert_like_library, text):
    assert_like_library(text)


def test_matches_reference_across_unicode_ranges(assert_like_library):
    for code_point in [
        *range(0x3000),
        *range(0x3000, 0xD800, 17),
        *range(0xE000, 0x20000, 17),
    ]:
        assert_like_library(
            f"A{chr(code_point)}\N{COMBINING TILDE OVERLAY}1{chr(code_point)}"
        )


@given(st.text("abc", min_size=1, max_size=30), st.randoms(use_true_random=False))
def test_priority_queue_merge_matches_naive_merge(word, rng):
    tokens, ranks = list("abc"), {}
    for _ in range(12):
        pair = rng.choice(tokens), rng.choice(tokens)
        ranks.setdefault(pair, len(ranks) + 1)
        tokens.append("".join(pair))
    symbols = list(word)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(pairwise(symbols)) if p in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert bpe.apply_merges(word, ranks, [None, *map("".join, ranks)]) == symbols


def test_dataframe_encode_decode_round_trip(spark):
    bpe_path = bpe.tokenizer_path("byte_bpe_50k.json")
    texts = [None, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(random.Random(0), 400_000)]
    docs = frame(
        spark, "text string, token_ids int", [(text, 1) for text in texts]
    ).coalesce(2)
    result = bpe.decode(bpe.encode(docs, bpe_path), bpe_path).toArrow()
    assert result["decoded"].to_pylist() == [text or "" for text in texts]
    invalid_ids_df = frame(
        spark, "token_ids array<int>", [(None,), ([64, None, -1, 10**6, 65],)]
    )
    assert [row.decoded for row in bpe.decode(invalid_ids_df, bpe_path).collect()] == [
        "",
        "ab",
    ]


def test_rejects_unsupported_tokenizer(path, tmp_path):
    spec = json.loads(Path(path).read_text()) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        bpe.read_tables(tmp_path / "other.json")
