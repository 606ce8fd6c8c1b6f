"""Byte-pair encoding (BPE) and decoding of DataFrames, using a ``tokenizer.json`` vocabulary.

Each word starts as a doubly linked list of bytes. A priority queue orders adjacent pairs by merge
rank; each merge joins two neighbours and enqueues the two resulting pairs. Entries for invalidated
pairs stay in the queue and are skipped when popped (lazy deletion), so a word of ``n`` bytes takes
``O(n log n)`` time. Decoding concatenates the vocabulary's token strings.
"""

import json
import os
from array import array
from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.llm.pretokenizer import Pretokenizer
from whalewake.llm.texts import list_array, text_or_empty, use_small_batches

ID_TYPE = np.dtype("<u4")

# These limits keep each worker's cache of encoded words to about 100 MB.
_WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_LENGTH = 32

# Vocabulary files map these bytes to the same code point, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, the encoding of each full text. Null or empty text gives an empty array.

    No special tokens are added, but those that appear in the text are recognized.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return list_array(list(map(get_codec().encode, texts.to_pylist())), np.int32)

    return docs.withColumn("token_ids", encode_udf(text_or_empty(text_col)))


def decode(
    df: DataFrame, tokenizer_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text for each row's token ids. Unknown and null ids are skipped."""
    get_codec = broadcast_codec(df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(get_codec().decode, batch.to_numpy(zero_copy_only=False)), pa.string()
        )

    ids = F.coalesce(F.array_compact(token_ids_col), F.array()).cast("array<long>")
    return df.withColumn("decoded", decode_udf(ids))


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass to inspect how a tokenizer handles a corpus.

    Adds the struct ``round_trip``: ``packed_ids`` holds the ids as little-endian uint32 (the token
    file format), and ``decoded`` holds the decoded text. Null text is treated as empty.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("packed_ids binary, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        codec = get_codec()
        encoded = list(map(codec.encode, texts.to_pylist()))
        packed = pa.array((ids.tobytes() for ids in encoded), pa.binary())
        decoded = pa.array(map(codec.decode, encoded), pa.string())
        return pa.StructArray.from_arrays([packed, decoded], ["packed_ids", "decoded"])

    return docs.withColumn("round_trip", round_trip_udf(text_or_empty(text_col)))


def broadcast_codec(
    spark: SparkSession, tokenizer_file: str, extra_special_tokens: Sequence[str] = ()
) -> Callable[[], "Codec"]:
    """Broadcast the lookup tables and return a codec factory. Only the driver needs the file.

    The tables scale with the vocabulary and take a few megabytes. Workers reuse the broadcast
    across tasks, which also preserves the cache of encoded words.
    """
    use_small_batches(spark)
    tables = spark.sparkContext.broadcast(
        read_tables(tokenizer_file, extra_special_tokens)
    )
    return lambda: Codec(tables.value)


def read_tables(tokenizer_file: str, extra_special_tokens: Sequence[str] = ()) -> dict:
    """Load :class:`Codec` lookup tables as plain data. ``extra_special_tokens`` get the next ids.

    The file must contain a byte-level BPE model, with or without an end-of-word suffix.
    """
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = spec.pop("model")
    decoder = (spec["decoder"] or {}).get("type")
    is_unsupported = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    if model["type"] != "BPE" or is_unsupported or decoder not in (None, "ByteLevel"):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")

    vocabulary = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
    byte_to_char |= {byte: chr(256 + offset) for offset, byte in enumerate(unprintable)}
    char_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}

    # Without a decoder, vocabulary tokens are emitted verbatim, separated by spaces.
    id_to_bytes = {
        token_id: (
            token.translate(char_to_byte).encode("latin-1")
            if decoder
            else token.encode()
        )
        for token, token_id in vocabulary.items()
    }
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    for token in extra_special_tokens:
        special_tokens.setdefault(
            token, max(*id_to_bytes, *special_tokens.values()) + 1
        )
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]

    word_suffix = model.get("end_of_word_suffix") or ""
    return {
        "splitting": Pretokenizer.settings(spec, list(special_tokens)),
        "specials": special_tokens,
        "byte_ids": [vocabulary[byte_to_char[byte]] for byte in range(256)],
        "last_byte_ids": [
            vocabulary[byte_to_char[byte] + word_suffix] for byte in range(256)
        ],
        "ranks": {
            (vocabulary[a], vocabulary[b]): rank
            for rank, (a, b) in enumerate(merges, 1)
        },
        "merged_ids": [None, *(vocabulary[a + b] for a, b in merges)],
        "strings": np.array(token_bytes, object),
        "sizes": np.array(list(map(len, token_bytes))),
        "separator": b"" if decoder else b" ",
        "remembered": {},
    }


class Codec:
    """Encodes and decodes individual texts within a Spark task."""

    def __init__(self, tables: dict) -> None:
        self._tables = tables
        self._pretokenizer = Pretokenizer(**tables["splitting"])

    def encode(self, text: str) -> np.ndarray:
        get_cached = self._tables["remembered"].get
        encode_word = self._encode_word
        packed = []
        for words, special_token in self._pretokenizer.split(text):
            packed.append(
                b"".join([get_cached(word) or encode_word(word) for word in words])
            )
            if special_token:
                packed.append(
                    array("I", [self._tables["specials"][special_token]]).tobytes()
                )
        return np.frombuffer(b"".join(packed), np.uint32).astype(ID_TYPE, copy=False)

    def decode(self, ids: np.ndarray) -> str:
        sizes = self._tables["sizes"]
        ids = ids[(ids >= 0) & (ids < len(sizes))]
        token_bytes = self._tables["strings"][ids[sizes[ids] > 0]]
        return (
            self._tables["separator"]
            .join(token_bytes.tolist())
            .decode(errors="replace")
        )

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their starting byte offsets, followed by the final end offset.

        Raises ``ValueError`` if the text does not round-trip exactly.
        """
        ids = self.encode(text)
        if self.decode(ids) != text:
            raise ValueError(
                "offsets need a tokenizer that neither normalises nor drops text"
            )
        return ids, np.concatenate([[0], self._tables["sizes"][ids].cumsum()])

    def _encode_word(self, word: str) -> bytes:
        tables, word_bytes = self._tables, word.encode()
        byte_ids = tables["byte_ids"]
        cache = tables["remembered"]
        symbols = [byte_ids[byte] for byte in word_bytes]
        symbols[-1] = tables["last_byte_ids"][word_bytes[-1]]
        packed = array(
            "I", apply_merges(symbols, tables["ranks"], tables["merged_ids"])
        ).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(cache) >= _WORD_CACHE_SIZE:
                cache.clear()
            cache[word] = packed
        return packed


def apply_merges(
    symbols: Sequence[int], ranks: dict[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no merge applies.

    Ranks start at 1, and ``merged_ids[rank]`` is the symbol produced by that merge.
    """
    get_rank = ranks.get
    queue = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank
    ]
    heapify(queue)
    # None marks removed symbols. The trailing None is a sentinel for both ends (index n and -1).
    symbols = [*symbols, None]
    next_indices = [*range(1, len(symbols))]
    prev_indices = [*range(-1, len(symbols) - 1)]
    while queue:
        rank, left = heappop(queue)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] = merged = merged_ids[rank]
        symbols[right] = None
        next_indices[left] = next_idx = next_indices[right]
        prev_indices[next_idx] = left
        prev_idx = prev_indices[left]
        if rank := get_rank((symbols[prev_idx], merged)):
            heappush(queue, (rank, prev_idx))
        if rank := get_rank((merged, symbols[next_idx])):
            heappush(queue, (rank, left))
    return [symbol for symbol in symbols if symbol is not None]
