"""Helpers for passing text to Python workers and for tokenising and hashing it in batches."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def text_or_empty(text: Column | str) -> Column:
    """Sanitise text by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python, unless the session already has a limit.

    A worker needs tens of bytes per byte of text, so Spark's default of 64 MB is far too large.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


@dataclass(frozen=True)
class EncodedWords:
    """The whitespace-separated words of a batch of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.not_equal(words, "")
        encoded = words.filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        starts = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), starts)

    def hashes(self, ignore_case: bool) -> np.ndarray:
        """Return a 64-bit hash per word, stable across batches and processes."""
        words = pc.utf8_lower(self.vocabulary) if ignore_case else self.vocabulary
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array with one value per word into one array per text."""
        return [values[start:end] for start, end in pairwise(self.starts.tolist())]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(tokens: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of a sequence of 64-bit tokens, in order."""
    n_ngrams = max(len(tokens) - n + 1, 0)
    hashes = np.full(n_ngrams, n, np.uint64)
    for offset in range(n):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15) + tokens[offset : offset + n_ngrams]
        )
    return mix64(hashes)


def list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array from NumPy arrays, casting their elements to ``dtype``."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = (
        np.concatenate(rows).astype(dtype, copy=False) if rows else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(offsets, values)
