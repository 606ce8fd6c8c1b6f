"""Order MinHash text sketches, with banded alignment to verify candidate pairs.

Each text is a sequence of shingles (lowercased word n-grams). For two sequences of lengths ``a``
and ``b`` whose longest common subsequence (LCS) has length ``c``, the similarity is
``c / (a + b - c)``. This equals their multiset Jaccard similarity when order is preserved, and
decreases when passages are reordered.

Each sketch labels repeated shingles with their occurrence number, selects those with the smallest
hashes and keeps them in text order (Marçais et al., "Locality-sensitive hashing for the
edit distance", Bioinformatics 2019). Two texts with similarity ``s`` collide on a sketch of ``n``
shingles with probability at least ``s ** n``.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from whalewake.llm.texts import EncodedWords, ngram_hashes, mix64

_HASHES_PER_BATCH = 1 << 18
_INITIAL_BAND_WIDTH = 32
_ROWS_PER_STEP = 128


@dataclass(frozen=True)
class OrderMinHash:
    """Detects near duplicates: texts with a similarity of at least ``threshold``.

    The number of sketches is chosen so that the false negative rate at the threshold is at most
    ``miss_rate``. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_length: int = 6
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def n_sketches(self) -> int:
        mismatch_prob = 1 - self.threshold**self.sketch_length
        return (
            math.ceil(math.log(self.miss_rate) / math.log(mismatch_prob))
            if mismatch_prob
            else 1
        )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes in order. Short or empty texts yield one shingle."""
        words = EncodedWords.of(texts)
        padding = np.zeros(self.shingle_words, np.uint64)
        return [
            ngram_hashes(
                np.concatenate([hashes, padding[len(hashes) :]]), self.shingle_words
            )
            for hashes in words.per_text(words.hashes(ignore_case=True))
        ]

    def sketches(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash per sketch of a text. Different sketch indices never collide."""
        # Prepend dummy shingles so the collision probability bound also holds for short texts.
        padding = mix64(np.arange(1, self.sketch_length, dtype=np.uint64))
        labelled = np.concatenate([padding, label_occurrences(shingles)])
        multipliers, weights = self._random_numbers
        batch_size = max(_HASHES_PER_BATCH // len(labelled), 1)
        min_hash_indices = [
            (multipliers[offset : offset + batch_size] * labelled)
            .argpartition(self.sketch_length - 1)[:, : self.sketch_length]
            .copy()
            for offset in range(0, self.n_sketches, batch_size)
        ]
        sorted_indices = np.sort(np.concatenate(min_hash_indices))
        return (labelled[sorted_indices] * weights).sum(axis=1).view(np.int64)

    def needed_matches(self, total_shingles: int | np.ndarray) -> np.ndarray:
        """Return the LCS length needed to reach the threshold, given a pair's total shingles."""
        return np.ceil(
            total_shingles * self.threshold / (1 + self.threshold) - 1e-7
        ).astype(int)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact similarity of two shingle sequences reaches the threshold.

        A valid alignment's distance from the diagonal is bounded by the number of shingles it may
        skip. Most alignments stay much closer, so narrower bands are tried first.
        """
        min_lcs = int(self.needed_matches(len(left) + len(right)))
        left_slack = len(left) - min_lcs
        right_slack = len(right) - min_lcs
        band = _INITIAL_BAND_WIDTH + abs(len(left) - len(right))
        while min(left_slack, right_slack) >= 0:
            if aligns_in_band(
                left, right, min_lcs, min(band, left_slack), min(band, right_slack)
            ):
                return True
            if band >= max(left_slack, right_slack):
                break
            band *= 4
        return False

    @cached_property
    def _random_numbers(self) -> tuple[np.ndarray, np.ndarray]:
        """Random odd integers: one hash multiplier per sketch and one weight per position in it."""
        shape = self.n_sketches, 1 + self.sketch_length
        coeffs = (
            np.random.default_rng(self.seed).integers(
                2**64, size=shape, dtype=np.uint64
            )
            | 1
        )
        return coeffs[:, :1], coeffs[:, 1:]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence number."""
    order = shingles.argsort(kind="stable")
    sorted_hashes = shingles[order]
    occurrence = np.empty_like(shingles)
    occurrence[order] = np.arange(len(sorted_hashes)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return mix64(shingles + occurrence)


def aligns_in_band(
    left: np.ndarray, right: np.ndarray, min_lcs: int, lower_band: int, upper_band: int
) -> bool:
    """Return whether a common subsequence of length ``min_lcs`` exists within a diagonal band.

    For ``left[i]``, the band covers at least ``right[i - lower_band]`` to
    ``right[i + upper_band]``. Each row of the alignment table is stored as a bit vector, with a 0
    bit wherever the row's value increments (Hyyrö, "Bit-parallel LCS-length computation
    revisited", 2004). Columns that exit the band are shifted out and their increments accumulated.
    """
    row = start = end = prefix_lcs = 0
    for offset in range(0, len(left), _ROWS_PER_STEP):
        chunk = left[offset : offset + _ROWS_PER_STEP]
        shift = min(max(offset - lower_band, 0), end) - start
        prefix_lcs += shift - (row & ((1 << shift) - 1)).bit_count()
        start, overlap = start + shift, end - start - shift
        end = min(offset + len(chunk) + upper_band, len(right))
        band_mask = (1 << (end - start)) - 1
        row = (row >> shift) | (band_mask >> overlap << overlap)
        for eq_mask in np.packbits(
            chunk[:, None] == right[start:end], axis=1, bitorder="little"
        ):
            matched = row & int.from_bytes(eq_mask.tobytes(), "little")
            row = ((row + matched) | (row - matched)) & band_mask
        lcs_length = prefix_lcs + end - start - row.bit_count()
        if lcs_length >= min_lcs:
            return True
        if lcs_length + len(left) - offset - len(chunk) < min_lcs:
            break
    return False
