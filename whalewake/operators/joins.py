"""Skew-tolerant joins against a lookup table."""

import math
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from whalewake.operators.balance import HotKeys
from whalewake.runtime import CountedFrame, parallelism, unique_column_name

# A lookup row holds a key and a few numbers, so this limit keeps a broadcast under about 50 MB.
BROADCAST_ROW_LIMIT = 300_000
# Additional bytes allowed for a lookup's arrays and long strings.
BROADCAST_PAYLOAD_LIMIT = 32 << 20

# Target and maximum Bloom filter load: false positive rates are under 1% and about 50%.
_FEW_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 32


def can_broadcast(lookup: CountedFrame) -> bool:
    """Return whether the lookup is within the broadcast row and payload limits."""
    return (
        lookup.size <= BROADCAST_ROW_LIMIT
        and lookup.payload_bytes <= BROADCAST_PAYLOAD_LIMIT
    )


def join_lookup(
    df: DataFrame,
    lookup: CountedFrame,
    key: str,
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup once; see :class:`SkewJoiner`."""
    return SkewJoiner(df, key, sizes).join(lookup, how)


def bloom_prefilter(df: DataFrame, lookup: CountedFrame, key: str) -> DataFrame:
    """Keep rows whose key is in the lookup, plus some false positives, without shuffling ``df``.

    The Bloom filter is stored as a table of 64-bit words, capped at the broadcast row limit.
    Filtering is skipped if the lookup can be broadcast, would saturate the filter, or has a
    different key type.
    """
    n_words = min(math.ceil(lookup.size / _FEW_KEYS_PER_WORD), BROADCAST_ROW_LIMIT)
    is_saturated = lookup.size > _MOST_KEYS_PER_WORD * n_words
    if (
        can_broadcast(lookup)
        or is_saturated
        or _key_type(df, key) != _key_type(lookup.frame, key)
    ):
        return df
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    bit_masks = (
        F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) >> {shift} & 63))")
        for shift in (46, 52, 58)
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    word_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    bloom_filter = lookup.frame.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    might_contain = (F.col(word_col) == word_index) & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


class SkewJoiner:
    """Join a large, possibly skewed DataFrame to a lookup with one or a few rows per key.

    A small lookup is broadcast. A large one uses a salted join: the rows of a hot key are spread
    across several tasks, and that key's lookup rows are replicated to each. Detecting hot keys
    takes an extra scan of the key column, unless ``sizes`` provides the row count per key.
    A semi-join applies :func:`bloom_prefilter` before the shuffle.
    """

    def __init__(self, df: DataFrame, key: str, sizes: DataFrame | None = None) -> None:
        self.rows = df
        self.key = key
        self._sizes = sizes

    def join(self, lookup: CountedFrame, how: str) -> DataFrame:
        """Perform an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join on the key."""
        if can_broadcast(lookup):
            return self.rows.join(F.broadcast(lookup.frame), self.key, how)
        # Hot keys are identified by hash, and equal numbers of different types hash differently.
        key_type = _key_type(self.rows, self.key)
        key = F.col(self.key)
        cast_key = (
            key
            if _key_type(lookup.frame, self.key) == key_type
            else key.try_cast(key_type)
        )
        salts = F.explode(F.sequence(F.lit(0), self._hot_keys.salts(self._salt) - 1))
        salted_lookup = lookup.frame.withColumn(self._salt, cast_key).withColumn(
            self._salt, salts
        )
        salted_df = self._salted()
        if how == "left_semi":
            salted_df = bloom_prefilter(salted_df, lookup, self.key)
        return salted_df.join(salted_lookup, [self.key, self._salt], how).drop(
            self._salt
        )

    @cached_property
    def _salt(self) -> str:
        return unique_column_name(self.rows, "_salt")

    @cached_property
    def _hot_keys(self) -> HotKeys:
        if self._sizes is None:
            return HotKeys.of(self.rows, self.key)
        return HotKeys.from_sizes(self._sizes)

    def _salted(self) -> DataFrame:
        # Include the source partition ID so that exact duplicates can get different salts.
        row_hash = F.xxhash64(F.spark_partition_id(), *_primitive_columns(self.rows))
        n_salts = self._hot_keys.salts(self.key)
        return self.rows.withColumn(
            self._salt, F.when(n_salts > 1, F.pmod(row_hash, n_salts)).otherwise(0)
        )


class ReusableSkewJoiner(SkewJoiner):
    """A :class:`SkewJoiner` for iterative jobs that salts, shuffles and caches its input once.

    Use it as a context manager, and materialize the results before leaving the block.
    """

    _kept: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        if self._kept is not None:
            self._kept.unpersist()

    def _salted(self) -> DataFrame:
        if self._kept is None:
            join_keys = self.key, self._salt
            partitioned_df = (
                super()
                ._salted()
                .repartition(parallelism(self.rows.sparkSession), *join_keys)
            )
            self._kept = partitioned_df.sortWithinPartitions(*join_keys).persist()
        return self._kept


def _key_type(df: DataFrame, key: str) -> str:
    return df.select(key).dtypes[0][1]


def _primitive_columns(df: DataFrame) -> list[Column]:
    """Return the numeric, string and binary columns that have unambiguous names."""
    names = [name.lower() for name in df.columns]
    return [
        F.col(f"`{field.name.replace('`', '``')}`")
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType | BinaryType)
        and names.count(field.name.lower()) == 1
    ]
