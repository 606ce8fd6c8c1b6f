"""Hot key detection for mitigating data skew."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.runtime import parallelism

# A key is hot if it has more than half the rows of an average shuffle partition.
_SPLITS_PER_TASK = 2
# Salted keys are hash partitioned, so an even distribution requires many small buckets.
_SALTS_PER_SPLIT = 16


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key.

    There are fewer than two hot keys per shuffle task, regardless of table size. They affect only
    partitioning, never results. Keys are identified by their hash, which works for any type and
    treats null like any other key.
    """

    salts_by_hash: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        """Detect hot keys by counting rows in a single pass that reads only the key column."""
        return cls.from_sizes(df.groupBy(key).agg(F.count("*")))

    @classmethod
    def from_sizes(cls, key_counts: DataFrame) -> Self:
        """Detect hot keys from a precomputed two-column DataFrame of key and row count."""
        key_counts = key_counts.toDF("key", "size")
        num_splits = _SPLITS_PER_TASK * parallelism(key_counts.sparkSession)
        rows_per_split = key_counts.agg(
            F.greatest(F.sum("size") / num_splits, F.lit(1))
        ).scalar()
        salt_count = F.ceil(F.col("size") * _SALTS_PER_SPLIT / rows_per_split).alias(
            "salts"
        )
        hot_keys = key_counts.select(F.xxhash64("key"), salt_count).filter(
            F.col("salts") > _SALTS_PER_SPLIT
        )
        return cls(dict(hot_keys.collect()))

    def is_hot(self, key: str) -> Column:
        hashes = ", ".join(f"{value}L" for value in self.salts_by_hash)
        return F.expr(f"xxhash64(`{key}`) in ({hashes})") if hashes else F.lit(False)

    def salts(self, key: str) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        hashes, salt_counts = (
            F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
            for values in (self.salts_by_hash, self.salts_by_hash.values())
        )
        salt_count = F.try_element_at(
            F.map_from_arrays(hashes, salt_counts), F.xxhash64(key)
        )
        return F.when(self.is_hot(key), salt_count).otherwise(1)
