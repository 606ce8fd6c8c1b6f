"""A primary-key table with upsert support, stored as plain Parquet."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame, empty_frame
from whalewake.schemas import BOOLEAN, LONG, struct
from whalewake.sources.folders import Folder
from whalewake.sources.journal import Journal

NUM_BUCKETS = 32
# Lookups of up to this many keys are pushed down as a filter that can use Parquet statistics.
_MAX_PUSHDOWN_KEYS = 256


class KeyedTable:
    """A merge-on-read table: upserts write changes as new parts; reads take each key's latest row.

    Keys are hashed into buckets, and each part is clustered by bucket and key, so small lookups
    skip most files and pages. Once there are as many parts as buckets, every upsert also compacts
    one bucket into its new part, in round-robin order. This supersedes older parts one at a time,
    so no upsert rewrites the whole table. The journal lists the active parts.
    """

    def __init__(
        self, folder: Folder, schema: StructType, key: str, buckets: int = NUM_BUCKETS
    ) -> None:
        self.schema = schema
        self.key = key
        self._buckets = buckets
        self._parts = folder / "parts"
        self._journal = Journal(folder / "journal")

    def __bool__(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._journal)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later upserts do not affect the returned DataFrame."""
        return self._current(lambda df: df).select(self.schema.names)

    def lookup(self, keys: CountedFrame) -> DataFrame:
        """Return the rows for the given distinct keys, pruning or filtering others at the scan."""
        lookup_keys = keys.renamed(self.key)

        def filter_to_keys(df: DataFrame) -> DataFrame:
            if lookup_keys.size > _MAX_PUSHDOWN_KEYS:
                return join_lookup(df, lookup_keys, self.key, "left_semi")
            key_buckets = lookup_keys.frame.select(self.key, self._bucket()).collect()
            in_buckets = F.col("_bucket").isin({bucket for _, bucket in key_buckets})
            return df.filter(
                in_buckets & F.col(self.key).isin([key for key, _ in key_buckets])
            )

        return self._current(filter_to_keys).select(self.schema.names)

    def note(self) -> dict[str, Any]:
        """Return the metadata committed with the latest upsert."""
        return self._state()["note"]

    def upsert(
        self,
        df: DataFrame,
        removed: Column | None = None,
        note: dict[str, Any] | None = None,
    ) -> None:
        """Insert or replace rows, at most one per key, and delete keys where ``removed`` is true.

        The rows and the ``note`` metadata are committed atomically.
        """
        self.stage(df, removed, note)()

    def stage(
        self,
        df: DataFrame,
        removed: Column | None = None,
        note: dict[str, Any] | None = None,
    ) -> Callable[[], None]:
        """Write an upsert's data files and return a function that commits them."""
        state = self._state()
        version = state["version"] + 1
        part_df = df.select(
            *self.schema.names,
            self._bucket().alias("_bucket"),
            F.lit(version).cast("long").alias("_version"),
            (F.lit(False) if removed is None else removed).alias("_removed"),
        )
        if version > self._buckets:
            # Compacted rows keep their old version, so an update to the same key takes precedence.
            should_compact = F.col("_bucket") == version % self._buckets
            part_df = part_df.unionByName(
                self._current(lambda stored_df: stored_df.filter(should_compact))
            )
        part_name = f"{version:010d}-{uuid.uuid4().hex}"
        sorted_df = part_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", self.key
        )
        sorted_df.write.parquet((self._parts / part_name).path)

        parts = [*state["parts"], part_name]
        if version >= 2 * self._buckets:
            parts = parts[-self._buckets :]
        entry = {
            "version": version,
            "buckets": self._buckets,
            "parts": parts,
            "note": note or {},
        }
        return lambda: self._journal.record(entry)

    def superseded_parts(self) -> list[str]:
        """List the paths of parts that are no longer active, for the cluster's retention job."""
        active_parts = self._state()["parts"]
        oldest_active = min(active_parts, default="")
        return [
            (self._parts / name).path
            for name in self._parts.names()
            if name < oldest_active
        ]

    def _state(self) -> dict[str, Any]:
        state = self._journal.latest()
        if state and state.get("buckets") != self._buckets:
            raise ValueError(
                f"{self._parts.path} is not laid out in {self._buckets} buckets"
            )
        return state or {"version": 0, "parts": [], "note": {}}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self._buckets))

    def _current(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``filter_rows`` and return the latest row for each key, excluding tombstones."""
        spark = self._parts.spark
        parts = self._state()["parts"]
        storage_schema = struct(
            self.schema, _bucket=LONG, _version=LONG, _removed=BOOLEAN
        )
        if not parts:
            return empty_frame(spark, storage_schema)
        paths = [(self._parts / name).path for name in parts]
        df = filter_rows(spark.read.schema(storage_schema).parquet(*paths))
        if len(parts) > 1:
            values = F.struct(
                *[name for name in storage_schema.names if name != self.key]
            )
            latest_df = df.groupBy(self.key).agg(
                F.max_by(values, "_version").alias("newest")
            )
            df = latest_df.select(self.key, "newest.*")
        return df.filter("not _removed")
