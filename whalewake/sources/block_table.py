"""Append-only Parquet tables of per-block records, partitioned by era."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from whalewake.functions.blocks import (
    ALL_BLOCKS,
    BlockRange,
    block_era,
    in_block_ranges,
)
from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame, empty_frame
from whalewake.schemas import LONG, STRING, struct
from whalewake.settings import ERA_BLOCKS
from whalewake.sources.folders import (
    Folder,
    append_writer,
    input_file_names,
    data_file_filter,
    with_data_file,
)
from whalewake.sources.journal import Journal

_ERA_PREFIX = "block_era="
_SUPERSEDED_MANIFEST = "_superseded.json"
_MAX_RANGES = 64


def affected_block_ranges(df: DataFrame) -> list[BlockRange]:
    """Return the batch's min/max block range in each era, or an empty list for an empty batch.

    A batch of new blocks with one late-arriving block then scans two small ranges instead of
    everything between them. Falls back to a single range above ``_MAX_RANGES`` eras.
    """
    bounds = F.min("block_number"), F.max("block_number")
    ranges = (
        df.groupBy(block_era()).agg(*bounds).drop("block_era").head(_MAX_RANGES + 1)
    )
    if len(ranges) > _MAX_RANGES:
        ranges = df.agg(*bounds).collect()
    return [BlockRange(first, last) for first, last in ranges]


def is_rewritten(data_file: str) -> bool:
    """Return whether a file was produced by compaction rather than by an append."""
    return data_file.startswith("file_number=")


class BlockTable:
    """A table with Hive-style ``block_era=N`` partitions, readable by any Parquet reader.

    An era can be compacted into a sibling folder. A journal then points :meth:`read` to that copy
    instead of the superseded files. Streams that consume the appends never see the copy.
    """

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema
        self._copies = Folder(folder.spark, f"{folder.path}_compacted")
        self._journal = Journal(self._copies / "journal")

    def eras(self) -> list[int]:
        """Return the non-empty eras in ascending order."""
        return sorted({*self._appended_eras(), *self._copies_in_force()})

    def read(
        self,
        block_ranges: Sequence[BlockRange] = (ALL_BLOCKS,),
        with_files: bool = False,
    ) -> DataFrame:
        """Read the rows in the given block ranges, adding ``data_file`` if ``with_files`` is set.

        Partitions of other eras are neither read nor listed.
        """
        eras = self._eras_in(block_ranges)
        active_copies = self._copies_in_force()
        compacted_folders = [active_copies[era] for era in eras if era in active_copies]
        appended_folders = [
            self._era_folder(era) for era in self._appended_eras() if era in eras
        ]
        df = self._scan(appended_folders, compacted_folders)
        if compacted_folders:
            df = df.filter(
                ~data_file_filter(
                    set().union(*map(_read_superseded_files, compacted_folders))
                )
            )
        if ALL_BLOCKS not in block_ranges:
            df = df.filter(in_block_ranges(block_ranges))
        return df.select(*self.schema.names, "block_era", *["data_file"] * with_files)

    def append(self, df: DataFrame) -> None:
        """Append rows without repartitioning, sorted by block to enable data skipping."""
        output_df = df.select(*self.schema.names, block_era())
        sorted_df = output_df.sortWithinPartitions("block_era", "block_number")
        append_writer(sorted_df).partitionBy("block_era").parquet(self.folder.path)

    def append_unseen(
        self,
        df: DataFrame,
        block_ranges: Sequence[BlockRange] = (ALL_BLOCKS,),
        key_columns: Sequence[str] | None = None,
    ) -> None:
        """Append only rows whose key is not already in the table, making the write idempotent.

        ``block_ranges`` must cover all input rows. The key defaults to all columns, and the
        comparison is null-safe.
        """
        if self._eras_in(block_ranges):
            # Rejected input can be arbitrarily large, but its hash is small enough to broadcast.
            key_hash = F.sha2(
                F.to_json(F.struct(*(key_columns or self.schema.names))), 256
            ).alias("_key")
            existing_keys = CountedFrame.of(
                self.read(block_ranges).select(key_hash).distinct()
            )
            df = join_lookup(
                df.select("*", key_hash), existing_keys, "_key", "left_anti"
            )
        self.append(
            df.select(*self.schema.names, block_era()).hint("rebalance", "block_era")
        )

    def rewrite(
        self, era: int, assign_file_numbers: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact an era into one file per ``file_number`` set by ``assign_file_numbers``.

        The swap is atomic: even if interrupted, readers see either all old or all new files.
        """
        appended_df = self._scan(
            [self._era_folder(era)] if era in self._appended_eras() else []
        )
        era_df = self.read([BlockRange(era * ERA_BLOCKS, (era + 1) * ERA_BLOCKS - 1)])
        name = f"{_ERA_PREFIX}{era}-{uuid.uuid4().hex}"
        (
            assign_file_numbers(era_df)
            .drop("block_era")
            .repartition("file_number")
            .sortWithinPartitions("file_number", "block_number")
            .write.partitionBy("file_number")
            .parquet((self._copies / name).path)
        )
        (self._copies / name).write_text(
            _SUPERSEDED_MANIFEST, json.dumps(sorted(input_file_names(appended_df)))
        )
        self._journal.record((self._journal.latest() or {}) | {str(era): name})

    def superseded_paths(self) -> list[str]:
        """List the files and folders superseded by compaction, for the cluster's retention job."""
        active_copies = self._copies_in_force().values()
        files = [
            self.folder / name
            for copy in active_copies
            for name in _read_superseded_files(copy)
        ]
        entries = map(self._journal.entry, range(1, len(self._journal)))
        prior_copies = [
            self._copies / name for entry in entries for name in entry.values()
        ]
        return sorted(
            {old.path for old in files + prior_copies}
            - {copy.path for copy in active_copies}
        )

    def _scan(
        self,
        appended_folders: Sequence[Folder],
        compacted_folders: Sequence[Folder] = (),
    ) -> DataFrame:
        spark = self.folder.spark
        schema = struct(self.schema, block_era=LONG)
        paths = [folder.path for folder in (*appended_folders, *compacted_folders)]
        if not paths:
            return empty_frame(spark, struct(schema, data_file=STRING))
        if compacted_folders:
            df = spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
            return with_data_file(df).withColumn("block_era", block_era())
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        return with_data_file(reader.parquet(*paths))

    def _appended_eras(self) -> list[int]:
        partition_names = [
            name for name in self.folder.names() if name.startswith(_ERA_PREFIX)
        ]
        return [int(name.removeprefix(_ERA_PREFIX)) for name in partition_names]

    def _era_folder(self, era: int) -> Folder:
        return self.folder / f"{_ERA_PREFIX}{era}"

    def _copies_in_force(self) -> dict[int, Folder]:
        names_by_era = self._journal.latest() or {}
        return {int(era): self._copies / name for era, name in names_by_era.items()}

    def _eras_in(self, block_ranges: Sequence[BlockRange]) -> list[int]:
        return [
            era
            for era in self.eras()
            if any(span.touches_era(era) for span in block_ranges)
        ]


def _read_superseded_files(copy: Folder) -> list[str]:
    return json.loads(copy.read_text(_SUPERSEDED_MANIFEST))
