"""The transfer store: the fact table and its supporting ingestion records."""

import dataclasses
import json
from collections.abc import Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from whalewake import schemas
from whalewake.functions.blocks import ALL_BLOCKS, BlockRange
from whalewake.operators.audit import schema_violation_counts
from whalewake.operators.ledger import ingest_checkpoint
from whalewake.operators.transactions import (
    EVENT_KEY,
    TRANSACTION_KEY,
    conform_transfers,
    new_transfers,
)
from whalewake.runtime import CountedFrame
from whalewake.settings import ERA_BLOCKS, USDC, Token
from whalewake.sources.block_table import BlockTable
from whalewake.sources.folders import Folder
from whalewake.sources.journal import Journal
from whalewake.sources.keyed_table import KeyedTable

_STORE_CONFIG_FILE = "store.json"


class TransferStore:
    """An existing transfer store. Transfers are immutable and unique by key.

    ``transfers`` is the fact table. ``quarantine`` and ``bad_replies`` hold rejected input,
    ``ledger`` tracks the status of each block, and ``runs`` tracks ingestion progress.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        if not self.folder.has(_STORE_CONFIG_FILE):
            raise FileNotFoundError(f"there is no transfer store at {path}")
        config = json.loads(self.folder.read_text(_STORE_CONFIG_FILE))
        self.token = Token(**config["token"])
        self.key = tuple(config["key"])
        schema = StructType.fromJson(config["schema"])
        self.transfers = BlockTable(self.folder / "transfers", schema)
        self.quarantine = BlockTable(self.folder / "quarantine", schemas.REJECTED_LOGS)
        self.bad_replies = BlockTable(
            self.folder / "bad_replies", schemas.REJECTED_REPLIES
        )
        self.ledger = KeyedTable(
            self.folder / "ledger", schemas.BLOCK_LEDGER, "block_number"
        )
        self.runs = Journal(self.folder / "runs")
        self._ids = Journal(self.folder / "ids")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        token: Token = USDC,
        every_event: bool = False,
        **extra_columns: DataType,
    ) -> Self:
        """Open the store at ``path``, creating an empty one if it does not exist.

        A store keeps the first transfer of each transaction, or all if ``every_event`` is set.
        """
        folder = Folder(spark, path)
        if not folder.has(_STORE_CONFIG_FILE):
            if every_event:
                extra_columns = {"log_index": schemas.INT, **extra_columns}
            config = {
                "token": dataclasses.asdict(token),
                "key": EVENT_KEY if every_event else TRANSACTION_KEY,
                "schema": schemas.struct(
                    schemas.TRANSFERS, **extra_columns
                ).jsonValue(),
            }
            (folder / "transfers").create()
            folder.write_text(_STORE_CONFIG_FILE, json.dumps(config, indent=2))
        return cls(spark, path)

    def scan(self, block_range: BlockRange = ALL_BLOCKS) -> DataFrame:
        """Read the stored transfers in a block range, including the ``block_era`` column."""
        return self.transfers.read([block_range])

    def highest_block(self) -> int:
        """Return the highest stored block, reading only the last era; see ``ingest_checkpoint``."""
        last_era_range = BlockRange(
            first=max(self.transfers.eras(), default=0) * ERA_BLOCKS
        )
        return ingest_checkpoint(self.scan(last_era_range), self.token).first()[0]

    def append(
        self,
        batch: DataFrame,
        block_ranges: Sequence[BlockRange],
        now: datetime | None = None,
    ) -> CountedFrame:
        """Append the rows with new keys from a decoded, deduplicated batch, and return them.

        Existing keys are read only within ``block_ranges``, which must cover the batch. IDs are
        reserved before the write, so a failure in between leaves a gap but never a duplicate ID.
        """
        last_id = self.last_id()
        new_rows = new_transfers(batch, self.transfers.read(block_ranges), self.key)
        conformed = conform_transfers(new_rows, now, first_id=last_id + 1)
        if conformed.size:
            self._ids.record({"last_id": last_id + conformed.size})
            self.transfers.append(conformed.frame)
        return conformed

    def load(self, transfers: DataFrame, as_partitioned: bool = False) -> None:
        """Bulk load complete transfers, preserving IDs and formatting and skipping existing keys.

        Nothing is written if a value violates the schema or a new row's ID already exists. Rows
        are range-partitioned by block, unless ``as_partitioned`` keeps the input partitioning.
        """
        bounds = F.struct(
            F.min("block_number"), F.max("block_number"), F.max("transfer_id")
        )
        stats = (
            transfers.agg(bounds.alias("bounds"), *schema_violation_counts())
            .first()
            .asDict()
        )
        first_block, last_block, max_id = stats.pop("bounds")
        if violations := {column: count for column, count in stats.items() if count}:
            raise ValueError(
                f"values that the store cannot hold, by column: {violations}"
            )
        if max_id is None:
            return
        new_rows = transfers.select(self.transfers.schema.names).to(
            self.transfers.schema
        )
        if self.transfers.eras():
            existing_rows = self.scan(BlockRange(first_block, last_block))
            new_rows = new_rows.join(existing_rows, list(self.key), "left_anti")
            if not self.scan().join(new_rows, "transfer_id", "left_semi").isEmpty():
                raise ValueError("some new transfers have an id that is already stored")
        self._ids.record({"last_id": max(self.last_id(), max_id)})
        if not as_partitioned:
            new_rows = new_rows.repartitionByRange("block_number", "transfer_id")
        self.transfers.append(new_rows)

    def last_id(self) -> int:
        """Return the highest ID allocated so far. Rows appended later get higher IDs."""
        return (self._ids.latest() or {"last_id": 0})["last_id"]
