"""The persisted wallet feature table, used in place of an index on sender address."""

import json
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.operators.features import is_eligible, sender_totals, totals_to_features
from whalewake.runtime import CountedFrame
from whalewake.schemas import LONG, STRING, USD_TOTAL, struct
from whalewake.settings import FEATURES
from whalewake.sources.block_table import is_rewritten
from whalewake.sources.folders import (
    Folder,
    input_file_names,
    data_file_filter,
    with_data_file,
)
from whalewake.sources.keyed_table import KeyedTable

_WALLET_TOTALS_SCHEMA = struct(
    wallet_address=STRING, tx_count=LONG, volume_usd=USD_TOTAL, added=LONG, merge=LONG
)


class FeatureTable:
    """Per-sender features, updated incrementally without rescanning all transfers.

    Processed inputs are tracked by name, so transfer IDs and load order do not matter. Input can
    come from a store's files, named batches, or a stream that tracks its own progress.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            Folder(spark, path), _WALLET_TOTALS_SCHEMA, "wallet_address"
        )
        self._name_lists = Folder(spark, path) / "counted"

    def merge(self, transfers: DataFrame) -> DataFrame:
        """Merge a scan of an entire store or table, reading only its unprocessed files.

        If files have been replaced, e.g. by compaction, all totals are recomputed. Returns the
        full feature table with the merge action for each wallet.
        """
        input_files = input_file_names(transfers)
        processed = self._counted()
        if not input_files and not transfers.isEmpty():
            raise ValueError("these transfers are not read from files; use merge_batch")
        new_files = input_files - processed
        needs_recompute = not processed <= input_files or any(
            map(is_rewritten, new_files)
        )
        if new_files and processed and not needs_recompute:
            transfers = with_data_file(transfers).filter(data_file_filter(new_files))
        if new_files:
            self._upsert(transfers, self._noting(input_files), needs_recompute)
        return self._report(merged=bool(new_files))

    def merge_batch(self, transfers: DataFrame, batch_name: str) -> DataFrame:
        """Like :meth:`merge`, but for transfers from any source. Idempotent per ``batch_name``."""
        processed = self._counted()
        if batch_name not in processed:
            self.add(transfers, self._noting(processed | {batch_name}))
        return self._report(merged=batch_name not in processed)

    def add(self, transfers: DataFrame, metadata: dict[str, Any]) -> None:
        """Add transfers to the totals, committing ``metadata`` atomically with them."""
        self._upsert(transfers, metadata, from_scratch=False)

    def note(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        return self._table.note()

    def read(self) -> DataFrame:
        """Read every sender's features and training eligibility."""
        return _select_features(self._table.read())

    def lookup(self, wallets: CountedFrame) -> DataFrame:
        """Return the rows of :meth:`read` for the given distinct addresses, without a full scan."""
        return _select_features(self.totals(wallets))

    def totals(self, wallets: CountedFrame) -> DataFrame:
        """Like :meth:`lookup`, but return ``tx_count`` and the exact ``volume_usd``."""
        return self._table.lookup(wallets).drop("added", "merge")

    def _counted(self) -> set[str]:
        manifest_name = self.note().get("counted")
        return set(
            json.loads(self._name_lists.read_text(manifest_name))
            if manifest_name
            else []
        )

    def _noting(self, processed: set[str]) -> dict[str, Any]:
        manifest_name = f"{uuid.uuid4().hex}.json"
        self._name_lists.write_text(manifest_name, json.dumps(sorted(processed)))
        return {"counted": manifest_name}

    def _upsert(
        self, transfers: DataFrame, metadata: dict[str, Any], from_scratch: bool
    ) -> None:
        merge_id = self.note().get("merge", 0) + 1
        totals = sender_totals(transfers).withColumn("added", F.col("tx_count"))
        if self._table:
            batch_totals = CountedFrame.of(totals)
            existing_totals = self.totals(batch_totals.select("wallet_address"))
            totals = _merge_totals(batch_totals.frame, existing_totals, from_scratch)
        updates_df = totals.withColumn("merge", F.lit(merge_id).cast("long"))
        self._table.upsert(updates_df, note=metadata | {"merge": merge_id})

    def _report(self, merged: bool) -> DataFrame:
        merge_id = self.note()["merge"] if merged else 0
        added_count = F.when(F.col("merge") == merge_id, F.col("added")).otherwise(0)
        action = (
            F.when(added_count == 0, "unchanged")
            .when(added_count == F.col("tx_count"), "inserted")
            .otherwise("updated")
        )
        report_columns = added_count.alias("added_transfers"), action.alias(
            "merge_action"
        )
        return _select_features(self._table.read(), *report_columns)


def _select_features(totals: DataFrame, *extra_columns: Column) -> DataFrame:
    return totals_to_features(totals).select(
        "wallet_address", *FEATURES, is_eligible().alias("eligible"), *extra_columns
    )


def _merge_totals(
    batch_totals: DataFrame, existing_totals: DataFrame, from_scratch: bool
) -> DataFrame:
    """Return updated totals for the batch's senders. A ``from_scratch`` batch is cumulative."""
    previous_df = existing_totals.toDF("wallet_address", "old_count", "old_usd")
    joined_df = batch_totals.join(previous_df, "wallet_address", "left").fillna(
        0, ["old_count", "old_usd"]
    )
    if from_scratch:
        return joined_df.withColumn("added", F.expr("tx_count - old_count"))
    return joined_df.withColumns(
        {
            "tx_count": F.expr("tx_count + old_count"),
            "volume_usd": F.expr("volume_usd + old_usd"),
        }
    )
