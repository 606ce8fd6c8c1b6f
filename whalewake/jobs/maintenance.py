"""Maintenance jobs for the transfer store: compaction and key repair."""

from pyspark.sql import DataFrame

from whalewake.operators.layout import find_fragmented_eras, with_file_numbers
from whalewake.operators.transactions import dedup_by_normalized_hash
from whalewake.runtime import materialize
from whalewake.schemas import LONG
from whalewake.settings import USDC, Token
from whalewake.sources.store import TransferStore

ROWS_PER_FILE = 1_000_000


def compact_store(
    store: TransferStore, rows_per_file: int = ROWS_PER_FILE
) -> list[int]:
    """Compact fragmented era partitions into files with disjoint block ranges; return those eras.

    The data and the ingestion checkpoint are unchanged. Each era is committed separately, so an
    interruption loses at most one era's work. Superseded files are not deleted: pass
    ``store.transfers.superseded_paths()`` to a retention job once no reader needs them.
    """
    if rows_per_file < 1:
        raise ValueError("a file needs at least one row")
    eras = find_fragmented_eras(store.transfers.read(with_files=True), rows_per_file)
    for era in eras:
        store.transfers.rewrite(era, lambda df: with_file_numbers(df, rows_per_file))
    return eras


def repair_transfer_keys(
    transfers: DataFrame, path: str, token: Token = USDC
) -> TransferStore:
    """Normalize transaction hashes, deduplicate on them, and write the transfers to a new store.

    The old store is not modified, so an interrupted run loses no data and a rerun completes it.
    """
    store = TransferStore.create(transfers.sparkSession, path, token, copies=LONG)
    store.load(materialize(dedup_by_normalized_hash(transfers)))
    return store
