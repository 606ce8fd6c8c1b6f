"""Shared plan utilities: the default timestamp, loaders, and per-run scratch storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from whalewake.model.scoring import RiskModel
from whalewake.operators.logs import decode_transfers
from whalewake.operators.metadata import ModelInfo, current_model_info
from whalewake.operators.transactions import (
    PAYMENT_COLUMNS,
    TRANSACTION_KEY,
    first_logs,
)
from whalewake.runtime import scratch_path
from whalewake.sources.folders import Folder
from whalewake.sources.models import ModelFolder, ModelTables, read_or_none
from whalewake.sources.store import TransferStore
from whalewake.sources.tables import read_table

# Plans default to a fixed timestamp so that their results are reproducible.
AS_OF = datetime(2026, 6, 19, 0, 19, 11, tzinfo=UTC)

# The columns of a stored transfer that do not depend on when it was ingested.
ON_CHAIN_COLUMNS = (*TRANSACTION_KEY, *PAYMENT_COLUMNS)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return an unused scratch folder in the cluster's shared storage."""
    return Folder(spark, scratch_path(spark, label))


def create_empty_store(spark: SparkSession, **layout_options: object) -> TransferStore:
    """Create an empty store, forwarding ``layout_options`` to :meth:`TransferStore.create`."""
    return TransferStore.create(spark, scratch_path(spark, "store"), **layout_options)


def create_model_folder(spark: SparkSession) -> ModelFolder:
    """Create an empty model store in a scratch folder."""
    return ModelFolder(spark, scratch_path(spark, "model"))


def create_populated_store(spark: SparkSession, data_dir: str) -> TransferStore:
    """Create a store and load the ``transfers`` table into it."""
    store = create_empty_store(spark)
    store.load(read_table(spark, data_dir, "transfers"))
    return store


def read_transfers_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode ``raw_logs`` and return the first valid transfer log of each transaction."""
    return first_logs(decode_transfers(read_table(spark, data_dir, "raw_logs")))


def load_current_model(spark: SparkSession, data_dir: str) -> RiskModel | None:
    """Load the latest saved model, or return None if there is none. Raise if it is unreadable."""
    return ModelTables.read(spark, data_dir).current()


def try_load_current_model(spark: SparkSession, data_dir: str) -> RiskModel | None:
    """Like :func:`load_current_model`, but return None if the model is unreadable.

    Intended for plans whose output already indicates that the model is offline.
    """
    return read_or_none("a model", lambda: load_current_model(spark, data_dir))


def load_model_info(spark: SparkSession, data_dir: str) -> ModelInfo:
    """Load the latest model metadata, falling back to defaults if it is missing or unreadable."""

    def read_model_info() -> ModelInfo:
        return current_model_info(read_table(spark, data_dir, "metadata_files"))

    return read_or_none("model metadata", read_model_info) or ModelInfo()
