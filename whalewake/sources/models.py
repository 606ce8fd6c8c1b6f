"""Model persistence: the model and tree tables, and the versioned store that training writes to."""

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from json import JSONDecodeError
from typing import Self

import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from whalewake import schemas
from whalewake.functions.clock import resolve_utc_time
from whalewake.model.forest import Forest, forest_nodes
from whalewake.model.scaler import Scaler
from whalewake.model.scoring import RiskModel
from whalewake.operators.metadata import ModelInfo, current_model_info
from whalewake.runtime import run_concurrently, empty_frame, local_frame
from whalewake.sources.folders import Folder
from whalewake.sources.journal import Journal
from whalewake.sources.tables import read_tables, table_path

logger = logging.getLogger(__name__)

_METADATA_FILE = "metadata.json"

# Matches the Spark, Hadoop and Parquet error messages for missing or corrupt files.
_UNREADABLE_FILE_PATTERN = re.compile(
    "PATH_NOT_FOUND|FILE_NOT_EXIST|FileNotFoundException|ChecksumException|EOFException"
    "|is not a Parquet file|CANNOT_READ_FILE_FOOTER|corrupted file|can not read class"
    "|ParquetDecodingException|FAILED_TO_UNCOMPRESS|PARQUET_COLUMN_DATA_TYPE_MISMATCH"
)


class IncompleteModelError(ValueError):
    """Raised when a saved model has no trees."""


_CORRUPT_CONTENT_ERRORS = (JSONDecodeError, UnicodeDecodeError, IncompleteModelError)


def read_or_none[T](description: str, read_fn: Callable[[], T]) -> T | None:
    """Return ``read_fn()``, or log a warning and return None if its files are missing or corrupt.

    Use this only for responses that report when the model or its metadata is unavailable. Any
    other error, such as a transient cluster failure, is re-raised.
    """
    try:
        return read_fn()
    except (PySparkException, Py4JJavaError, *_CORRUPT_CONTENT_ERRORS) as error:
        if not isinstance(
            error, _CORRUPT_CONTENT_ERRORS
        ) and not _UNREADABLE_FILE_PATTERN.search(str(error)):
            raise
        logger.warning("carrying on without %s: %s", description, error)
        return None


@dataclass(frozen=True)
class ModelTables:
    """Saved models as tables: one row per model (scaler and threshold), and one row per tree."""

    models: DataFrame
    trees: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read the ``risk_models`` and ``model_trees`` tables from a directory."""
        return cls(*read_tables(spark, path, "risk_models", "model_trees"))

    def current(self) -> RiskModel | None:
        """Return the model with the highest ID, or None if there are no models."""
        return next(iter(self.newest(1)), None)

    def current_scaler(self) -> Scaler | None:
        """Return the current model's scaler without loading its trees."""
        row = self._newest_first().first()
        return Scaler(tuple(row.centers), tuple(row.scales)) if row else None

    def newest(self, limit: int | None = None) -> list[RiskModel]:
        """Return up to ``limit`` models (all by default) in descending ID order."""
        models_df = (
            self._newest_first() if limit is None else self._newest_first().limit(limit)
        )
        rows = models_df.toArrow().to_pylist()
        trees = self.trees.filter(
            F.col("model_id").isin([r["model_id"] for r in rows])
        ).toArrow()
        models = []
        for row in rows:
            model_trees = trees.filter(pc.field("model_id") == row["model_id"]).select(
                schemas.FOREST.names
            )
            if not model_trees.num_rows:
                raise IncompleteModelError(f"model {row['model_id']} has no trees")
            scaler = Scaler(tuple(row["centers"]), tuple(row["scales"]))
            forest = Forest(model_trees, row["sample_size"])
            models.append(
                RiskModel(
                    scaler, forest, row["threshold"], row["model_id"], row["saved_at"]
                )
            )
        return models

    def current_nodes(self) -> DataFrame:
        """Return one row per node of the current model, with its feature's center and scale."""
        return forest_nodes(
            self.trees.join(self._newest_first().limit(1), "model_id")
        ).select(
            "model_id",
            "tree_id",
            "node_id",
            "feature",
            "split_value",
            "n_samples",
            F.get("centers", "feature").alias("center"),
            F.get("scales", "feature").alias("scale"),
            "sample_size",
            "threshold",
        )

    def _newest_first(self) -> DataFrame:
        return self.models.orderBy(F.desc("model_id"))


class ModelFolder:
    """Versioned storage for the active model and its metadata.

    Each save writes a new version before committing it to the journal, so the model and metadata
    are updated atomically and an interrupted save leaves the previous version active.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = Folder(spark, path) / "versions"
        self._journal = Journal(Folder(spark, path) / "journal")

    def save(
        self,
        model: RiskModel | None,
        metadata: str | None = None,
        now: datetime | None = None,
    ) -> None:
        """Save and activate a model and its metadata. Saving None takes the model offline.

        A newly fitted model gets the next ID and the timestamp ``now``; a loaded one keeps its own.
        """
        version_id = uuid.uuid4().hex
        last_id = self._last_model_id()
        if model:
            model_id = last_id + 1 if model.model_id is None else model.model_id
            self._write(
                model,
                model_id,
                model.saved_at or resolve_utc_time(now),
                self._versions / version_id,
            )
            last_id = max(last_id, model_id)
        if metadata is not None:
            (self._versions / version_id).write_text(_METADATA_FILE, metadata)
        self._journal.record(
            {"version": version_id, "has_model": bool(model), "last_model_id": last_id}
        )

    def load(self) -> RiskModel | None:
        """Return the active model, or None if missing or unreadable. ``tables`` raises instead."""
        return read_or_none("a model", lambda: self.tables().current())

    def tables(self, versions: int = 1) -> ModelTables:
        """Return the tables of the last ``versions`` versions (by default, only the active one)."""
        entry_count = len(self._journal)
        entries = [
            self._journal.entry(n)
            for n in range(entry_count, max(entry_count - versions, 0), -1)
        ]
        folders = [
            self._versions / entry["version"] for entry in entries if entry["has_model"]
        ]

        def read_model_table(name: str, schema: StructType) -> DataFrame:
            paths = [table_path(folder.path, name) for folder in folders]
            if not paths:
                return empty_frame(self.spark, schema)
            return self.spark.read.schema(schema).parquet(*paths)

        return ModelTables(
            read_model_table("risk_models", schemas.RISK_MODELS),
            read_model_table("model_trees", schemas.MODEL_TREES),
        )

    def metadata(self) -> str | None:
        """Return the active version's raw metadata, or None if it is missing or unreadable."""

        def read_metadata() -> str | None:
            version_dir = self._versions / self._journal.latest()["version"]
            return (
                version_dir.read_text(_METADATA_FILE)
                if version_dir.has(_METADATA_FILE)
                else None
            )

        return read_or_none("model metadata", read_metadata) if self._journal else None

    def info(self) -> ModelInfo:
        """Parse the active version's metadata into a ``ModelInfo``."""
        metadata_row = {"file_id": 1, "body": self.metadata()}
        return current_model_info(
            local_frame(self.spark, [metadata_row], schemas.METADATA_FILES)
        )

    def _last_model_id(self) -> int:
        """Return the highest model ID so far. A corrupt journal entry must not block a new save."""
        entry = read_or_none("the last model id", self._journal.latest)
        return entry["last_model_id"] if entry else len(self._journal)

    def _write(
        self, model: RiskModel, model_id: int, saved_at: datetime, version_dir: Folder
    ) -> None:
        row = {
            "model_id": model_id,
            "saved_at": saved_at,
            "centers": model.scaler.centers,
            "scales": model.scaler.scales,
            "sample_size": model.forest.sample_size,
            "threshold": model.threshold,
        }
        trees = self.spark.createDataFrame(model.forest.trees, schemas.FOREST).select(
            "tree_id", F.lit(model_id).cast("long").alias("model_id"), "nodes"
        )

        def write_model_table(name: str, df: DataFrame) -> None:
            df.coalesce(1).write.parquet(table_path(version_dir.path, name))

        run_concurrently(
            self.spark,
            lambda: write_model_table(
                "risk_models", local_frame(self.spark, [row], schemas.RISK_MODELS)
            ),
            lambda: write_model_table("model_trees", trees),
        )
