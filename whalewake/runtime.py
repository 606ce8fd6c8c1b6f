"""Spark runtime helpers: session defaults, the shared scratch folder, and reliable checkpoints."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingest run compiles more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression dominates short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Jobs also run on any other session."""
    options = {**SESSION_DEFAULTS, **(overrides or {})}
    builder = SparkSession.builder.appName("whalewake").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of shuffle partitions and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session in local mode may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="whalewake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/whalewake/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    # Without fresh expression IDs, Spark can fail to join the result to its own source.
    return frame.toDF(*frame.columns).checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so the optimizer has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every join multiplies. In a long chain of
    self-joins the estimate grows to millions of digits, and planning takes longer than execution.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(str(i)) for i, metric in enumerate(metrics)]
    materialized_df = materialize(frame.observe(observation, *aliased_metrics))
    metric_values = observation.get
    return materialized_df, *(metric_values[str(i)] for i in range(len(metrics)))


@dataclass(frozen=True)
class CountedFrame:
    """A DataFrame that is cheap to re-read, with its row count and variable-width payload size."""

    frame: DataFrame
    size: int
    payload_bytes: int = 0

    @classmethod
    def of(cls, frame: DataFrame, payload_bytes: Column | None = None) -> Self:
        """Materialize and count ``frame`` in one pass.

        If it has wide or variable-width columns, pass their per-row size as ``payload_bytes``.
        """
        size_aggs = (
            []
            if payload_bytes is None
            else [F.coalesce(F.sum(payload_bytes), F.lit(0))]
        )
        return cls(*materialize_with_metrics(frame, F.count("*"), *size_aggs))

    def select(self, *columns: Column | str) -> Self:
        """Select columns, keeping the row count and payload size."""
        return replace(self, frame=self.frame.select(*columns))

    def renamed(self, *names: str) -> Self:
        """Rename all columns, keeping the row count and payload size."""
        return replace(self, frame=self.frame.toDF(*names))


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results; raise only after all finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def local_frame(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
