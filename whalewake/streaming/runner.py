"""Helpers for reading file streams and running ``foreachBatch`` queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from whalewake.settings import CADENCE_SECONDS
from whalewake.sources.folders import Folder

MAX_BYTES_PER_BATCH = 16 << 30

# State is never evicted, so keep it on disk and checkpoint only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a directory (recursively) or a single file as a stream of size-limited micro-batches.

    The directory may be a store's ``transfers``. Each batch contains one or more whole files.
    """
    source = Folder(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"there is nothing to stream at {path}")
    reader = spark.readStream.schema(schema).format(file_format)
    reader = reader.options(mode="FAILFAST", recursiveFileLookup=True)
    reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file source requires a directory or a glob, so use a glob that matches only this path.
    parent, separator, name = source.path.rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    Restarting with the same ``progress_dir`` resumes from the last checkpoint. If
    ``cadence_seconds`` is None, the query processes all available data and then stops.
    """

    progress_dir: str
    cadence_seconds: int | None = CADENCE_SECONDS

    def start(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handle_batch`` on each micro-batch.

        The state store is RocksDB with changelog checkpointing, unless the session overrides it.
        """
        for key, value in _STATE_STORE_DEFAULTS.items():
            if stream.sparkSession.conf.get(key, None) is None:
                stream.sparkSession.conf.set(key, value)
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.progress_dir)
            .foreachBatch(lambda batch, _: handle_batch(batch))
        )
        if self.cadence_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.cadence_seconds} seconds").start()
