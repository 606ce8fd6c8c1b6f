"""Helpers for appends, small-file I/O and listings on any Hadoop-compatible file system."""

import json
import secrets
import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that commits only its own output.

    Hadoop commits every finished task that it finds under the job's attempt ID, which Spark leaves
    at 0. Without a unique ID, a write would also commit leftover output from a killed job.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def input_file_names(df: DataFrame) -> set[str]:
    """Return a scan's input files as ``folder/file`` names, which stay valid if the table moves."""
    return {"/".join(path.split("/")[-2:]) for path in df.inputFiles()}


def with_data_file(df: DataFrame) -> DataFrame:
    """Add a ``data_file`` column with each row's source file, as in :func:`input_file_names`."""
    path = df.metadataColumn("_metadata")["file_path"]
    return df.withColumn("data_file", F.substring_index(path, "/", -2))


def data_file_filter(file_names: Collection[str]) -> Column:
    """Build a ``data_file`` predicate that lets Spark prune other files without opening them."""
    quoted_names = ", ".join(map(json.dumps, sorted(file_names)))
    return F.expr(f"data_file in ({quoted_names})") if file_names else F.lit(False)


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        file_system, path = self._locate(self.path)
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._locate(self.path)
        file_system.mkdirs(path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return (self / name).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._locate(self.path)
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        file_system, path = self._locate(self.path)
        return file_system.getContentSummary(path).getLength()

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set an entry's modification time, which file streams use to order their input."""
        file_system, path = self._locate(f"{self.path}/{name}")
        file_system.setTimes(path, epoch_millis, -1)

    def read_text(self, name: str) -> str:
        file_system, path = self._locate(f"{self.path}/{name}")
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a text file atomically. The file must not already exist."""
        file_system, path = self._locate(f"{self.path}/{name}")
        _, temp_path = self._locate(f"{self.path}/_draft-{uuid.uuid4().hex}")
        if file_system.exists(path):
            raise FileExistsError(f"{self.path}/{name}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not publish {self.path}/{name}")

    def _locate(self, location: str) -> tuple[Any, Any]:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
