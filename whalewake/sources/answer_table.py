"""The output table that the risk streams append their responses to."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.runtime import empty_frame
from whalewake.schemas import BOOLEAN, DOUBLE, LONG, STRING, struct
from whalewake.sources.folders import Folder, append_writer

_RESPONSE_SCHEMA = struct(
    request_id=LONG,
    wallet_address=STRING,
    status=STRING,
    transaction_count=LONG,
    total_volume_usd=DOUBLE,
    average_transaction_size=DOUBLE,
    ai_classification=STRING,
    risk_score=DOUBLE,
    threat_alert=BOOLEAN,
)


class AnswerTable:
    """A Parquet table partitioned by request ID bucket, so duplicate checks list few files."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def read(self) -> DataFrame:
        """Read all stored responses."""
        spark = self.folder.spark
        if not self.folder.exists():
            return empty_frame(spark, _RESPONSE_SCHEMA)
        return (
            spark.read.schema(_RESPONSE_SCHEMA)
            .parquet(self.folder.path)
            .select(_RESPONSE_SCHEMA.names)
        )

    def append(self, responses: DataFrame) -> None:
        """Append responses for requests returned by :meth:`unanswered`."""
        df = responses.select(*_RESPONSE_SCHEMA.names, _request_id_bucket()).hint(
            "rebalance", "id_bucket"
        )
        append_writer(df).partitionBy("id_bucket").parquet(self.folder.path)

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return distinct requests with no response, scanning only their buckets and ID ranges."""
        bounds = requests.groupBy(_request_id_bucket()).agg(
            F.min("request_id"), F.max("request_id")
        )
        partitions = set(self.folder.names())
        reader = self.folder.spark.read.schema("request_id long")
        answered_dfs = [
            reader.parquet((self.folder / name).path).filter(
                F.col("request_id").between(low, high)
            )
            for bucket, low, high in (bounds.collect() if partitions else [])
            if (name := f"id_bucket={bucket}") in partitions
        ]
        if not answered_dfs:
            return requests.distinct()
        return requests.distinct().join(
            reduce(DataFrame.union, answered_dfs), "request_id", "left_anti"
        )


def _request_id_bucket() -> Column:
    """Map each request ID to one of 256 buckets, keeping nearby IDs together."""
    return F.pmod(F.shiftright("request_id", 20), F.lit(256)).alias("id_bucket")
