"""Parse model metadata documents, which may be missing, truncated or manually edited."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from whalewake.functions.documents import parse_document, parsed_object, typed_value
from whalewake.schemas import struct

_METADATA_SCHEMA = struct(
    model_version=VariantType(), trained_at=VariantType(), row_count=VariantType()
)


@dataclass(frozen=True)
class ModelInfo:
    """Metadata for the current model. The defaults represent unknown values."""

    model_version: str = "unknown"
    model_trained_at: str = "unknown"
    model_wallets_trained_on: int = 0


def read_model_metadata(files: DataFrame) -> DataFrame:
    """Extract the model version, training time and wallet count from each document.

    A field that is missing, null or of the wrong type falls back to its default. All three fall
    back if the body is not a strictly valid JSON object.
    """
    document = F.col("_document")
    defaults = ModelInfo()
    fields = {
        "model_version": typed_value(document["model_version"], "STRING"),
        "model_trained_at": typed_value(document["trained_at"], "STRING"),
        "model_wallets_trained_on": typed_value(document["row_count"], "BIGINT"),
    }
    return (
        files.withColumn("_parsed", parse_document("body", _METADATA_SCHEMA))
        .withColumn("_document", parsed_object(F.col("_parsed")))
        .select(
            "file_id",
            document.isNotNull().alias("readable"),
            *[
                F.coalesce(value, F.lit(getattr(defaults, name))).alias(name)
                for name, value in fields.items()
            ],
        )
    )


def current_metadata(files: DataFrame) -> DataFrame:
    """Return the latest document, if any. Older documents describe previous models."""
    return files.orderBy(F.desc("file_id")).limit(1)


def current_model_info(files: DataFrame) -> ModelInfo:
    """Parse the latest document into a :class:`ModelInfo`, using defaults if there is none."""
    row = (
        read_model_metadata(current_metadata(files)).drop("file_id", "readable").first()
    )
    return ModelInfo(**row.asDict()) if row else ModelInfo()
