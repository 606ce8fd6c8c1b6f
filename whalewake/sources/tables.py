"""Read input tables, stored as ``NAME.parquet`` in one directory, with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from whalewake import schemas

SCHEMAS = {
    "transfers": schemas.TRANSFERS,
    "raw_logs": schemas.RAW_LOGS,
    "binary_logs": schemas.BINARY_LOGS,
    "block_fetches": schemas.BLOCK_FETCHES,
    "node_replies": schemas.NODE_REPLIES,
    "tip_polls": schemas.TIP_POLLS,
    "risk_requests": schemas.RISK_REQUESTS,
    "risk_models": schemas.RISK_MODELS,
    "model_trees": schemas.MODEL_TREES,
    "metadata_files": schemas.METADATA_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. A missing table raises an error instead of being treated as empty."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
