"""Read the tables in a corpus directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from whalewake.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the expected columns of a corpus table. Raises an error if the table is missing."""
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])
