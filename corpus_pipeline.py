"""Build training batches from raw documents: filter, remove boilerplate, deduplicate and pack.

Each stage reads the previous stage's output and materializes its result as Parquet in the
cluster's shared directory, so an executor failure recomputes at most one stage. Every stage except
the last preserves its input columns, and all stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.llm.line_dedup import remove_boilerplate_lines
from whalewake.llm.near_duplicates import drop_near_duplicates
from whalewake.llm.packing import pack_batches, word_count
from whalewake.llm.plans import quality_model
from whalewake.llm.quality import filter_by_quality
from whalewake.llm.tables import read_table
from whalewake.runtime import materialize_as_table, unique_column_name


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. If no document has a label, all are kept.
    """
    return filter_by_quality(docs, quality_model(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and update ``n_chars``.

    Documents are kept even if all their lines are removed. Null text remains null.
    """
    count_col = unique_column_name(docs, "n_dropped_lines")
    cleaned_df = remove_boilerplate_lines(docs, counter=count_col).drop(count_col)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Null and blank texts form a single cluster. Identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into batches by word count. Documents with no words get a null batch ID."""
    return pack_batches(docs, word_count("text"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the batches."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
