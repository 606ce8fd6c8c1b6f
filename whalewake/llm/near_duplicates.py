"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Exact duplicates are collapsed first. Texts with a matching sketch share a bucket, and
:mod:`whalewake.llm.bucket_links` verifies and links the similar pairs within each bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.llm.bucket_links import SimilarityLinker
from whalewake.llm.order_minhash import OrderMinHash
from whalewake.llm.texts import list_array, text_or_empty, use_small_batches
from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame, materialize, unique_column_name

BLOCK_BYTES = 4 << 20

# Minimum weight of a text in bytes, which caps the number of texts per block.
_MIN_WEIGHT = 1 << 10


def near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``class_id``, the minimum id in a document's near-duplicate class, and ``class_size``.

    Classes are the connected components of the graph of similar pairs; see
    :mod:`whalewake.llm.order_minhash` for the metric. Case and whitespace are ignored, so null,
    empty and blank texts form one class. All rows are preserved and counted, including duplicates
    and rows with a null id. ``class_id`` is null if every id in the class is null.
    """
    label_col = unique_column_name(docs, "_class")
    return _classify(docs, doc_id, text, method, block_bytes, label_col).drop(label_col)


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row with the minimum id from each class found by :func:`near_duplicate_classes`."""
    df = docs.select(doc_id, text, F.struct("*")).toDF("id", "text", "row")
    min_id_df = _classify(df, "id", "text", method, block_bytes, "label").filter(
        "id <=> class_id"
    )
    if df.groupBy("id").count().filter("count > 1").isEmpty():
        return min_id_df.select("row.*")
    by_class = min_id_df.filter("class_size > 1").groupBy("label")
    deduped_df = by_class.agg(F.min_by("row", F.xxhash64("text")).alias("row")).select(
        "row.*"
    )
    return min_id_df.filter("class_size = 1").select("row.*").union(deduped_df)


def _classify(
    docs: DataFrame,
    doc_id: str,
    text: str,
    method: OrderMinHash,
    block_bytes: int,
    label_col: str,
) -> DataFrame:
    """Like :func:`near_duplicate_classes`, but also label multi-row classes in ``label_col``."""
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("array<long>")
    def sketch_udf(batch: pa.Array) -> pa.Array:
        return list_array(list(map(method.sketches, method.shingles(batch))), np.int64)

    body = text_or_empty(text)
    df = docs.select(
        _text_hash(body).alias("key"), F.col(doc_id).alias("id"), body.alias("text")
    )
    weight = F.greatest(F.octet_length("text"), F.lit(_MIN_WEIGHT))
    sketches_df = materialize(
        df.select(
            "key", "id", weight.alias("weight"), sketch_udf("text").alias("buckets")
        )
        .groupBy("key", "weight", "buckets")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    key_counts_df = sketches_df.select("key", "copies")
    labels = SimilarityLinker(method, block_bytes).link(
        sketches_df, df.select("key", "text")
    )

    members_df = materialize(
        join_lookup(sketches_df.select("key", "id", "copies"), labels, "key")
        .filter("label is not null or copies > 1")
        .withColumn("label", F.coalesce("label", "key"))
    )
    classes_df = members_df.groupBy("label").agg(
        F.min("id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    payload = F.struct("label", "class_id", "class_size")
    lookup_df = join_lookup(members_df, CountedFrame.of(classes_df), "label").select(
        "key", payload
    )
    key = unique_column_name(docs, "_key")
    keyed = docs.withColumn(key, _text_hash(body))
    return (
        join_lookup(
            keyed,
            CountedFrame.of(lookup_df.toDF(key, label_col)),
            key,
            sizes=key_counts_df,
        )
        .withColumns(
            {
                "class_id": F.coalesce(F.col(label_col)["class_id"], doc_id),
                "class_size": F.coalesce(F.col(label_col)["class_size"], F.lit(1)),
                label_col: F.col(label_col)["label"],
            }
        )
        .drop(key)
    )


def _text_hash(text: Column) -> Column:
    """Return a 128-bit content hash for exact deduplication."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
