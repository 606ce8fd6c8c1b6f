"""Plans that apply each operator to a directory of corpus tables using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.llm import bpe
from whalewake.llm.approximate_search import nearest_neighbours
from whalewake.llm.exact_search import top_inner_products
from whalewake.llm.html_extraction import extract_main_text
from whalewake.llm.line_dedup import remove_boilerplate_lines
from whalewake.llm.near_duplicates import near_duplicate_classes
from whalewake.llm.packing import pack_batches, word_count
from whalewake.llm.quality import QualityModel, fit_quality_model, score_quality
from whalewake.llm.tables import read_table

NEIGHBOURS = 5
# Vectors whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 50
WORD_TOKENIZER = "word_bpe_49k.json"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding the site template."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that recur within a source and count the dropped lines per document."""
    cleaned_df = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to a bucket, batch and slot, counting words as tokens."""
    return pack_batches(read_table(spark, data_dir, "documents"), word_count("text"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top five neighbours by integer inner product, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(_select_queries(vectors), vectors, NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's approximate top five by cosine similarity, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(_select_queries(vectors), vectors, NEIGHBOURS)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = bpe.tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).selectExpr(
        "doc_id",
        f"length(round_trip.packed_ids) div {bpe.ID_TYPE.itemsize} as n_tokens",
        "sha2(round_trip.packed_ids, 256) as ids_sha256",
        "sha2(round_trip.decoded, 256) as decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(docs, quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its class of exact and near duplicates."""
    classified_df = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classified_df.select("doc_id", "class_id")


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a classifier on the labels in ``data_dir``, holding out 20% for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _select_queries(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
