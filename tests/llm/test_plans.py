"""Test the query plans and the corpus pipeline on sample and empty tables."""

import hashlib
import inspect
import re
import struct
from html import unescape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same
from whalewake.llm import plans, plans_sql
from whalewake.llm.approximate_search import (
    nearest_neighbours,
    recall,
    search_exhaustively,
)
from whalewake.llm.bpe import tokenizer_path
from whalewake.llm.chat import audit_examples, format_conversations
from whalewake.llm.tables import COLUMNS, read_table
from whalewake.llm.url_filter import filter_urls
from whalewake.sources.tables import table_path

PLANS = [
    plan
    for _, plan in inspect.getmembers(plans, inspect.isfunction)
    if plan.__module__ == plans.__name__
    and "spark" in inspect.signature(plan).parameters
]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in COLUMNS:
        pq.write_table(
            pq.read_table(table_path(small_dir, name))[:0], table_path(data_dir, name)
        )
    return str(data_dir)


@pytest.mark.parametrize("plan", [plans.without_boilerplate, plans.exact_neighbours])
def test_plan_matches_sql(spark, medium_dir, plan):
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.execute(
            f"create view {name} as from '{table_path(medium_dir, name)}'"
        )
    expected = pa.table(connection.sql(getattr(plans_sql, plan.__name__.upper())))
    assert_same(plan(spark, medium_dir), expected)


def test_page_texts_match_article_content(spark, medium_dir):
    def extract_article(html):
        markup = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", markup)).split())

    actual = {
        row.page_id: row.text for row in plans.page_texts(spark, medium_dir).collect()
    }
    assert actual == {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(medium_dir, "pages")
    }


def test_approximate_neighbours_meet_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where("vec_id % 50 = 0")
    exact_df = nearest_neighbours(queries, vectors, 5, search=search_exhaustively)
    assert recall(plans.approximate_neighbours(spark, data_dir), exact_df) >= 0.95


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    reference = Tokenizer.from_file(tokenizer_path(plans.WORD_TOKENIZER))

    def compute_digests(doc):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    actual = plans.token_digests(spark, small_dir).collect()
    assert sorted(actual) == sorted(
        map(compute_digests, read_rows(small_dir, "documents"))
    )


def test_quality_scores_predict_held_out_labels(spark, medium_dir):
    held_out_df = plans.quality_scores(spark, medium_dir).where("held_out")
    labelled_df = held_out_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    assert labelled_df.agg(F.expr("avg(int(predicted = quality))")).first()[0] >= 0.97


def test_each_pipeline_stage_transforms_its_input(spark, medium_dir):
    results = [read_table(spark, medium_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage(spark, results[-1], medium_dir).checkpoint())
    assert [result.dtypes for result in results[1:4]] == [results[0].dtypes] * 3

    raw, filtered, cleaned, deduped, packed = (
        result.toArrow().to_pandas() for result in results
    )
    assert len(raw) > len(filtered) == len(cleaned) > len(deduped) > 0.7 * len(raw)
    assert (
        filtered.n_chars.sum() > cleaned.n_chars.sum() == cleaned.text.str.len().sum()
    )
    assert deduped.text.is_unique
    word_counts = deduped.set_index("doc_id").text.str.split().str.len()
    assert packed.groupby("doc_id").n_tokens.sum().to_dict() == word_counts.to_dict()
    assert_same(corpus_pipeline.run(spark, medium_dir), results[-1])


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, small_dir):
    base_df = read_table(spark, small_dir, "documents")
    null_dfs = [
        base_df.limit(3).withColumn(name, F.lit(None).cast(dtype))
        for name, dtype in base_df.dtypes
    ]
    docs = base_df
    for edge_case_df in [
        base_df,
        *null_dfs,
        base_df.limit(2).withColumn("text", F.lit("")),
    ]:
        docs = docs.union(edge_case_df)
    colliding_cols = [
        "score",
        "predicted",
        "n_dropped_lines",
        "class_id",
        "label",
        "quality",
        "n_tokens",
    ]
    docs = docs.withColumns(dict.fromkeys(colliding_cols, F.lit("mine")))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_dtypes = docs.dtypes
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.dtypes == input_dtypes
    assert docs.select(colliding_cols).distinct().collect() == [
        ("mine",) * len(colliding_cols)
    ]
    assert (
        pack(spark, docs, small_dir).where("token_start = 0").count()
        == docs.count()
        < 200
    )


@pytest.mark.parametrize("plan", [*PLANS, corpus_pipeline.run])
def test_plan_handles_empty_tables(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []


def test_chat_formatting_and_url_filter_handle_empty_tables(spark, empty_dir):
    turns, pages = (
        read_table(spark, empty_dir, name) for name in ("conversations", "pages")
    )
    examples_df = format_conversations(turns, tokenizer_path("byte_bpe_50k.json"))
    assert (
        audit_examples(examples_df).collect()
        == filter_urls(pages, F.lit(True)).collect()
        == []
    )
