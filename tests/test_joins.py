"""Tests for joins with lookup tables that are too large to broadcast."""

import pytest

from whalewake.operators import joins
from whalewake.operators.joins import join_lookup, bloom_prefilter
from whalewake.runtime import CountedFrame


@pytest.mark.parametrize(
    ("row_type", "lookup_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_skewed_join_key_matches_across_integer_types(
    spark, no_broadcast, row_type, lookup_type
):
    df = spark.range(3_000).selectExpr(
        "id", f"{row_type}(if(id % 3 = 0, 7, id)) as key"
    )
    lookup = CountedFrame.of(spark.range(7, 9).selectExpr(f"{lookup_type}(id) as key"))
    assert join_lookup(df, lookup, "key", "inner").count() == 1_002


@pytest.mark.parametrize("key", ["id", "string(id)", "unhex(md5(string(id)))"])
def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, key
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 200)
    df = spark.range(50_000).selectExpr(
        "id", f"if(id = 1, null, {key}) as key", "0 as _word"
    )
    lookup = CountedFrame.of(df.filter("id % 50 = 0").select("key"))
    expected_ids = list(range(0, 50_000, 50))
    candidate_ids = {row.id for row in bloom_prefilter(df, lookup, "key").collect()}
    assert candidate_ids.issuperset(expected_ids) and len(candidate_ids) < 2 * len(
        expected_ids
    )
    result = join_lookup(df, lookup, "key", "left_semi")
    assert sorted(row.id for row in result.collect()) == expected_ids
