"""Tests that skew-aware operators match the reference results and balance their partitions."""

import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same, physical_plan
from whalewake.functions.estimates import approx_quantiles
from whalewake.operators.joins import ReusableSkewJoiner, join_lookup
from whalewake.operators.ordering import with_row_numbers, with_running_totals
from whalewake.operators.quantiles import exact_quantiles
from whalewake.runtime import CountedFrame

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame where half the rows have key ``hot`` and half of those share a ``step``."""
    rng = random.Random(1)
    data = {
        "id": range(ROW_COUNT),
        "key": [
            rng.choice(["hot", f"k{rng.randrange(2_000)}"]) for _ in range(ROW_COUNT)
        ],
        "step": [rng.choice([7, rng.randrange(500)]) for _ in range(ROW_COUNT)],
        "amount": [rng.randrange(-50, 50) for _ in range(ROW_COUNT)],
    }
    return spark.createDataFrame(pa.table(data)).repartition(8).checkpoint()


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that skew can be measured on small shuffles."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_task_share(df) -> float:
    sizes = np.bincount(df.withColumn("task", F.spark_partition_id()).toArrow()["task"])
    return sizes.max() / sizes.sum()


def reference_quantile(values: np.ndarray, probability: float) -> float:
    """Interpolate a quantile with fractions to avoid cancellation between opposite-sign values."""
    position = Fraction(probability * (len(values) - 1))
    ordered = np.sort(values)
    low = Fraction(ordered[math.floor(position)])
    high = Fraction(ordered[math.ceil(position)])
    return float(low + (high - low) * (position % 1))


def make_partial_lookup(spark) -> CountedFrame:
    keys = ["hot", *[f"k{i}" for i in range(0, 3_000, 2)]]
    return CountedFrame.of(
        spark.createDataFrame(pa.table({"key": keys, "found": keys}))
    )


@pytest.mark.parametrize("key", ["key", None])
def test_running_totals_match_window_sum_without_skew(skewed, uncoalesced, key):
    totals = with_running_totals(skewed, key, ["step", "id"], {"total": "amount"})
    window = Window.partitionBy(*filter(None, [key])).orderBy("step", "id")
    assert_same(totals, skewed.withColumn("total", F.sum("amount").over(window)))
    assert largest_task_share(totals) < 0.3


def test_running_totals_stay_balanced_with_tied_timestamps(skewed, uncoalesced):
    batch = skewed.withColumn("time", F.timestamp_micros(F.lit(1_772_323_200_123_456)))
    totals = with_running_totals(batch, "key", ["time", "id"], {"total": "amount"})
    assert largest_task_share(totals) < 0.3


def test_row_numbers_are_consecutive_across_partitions(skewed, uncoalesced):
    order = [F.desc("step"), F.col("id")]
    numbered = with_row_numbers(skewed, order, "number", start=10)
    expected = F.row_number().over(Window.orderBy(*order)) + 9
    assert numbered.size == ROW_COUNT
    assert_same(numbered.frame, skewed.withColumn("number", expected))
    assert largest_task_share(numbered.frame) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_standard_join(
    spark, skewed, no_broadcast, uncoalesced, how
):
    df = skewed.withColumn("key", F.when(F.col("amount") < 20, F.col("key")))
    lookup = make_partial_lookup(spark)
    joined = join_lookup(df, lookup, "key", how)
    assert "SortMergeJoin" in physical_plan(joined)
    assert_same(joined, df.join(lookup.frame, "key", how))
    assert largest_task_share(joined) < 0.25


def test_reusable_joiner_does_not_reshuffle_cached_input(spark, skewed, no_broadcast):
    lookup = make_partial_lookup(spark)
    with ReusableSkewJoiner(skewed, "key") as joiner:
        assert joiner.join(lookup, "left").count() == ROW_COUNT
        plan = physical_plan(joiner.join(lookup, "left"))
    join_to_cache_plan = plan[
        plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")
    ]
    assert "Exchange" not in join_to_cache_plan


@pytest.mark.parametrize("claimed_size", [10**5, 10**7])
def test_quantiles_are_exact_after_one_or_two_passes(spark, claimed_size):
    rng = np.random.default_rng(2)
    groups = {
        "single": np.array([5.0]),
        "few": np.array([1.0, 2.0, 4.0, 10.0]),
        "never_tightened": rng.normal(size=3_000),
        "just_tightened": rng.normal(size=3_001),
        "heavy_tail": rng.pareto(0.5, 400_000),
        "mostly_tied": rng.geometric(0.5, 40_002).astype(float),
        "two_clumps": np.repeat([-1e9, 1e9], 10_000) + rng.random(20_000),
        "constant": np.full(5_000, 3.0),
    }
    names = np.repeat(list(groups), [len(group) for group in groups.values()])
    table = pa.table({"name": names, "value": np.concatenate(list(groups.values()))})
    counted = CountedFrame(
        spark.createDataFrame(table).repartition(16).checkpoint(), claimed_size
    )
    probabilities = [0.0, 0.001, 0.05, 0.25, 0.5, 0.501, 0.75, 1.0]
    targets = {f"q{index}": p for index, p in enumerate(probabilities)}
    results = exact_quantiles(
        counted, ["name"], "value", targets, max_values=3_000
    ).collect()
    assert len(results) == len(groups)
    for name, *quantiles in results:
        expected = [reference_quantile(groups[name], p) for p in probabilities]
        assert quantiles == pytest.approx(expected, rel=1e-12)


def test_quantile_bracket_respects_max_values_and_ignores_nulls(spark):
    df = spark.range(2_000_001).selectExpr("if(id % 2 = 0, id * id, null) as value")
    count_expr = F.count_if(
        F.col("value").between(F.col("_edges")[0], F.col("_edges")[1])
    )
    counted = CountedFrame(df, 2_000_001)
    result = exact_quantiles(
        counted, [], "value", {"low": 0.05}, count_expr, max_values=3_000
    )
    low, bracket_size = result.first()
    assert low == 100_000**2
    assert bracket_size <= 3_000


@pytest.mark.parametrize("error", [-5_000, 5_000])
def test_bracket_widens_when_quantile_is_out_of_bounds(spark, monkeypatch, error):
    errors = [error]

    def inject_error_once(column, *args):
        return approx_quantiles(column + (errors.pop() if errors else 0), *args)

    monkeypatch.setattr(
        "whalewake.operators.quantiles.approx_quantiles", inject_error_once
    )
    ids = CountedFrame(spark.range(20_000), 20_000)
    assert exact_quantiles(
        ids, [], "id", {"median": 0.5}, max_values=3_000
    ).first() == (9_999.5,)


def test_many_small_groups_skip_approx_quantiles(spark, monkeypatch):
    monkeypatch.setattr("whalewake.operators.quantiles.approx_quantiles", None)
    counted = CountedFrame(
        spark.range(200_000).selectExpr("id div 50 key", "id % 50 n"), 200_000
    )
    medians = exact_quantiles(counted, ["key"], "n", {"median": 0.5})
    assert medians.select("median").distinct().collect() == [(24.5,)]
