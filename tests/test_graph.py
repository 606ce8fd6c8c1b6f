"""Compare graph jobs with brute-force results on long chains, hubs and random graphs."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.rows import transfer, transfers_frame, values, wallet
from whalewake.graph import clusters, rank, reach, search
from whalewake.graph.search import SearchTuning


def transfers_from_edges(spark, edges):
    """Build transfers from ``(sender, receiver, usd, block)``; the last two are optional."""
    return transfers_frame(
        spark, [transfer(index, *edge) for index, edge in enumerate(edges)]
    )


def random_sparse_graph(seed: int) -> list[tuple]:
    """Build a sparse graph with long paths, zero amounts, self-transfers and the zero address."""
    rng = random.Random(seed)
    amounts = ["0", "50000", *["1"] * 30]
    path_edges = [
        (n, n + 1, rng.choice(amounts), n + rng.choice([0] * 9 + [1]))
        for n in range(120)
    ]
    random_edges = [
        (
            rng.randrange(125),
            rng.randrange(125),
            rng.choice(amounts),
            rng.randrange(125),
        )
        for _ in range(12)
    ]
    return [
        *path_edges,
        *random_edges,
        (7, 7, "50000", 1),
        (0, 60, "50000", 1),
        (30, 0, "1", 200),
    ]


def filter_payment_edges(edges):
    return [
        (s, r, usd, b)
        for s, r, usd, b in edges
        if usd != "0" and s != r and 0 not in (s, r)
    ]


def relax(labels: dict, edges, propagate) -> dict:
    """Relax every edge repeatedly until the labels converge."""
    while True:
        previous_labels = dict(labels)
        for sender, receiver, _, block in edges:
            if sender in labels and (candidate := propagate(labels[sender], block)):
                labels[receiver] = min(labels.get(receiver, candidate), candidate)
        if labels == previous_labels:
            return labels


def test_clusters_match_brute_force_across_many_chunks(spark):
    rng = random.Random(3)
    edges = [
        *random_sparse_graph(3),
        *[(500, 501 + n, "1", 0) for n in range(60)],
        (900, 900, "1", 0),
    ]
    rng.shuffle(edges)
    links = filter_payment_edges(edges) + [
        (r, s, usd, b) for s, r, usd, b in filter_payment_edges(edges)
    ]
    cluster_ids = relax(
        {n: n for edge in edges for n in edge[:2] if n}, links, lambda label, _: label
    )
    sizes = Counter(cluster_ids.values())
    result = clusters.wallet_clusters(
        transfers_from_edges(spark, edges), links_per_chunk=10
    )
    assert values(result, *result.columns) == [
        (wallet(n), wallet(cluster_ids[n]), sizes[cluster_ids[n]])
        for n in sorted(cluster_ids)
    ]


def test_long_chain_forms_single_cluster(spark, no_broadcast):
    chain = transfers_from_edges(
        spark, [(n, n + 1) for n in range(1, 3_000)]
    ).repartition(8)
    result = (
        clusters.wallet_clusters(chain).select("cluster_id", "cluster_size").distinct()
    )
    assert result.collect() == [(wallet(1), 3_000)]


def test_hops_match_brute_force_with_chain_compression(spark):
    edges = random_sparse_graph(4)
    sources = [0, 3, 50, 51, 400]
    expected = relax(
        {n: (0, n) for n in sources if n},
        filter_payment_edges(edges),
        lambda label, _: (label[0] + 1, label[1]),
    )
    flagged = spark.createDataFrame(
        [(wallet(n),) for n in sources], "wallet_address string"
    )
    result = reach.hops_from(
        flagged,
        transfers_from_edges(spark, edges),
        SearchTuning(wide_steps=2, narrow_steps=1),
    )
    assert values(result, *result.columns) == [
        (wallet(n), hops, wallet(source))
        for n, (hops, source) in sorted(expected.items())
    ]


def test_fund_trace_matches_brute_force_with_chain_compression(spark):
    edges, seeds = random_sparse_graph(5), {}
    for _, receiver, usd, block in filter_payment_edges(edges):
        if usd == "50000":
            seeds[receiver] = min(seeds.get(receiver, (block, False)), (block, False))
    expected = relax(
        seeds,
        filter_payment_edges(edges),
        lambda label, block: label[0] < block and (block, True),
    )
    result = reach.whale_fund_trace(
        transfers_from_edges(spark, edges), SearchTuning(wide_steps=2, narrow_steps=1)
    )
    assert values(result, *result.columns) == [
        (wallet(n), block, not indirect)
        for n, (block, indirect) in sorted(expected.items())
    ]


def test_long_chain_converges_in_logarithmic_steps(spark, monkeypatch):
    calls = []
    original_step = search._SearchState.step
    monkeypatch.setattr(
        search._SearchState,
        "step",
        lambda *args: calls.append(1) or original_step(*args),
    )
    chain = [(1, 2, "50000", 1), *[(n, n + 1, "1", n) for n in range(2, 1_001)]]
    result = reach.whale_fund_trace(
        transfers_from_edges(spark, chain), SearchTuning(wide_steps=1, narrow_steps=0)
    )
    assert values(result, "earliest_block") == list(range(1, 1_001))
    assert len(calls) <= 12


def test_search_converges_when_chains_cannot_be_compressed(spark):
    bidirectional_chain = [
        edge for n in range(1, 25) for edge in [(n, n + 1), (n + 1, n)]
    ]
    unreachable_cycle = [(101, 102), (102, 103), (103, 101)]
    flagged = spark.createDataFrame([(wallet(1),)], "wallet_address string")
    result = reach.hops_from(
        flagged,
        transfers_from_edges(spark, bidirectional_chain + unreachable_cycle),
        SearchTuning(0, 0),
    )
    assert values(result, "hops") == list(range(25))


def test_long_search_does_not_repeatedly_rewrite_old_labels(spark, monkeypatch):
    label_counts = []
    original_step = search._SearchState.step

    def record_step(*args):
        next_state = original_step(*args)
        label_counts.append(next_state.labels.size)
        return next_state

    monkeypatch.setattr(search._SearchState, "step", record_step)
    monkeypatch.setattr(search, "_MAX_PARTS_ASIDE", 1)
    hub_edges = [(1, n, "50000", 90) for n in range(100, 200)]
    chain = [(1, 2, "50000", 1), *[(n, n + 1, "1", n) for n in range(2, 9)]]
    # The chain's tail reaches two labels archived many steps earlier and improves only one.
    tail_edges = [(9, 100, "1", 50), (9, 101, "1", 95), (100, 10, "1", 60)]
    tuning = SearchTuning(wide_steps=20, rewritten_labels=0)
    result = reach.whale_fund_trace(
        transfers_from_edges(spark, hub_edges + chain + tail_edges), tuning
    )
    assert values(result, *result.columns) == [
        *[(wallet(n), n - 1, n == 2) for n in range(2, 10)],
        (wallet(10), 60, False),
        (wallet(100), 50, False),
        *[(wallet(n), 90, True) for n in range(101, 200)],
    ]
    assert len(label_counts) == 10 and max(label_counts[1:]) < 10


def test_fund_trace_does_not_propagate_within_same_block(spark, no_broadcast):
    edges = [
        (1, 2, "50000", 5),
        (2, 3, "1", 5),
        (2, 4, "1", 6),
        (9, 4, "50000", 6),
        (4, 1, "1", 7),
    ]
    result = reach.whale_fund_trace(transfers_from_edges(spark, edges))
    expected = [(wallet(1), 7, False), (wallet(2), 5, True), (wallet(4), 6, True)]
    assert values(result, *result.columns) == expected


def test_flow_rank_matches_power_iteration_without_broadcast(spark, no_broadcast):
    rng = random.Random(6)
    edges = [
        (rng.choice([0, rng.randrange(20)]), n % 30, str(n % 4)) for n in range(90)
    ]
    weights = np.zeros((30, 30))
    for sender, receiver, usd in edges:
        weights[sender, receiver] += int(usd) * (sender != receiver)
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(30, 1 / 30)
    for _ in range(4):
        expected = 0.15 / 30 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranks = rank.wallet_flow_rank(transfers_from_edges(spark, edges), iterations=4)
    assert [value for _, value in values(ranks, *ranks.columns)] == pytest.approx(
        expected, 1e-12
    )
