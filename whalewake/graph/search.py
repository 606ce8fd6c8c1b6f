"""Minimum-label propagation along directed edges, iterated until convergence."""

import itertools
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.operators.joins import SkewJoiner, ReusableSkewJoiner, join_lookup
from whalewake.runtime import (
    CountedFrame,
    cached,
    materialize,
    materialize_with_metrics,
)

# Path compression would never terminate on a cycle. The search itself has no iteration limit.
_MAX_DOUBLINGS = 20
# Splitting off inactive labels pays off once labels outnumber the frontier by this factor.
_IDLE_FACTOR = 4
_MAX_PARTS_ASIDE = 8

Rule = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PropagationRules:
    """Rules for propagating a label along an edge, whose attributes are in the ``leg`` column.

    ``extend(label, leg)`` returns the candidate label for the edge's target. ``chain(leg, leg)``
    combines the attributes of two consecutive edges. Both return null if the path cannot be
    traversed. ``may_improve(label, leg)`` checks whether an edge could still improve the label
    that its target received in fewer steps.
    """

    extend: Rule
    chain: Rule
    may_improve: Rule


@dataclass(frozen=True)
class SearchTuning:
    """Thresholds for switching search strategy. These affect performance only, never the result.

    Payment graphs are shallow: most wallets are reached within ``wide_steps``, and a search still
    running after another ``narrow_steps`` is following long chains. For up to ``rewritten_labels``
    labels, rewriting them in every step is cheaper than looking them up.
    """

    wide_steps: int = 4
    narrow_steps: int = 16
    rewritten_labels: int = 500_000


DEFAULT_PACING = SearchTuning()


def propagate_min_labels(
    seeds: DataFrame,
    edges: DataFrame,
    rules: PropagationRules,
    tuning: SearchTuning = DEFAULT_PACING,
) -> DataFrame:
    """Propagate the seed labels and return the minimum ``label`` for each reachable wallet.

    In each step, only the frontier (wallets whose label just improved) sends candidate labels.
    After ``wide_steps``, edges that cannot improve a label are pruned and inactive labels are
    split off, so the many later steps process a small working set. After ``narrow_steps``, paths
    are also compressed, so a chain of n wallets takes about log2(n) further steps.

    ``edges`` is read several times, so it should be a table or a checkpoint.
    """
    candidate = rules.extend(F.col("label"), F.col("leg"))
    initial_state = _SearchState.of(seeds.withColumn("changed", F.lit(True)))
    wide_state = initial_state.advance(
        edges, candidate, range(tuning.wide_steps), tuning
    )
    if not wide_state.changed:
        return wide_state.labels.frame

    edges = _prune_edges(edges, wide_state.labels, rules)
    state = _SearchState(wide_state.frontier(), wide_state.changed)
    state = state.advance(edges, candidate, range(tuning.narrow_steps), tuning)
    for _ in range(_MAX_DOUBLINGS):
        if not state.changed:
            break
        edges, num_rerouted = _compress_paths(edges, state.labels.frame, rules)
        if not num_rerouted:
            break
        state = state.advance(edges, candidate, range(1), tuning)
    state = state.advance(edges, candidate, itertools.count(), tuning)
    all_labels = wide_state.labels.frame.unionByName(state.labels.frame)
    return all_labels.groupBy("wallet_address").agg(F.min("label").alias("label"))


@dataclass(frozen=True)
class _SearchState:
    """The best label for each visited wallet, and the number of labels changed by the last step.

    ``aside`` holds inactive labels, which are not rewritten in every step. A step looks up only
    those whose wallet receives a candidate label.
    """

    labels: CountedFrame
    changed: int
    aside: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, labels: DataFrame) -> Self:
        df, size, num_changed = materialize_with_metrics(
            labels, F.count("*"), F.count_if("changed")
        )
        return cls(CountedFrame(df, size), num_changed)

    def frontier(self) -> CountedFrame:
        return CountedFrame(self.labels.frame.filter("changed"), self.changed)

    def advance(
        self,
        edges: DataFrame,
        candidate: Column,
        steps: Iterable[int],
        tuning: SearchTuning,
    ) -> Self:
        """Run the given steps, stopping on convergence, then merge inactive labels back in."""
        state = self
        with ReusableSkewJoiner(edges, "source") as edge_joiner:
            for step_index in steps:
                if not state.changed:
                    break
                rewrite_limit = max(
                    tuning.rewritten_labels, _IDLE_FACTOR * state.changed
                )
                if step_index and state.labels.size > rewrite_limit:
                    state = state.put_aside()
                state = state.step(edge_joiner, candidate)
        return (
            self.of(_merge_labels([state.labels.frame, *state.aside]))
            if state.aside
            else state
        )

    def put_aside(self) -> Self:
        parts = (*self.aside, self.labels.frame.filter("not changed"))
        if len(parts) > _MAX_PARTS_ASIDE:
            parts = (materialize(_merge_labels(parts)),)
        return replace(self, labels=self.frontier(), aside=parts)

    def step(self, edge_joiner: SkewJoiner, candidate: Column) -> Self:
        out_edges = edge_joiner.join(
            self.frontier().renamed("source", "label", "changed"), "inner"
        )
        updates = out_edges.select("target", candidate).toDF("wallet_address", "label")
        updates = updates.filter("label is not null")
        current_labels = self.labels.frame
        if self.aside:
            best = CountedFrame.of(
                updates.groupBy("wallet_address").agg(F.expr("min(label) label"))
            )
            updates = best.frame
            wallets = best.select("wallet_address")
            matched_labels = join_lookup(
                _union(self.aside), wallets, "wallet_address", "left_semi"
            )
            current_labels = current_labels.unionByName(matched_labels)
        next_state = self.of(
            current_labels.selectExpr("wallet_address", "label", "label as held")
            .unionByName(updates, allowMissingColumns=True)
            .groupBy("wallet_address")
            .agg(
                F.expr("min(label) as label"),
                F.expr("not min(label) <=> min(held) as changed"),
            )
        )
        return replace(next_state, aside=self.aside)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), parts)


def _merge_labels(parts: Iterable[DataFrame]) -> DataFrame:
    by_wallet = _union(parts).groupBy("wallet_address")
    return by_wallet.agg(
        F.min("label").alias("label"), F.max("changed").alias("changed")
    )


def _prune_edges(
    edges: DataFrame, labels: CountedFrame, rules: PropagationRules
) -> DataFrame:
    target_label = F.col("label")
    joined = join_lookup(edges, labels.renamed("target", "label", "changed"), "target")
    candidates = joined.filter(
        target_label.isNull() | rules.may_improve(target_label, F.col("leg"))
    )
    return materialize(candidates.select("source", "target", "leg"))


def _compress_paths(
    edges: DataFrame, labels: DataFrame, rules: PropagationRules
) -> tuple[DataFrame, int]:
    """Run one round of pointer jumping; return the updated edges and the number rerouted.

    A pass-through node has a single incoming edge and no label, so everything it propagates
    arrives through that edge. Its outgoing edges can therefore start at its predecessor instead.
    The edge count does not grow, and the distance each edge spans along a chain doubles.
    """
    pass_through = (
        edges.groupBy(F.col("target").alias("wallet_address"))
        .agg(
            F.min(F.struct("source", "leg")).alias("feed"), F.count("*").alias("feeds")
        )
        .filter("feeds = 1")
        .join(labels, "wallet_address", "left_anti")
        .selectExpr("wallet_address as source", "feed")
    )
    in_edge, leg = F.col("feed"), F.col("leg")
    # Cache here: a checkpoint would inherit Spark's size estimate, which each self-join squares.
    with cached(pass_through):
        rerouted = join_lookup(
            edges, CountedFrame(pass_through, pass_through.count()), "source"
        ).select(
            F.coalesce(in_edge["source"], "source").alias("source"),
            "target",
            F.when(in_edge.isNull(), leg)
            .otherwise(rules.chain(in_edge["leg"], leg))
            .alias("leg"),
            in_edge.isNotNull().alias("rerouted"),
        )
        valid_edges = rerouted.filter("leg is not null and source != target")
        return materialize_with_metrics(valid_edges, F.count_if("rerouted"))
