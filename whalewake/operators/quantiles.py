"""Exact quantiles of groups too large for one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.functions.estimates import approx_quantiles
from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame, materialize_with_metrics

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
MAX_VALUES = 100_000

# Each pass splits a bracket into this many equal-frequency bins, and keeps the quantile's bin and
# its two neighbors. A bin spans more than ten standard errors of the sketch, so the quantile
# almost always stays in the bracket, and just over 3/300 of the values remain.
_NUM_BINS = 300
_SKETCH_SIZE = 4_000
# Below this bracket size, bins are too small to absorb rank rounding errors.
_MIN_VALUES = 10 * _NUM_BINS


def exact_quantiles(
    source: CountedFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
    max_values: int = MAX_VALUES,
) -> DataFrame:
    """Compute named, linearly interpolated quantiles and any extra aggregates per group.

    Spark's exact ``percentile`` keeps all distinct values of a group in one buffer, so its input is
    limited to ``max_values`` of them per quantile. For larger groups, sketch passes first narrow a
    bracket around each quantile, about 100-fold per pass, and values outside the brackets are
    clamped to an edge. This preserves ranks within each bracket, so results stay exact. Each pass
    also uses exact counts to verify that each bracket contains its quantile, and widens any that
    does not. Only partial aggregates are shuffled, and nothing is sorted.
    """
    probabilities = list(quantiles.values())
    value = F.col(value_col).cast("double")
    df = source.frame
    clamped_value = value
    limit = max(max_values, _MIN_VALUES)
    brackets = [(F.lit(-math.inf), F.lit(math.inf))] * len(probabilities)
    needs_refinement = source.size > limit and _any_group_exceeds(
        source.frame, keys, limit
    )
    while needs_refinement:
        refinements = [
            _bracket_refinement_aggregates(value, p, *bounds)
            for p, bounds in zip(probabilities, brackets, strict=True)
        ]
        edges, n_groups, max_width = materialize_with_metrics(
            df.groupBy(*keys).agg(
                F.concat(*[bounds for bounds, _ in refinements]).alias("_edges"),
                F.array_max(F.array([width for _, width in refinements])).alias(
                    "_width"
                ),
            ),
            F.count("*"),
            F.max("_width"),
        )
        if needs_refinement := max_width > limit:
            df = _with_bracket_edges(source.frame, CountedFrame(edges, n_groups), keys)
            edge_columns = [
                F.col("_edges")[index] for index in range(2 * len(refinements))
            ]
            brackets = list(zip(edge_columns[::2], edge_columns[1::2], strict=True))
            clamped_value = _clamp_to_brackets(value, brackets)
    percentiles = F.percentile(clamped_value, probabilities)
    quantile_columns = [
        percentiles[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return df.groupBy(*keys).agg(*quantile_columns, *aggregates)


def _any_group_exceeds(df: DataFrame, keys: Sequence[str], limit: int) -> bool:
    return (
        not keys
        or not df.groupBy(*keys).count().filter(F.col("count") > limit).isEmpty()
    )


def _bracket_refinement_aggregates(
    value: Column, probability: float, low: Column, high: Column
) -> tuple[Column, Column]:
    """Return aggregates for the next bracket's edges and the current bracket's value count.

    If the quantile is outside the bracket, the count is infinite and that side becomes unbounded.
    """
    target_rank = probability * (F.count(value) - 1)
    is_below = F.count_if(value < low) > F.greatest(F.floor(target_rank), F.lit(0))
    is_above = (F.count_if(value <= high) <= F.ceil(target_rank)) & (
        F.first(high) < math.inf
    )

    bracket_value = F.when((value > low) & (value < high), value)
    bracket_rank = target_rank - F.count_if(value <= low)
    relative_rank = F.least(
        F.greatest(F.try_divide(bracket_rank, F.count(bracket_value)), F.lit(0.0)),
        F.lit(1.0),
    )
    bin_index = F.when(
        F.count(bracket_value) > _MIN_VALUES, (relative_rank * _NUM_BINS).cast("int")
    )
    bin_edges = approx_quantiles(
        bracket_value, [i / _NUM_BINS for i in range(_NUM_BINS + 1)], _SKETCH_SIZE
    )
    edges = F.array(
        F.coalesce(
            F.when(is_below, -math.inf), F.get(bin_edges, bin_index - 1), F.first(low)
        ),
        F.coalesce(
            F.when(is_above, math.inf), F.get(bin_edges, bin_index + 2), F.first(high)
        ),
    )
    return edges, F.when(is_below | is_above, math.inf).otherwise(
        F.count(bracket_value)
    )


def _with_bracket_edges(
    df: DataFrame, edges: CountedFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each group's ``_edges`` to its rows."""
    if not keys:
        return df.withColumn(
            "_edges", F.lit(edges.frame.first()[0]).cast("array<double>")
        )
    group_key = F.struct(*keys).alias("_group")
    return join_lookup(
        df.select("*", group_key), edges.select(group_key, "_edges"), "_group"
    )


def _clamp_to_brackets(
    value: Column, brackets: Sequence[tuple[Column, Column]]
) -> Column:
    """Clamp ``value`` monotonically to a bracket edge, leaving it unchanged within any bracket."""
    candidates = [F.when(value >= low, F.least(value, high)) for low, high in brackets]
    return F.when(value.isNotNull(), F.greatest(F.array_min("_edges"), *candidates))
