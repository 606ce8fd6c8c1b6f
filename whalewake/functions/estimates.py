"""Approximate quantiles that are cheap to merge across any number of tasks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_SIZE = 10_000


def approx_quantiles(
    col: Column, probabilities: Sequence[float], size: int = SKETCH_SIZE
) -> Column:
    """Aggregate a column into an array of approximate quantiles, or null if it has no values.

    Each estimate is one of the input values. Its normalised rank error is below ``3 / size`` with
    99% confidence, and it is exact for up to ``size`` values. The underlying KLL sketch keeps its
    size when merged, whereas the merge time of ``percentile_approx`` is quadratic in the number
    of tasks.
    """
    return F.when(
        F.count(col) > 0, sketch_quantiles(quantile_sketch(col, size), probabilities)
    )


def quantile_sketch(col: Column, size: int = SKETCH_SIZE) -> Column:
    """Aggregate a column into the mergeable KLL sketch used by :func:`approx_quantiles`."""
    return F.kll_sketch_agg_double(col.cast("double"), size)


def sketch_quantiles(sketch: Column, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles from a non-empty sketch."""
    ranks = F.expr(f"array({', '.join(f'{float(rank)}D' for rank in probabilities)})")
    return F.kll_sketch_get_quantile_double(sketch, ranks)
