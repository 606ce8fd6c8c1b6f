"""Block range filters and eras, the fixed-size block ranges that partition stored tables."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from whalewake.settings import ERA_BLOCKS

_MAX_BLOCK_NUMBER = 2**63 - 1


def block_era() -> Column:
    """Derive the ``block_era`` partition column from ``block_number``."""
    return F.expr(f"block_number div {ERA_BLOCKS}").alias("block_era")


@dataclass(frozen=True)
class BlockRange:
    """An inclusive range of blocks from ``first`` to ``last``. Both bounds are optional."""

    first: int = 0
    last: int = _MAX_BLOCK_NUMBER

    def contains(self) -> Column:
        """Return a ``block_number`` predicate that Spark pushes down to file scans."""
        return F.col("block_number").between(self.first, self.last)

    def touches_era(self, era: int) -> bool:
        """Check whether the range overlaps the given era partition."""
        return max(self.first, era * ERA_BLOCKS) <= min(
            self.last, (era + 1) * ERA_BLOCKS - 1
        )


ALL_BLOCKS = BlockRange()


def in_block_ranges(ranges: Sequence[BlockRange]) -> Column:
    """Return a pushdown predicate for ``block_number`` in any range; false if there are none."""
    return reduce(
        operator.or_, [block_range.contains() for block_range in ranges], F.lit(False)
    )
