"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from whalewake.runtime import local_frame

_SYLLABLES = "ka lo mi ren tu shé vo na pel dri ox um".split()


def frame(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    return local_frame(
        spark, [dict(zip(struct.names, row, strict=True)) for row in rows], struct
    )


def random_words(draw: random.Random, count: int) -> list[str]:
    return [
        "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 3))) for _ in range(count)
    ]


def prose(draw: random.Random, count: int) -> str:
    """Generate random sentences with ``count`` words in total."""
    words = random_words(draw, count)
    sentences = (words[start : start + 9] for start in range(0, count, 9))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def apply_random_edits(draw: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    words = text.split()
    for _ in range(n_edits):
        index = draw.randrange(len(words))
        words[index : index + draw.randint(0, 1)] = random_words(
            draw, draw.randint(0, 1)
        )
    return " ".join(words)
