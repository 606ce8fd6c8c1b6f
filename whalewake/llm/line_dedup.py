"""Remove boilerplate lines based on their document frequency within each site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.llm.sites import with_recurring_parts
from whalewake.runtime import unique_column_name

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3


def remove_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    text: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    counter: str = "n_dropped_lines",
) -> DataFrame:
    """Drop lines found on more than ``ratio`` of a host's pages and on at least ``min_pages``.

    All rows are preserved. ``text`` is overwritten and ``counter`` holds the dropped line count.
    For ``host``, pass a column such as ``url_host("url")``; pages with no host form one group.

    Lines are split on ``\\n`` and compared after trimming spaces, tabs and carriage returns.
    Repeats within a page count once, as do duplicate pages. Blank lines are never dropped, and
    retained lines are not modified. Null text stays null; text that contains only boilerplate
    becomes an empty string.

    Only hashes are shuffled for counting. The text is scanned twice and no Python UDFs are used.
    """
    lines = F.split(text, "\n")
    hashes = F.array_compact(F.transform(F.coalesce(lines, F.array()), _line_hash))
    temp_col = unique_column_name(docs, "_boilerplate")
    host = F.col(host) if isinstance(host, str) else host
    annotated_df = with_recurring_parts(docs, host, hashes, temp_col, ratio, min_pages)

    boilerplate_hashes = F.col(temp_col)["parts"]
    clean_lines = F.filter(
        lines, lambda line: ~_is_in_sorted(boilerplate_hashes, _line_hash(line))
    )
    return (
        annotated_df.withColumn(
            temp_col, F.when(F.isnull(temp_col), lines).otherwise(clean_lines)
        )
        .withColumn(counter, F.coalesce(F.size(lines) - F.size(temp_col), F.lit(0)))
        .withColumn(text, F.array_join(temp_col, "\n"))
        .drop(temp_col)
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _is_in_sorted(values: Column, target: Column) -> Column:
    """Binary search a sorted, non-empty array, avoiding an ``array_contains`` scan per line."""

    def advance_search(state: Column, exponent: Column) -> Column:
        probe = state["at"] + F.call_function("shiftleft", F.lit(1), exponent)
        should_advance = F.get(values, probe) <= state["wanted"]
        return F.when(should_advance, state.withField("at", probe)).otherwise(state)

    return F.aggregate(
        F.sequence(F.floor(F.log2(F.size(values))).cast("int"), F.lit(0)),
        F.struct(F.lit(0).alias("at"), target.alias("wanted")),
        advance_search,
        lambda state: F.get(values, state["at"]).eqNullSafe(state["wanted"]),
    )
