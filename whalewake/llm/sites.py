"""URL parsing and detection of content that recurs across a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.llm.texts import text_or_empty
from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame, materialize_with_metrics, unique_column_name

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column | str) -> Column:
    """Extract the host, between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A to Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    host = F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def with_recurring_parts(
    pages: DataFrame,
    site: Column,
    parts: Column,
    output_col: str,
    threshold: float,
    min_pages: int,
) -> DataFrame:
    """Add a column of the parts found on more than a ``threshold`` fraction of the site's pages.

    ``parts`` is an array with a 64-bit hash of each part of a page. Pages with identical parts are
    counted once, so heavily duplicated text is not mistaken for site boilerplate. A part must also
    appear on at least ``min_pages`` pages. Pages with a null site are grouped as one site.

    The new column is null if nothing recurs. Otherwise it is a struct of the sorted ``parts``, the
    number of ``pages`` containing each, and ``site_pages``. The number of recurring parts is below
    the mean parts per page divided by ``threshold``, so the struct does not grow with site size.
    """
    join_key = unique_column_name(pages, "_site")
    keyed = pages.withColumn(join_key, F.xxhash64(site))
    # Append a null sentinel to every page; its count gives the site's total page count.
    parts_with_sentinel = F.concat(
        F.array_distinct("parts"), F.array(F.lit(None).cast("long"))
    )
    counts, n_sites = materialize_with_metrics(
        keyed.select(F.col(join_key).alias("site"), parts.alias("parts"))
        .groupBy("site", "parts")
        .agg(F.count("*").alias("copies"))
        .select("site", "copies", F.explode(parts_with_sentinel).alias("part"))
        .groupBy("site", "part")
        .agg(F.count("*").alias("pages"), F.sum("copies").alias("copies"))
        .filter(F.col("pages") >= min_pages),
        F.count_if(F.isnull("part")),
    )
    sites = counts.filter("part is null")
    site_sizes = sites.select("site", "copies")
    site_totals = CountedFrame(
        sites.select("site", F.col("pages").alias("site_pages")), n_sites
    )
    recurring = CountedFrame.of(
        join_lookup(
            counts.filter("part is not null"), site_totals, "site", "inner", site_sizes
        )
        .filter(F.col("pages") / F.col("site_pages") > threshold)
        .groupBy("site", "site_pages")
        .agg(F.sort_array(F.collect_list(F.struct("part", "pages"))).alias("found")),
        payload_bytes=16 * F.size("found"),
    )
    summary = F.expr("struct(found.part as parts, found.pages as pages, site_pages)")
    lookup = recurring.select(F.col("site").alias(join_key), summary.alias(output_col))
    return join_lookup(keyed, lookup, join_key).drop(join_key)
