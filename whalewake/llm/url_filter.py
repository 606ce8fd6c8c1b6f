"""Classify URLs using hand-written rules and path templates learned from labelled URLs.

Each host's paths form a tree, which is generalised from the root down:

1. Numbers and ids become ``{n}`` and ``{id}``, and rare segments become ``*``.
2. Siblings whose bad-label rates do not differ significantly are merged, with their subtrees, into
   clusters around representatives with many labels. ``~news`` is the cluster around ``news``.
3. A path from the root is a template. It is rejected if its smoothed bad-label rate is high.

Every step is an aggregation or a lookup over distinct path shapes, so no task holds a host's tree.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewake.llm.sites import url_host, url_path
from whalewake.operators.joins import join_lookup
from whalewake.runtime import (
    CountedFrame,
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    unique_column_name,
)

# A run of hex digits and hyphens, such as a UUID or a digest, with both a digit and a letter.
_ID_PATTERN = (
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])(?=[0-9-]*+[a-f])[0-9a-f-]{12,}+(?![0-9a-z])"
)
_LONG_SEGMENT = r"[^/]{65,}"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
# Siblings are binned by bad-label rate; the most labelled in each bin may become a representative.
_N_BINS = 20


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Settings for learning and classifying path templates.

    A segment needs ``min_urls`` URLs under its parent to stay literal. Siblings are compared if
    each has ``min_labelled`` labels, and stay separate if a two-proportion z-test exceeds
    ``critical_z``. A template's purity is its bad-label rate, smoothed with ``prior_weight``
    pseudocounts at the overall rate. Templates at or above ``reject_purity`` are rejected. Segments
    deeper than ``max_depth`` collapse to ``**``.
    """

    min_urls: int = 3
    min_labelled: int = 5
    critical_z: float = 1.96
    prior_weight: float = 4.0
    reject_purity: float = 0.6
    max_depth: int = 6


def filter_urls(
    df: DataFrame,
    is_bad: Column | str,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to every row.

    ``is_bad`` is the label, or null for unlabelled rows. The verdict, ``allow`` or ``block``, comes
    from the longest matching rule, falling back to the URL's template. Ties between equally long
    rules go to the longer host, then to the blocking rule. A template without labels is allowed.

    A URL that is null or has no ``://`` has an empty host and path. Duplicate rows are all counted.
    """
    host = url_host(url_col)
    path = url_path(url_col)
    join_key = unique_column_name(df, "_shape")
    is_bad = F.col(is_bad) if isinstance(is_bad, str) else is_bad
    shape = _path_shape(path, tree.max_depth)
    urls = df.select(
        host.alias("host"), shape.alias("segments"), is_bad.alias("is_bad")
    )
    templates = _learn_templates(urls, tree).renamed(
        join_key, "template", "purity", "verdict"
    )

    keyed = df.withColumns(
        {join_key: _node_key(host, shape), "host": host, "path": path}
    )
    matched_rule = _match_rule(rules, F.col("host"), F.col("path"))
    return (
        join_lookup(keyed.drop("template", "purity", "verdict"), templates, join_key)
        .withColumn("rule", matched_rule["rule"])
        .withColumn("verdict", F.coalesce(matched_rule["verdict"], "verdict"))
        .drop(join_key)
    )


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return a struct of the best matching rule's name and verdict, or null if none matches."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _path_shape(path: Column, max_depth: int) -> Column:
    """Split a path into segments, with wildcards for ids, numbers and long or deep segments."""
    for pattern, wildcard in (
        (_ID_PATTERN, "{id}"),
        ("[0-9]+", "{n}"),
        (_LONG_SEGMENT, "*"),
    ):
        path = F.regexp_replace(path, pattern, wildcard)
    path = F.regexp_replace(
        path, rf"(?s)\A((?:/++[^/]++){{{max_depth}}})/++.+", "$1/**"
    )
    return F.array_remove(F.split(path, "/"), "")


def _node_key(host: Column | str, segments: Column | str) -> Column:
    return F.unhex(F.md5(F.concat_ws("/", host, segments)))


def _learn_templates(urls: DataFrame, tree: TemplateTree) -> CountedFrame:
    """Build a lookup of template, purity and verdict, keyed by host and path shape."""
    shapes, depth, bad_rate = materialize_with_metrics(
        urls.groupBy("host", "segments")
        .agg(
            F.count("*").alias("urls"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        .withColumn("shape", _node_key("host", "segments")),
        F.max(F.size("segments")),
        F.try_divide(F.sum("bad"), F.sum("labelled")),
    )
    for level in range(depth or 0):
        shapes = materialize_as_table(_generalise_level(shapes, level, tree))

    # Labels often come from complaints and are biased towards bad, so cap the prior at 0.5.
    prior = min(bad_rate or 0.0, 0.5)
    purity = (F.sum("bad") + tree.prior_weight * prior) / (
        F.sum("labelled") + tree.prior_weight
    )
    is_rejected = (purity >= tree.reject_purity) & (F.sum("bad") > 0)
    leaves = shapes.withColumn("leaf", _node_key("host", "segments"))
    verdicts = leaves.groupBy("leaf").agg(
        purity.alias("purity"),
        F.when(is_rejected, "block").otherwise("allow").alias("verdict"),
    )
    template = F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template")
    return CountedFrame.of(
        join_lookup(leaves, CountedFrame.of(verdicts), "leaf").select(
            "shape", template, "purity", "verdict"
        ),
        payload_bytes=F.octet_length("template"),
    )


def _generalise_level(shapes: DataFrame, level: int, tree: TemplateTree) -> DataFrame:
    """Generalise the segments at one level. All levels above it must already be final."""
    prefix = F.slice("segments", 1, level)
    suffix = F.slice("segments", level + 2, tree.max_depth)
    keyed = shapes.withColumns(
        {"parent": _node_key("host", prefix), "segment": F.get("segments", level)}
    )
    totals = [F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS]
    segment_or_wildcard = F.when(
        F.col("urls") >= tree.min_urls, F.col("segment")
    ).otherwise("*")
    branches = materialize(
        keyed.filter("segment is not null")
        .groupBy("parent", "segment")
        .agg(*totals)
        .groupBy("parent", segment_or_wildcard.alias("segment"))
        .agg(*totals)
    )

    is_comparable = F.col("labelled") >= tree.min_labelled
    stats = F.struct("labelled", "bad", "segment")
    similar = F.filter(
        "leaders",
        lambda other: is_comparable
        & ~_differ_significantly(stats, other, tree.critical_z),
    )
    representative = F.get(similar, 0)["segment"]
    # The first representative always forms a cluster; the others only if a sibling joins them.
    should_merge = (representative != F.col("segment")) | (
        representative == F.get("leaders", 0)["segment"]
    )
    branch_names = CountedFrame.of(
        join_lookup(
            branches,
            _select_representatives(branches.filter(is_comparable), tree.critical_z),
            "parent",
        )
        .withColumn("group", F.when(should_merge, F.concat(F.lit("~"), representative)))
        .withColumn(
            "segment", F.explode(F.array_compact(F.array("segment", representative)))
        )
        .groupBy("parent", "segment")
        .agg(F.coalesce(F.max("group"), "segment").alias("name"))
        .select(F.struct("parent", "segment").alias("branch"), "name"),
        payload_bytes=F.octet_length("branch.segment") + F.octet_length("name"),
    )

    # A segment without its own branch falls back to the name of its parent's wildcard branch.
    wildcard = F.when(F.isnotnull("segment"), "*")
    for output_col, segment in (
        ("own_name", F.col("segment")),
        ("wildcard_name", wildcard),
    ):
        keyed = keyed.withColumn("branch", F.struct("parent", segment.alias("segment")))
        keyed = join_lookup(keyed, branch_names.renamed("branch", output_col), "branch")
    renamed = F.array_compact(F.array(F.coalesce("own_name", "wildcard_name")))
    return keyed.withColumn("segments", F.concat(prefix, renamed, suffix)).select(
        shapes.columns
    )


def _select_representatives(branches: DataFrame, critical_z: float) -> CountedFrame:
    """Select cluster representatives for each parent with more than one branch.

    A branch is selected if it differs significantly from every representative with more labels.
    Only one branch per bin is a candidate, so the list is bounded regardless of the sibling count.
    """

    def append_if_distinct(acc: Column, candidate: Column) -> Column:
        is_distinct = F.forall(
            acc, lambda other: _differ_significantly(candidate, other, critical_z)
        )
        return F.when(is_distinct, F.array_append(acc, candidate)).otherwise(acc)

    representatives = F.aggregate(
        "candidates", F.array(F.get("candidates", 0)), append_if_distinct
    )
    return CountedFrame.of(
        branches.groupBy(
            "parent", F.floor(F.try_divide(_N_BINS * F.col("bad"), "labelled"))
        )
        .agg(
            F.max(F.struct("labelled", "bad", "segment")).alias("best"),
            F.count("*").alias("n"),
        )
        .groupBy("parent")
        .agg(
            F.sort_array(F.collect_list("best"), False).alias("candidates"),
            F.sum("n").alias("n"),
        )
        .filter("n > 1")
        .select("parent", representatives.alias("leaders")),
        payload_bytes=F.octet_length(F.to_json("leaders")),
    )


def _differ_significantly(branch: Column, other: Column, critical_z: float) -> Column:
    """Apply a two-proportion z-test, squared to avoid division by zero for two pure branches."""
    n, bad = branch["labelled"], branch["bad"]
    other_n = other["labelled"]
    other_bad = other["bad"]
    pooled = F.try_divide(bad + other_bad, n + other_n)
    diff = F.try_divide(bad, n) - F.try_divide(other_bad, other_n)
    return diff * diff * n * other_n > critical_z**2 * pooled * (1 - pooled) * (
        n + other_n
    )
