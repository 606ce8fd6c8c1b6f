"""Connected components of an undirected graph, using randomised contraction.

At each level, every task runs union-find on its local edges and identifies each local component
by a root node. A node assigned to several roots connects them, and those edges form the next,
smaller graph. Roots are chosen by a hash priority that changes at every level, so even a long
chain shrinks geometrically. The number of levels is therefore not proportional to the chain's
length, as it would be with neighbour-to-neighbour label propagation.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whalewake.operators.joins import join_lookup
from whalewake.runtime import CountedFrame, materialize_with_metrics

LINKS_PER_CHUNK = 1_000_000


def connected_components(
    links: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` with a ``label``, the representative node of its component.

    ``links`` has non-null ``source`` and ``target`` columns of the same type. A task holds at most
    ``links_per_chunk`` edges in memory at once, regardless of partition size.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_local_roots, _rechunk_batches(batches, links_per_chunk))

    node_type = links.schema["source"].dataType.simpleString()
    # A node has one row per chunk it appears in, regardless of its degree.
    priority_window = Window.partitionBy("node").orderBy("root_draw", "root")
    levels = []
    for level in itertools.count():
        priorities = [
            F.xxhash64(c, F.lit(level)).alias(f"{c}_draw") for c in ("source", "target")
        ]
        roots, num_unmerged = materialize_with_metrics(
            links.select("source", "target", *priorities)
            .mapInArrow(
                contract_partition,
                f"node {node_type}, root {node_type}, root_draw long",
            )
            .select(
                "node",
                "root",
                F.first("root").over(priority_window).alias("label"),
                F.row_number().over(priority_window).alias("turn"),
            ),
            F.count_if(F.col("root") != F.col("label")),
        )
        levels.append(roots.filter("turn = 1").select("node", "label"))
        if not num_unmerged:
            break
        # Coalesce into fuller chunks so that each one contracts more edges.
        links = roots.filter("root != label").select("root", "label").distinct()
        links = links.toDF("source", "target").coalesce(
            math.ceil(num_unmerged / links_per_chunk)
        )

    labels = levels.pop()
    for level_labels in reversed(levels):
        label_lookup = CountedFrame.of(labels.toDF("label", "final_label"))
        labels = join_lookup(level_labels, label_lookup, "label").select(
            "node", F.coalesce("final_label", "label").alias("label")
        )
    return labels


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of ``chunk_size`` rows; the last may be shorter."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _find_local_roots(links: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to its root: the reachable node with the smallest priority value."""

    def concat_endpoints(suffix: str) -> pa.Array:
        return pa.concat_arrays(
            links[f"source{suffix}"].chunks + links[f"target{suffix}"].chunks
        )

    endpoints = concat_endpoints("").dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = concat_endpoints("_draw").to_numpy()
    priority_order = np.argsort(priorities)
    nodes = endpoints.dictionary.take(priority_order)
    source, target = np.argsort(priority_order)[codes].reshape(2, -1)

    root = np.arange(len(nodes))
    while len(source):
        np.minimum.at(root, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[source] != root[target]
        source = root[source[roots_differ]]
        target = root[target[roots_differ]]
    columns = [nodes, nodes.take(root), priorities[priority_order][root]]
    return pa.record_batch(columns, names=["node", "root", "root_draw"])
