"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with the lowest-hash node it is known to be connected to, then
relabels the edges to match. The graph shrinks by a constant factor per iteration, so the number
of iterations is logarithmic rather than linear in path length.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from fieldtally.operators.joins import lookup_join
from fieldtally.sources.scratch import materialize

# Number of edges each task holds in memory, at 32 bytes per edge.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` to each ``node`` in an edge list with bigint columns ``a`` and ``b``.

    Each component is labelled with one of its node IDs. Nodes with only self-loops are omitted.
    """
    label_mappings = []
    remaining_edges = _normalize_edges(edges)
    for seed in count():
        num_partitions = math.ceil(remaining_edges.count() / edges_per_task)
        label_mappings.append(
            _compute_local_labels(remaining_edges, max(num_partitions, 1), seed)
        )
        # If all remaining edges fit in one partition, this iteration has fully resolved their components.
        if num_partitions <= 1:
            break
        remaining_edges = _normalize_edges(
            _relabel_edges(remaining_edges, label_mappings[-1])
        )

    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "later"), ["component"], "left"
        )
        components = materialize(
            joined.select("node", coalesce("later", "component").alias("component")),
            "components",
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct(), "edges")


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    with_a_label = lookup_join(edges, labels.toDF("a", "new_a"), ["a"])
    with_both_labels = lookup_join(
        with_a_label, labels.toDF("b", "new_b"), ["b"], sample_from=edges
    )
    return with_both_labels.select(col("new_a").alias("a"), col("new_b").alias("b"))


def _compute_local_labels(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Compute node labels for one iteration, partitioning edges by both endpoints to avoid skew from hub nodes."""

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        a, b, hash_a, hash_b = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        )
        _, first_index, endpoints = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_index]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})

    def hash_node(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    roots = (
        edges.repartition(num_partitions, "a", "b")
        .select(
            "a", "b", hash_node("a").alias("hash_a"), hash_node("b").alias("hash_b")
        )
        .mapInArrow(find_local_roots, "node bigint, root bigint")
    )
    return materialize(
        roots.groupBy("node").agg(min_by("root", hash_node("root")).alias("component")),
        "names",
    )
