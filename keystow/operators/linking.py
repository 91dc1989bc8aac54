"""Group ids that are transitively linked by shared values, using connected components."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    lit,
    nullif,
    struct,
    xxhash64,
)

from keystow.functions.names import column
from keystow.operators.partitioning import join_skewed
from keystow.workspace import materialize

# Pickle this module by value so executors can run the contraction without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task buffers before running a contraction step.
EDGES_PER_STEP = 500_000


def linked_groups(
    df: DataFrame,
    id_column: str,
    link_column: str,
    edges_per_step: int = EDGES_PER_STEP,
) -> DataFrame:
    """Return each id with its ``group_id`` (the minimum id in its group) and ``group_size``.

    Null and empty values create no links. Each link value is modelled as a node, so a value shared
    by a million ids produces a million edges rather than one edge per pair of ids.
    """
    link = nullif(column(link_column).cast("string"), lit("")).alias("_link")
    id_links = df.filter(column(id_column).isNotNull()).select(column(id_column), link)
    id_links = materialize(id_links.distinct(), "uses")
    id_node = concat(lit("id "), column(id_column).cast("string"))
    edges = id_links.select(
        id_node.alias("a"), concat(lit("link "), "_link").alias("b")
    ).dropna()

    ids = id_links.select(column(id_column)).distinct().withColumn("node", id_node)
    labelled = ids.join(connected_components(edges, edges_per_step), "node", "left")
    members = materialize(
        labelled.select(column(id_column), coalesce("label", "node").alias("_group")),
        "members",
    )
    groups = members.groupBy("_group").agg(
        F.min(column(id_column)).alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skewed(members, groups, ["_group"]).drop("_group")


def connected_components(
    edges: DataFrame, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its component ``label``.

    Nodes are strings or numbers, and each label is a node of its component. ``edges`` is scanned
    several times, so it should be materialized.

    Each iteration ranks the nodes randomly and labels each one with the lowest-ranked node
    reachable within any single task's edges. Nodes with the same label are merged, shrinking the
    graph by a constant factor, so even a long chain converges in a logarithmic number of iterations.
    """
    label_history: list[DataFrame] = []
    while True:
        # Larger partitions contract more of the graph, so aim for edges_per_step edges per task.
        num_partitions = max(1, math.ceil(edges.count() / edges_per_step))
        edges = edges.coalesce(num_partitions)
        # Use each seed for two iterations so a high-degree node can merge all of its neighbours.
        label_history.append(
            materialize(
                _labels(edges, len(label_history) // 2, edges_per_step), "labels"
            )
        )
        if num_partitions == 1:
            break
        edges = materialize(_edges_between(label_history[-1], edges), "edges")

    # Propagate labels from the smallest graph to the largest, joining each iteration's nodes once.
    final_labels = label_history.pop()
    for labels in reversed(label_history):
        joined = join_skewed(
            labels, final_labels.toDF("label", "final"), ["label"], "left"
        )
        final_labels = joined.select("node", coalesce("final", "label").alias("label"))
    return final_labels


def _labels(edges: DataFrame, seed: int, edges_per_step: int) -> DataFrame:
    ranked = edges.select(
        "a", "b", *(xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_labels = ranked.mapInArrow(
        lambda batches: _contract(batches, edges_per_step),
        f"node {node_type}, rank long, label {node_type}",
    )
    return local_labels.groupBy("node").agg(
        F.min(struct("rank", "label"))["label"].alias("label")
    )


def _edges_between(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        relabelled = join_skewed(
            edges.withColumnRenamed(endpoint, "node"), labels, ["node"]
        )
        edges = relabelled.drop("node").withColumnRenamed("label", endpoint)
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _contract(
    batches: Iterator[pa.RecordBatch], edges_per_step: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        for start in range(0, len(batch), edges_per_step):
            buffer.append(batch.slice(start, edges_per_step))
            num_edges += len(buffer[-1])
            if num_edges >= edges_per_step:
                yield _first_reachable(pa.Table.from_batches(buffer))
                buffer, num_edges = [], 0
    if buffer:
        yield _first_reachable(pa.Table.from_batches(buffer))


def _first_reachable(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node reachable through ``edges``."""
    a, b, a_rank, b_rank = (col.chunks for col in edges.columns)
    endpoints = pa.concat_arrays(a + b).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[node_indices] = pa.concat_arrays(a_rank + b_rank).to_numpy()
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    ranks = ranks[rank_order]
    root = least_connected(
        np.argsort(rank_order)[node_indices].reshape(2, -1), len(nodes)
    )
    return pa.record_batch(
        [nodes, ranks[root], nodes.take(root)], ["node", "rank", "label"]
    )


def least_connected(edges: np.ndarray, count: int) -> np.ndarray:
    """Map each node in ``range(count)`` to its component's minimum node. ``edges`` is 2 x N."""
    root = np.arange(count)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root
