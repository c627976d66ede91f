"""Distributed connected components for graphs of any size.

Every iteration is checkpointed to shared storage, so losing an executor only affects the current iteration.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from tengen.operators.joins import Lookup
from tengen.session import register_pickle_by_value
from tengen.sources.scratch import MaterializedTable, release, save

register_pickle_by_value(__name__)

# Number of Arrow batches a task merges at a time, which bounds its memory to about two million edges.
_BATCHES_PER_MERGE = 200
# The graph shrinks with every iteration. Tasks with fewer edges than this would only produce more leader conflicts.
_MIN_LINKS_PER_TASK = 100_000


def _compute_component_labels(
    first: np.ndarray, second: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its component, given the edges ``(first, second)``."""
    parent = np.arange(n_nodes)
    while len(first):
        np.minimum.at(parent, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[first] != parent[second]
        first = parent[first[is_unmerged]]
        second = parent[second[is_unmerged]]
    return parent


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the connected node with the lowest priority value, within each chunk of a task's edges."""
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        endpoints = pa.concat_arrays(
            [links[side] for side in "ab" for links in chunk]
        ).dictionary_encode()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[endpoints.indices] = np.concatenate(
            [links[f"priority_{side}"] for side in "ab" for links in chunk]
        )
        order = np.argsort(priority)
        nodes = endpoints.dictionary.take(order)
        node_indices = np.argsort(order)[endpoints.indices]
        leaders = _compute_component_labels(*np.split(node_indices, 2), len(nodes))
        yield pa.record_batch({"node": nodes, "leader": nodes.take(leaders)})


def _merge_pass(
    links: DataFrame, seed: int, max_tasks: int | None = None
) -> MaterializedTable:
    """Materialize ``(node, leader, rivals)``: each node's chosen leader and any conflicting candidates."""
    priorities = {f"priority_{side}": xxhash64(side, lit(seed)) for side in "ab"}
    node_type = links.schema["a"].dataType.simpleString()
    rebalanced = (
        links.withColumns(priorities)
        .withColumn("follower", greatest(*priorities))
        .hint("rebalance", "follower")
    )
    # Sort for determinism: a retried task must merge the same edges together as its first attempt.
    candidates = (
        (rebalanced.coalesce(max_tasks) if max_tasks else rebalanced)
        .sortWithinPartitions("follower", *priorities)
        .mapInArrow(_find_local_leaders, f"node {node_type}, leader {node_type}")
    )
    # A node gets at most one candidate leader per merge in each task, regardless of its degree.
    leaders = candidates.groupBy("node").agg(collect_set("leader").alias("leaders"))
    ranked = transform(
        "leaders",
        lambda leader: struct(xxhash64(leader, lit(seed)), leader.alias("name")),
    )
    assignments = leaders.withColumn("leader", array_min(ranked)["name"])
    conflicts = array_remove("leaders", col("leader")).alias("rivals")
    return save(
        assignments.select("node", "leader", conflicts),
        "leaders",
        n_rivals=F.sum(size("rivals")),
    )


def connected_components(links: DataFrame) -> MaterializedTable:
    """Compute ``(node, leader)`` rows from a two-column edge list. Each leader identifies exactly one component.

    Each task merges the nodes connected by its local edges. Conflicting leaders then become the edges of a smaller
    graph for the next iteration. Leaders are chosen by a reseeded hash each time, so every iteration is expected to
    eliminate a constant fraction of the nodes, and even a long chain takes O(log n) iterations (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Rebalancing splits the edges of high-degree nodes
    across tasks.
    """
    iterations = [_merge_pass(links.toDF("a", "b"), seed=0)]
    while n_conflicts := iterations[-1].measured["n_rivals"]:
        conflicts = (
            iterations[-1]
            .rows.select(col("leader").alias("a"), explode("rivals").alias("b"))
            .distinct()
        )
        iterations.append(
            _merge_pass(
                conflicts,
                seed=len(iterations),
                max_tasks=1 + n_conflicts // _MIN_LINKS_PER_TASK,
            )
        )

    resolved = iterations.pop()
    for previous in reversed(iterations):
        joined = Lookup(previous.rows, "leader").fetch(
            previous.rows, "leader", resolved, "node", last="leader"
        )
        superseded = previous, resolved
        resolved = save(
            joined.select("node", coalesce("last", "leader").alias("leader")),
            "components",
        )
        release(*superseded)
    return replace(resolved, rows=resolved.rows.select("node", "leader"))
