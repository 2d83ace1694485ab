"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, pmod

from sirenlake.session import materialize

_MESSAGE_SCHEMA = "home long, id long, peer long, component long"
_PRIME, _FACTOR = 2**31 - 1, 950_706_376


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one ``(id, component)`` row per node of the edges ``(id, peer)``, labeled with the minimum reachable id.

    Nodes are hash-partitioned (the ``home`` column), and each edge is sent to the partitions of both endpoints.
    In each iteration, a task merges its edges and replaces them with edges to the local component's minimum node.
    Only one representative per partition and component connects to that node directly, so a giant component is
    never concentrated in one task. Each iteration takes one shuffle and is checkpointed; the number of iterations
    is logarithmic in the length of the longest path.
    """
    spark = edges_df.sparkSession
    n_homes = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run_iteration(messages_df: DataFrame) -> tuple[DataFrame, bool]:
        unsettled = spark.sparkContext.accumulator(0)
        merge_fn = partial(_merge_edges, n_homes=n_homes, unsettled=unsettled)
        return (
            materialize(messages_df.mapInArrow(merge_fn, _MESSAGE_SCHEMA)),
            unsettled.value == 0,
        )

    # The first pass partitions each edge by its larger endpoint only, so redundant edges are dropped locally.
    max_endpoint_partition = _hash_partition(
        pmod(greatest("id", "peer"), lit(_PRIME)), n_homes
    )
    messages_df, _ = run_iteration(
        edges_df.select(lit(-1).cast("long").alias("home"), "id", "peer").repartition(
            max_endpoint_partition
        )
    )
    converged = False
    while not converged:
        messages_df, converged = run_iteration(
            messages_df.select("home", "id", "peer").repartition("home")
        )
    return messages_df.where(col("component").isNotNull()).select("id", "component")


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable over undirected edges for each of the nodes 0 to ``n_nodes - 1``."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return root


def _hash_partition(residue: Column | np.ndarray, n_homes: int) -> Column | np.ndarray:
    """Hash an id, already reduced modulo ``_PRIME``, to a partition; Spark and NumPy give identical results."""
    return residue * _FACTOR % _PRIME % n_homes


def _merge_edges(
    batches: Iterator[pa.RecordBatch], n_homes: int, unsettled: Accumulator
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    local_partitions, *endpoints = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    ids, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    root = min_reachable_nodes(len(ids), src, dst)
    partition = _hash_partition(ids % _PRIME, n_homes)
    is_local = np.isin(partition, local_partitions)

    # An edge shared by two tasks has converged once both have its smaller endpoint as the component root.
    is_boundary_edge = ~(is_local[src] & is_local[dst])
    unsettled.add(
        int(np.count_nonzero(is_boundary_edge & (np.minimum(src, dst) != root[src])))
    )

    _, representatives, group_ids = np.unique(
        root * n_homes + partition, return_index=True, return_inverse=True
    )
    peer = representatives[group_ids]
    peer[representatives] = root[representatives]
    non_root_reps = representatives[root[representatives] != representatives]
    column_names = ["home", "id", "peer", "component"]
    node_messages = pa.record_batch(
        [partition, ids, ids[peer], pa.array(ids[root], mask=~is_local)], column_names
    )
    yield node_messages.filter(
        is_local | (ids != ids[peer]) | (np.bincount(root)[root] == 1)
    )
    yield pa.record_batch(
        [
            partition[root[non_root_reps]],
            ids[non_root_reps],
            ids[root[non_root_reps]],
            pa.nulls(len(non_root_reps), "int64"),
        ],
        column_names,
    )
