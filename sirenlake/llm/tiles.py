"""Pairwise comparison within arbitrarily large groups, processed as tiles (pairs of bounded-size blocks)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sirenlake.llm.components import min_reachable_nodes
from sirenlake.llm.skew import join_salted, salt_count
from sirenlake.session import materialize

BLOCK_ROWS = 256
BLOCK_BYTES = 2**20

Matcher = Callable[[pa.Array], np.ndarray]


def map_tiles(
    members: DataFrame,
    n_partners: Column,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Pair each ``block`` with the first ``n_partners`` blocks of its ``group`` and apply ``func`` to each tile.

    ``func`` receives the members of one tile, with the two block indices in the ``low`` and ``high`` columns.
    """
    paired = members.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    tiled = paired.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return (
        tiled.drop("partner")
        .groupBy("group", "low", "high")
        .applyInArrow(lambda tile: func(tile), schema)
    )


def build_spanning_edges(
    members: DataFrame, matcher: Matcher, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges ``(id, peer)`` with the same connected components as all matching pairs within the groups.

    ``members`` must have ``group``, ``id`` and a binary ``payload``. ``matcher`` maps a small batch of payloads
    to a square pairwise match matrix. A group that fits in one block is resolved in a single pass. In larger
    groups, each block is first compared with block 0 only, and members connected to block 0's largest cluster
    form the core. Core members are already connected and are not compared with each other again, so a large
    cluster of near-duplicates takes linear time. Only the remaining outliers are compared with every member.
    """
    members = materialize(members.select("group", "id", "payload")).withColumn(
        "in_core", lit(False)
    )
    block = col("block")
    n_blocks = col("n_blocks")
    n_outlier_blocks = col("n_stray_blocks")
    first_pass = map_tiles(
        _assign_blocks(members, block_rows),
        when(block == 0, n_blocks).otherwise(1),
        lambda tile: _find_core_members(tile, matcher),
        "group long, id long, peer long, in_core boolean, payload binary",
    )
    first_pass = materialize(first_pass)
    edges = first_pass.where(col("id") != col("peer")).select("id", "peer")
    unresolved = first_pass.where(col("payload").isNotNull())
    if unresolved.where(~col("in_core")).isEmpty():
        return edges
    outlier_edges = map_tiles(
        _assign_blocks(unresolved, block_rows).where(n_outlier_blocks > 0),
        when(block < n_outlier_blocks, n_blocks).otherwise(n_outlier_blocks),
        lambda tile: _link_outliers(tile, matcher),
        "id long, peer long",
    )
    return edges.union(materialize(outlier_edges))


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Hash each group's outliers into the first ``n_stray_blocks`` of its ``n_blocks``, and its core into the rest."""
    row_bytes = greatest(octet_length("payload"), lit(BLOCK_BYTES // block_rows))
    in_core = col("in_core")
    n_outlier_blocks = col("n_stray_blocks")
    n_core_blocks = col("n_core_blocks")
    sizes = members.groupBy("group").agg(
        count("*").alias("n_members"),
        ceil(F.sum(when(in_core, 0).otherwise(row_bytes)) / BLOCK_BYTES).alias(
            "n_stray_blocks"
        ),
        ceil(F.sum(when(in_core, row_bytes).otherwise(0)) / BLOCK_BYTES).alias(
            "n_core_blocks"
        ),
    )
    sizes = materialize(sizes)
    row_hash = xxhash64("group", "id")
    block = when(in_core, n_outlier_blocks + pmod(row_hash, n_core_blocks)).otherwise(
        pmod(row_hash, n_outlier_blocks)
    )
    joined = join_salted(
        members, sizes, "group", salt_count(sizes, "group", "n_members"), ["id"]
    )
    return joined.withColumns(
        {"block": block, "n_blocks": n_outlier_blocks + n_core_blocks}
    )


def _find_core_members(tile: pa.Table, matcher: Matcher) -> pa.Table:
    """Set ``peer`` and ``in_core`` for the tile's higher block, keeping payloads only for multi-block groups."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    block = tile["block"].to_numpy()
    adjacency = matcher(tile["payload"].combine_chunks())
    root = min_reachable_nodes(len(ids), *np.nonzero(adjacency))
    peer = ids[root]
    in_core = np.zeros(len(ids), bool)
    is_multi_block = tile["n_blocks"][0].as_py() > 1
    if is_multi_block and len(anchors := np.flatnonzero(block == 0)):
        # Choose the core's root using only edges within block 0, so that all tiles in the group agree on it.
        anchor_root = min_reachable_nodes(
            len(anchors), *np.nonzero(adjacency[np.ix_(anchors, anchors)])
        )
        core_root = anchors[np.bincount(anchor_root).argmax()]
        in_core = root == root[core_root]
        peer[in_core] = ids[core_root]
    payload = (
        tile["payload"] if is_multi_block else pa.nulls(len(ids), tile["payload"].type)
    )
    result = pa.table(
        {
            "group": tile["group"],
            "id": ids,
            "peer": peer,
            "in_core": in_core,
            "payload": payload,
        }
    )
    return result.filter(block == tile["high"][0].as_py())


def _link_outliers(tile: pa.Table, matcher: Matcher) -> pa.Table:
    peer = tile["peer"].to_numpy()
    root = min_reachable_nodes(
        len(peer), *np.nonzero(matcher(tile["payload"].combine_chunks()))
    )
    edges = np.unique(np.stack([peer, peer[root]])[:, peer != peer[root]], axis=1)
    return pa.table({"id": edges[0], "peer": edges[1]})
