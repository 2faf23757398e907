"""Tiled pairwise comparison within groups, using bounded-size blocks and never emitting the pairs.

A large group is hash-partitioned into blocks, and each pair of blocks forms a tile that any task can process.
A tile emits one row per linked member: its link count in that tile and a root that preserves connectivity.

Members may belong to a *core*, a clique whose members are known to be linked, typically by the triangle
inequality. Links within a core are counted by aggregation and its blocks are never compared with each other,
so a cluster of near-duplicates takes linear rather than quadratic time.

A group may also be large and *sparse*, like a long chain of revisions in which each resembles only its neighbours.
If the caller supplies candidate buckets, a member is then replicated only to tiles that hold one of its candidates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.llm.batches import ship_package
from crowdtone.operators.skew import salted_join
from crowdtone.operators.staging import (
    prepare_lookup,
    prepare_lookup_with_metrics,
    stage_to_parquet,
)

NO_CORE = -1

# A group with more than this many blocks outside its cores is treated as sparse.
_MAX_NON_CORE_BLOCKS = 16

# Returns the adjacency matrix between the rows of two blocks. A self-comparison passes the same object twice.
LinkPredicate = Callable[[pa.Table, pa.Table], np.ndarray]


def link_within_groups(
    members: DataFrame,
    predicate: LinkPredicate,
    block_size: int,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Return partial ``(node, n_links, root)`` rows: counts sum per node, and ``node - root`` edges span each component.

    ``members`` has ``group``, ``core``, ``node``, ``weight`` (how much a link to the node counts), ``size``
    (the space it takes in a block), and any columns ``predicate`` needs. It is scanned several times. Given
    ``buckets`` as ``(bucket, node)``, a comparison in a sparse group is guaranteed only for members sharing a bucket.
    """

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        tile = tile.sort_by("node")
        nodes, weights, cores, blocks = (
            tile[name].to_numpy() for name in ("node", "weight", "core", "block")
        )
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        src = dst = np.empty(0, np.int64)
        if len(left) and len(right):
            rows, columns = np.nonzero(
                predicate(tile, tile)
                if low == high
                else predicate(tile.take(left), tile.take(right))
            )
            src, dst = left[rows], right[columns]
            edge_mask = ((src < dst) | (low != high)) & (
                (cores[src] != cores[dst]) | (cores[src] == NO_CORE)
            )
            src, dst = src[edge_mask], dst[edge_mask]
        n_links = (
            np.bincount(src, weights[dst], len(tile))
            + np.bincount(dst, weights[src], len(tile))
        ).astype(np.int64)
        roots = nodes[label_components(len(tile), src, dst)]
        return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    ship_package(members.sparkSession)
    tiles = replicate_to_tiles(members, block_size, buckets).groupBy(
        "group", "low", "high"
    )
    return tiles.applyInArrow(compare_tile, "node long, n_links long, root long").union(
        _links_within_cores(members)
    )


def replicate_to_tiles(
    members: DataFrame, block_size: int, buckets: DataFrame | None = None
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every tile ``(group, low, high)`` in which it is compared."""
    non_core_part = f"try_element_at(parts, {NO_CORE}L)"
    part = f"coalesce(own_core, {non_core_part})"
    is_sparse = F.expr(
        f"coalesce({non_core_part}.n_blocks, 0) > {_MAX_NON_CORE_BLOCKS}"
    )
    layouts, metrics = prepare_lookup_with_metrics(
        _compute_block_layouts(members, block_size), n_sprawling=F.count_if(is_sparse)
    )
    assigned = (
        members.join(layouts, "group", "left")
        .withColumn(
            "own_core", F.expr(f"try_element_at(parts, nullif(core, {NO_CORE}))")
        )
        .withColumn(
            "block",
            F.expr(
                f"coalesce({part}.first + pmod(xxhash64(node), {part}.n_blocks), 0)"
            ),
        )
    )
    tile_keys = [
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    columns = [*members.columns, "block", *tile_keys]
    if buckets is None or not metrics["n_sprawling"]:
        return _with_all_partner_blocks(assigned).select(columns)
    sparse_members = _with_neighbouring_blocks(assigned.filter(is_sparse), buckets)
    return (
        _with_all_partner_blocks(assigned.filter(~is_sparse))
        .select(columns)
        .union(sparse_members.select(columns))
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` with the smallest node in their connected component, given edges ``src - dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _with_all_partner_blocks(members: DataFrame) -> DataFrame:
    """Explode each member into one row per ``partner`` block in its group, excluding its own core's blocks."""
    return (
        members.withColumn(
            "n_partners",
            F.expr("coalesce(n_blocks, 1) - coalesce(own_core.n_blocks, 0)"),
        )
        .filter("n_partners > 0")
        .withColumn("turn", F.expr("explode(sequence(0, n_partners - 1))"))
        .withColumn(
            "partner",
            F.expr("if(turn >= own_core.first, turn + own_core.n_blocks, turn)"),
        )
    )


def _with_neighbouring_blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Like ``_with_all_partner_blocks``, but only for blocks with a node that shares a bucket with the member."""
    part = F.coalesce("own_core.first", F.lit(NO_CORE)).alias("part")
    memberships = stage_to_parquet(
        members.select("group", "node", "block", part).join(buckets, "node")
    )
    bucket_blocks = memberships.selectExpr(
        "group", "bucket", "part AS other_part", "block AS partner"
    ).distinct()
    candidates = (
        memberships.select("group", "bucket", "part")
        .distinct()
        .join(bucket_blocks, ["group", "bucket"])
    )
    candidates = candidates.filter(f"part = {NO_CORE} OR part <> other_part")
    join_key = F.struct("group", "bucket", "part").alias("seat")
    partners = salted_join(
        memberships.select("node", join_key),
        candidates.select("partner", join_key),
        "seat",
    )
    return members.join(
        partners.select("seat.group", "node", "partner").distinct(), ["group", "node"]
    )


def _compute_block_layouts(members: DataFrame, block_size: int) -> DataFrame:
    """Compute block ranges for multi-block groups: one per core larger than a block, and one for all other members."""
    large_core = (
        F.when(F.col("size") > block_size, F.col("core"))
        .otherwise(NO_CORE)
        .alias("core")
    )
    cumulative_blocks = F.sum("n_blocks").over(
        Window.partitionBy("group").orderBy("core")
    )
    parts = F.map_from_entries(
        F.collect_list(F.struct("core", F.struct("first", "n_blocks")))
    )
    return (
        members.groupBy("group", "core")
        .agg(F.sum("size").alias("size"))
        .groupBy("group", large_core)
        .agg(F.ceil(F.sum("size") / block_size).alias("n_blocks"))
        .withColumn("first", cumulative_blocks - F.col("n_blocks"))
        .groupBy("group")
        .agg(F.sum("n_blocks").alias("n_blocks"), parts.alias("parts"))
        .filter("n_blocks > 1")
    )


def _links_within_cores(members: DataFrame) -> DataFrame:
    core_members = (
        members.filter(F.col("core") != NO_CORE)
        .select("core", "node", "weight")
        .distinct()
    )
    cores = prepare_lookup(
        core_members.groupBy("core").agg(
            F.sum("weight").alias("total"), F.min("node").alias("root")
        )
    )
    return core_members.join(cores, "core").selectExpr(
        "node", "total - weight AS n_links", "root"
    )
