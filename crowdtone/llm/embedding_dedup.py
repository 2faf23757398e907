"""Deduplicate embeddings by cosine similarity, keeping one vector per cluster of near-duplicates.

Spherical k-means partitions the unit sphere into cells. Each vector is assigned to several of its nearest cells,
so that neighbors across a cell boundary are still compared. Cosine similarities are computed blockwise per cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.llm.batches import Batches, from_matrix, map_batches, to_matrix
from crowdtone.llm.copies import collapse_exact_duplicates, assign_duplicate_clusters
from crowdtone.llm.spherical_kmeans import (
    DEFAULT_FIT_ROWS,
    fit_centroids,
    find_nearest_cells,
    normalize_rows,
)
from crowdtone.llm.tiles import NO_CORE, link_within_groups
from crowdtone.operators.staging import stage_to_parquet

_ROUNDING_MARGIN = 1e-9


def dedup_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    n_probes: int = 5,
    fit_rows: int = DEFAULT_FIT_ROWS,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every ``(vec_id, embedding)`` row.

    Rows are linked if they share one of their ``n_probes`` nearest cells and their double-precision cosine
    similarity is at least ``threshold``. ``component_id`` is the minimum id in the connected component, and the
    row with that id is ``kept``. Centroids are fitted on up to roughly ``fit_rows`` vectors, but every vector
    is assigned and compared.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never linked. Vectors
    of different dimensions are not linked to each other. Duplicate rows are linked to each other and get the same
    result. A row with a null id is kept only if all ids in its component are null.
    """

    def match_pairs(left: pa.Table, right: pa.Table) -> np.ndarray:
        is_similar = (
            normalize_rows(to_matrix(left["vector"]))
            @ normalize_rows(to_matrix(right["vector"])).T
            >= threshold
        )
        return is_similar & ~_shares_earlier_cell(left, right, is_similar)

    is_valid = F.expr(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    digest = F.unhex(F.substring(F.sha2(F.col("vector").cast("string"), 256), 1, 32))
    df = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    df = df.withColumn("digest", F.when(is_valid, digest))
    nodes, n_nodes = collapse_exact_duplicates(df.filter(is_valid), "vector")
    result = df.filter(~is_valid.eqNullSafe(True)).selectExpr(
        "id", "0L AS n_links", "id AS class_id"
    )
    if n_nodes:
        members = _assign_cells(
            nodes, fit_centroids(nodes, threshold, fit_rows), threshold, n_probes
        )
        clusters = assign_duplicate_clusters(
            df.filter(is_valid),
            nodes,
            link_within_groups(members, match_pairs, block_rows),
        )
        result = result.union(clusters.select(*result.columns))
    return result.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def _assign_cells(
    nodes: DataFrame, centroids: np.ndarray, threshold: float, n_probes: int
) -> DataFrame:
    """Assign vectors to their nearest cells, returning one row per vector and cell.

    Vectors within half the threshold angle of their nearest centroid form that cell's core.
    """
    n_cells, n_dims = centroids.shape
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)
    core_threshold = ((1 + threshold) / 2) ** 0.5 + _ROUNDING_MARGIN

    def assign_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            unit_vectors = normalize_rows(to_matrix(batch["resized"]))
            lengths = batch["length"].to_numpy()
            cells = find_nearest_cells(
                unit_vectors, broadcast_centroids.value, n_probes
            )
            is_core = (lengths == n_dims) & (
                (unit_vectors * broadcast_centroids.value[cells[:, 0]]).sum(axis=1)
                > core_threshold
            )
            cores = pa.array(np.where(is_core, cells[:, 0], NO_CORE))
            # Offset the cell ids so that vectors of different dimensions never share a cell.
            groups = from_matrix(cells + n_cells * lengths[:, None])
            yield batch.select(["node", "weight", "vector"]).append_column(
                "core", cores
            ).append_column("cells", groups)

    resize_expr = f"slice(concat(vector, array_repeat(0D, {n_dims} - size(vector))), 1, {n_dims}) AS resized"
    resized = nodes.selectExpr(
        "node", "weight", "vector", "bigint(size(vector)) AS length", resize_expr
    )
    assigned = map_batches(
        resized,
        assign_batches,
        "node long, weight long, vector array<double>, core long, cells array<long>",
    )
    return stage_to_parquet(assigned).withColumns(
        {"size": F.lit(1), "group": F.explode("cells")}
    )


def _shares_earlier_cell(
    left: pa.Table, right: pa.Table, is_similar: np.ndarray
) -> np.ndarray:
    """Flag similar pairs that also share a lower-numbered cell, where they are counted instead."""
    left_cells = to_matrix(left["cells"])
    right_cells = to_matrix(right["cells"])
    current_cell = left["group"][0].as_py()
    shares_cell = np.zeros_like(is_similar)
    for row in np.flatnonzero(is_similar.sum(axis=1) > (left is right)):
        earlier_cells = left_cells[row][left_cells[row] < current_cell]
        shares_cell[row] = (right_cells[:, :, None] == earlier_cells).any(axis=(1, 2))
    return shares_cell
