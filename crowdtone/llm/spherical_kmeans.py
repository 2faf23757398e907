"""Spherical k-means, fitted on the executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.llm.batches import Batches, from_matrix, map_batches, to_matrix
from crowdtone.operators.staging import checkpoint

DEFAULT_FIT_ROWS = 2_000_000

# The centroids are broadcast, so their number is capped by this size limit.
_MAX_CENTROID_BYTES = 64 * 1024 * 1024
_FIT_ROWS_PER_CELL = 64
_N_ITERATIONS = 5
_PRODUCTS_PER_BLOCK = 1 << 21


def fit_centroids(
    vectors: DataFrame, max_similarity: float, fit_rows: int = DEFAULT_FIT_ROWS
) -> np.ndarray:
    """Fit unit centroids to a non-empty ``(digest, vector)`` DataFrame, using the most common vector dimension.

    The centroid count grows with the square root of the vector count, balancing assignment cost against
    within-cell comparison cost. Fitting uses a hash-based sample of up to about ``fit_rows`` rows. Pairwise centroid
    cosine similarity stays below ``max_similarity``, so a dense cluster gets one cell instead of an arbitrary split.
    """
    dim_counts = vectors.groupBy(F.size("vector").alias("n_dims")).count()
    n_dims, n_vectors = dim_counts.orderBy(F.desc("count"), "n_dims").first()
    n_cells = max(
        1, min(round(2 * n_vectors**0.5), _MAX_CENTROID_BYTES // (8 * n_dims))
    )
    in_sample = F.pmod(F.xxhash64("digest"), F.lit(n_vectors)) < max(
        min(fit_rows, _FIT_ROWS_PER_CELL * n_cells), 64
    )
    sample = checkpoint(
        vectors.filter((F.size("vector") == n_dims) & in_sample).select(
            "digest", "vector"
        )
    )
    seeds = sample.orderBy("digest").limit(n_cells).toArrow()["vector"]
    centroids = _prune_close_centroids(normalize_rows(to_matrix(seeds)), max_similarity)
    for _ in range(_N_ITERATIONS):
        centroids = _prune_close_centroids(
            _update_centroids(sample, centroids), max_similarity
        )
    return centroids


def find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, n_cells: int
) -> np.ndarray:
    """Return the indices of each row's ``n_cells`` nearest centroids, nearest first."""
    ranks = np.arange(min(n_cells, len(centroids)))
    blocks = np.array_split(
        unit_vectors, 1 + len(unit_vectors) * len(centroids) // _PRODUCTS_PER_BLOCK
    )
    return np.concatenate(
        [
            np.argpartition(-(block @ centroids.T), ranks, axis=1)[:, ranks]
            for block in blocks
        ]
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration, moving each centroid to its vectors' mean direction. Empty cells keep their centroid."""
    broadcast_centroids = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_cell(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            unit_vectors = normalize_rows(to_matrix(batch["vector"]))
            cells, inverse = np.unique(
                find_nearest_cells(unit_vectors, broadcast_centroids.value, 1)[:, 0],
                return_inverse=True,
            )
            sums = np.zeros((len(cells), unit_vectors.shape[1]))
            np.add.at(sums, inverse, unit_vectors)
            yield pa.record_batch({"cell": cells, "total": from_matrix(sums)})

    partial_sums = map_batches(
        sample.select("vector"), sum_by_cell, "cell long, total array<double>"
    )
    totals = (
        partial_sums.select("cell", F.posexplode("total"))
        .groupBy("cell", "pos")
        .sum("col")
        .toArrow()
    )
    cells, dims, values = (column.to_numpy() for column in totals.columns)
    sums = np.zeros_like(centroids)
    sums[cells, dims] = values
    return np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids)


def _prune_close_centroids(centroids: np.ndarray, max_similarity: float) -> np.ndarray:
    """Drop each centroid whose cosine similarity to an earlier retained centroid is at least ``max_similarity``."""
    keep_mask = np.ones(len(centroids), bool)
    block_size = max(1, _PRODUCTS_PER_BLOCK // len(centroids))
    for start in range(0, len(centroids), block_size):
        too_close = (
            centroids[start : start + block_size] @ centroids[: start + block_size].T
            >= max_similarity
        )
        for i, row in enumerate(too_close, start):
            keep_mask[i] = not (row[:i] & keep_mask[:i]).any()
    return centroids[keep_mask]
