"""Find candidate duplicate hashes with Bloom filters, without shuffling the hashes.

Two Bloom filters use the same bit positions. The first hash that maps to a bit sets it in ``once``, and
any later one sets it in ``twice``. A duplicate hash therefore has all its bits set in ``twice``,
regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from crowdtone.llm.batches import Batches, map_batches

DEFAULT_FILTER_BYTES = 64 * 1024 * 1024

# These settings give a false positive rate of about 1%.
_BITS_PER_HASH = 12
_N_PROBES = 3

_SLICE_BYTES = 64 * 1024


class DuplicateBloomFilter:
    """A pair of Bloom filters that track the 64-bit hashes seen at least once and at least twice."""

    def __init__(self, n_bytes: int):
        self.once = np.zeros(n_bytes, np.uint8)
        self.twice = np.zeros(n_bytes, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        positions, counts = np.unique(
            _bit_positions(hashes, len(self.once)), return_counts=True
        )
        byte_indices, masks = _byte_indices_and_masks(positions)
        is_repeated = (counts > 1) | (self.once[byte_indices] & masks != 0)
        np.bitwise_or.at(self.twice, byte_indices[is_repeated], masks[is_repeated])
        np.bitwise_or.at(self.once, byte_indices, masks)

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        self.twice |= twice | (self.once & once)
        self.once |= once


def find_candidate_duplicates(
    df: DataFrame, hash_col: Column, n_rows: int, max_bytes: int = DEFAULT_FILTER_BYTES
) -> DataFrame:
    """Return all rows with a duplicate 64-bit ``hash_col`` value, plus some false positives. Scans ``df`` twice.

    The filter is sized for ``n_rows`` and capped at ``max_bytes`` to limit the broadcast size. A saturated
    filter produces more false positives, but never false negatives.
    """
    n_bytes = max(1, min(max_bytes, n_rows * _BITS_PER_HASH // 8))
    broadcast_filter = df.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(df.select(hash_col), n_bytes)
    )

    def filter_candidates(batches: Batches) -> Batches:
        for batch in batches:
            byte_indices, masks = _byte_indices_and_masks(
                _bit_positions(batch[0].to_numpy(), n_bytes)
            )
            yield batch.remove_column(0).filter(
                (broadcast_filter.value[byte_indices] & masks).all(axis=0)
            )

    return map_batches(df.select(hash_col, "*"), filter_candidates, df.schema.toDDL())


def _build_duplicate_filter(hashes: DataFrame, n_bytes: int) -> np.ndarray:
    """Build one filter pair per core, merge them by slice on the executors, and return the ``twice`` filter."""

    def build_partial_filter(batches: Batches) -> Batches:
        bloom = DuplicateBloomFilter(n_bytes)
        for batch in batches:
            bloom.add(batch[0].to_numpy())
        for start in range(0, n_bytes, _SLICE_BYTES):
            once, twice = (
                bits[start : start + _SLICE_BYTES].tobytes()
                for bits in (bloom.once, bloom.twice)
            )
            yield pa.record_batch({"start": [start], "once": [once], "twice": [twice]})

    def merge_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        start = key[0].as_py()
        bloom = DuplicateBloomFilter(min(_SLICE_BYTES, n_bytes - start))
        for batch in batches:
            for once, twice in zip(batch["once"], batch["twice"]):
                bloom.merge(
                    np.frombuffer(once.as_buffer(), np.uint8),
                    np.frombuffer(twice.as_buffer(), np.uint8),
                )
        yield pa.record_batch({"start": [start], "twice": [bloom.twice.tobytes()]})

    n_cores = hashes.sparkSession.sparkContext.defaultParallelism
    slices = map_batches(
        hashes.coalesce(n_cores),
        build_partial_filter,
        "start long, once binary, twice binary",
    )
    merged = slices.groupBy("start").applyInArrow(
        merge_slices, "start long, twice binary"
    )
    return np.frombuffer(
        b"".join(row.twice for row in sorted(merged.collect())), np.uint8
    )


def _bit_positions(hashes: np.ndarray, n_bytes: int) -> np.ndarray:
    """Compute bit positions by double hashing, with one row per probe."""
    base = hashes.view(np.uint64)
    step = (base >> 32) | (base << 32) | 1
    return (base + np.arange(_N_PROBES, dtype=np.uint64)[:, None] * step) % (
        8 * n_bytes
    )


def _byte_indices_and_masks(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (positions >> 3).astype(np.int64), (1 << (positions & 7)).astype(np.uint8)
