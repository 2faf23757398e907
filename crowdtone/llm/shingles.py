"""Vectorized word shingle hashing, MinHash signatures, and exact Jaccard similarity between shingle sets."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from crowdtone.llm.batches import (
    lengths_to_offsets,
    from_list_array,
    list_parent_indices,
    split_words,
)

_MATMUL_BATCH_COLUMNS = 4096


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles of ``shingle_size`` words, and each text's offsets into them.

    ASCII letters are lowercased. A text with fewer words, including an empty one, is padded to one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    n_padding = np.maximum(0, shingle_size - np.diff(words.bounds))
    word_hashes = np.insert(word_hashes, np.repeat(words.bounds[1:], n_padding), 0)
    offsets = lengths_to_offsets(np.diff(words.bounds) + n_padding - shingle_size + 1)
    starts = np.arange(offsets[-1]) + (shingle_size - 1) * list_parent_indices(offsets)
    window_hashes = sum(
        np.roll(word_hashes, -i) * multiplier
        for i, multiplier in enumerate(_odd_multipliers(shingle_size))
    )
    return window_hashes[starts].view(np.int64), offsets


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one MinHash signature per text, keeping the low byte of each permutation's minimum hash.

    The probability that two signatures match at a position is at least the texts' Jaccard similarity.
    """
    values = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((len(offsets) - 1, n_permutations), np.uint8)
    for i, multiplier in enumerate(_odd_multipliers(n_permutations).astype(np.uint32)):
        signatures[:, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[:-1]
        )
    return signatures


def jaccard_matrix(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise Jaccard similarity between the sets in ``left`` and ``right`` using incidence matrix products."""
    sides = [from_list_array(sets) for sets in (left, right)]
    shared = np.intersect1d(
        *(_sorted_distinct(values) for values, _ in sides), assume_unique=True
    )
    entries = [_incidence_entries(values, offsets, shared) for values, offsets in sides]
    intersection_sizes = np.zeros((len(left), len(right)))
    for first_column in range(0, len(shared), _MATMUL_BATCH_COLUMNS):
        width = min(_MATMUL_BATCH_COLUMNS, len(shared) - first_column)
        matrices = [np.zeros((len(sets), width), np.float32) for sets in (left, right)]
        for matrix, (rows, columns) in zip(matrices, entries):
            start, stop = np.searchsorted(columns, [first_column, first_column + width])
            matrix[rows[start:stop], columns[start:stop] - first_column] = 1
        intersection_sizes += matrices[0] @ matrices[1].T
    return intersection_sizes / (
        np.add.outer(*(np.diff(offsets) for _, offsets in sides)) - intersection_sizes
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    return np.sort(pc.unique(values).to_numpy())


def _incidence_entries(
    values: np.ndarray, offsets: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row (set index) and column (index in ``shared``) of every shared value, sorted by column."""
    columns = pc.index_in(values, value_set=pa.array(shared)).fill_null(-1).to_numpy()
    order = np.argsort(columns)[np.count_nonzero(columns < 0) :]
    return list_parent_indices(offsets)[order], columns[order]


@cache
def _odd_multipliers(n_factors: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(b"factor", seed) | 1 for seed in range(n_factors)], np.uint64
    )
