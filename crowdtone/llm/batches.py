"""Utilities for processing Arrow batches in bounded-size chunks within Spark tasks."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 * 1024 * 1024

_SHIP_PACKAGE_LOCK = Lock()


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so that the session's Python workers can import it."""
    package_dir = Path(__file__).resolve().parents[1]
    zip_path = Path(
        SparkFiles.getRootDirectory(), "shipped", f"{package_dir.name}-modules.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if zip_path.exists() or not package_dir.is_dir():
            return
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(zip_path))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the workers, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_chunks(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks of about ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(length_fn(batch[column]).to_numpy(), dtype=np.int64)
        for start, stop in pairwise(find_run_offsets(end_offsets // size)):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces empty strings, which must be dropped.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = word_lists.offsets.to_numpy()
    return DictionaryEncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def lookup_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing.

    ``words`` must be distinct. The hash table is built only on ``words``, which should be the smaller side.
    """
    matches = pc.index_in(vocabulary, value_set=words).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(words), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each flattened value within its list, given the list lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))
