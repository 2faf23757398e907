"""Direct binary file I/O from Spark tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from crowdtone.session import resolve_output_folder
from crowdtone.sources.files import Folder

_BUFFER_BYTES = 256 * 1024


def create_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Create ``output``, which must be empty if it exists. Defaults to a new folder under the shared folder."""
    folder = Folder(spark, resolve_output_folder(spark, output))
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty.")
    folder.create()
    return folder


@contextmanager
def create_file_atomically(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename on success, so a failed task never publishes a partial file."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> io.BufferedReader:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)
