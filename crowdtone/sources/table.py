"""Output tables stored as plain Spark directories that contain only their current rows.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode duplicates rows
when a job is retried. Every write is therefore staged in a hidden directory next to the table::

    rated_posts/part-*.parquet      table data, readable by any reader
    _rated_posts/ready/             a fully staged write, waiting to be committed by renames
    _rated_posts/replaced-N/        files from earlier runs that version N replaced

A failed write leaves the table unchanged. An interrupted commit is completed by the next writer.
Like a streaming checkpoint, a table requires atomic renames and supports one writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Container, Sequence
from dataclasses import asdict, dataclass
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtone.functions.clock import DAY, period_number
from crowdtone.sources.files import Folder

DAY_COLUMN = "epoch_day"
FILE_COLUMN = "stored_in"

_METADATA_FILE = "_table.json"
_FOLD_AT_FILES = 16
# Must be well below the size of a rebalanced file, or the same rows would be compacted repeatedly.
_SMALL_FILE_BYTES = 4 * 1024 * 1024
_READER_PATIENCE_SECONDS = 30


class IncompleteWriteError(RuntimeError):
    """Raised when a table's last write was interrupted during its commit."""


@dataclass(frozen=True)
class TableMetadata:
    """Metadata stored alongside a table's data files.

    ``epoch`` is the last micro-batch or load applied. The path lists describe the last write: ``added`` holds all
    new paths, ``written`` those containing the caller's rows, and ``retired`` those removed (None means all).
    """

    schema: dict | None = None
    file_format: str = "parquet"
    version: int = -1
    epoch: int = -1
    added: Sequence[str] = ()
    written: Sequence[str] = ()
    retired: Sequence[str] | None = None


def is_table(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).exists(_METADATA_FILE) or _get_staging_folder(
        spark, path
    ).exists("ready")


def read_table(
    spark: SparkSession, path: str, days: Container[int] | None = None
) -> DataFrame:
    """Read a table, optionally pruned to the given ``days`` since 1970, even while a job is writing to it.

    Unlike ``spark.read``, this preserves the schema of an empty table and never lists a partially committed write.
    """
    folder = Folder(spark, path)
    staging_folder = _get_staging_folder(spark, path)
    deadline = time.monotonic() + _READER_PATIENCE_SECONDS
    while time.monotonic() < deadline:
        if not staging_folder.exists("ready"):
            metadata = _read_metadata(folder)
            scan_paths = (
                [""]
                if days is None
                else [
                    name
                    for name in _list_data_entries(folder)
                    if _parse_partition_day(name) in days
                ]
            )
            df = _scan(spark, folder, scan_paths, metadata) if metadata.schema else None
            if (
                not staging_folder.exists("ready")
                and _read_metadata(folder).version == metadata.version
            ):
                if df is None:
                    raise FileNotFoundError(
                        f"No table has been written to {folder.path}"
                    )
                return df
        time.sleep(0.05)
    raise IncompleteWriteError(
        f"Run the job that writes {folder.path} again, to complete its last write."
    )


class Table:
    """Write handle for a stored table. Read-only consumers should use ``read_table`` or ``spark.read``.

    ``key`` lists the columns that ``upsert`` matches on. If ``clock``, a timestamp column, is set, the table is
    partitioned by day and reads can be pruned to specific days. ``partition_by`` adds further partition columns.

    Once a partition has many small files, the next write to it compacts them, so the file count doesn't
    grow with the number of writes. ``folds=False`` disables compaction, keeping appended files for slow readers.

    A write with an ``epoch`` is skipped if that epoch is already committed, which makes the steps of a
    micro-batch idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: Sequence[str] = (),
        clock: Column | str | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        folds: bool = True,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._hidden = _get_staging_folder(spark, path)
        self.key = list(key)
        self.clock = clock
        self.partition_by = [DAY_COLUMN] * (clock is not None) + list(partition_by)
        self.file_format = file_format
        self.folds = folds
        self._own_paths: set[str] = set()
        self._own_version: int | None = None
        self._move_in()

    def exists(self) -> bool:
        return self.folder.exists(_METADATA_FILE)

    def note(self) -> TableMetadata:
        """Return the metadata of the last write, or the defaults if nothing has been written yet."""
        return _read_metadata(self.folder)

    def has_epoch(self, epoch: int) -> bool:
        """Return whether the given micro-batch or load has been committed."""
        return self.note().epoch >= epoch

    def read(self, days: Container[int] | None = None) -> DataFrame:
        return read_table(self.spark, self.folder.path, days)

    def read_with_files(self) -> DataFrame:
        """Read all rows, adding each row's relative file path as ``stored_in``."""
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 1
        )
        return self.read().withColumn(FILE_COLUMN, relative_path)

    def last_written(self) -> DataFrame:
        """Return the rows passed to the last write."""
        metadata = self.note()
        return _scan(self.spark, self.folder, metadata.written, metadata)

    def replace(self, rows: DataFrame, epoch: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, epoch, whole=True)

    def append(self, rows: DataFrame, epoch: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, epoch)

    def upsert(
        self,
        rows: DataFrame,
        epoch: int | None = None,
        removed: DataFrame | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        files: Sequence[str] | None = None,
    ) -> None:
        """Delete existing rows whose key is in ``rows`` or ``removed``, and insert ``rows``.

        Only files containing a matching key are rewritten. A caller that already has the full list from
        ``read_with_files`` can pass it as ``files`` to skip the lookup. ``verify`` receives the staged rows
        and can raise to abort the write.
        """
        if not self.key:
            raise ValueError(f"{self.folder.path} was opened without a key")

        def get_delete_keys(staged_df: DataFrame) -> DataFrame:
            if verify:
                verify(staged_df)
            keys = staged_df.select(*self.key)
            return (
                keys if removed is None else keys.union(removed.select(*self.key))
            ).distinct()

        self._write(rows, epoch, withdrawn=get_delete_keys, files=files)

    def _condensed(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain when files are compacted. Defaults to all rows."""
        return rows

    def _write(
        self,
        rows: DataFrame,
        epoch: int | None,
        whole: bool = False,
        withdrawn: Callable[[DataFrame], DataFrame] | None = None,
        files: Sequence[str] | None = None,
    ) -> None:
        self._move_in()
        previous_metadata = self.note()
        if epoch is not None and epoch <= previous_metadata.epoch:
            return
        if not previous_metadata.schema and _list_data_entries(self.folder):
            raise FileExistsError(
                f"{self.folder.path} holds files that are not a table."
            )
        if previous_metadata.version != self._own_version:
            self._own_paths.clear()
        epoch = previous_metadata.epoch if epoch is None else epoch
        metadata = TableMetadata(
            rows.schema.jsonValue(),
            self.file_format,
            previous_metadata.version + 1,
            epoch,
        )
        draft_folder = self._hidden.child(f"draft-{uuid.uuid4().hex}")
        try:
            self._save(rows, draft_folder)
            delete_keys = withdrawn and withdrawn(
                _scan(self.spark, draft_folder, [""], metadata)
            )
            is_full_write = whole or not previous_metadata.schema
            paths = (
                {"added": ["."], "written": [""]}
                if is_full_write
                else self._merge(draft_folder, metadata, delete_keys, files)
            )
            draft_folder.write_text(
                _METADATA_FILE, json.dumps(asdict(metadata) | paths)
            )
        except Exception:
            draft_folder.remove("")
            raise
        draft_folder.move("", self._hidden.child("ready"))
        self._move_in()
        self._own_paths.update(paths["added"], [_METADATA_FILE])
        self._own_version = metadata.version

    def _save(self, rows: DataFrame, draft_folder: Folder) -> None:
        if self.clock is not None:
            rows = rows.withColumn(DAY_COLUMN, period_number(self.clock, DAY))
        if self.partition_by:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.save(
            draft_folder.path, self.file_format, "append", self.partition_by
        )

    def _merge(
        self,
        draft_folder: Folder,
        note: TableMetadata,
        delete_keys: DataFrame | None,
        files: Sequence[str] | None,
    ) -> dict[str, list[str]]:
        """Select the files to compact or rewrite, and add their remaining rows to the staged write."""
        written_paths = _list_staged_paths(draft_folder, self.folder)
        obsolete_paths = set()
        for partition in {
            str(PurePosixPath(path).parent)
            for path in written_paths
            if self.folds and draft_folder.is_file(path)
        }:
            small_files = [
                name
                for name, size in self.folder.child(partition).sizes().items()
                if size < _SMALL_FILE_BYTES
            ]
            if (
                len(small_files := list(filter(_is_data_entry, small_files)))
                >= _FOLD_AT_FILES
            ):
                obsolete_paths.update(
                    str(PurePosixPath(partition, name)) for name in small_files
                )
        needs_compaction = bool(obsolete_paths)
        if delete_keys is not None:
            obsolete_paths.update(
                map(
                    unquote,
                    self._files_holding(delete_keys) if files is None else files,
                )
            )
        if obsolete_paths:
            remaining = _scan(self.spark, self.folder, sorted(obsolete_paths), note)
            if delete_keys is not None:
                remaining = remaining.join(delete_keys, self.key, "left_anti").select(
                    *remaining.columns
                )
            remaining = self._condensed(remaining)
            self._save(
                remaining.hint("rebalance") if needs_compaction else remaining,
                draft_folder,
            )
        return {
            "added": _list_staged_paths(draft_folder, self.folder),
            "written": written_paths,
            "retired": sorted(obsolete_paths),
        }

    def _files_holding(self, keys: DataFrame) -> list[str]:
        matched_rows = self.read_with_files().join(keys, self.key, "left_semi")
        return [
            file for (file,) in matched_rows.select(FILE_COLUMN).distinct().collect()
        ]

    def _move_in(self) -> None:
        """Commit the pending staged write, if any. Every step is idempotent."""
        ready_folder = self._hidden.child("ready")
        if not ready_folder.exists():
            return
        metadata = _read_metadata(
            ready_folder if ready_folder.exists(_METADATA_FILE) else self.folder
        )
        archive_folder = self._hidden.child(
            f"replaced-{metadata.version}-{uuid.uuid4().hex}"
        )
        if metadata.retired is None:
            obsolete_paths = ["."]
            if self.folder.exists():
                self.folder.move("", archive_folder)
            ready_folder.move("", self.folder)
        else:
            obsolete_paths = [*metadata.retired, _METADATA_FILE]
            if ready_folder.exists(_METADATA_FILE):
                for path in filter(self.folder.exists, obsolete_paths):
                    self.folder.move(path, archive_folder)
                for path in filter(
                    ready_folder.exists, [*metadata.added, _METADATA_FILE]
                ):
                    ready_folder.move(path, self.folder)
            ready_folder.move("", archive_folder.child("_emptied"))
        # A long-running writer must not accumulate its own obsolete files. Files from earlier runs are never deleted.
        if all(
            self._own_paths.intersection([path, *map(str, PurePosixPath(path).parents)])
            for path in obsolete_paths
        ):
            archive_folder.remove("")
        self._own_paths.difference_update(obsolete_paths)


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads from it."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def _get_staging_folder(spark: SparkSession, path: str) -> Folder:
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return Folder(spark, f"{parent}{separator}_{name}")


def _read_metadata(folder: Folder) -> TableMetadata:
    return (
        TableMetadata(**json.loads(folder.read_text(_METADATA_FILE)))
        if folder.exists(_METADATA_FILE)
        else TableMetadata()
    )


def _scan(
    spark: SparkSession, folder: Folder, paths: Sequence[str], note: TableMetadata
) -> DataFrame:
    schema = StructType.fromJson(note.schema)
    files = [
        folder.child(path).path for path in paths if path or _list_data_entries(folder)
    ]
    # With no partitions, Spark would expect the partition columns in the data files, which text files can't hold.
    file_format = note.file_format if files else "parquet"
    return spark.read.load(files, file_format, schema, basePath=folder.path).select(
        *schema.names
    )


def _list_staged_paths(draft_folder: Folder, table_folder: Folder) -> list[str]:
    """List the staged files. A new partition is listed as one directory, so it can be moved in a single rename."""
    paths = []
    for name in _list_data_entries(draft_folder):
        child_paths = (
            _list_staged_paths(draft_folder.child(name), table_folder.child(name))
            if table_folder.exists(name)
            else [""]
        )
        paths += [f"{name}/{path}".rstrip("/") for path in child_paths]
    return paths


def _list_data_entries(folder: Folder) -> list[str]:
    return list(filter(_is_data_entry, folder.names()))


def _is_data_entry(name: str) -> bool:
    return not name.startswith(("_", "."))


def _parse_partition_day(partition: str) -> int:
    return int(partition.removeprefix(f"{DAY_COLUMN}="))
