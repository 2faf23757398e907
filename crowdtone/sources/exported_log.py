"""The result log in the export format read by report pages."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import HOUR, batch_start, period_number
from crowdtone.sources.files import Folder
from crowdtone.sources.table import Table


class ExportedLog(Table):
    """A text table of ``(batch_id, value)`` with one line per value, partitioned as ``hour=H/batch_id=N``."""

    def __init__(self, spark: SparkSession, path: str):
        partition_columns = ["hour", "batch_id"]
        super().__init__(
            spark,
            path,
            key=["batch_id"],
            partition_by=partition_columns,
            file_format="text",
            folds=False,
        )

    def _save(self, df: DataFrame, staging_dir: Folder) -> None:
        with_hour = df.withColumn(
            "hour", period_number(batch_start(F.col("batch_id")), HOUR)
        )
        if staging_dir.uri().startswith("file:"):
            staging_dir.create()
            _write_to_mounted_folder(
                with_hour.hint("rebalance", *self.partition_by), staging_dir.uri()
            )
        else:
            super()._save(with_hour, staging_dir)


def _write_to_mounted_folder(lines: DataFrame, uri: str) -> None:
    """Write partitioned text with PyArrow, as Spark's writer can spawn several processes per file on a mounted disk."""
    write_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        # The final file name is stable across attempts, so a retried task overwrites the failed attempt's output.
        file_name = f"part-{TaskContext.get().partitionId():05d}-{write_id}.json"
        temp_name = f"_{uuid.uuid4().hex}"
        rows = (row for batch in batches for row in batch.to_pylist())
        for folder, records in groupby(
            rows, lambda row: f"{root}/hour={row['hour']}/batch_id={row['batch_id']}"
        ):
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(
                f"{folder}/{temp_name}", buffer_size=1 << 16
            ) as file:
                file.writelines(f"{record['value']}\n".encode() for record in records)
            filesystem.move(f"{folder}/{temp_name}", f"{folder}/{file_name}")
        return iter(())

    lines.sortWithinPartitions("batch_id").mapInArrow(
        write_partition, "unused int"
    ).write.save(format="noop", mode="append")
