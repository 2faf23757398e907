"""Common streaming job logic: starting, resuming, and keeping output tables consistent with the checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtone.plans.corpus import Corpus
from crowdtone.session import rebind_to_session, resolve_output_folder
from crowdtone.sources.change_log import ChangeLog
from crowdtone.sources.files import Folder
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.table import Table

# Per-post state outgrows the heap, so keep it on disk in RocksDB unless the session configures its own state store.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. A job stops after the available input unless given an ``interval``, e.g. ``"10 seconds"``."""

    interval: str | None = None
    max_files_per_trigger: int | None = None


AVAILABLE_NOW = TriggerConfig()


class CheckpointMismatchError(RuntimeError):
    """Raised when a job's output tables are inconsistent with its checkpoint."""


class StreamJob(ABC):
    """Base class for jobs that stream one input table and update output tables in each micro-batch.

    The checkpoint is stored alongside those tables in ``output``. Spark retries an unfinished
    micro-batch with the same rows and epoch, and each table skips epochs it has already committed.
    """

    source = "posts"
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, data: DataLocation, output: str | None = None
    ):
        self.spark = spark
        self.corpus = Corpus(spark, data)
        self.output = resolve_output_folder(spark, output)

    @property
    @abstractmethod
    def journal(self) -> Table:
        """The table that every micro-batch writes to."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, epoch: int) -> None:
        """Apply micro-batch ``epoch`` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the output tables. Can be called while the stream is running."""

    def table(self, name: str, **options) -> Table:
        """Open a table under ``output``."""
        return Table(self.spark, f"{self.output}/{name}", **options)

    def change_log(self, name: str, **options) -> ChangeLog:
        """Open a change log under ``output``, for a table with frequent updates."""
        return ChangeLog(self.spark, f"{self.output}/{name}", **options)

    def start(self, pace: TriggerConfig = AVAILABLE_NOW) -> StreamingQuery:
        """Start or resume the streaming query without blocking."""
        checkpoint_folder = Folder(self.spark, f"{self.output}/progress")
        self._check_progress(checkpoint_folder)
        trigger = (
            {"processingTime": pace.interval}
            if pace.interval
            else {"availableNow": True}
        )
        # These settings are not restored afterwards, as that would race with other streams that are starting.
        for name, value in _ROCKSDB_SETTINGS.items():
            if self.spark.conf.get(name, None) is None:
                self.spark.conf.set(name, value)
        return (
            self.transform(self.corpus.stream(self.source, pace.max_files_per_trigger))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_folder.path)
            .trigger(**trigger)
            # The stream's own session may have AQE disabled, and it is needed to size files and handle skewed keys.
            .foreachBatch(
                lambda batch, epoch: self.process(
                    rebind_to_session(self.spark, batch), epoch
                )
            )
            .start()
        )

    def run(self, pace: TriggerConfig = AVAILABLE_NOW) -> DataFrame:
        """Run the streaming query until it terminates and return ``result``."""
        query = self.start(pace)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _check_progress(self, checkpoint_folder: Folder) -> None:
        def get_latest_epoch(log_name: str) -> int:
            return max(
                (
                    int(name)
                    for name in checkpoint_folder.names(log_name)
                    if name.isdigit()
                ),
                default=-1,
            )

        table_epoch = self.journal.note().epoch
        if self.journal.exists() and not 0 <= table_epoch <= get_latest_epoch(
            "offsets"
        ):
            raise CheckpointMismatchError(
                f"{self.journal.folder.path} holds rows that {checkpoint_folder.path} doesn't account for. "
                "Restore the progress record or choose another output."
            )
        if table_epoch < get_latest_epoch("commits"):
            raise CheckpointMismatchError(
                f"{self.journal.folder.path} lacks rows that {checkpoint_folder.path} counts as written."
            )


@contextmanager
def cache_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several writes, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def force_evaluation(batch: DataFrame) -> None:
    """Write an unused micro-batch to the noop sink, because Spark only commits state for evaluated batches."""
    batch.write.save(format="noop", mode="append")
