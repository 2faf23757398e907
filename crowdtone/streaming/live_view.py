"""Base classes for jobs that deduplicate posts by earliest delivery, however late or often they arrive."""

from __future__ import annotations

import sys
from abc import abstractmethod
from collections.abc import Callable, Container
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import DAY, period_number
from crowdtone.operators.posts import nullify_unrated_texts
from crowdtone.operators.staging import checkpoint
from crowdtone.sources.change_log import ChangeLog
from crowdtone.sources.inputs import DataLocation
from crowdtone.streaming.job import StreamJob, cache_batch, force_evaluation

_DAY_RANGE_COLUMNS = ("first_day", "last_day")
_STATE_COLUMNS = ("seen_before", *_DAY_RANGE_COLUMNS)


class PostLedger(StreamJob):
    """Rates each new post once and records it in a ``ledger``.

    Spark's state store holds a few numbers per post, which identifies new posts without reading
    any table. There is no watermark, since it would drop late posts that must be counted.

    Files may arrive out of ``received_at`` order. If one contains an earlier delivery of a recorded
    post, and the deliveries differ in a way that affects the result, only that post is retracted and
    recorded again.
    """

    output_mode = "update"
    post_columns: tuple[str, ...] = ("ts",)
    ledger_name = "ledger"
    ledger_clock = "ts"

    def __init__(
        self, spark: SparkSession, data: DataLocation, output: str | None = None
    ):
        super().__init__(spark, data, output)
        self.ledger = self.change_log(
            self.ledger_name, key=["post_id"], clock=self.ledger_clock
        )

    @property
    def journal(self) -> ChangeLog:
        return self.ledger

    @abstractmethod
    def describe(self, posts: DataFrame) -> DataFrame:
        """Build ledger rows from accepted posts, which have an id, ``received_at``, text and ``post_columns``."""

    def arrival_fact(self) -> Column:
        """Return the part of ``received_at`` that the result depends on. Defaults to a constant (no dependency)."""
        return F.lit(0)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the deliveries, plus a marker row for each post already seen in an earlier micro-batch.

        Only the markers pass through the state store, so it never holds post texts. If a post has to be
        recorded again, its marker carries the range of days that contains the existing record.
        """
        deliveries = nullify_unrated_texts(stream).select(
            "post_id", "received_at", "text", *self.post_columns
        )
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_timestamp = F.current_timestamp()
        content_hash = F.xxhash64("text", *self.post_columns, self.arrival_fact())
        day = period_number(self.ledger_clock, DAY)
        is_revised = (F.col("earliest_taken_in") == batch_timestamp) & F.col(
            "versions_differ"
        )
        markers = (
            deliveries.withColumns(
                {"taken_in": batch_timestamp, "version": content_hash}
            )
            .groupBy("post_id")
            .agg(
                F.expr("min_by(taken_in, received_at) AS earliest_taken_in"),
                F.expr("min(taken_in) <> max(taken_in) AS seen_before"),
                F.expr("min(version) <> max(version) AS versions_differ"),
                F.min(day).alias("first_day"),
                F.max(day).alias("last_day"),
            )
            .filter("seen_before")
            .select(
                "post_id",
                "seen_before",
                *[
                    F.when(is_revised, F.col(name)).alias(name)
                    for name in _DAY_RANGE_COLUMNS
                ],
            )
        )
        return deliveries.unionByName(markers, allowMissingColumns=True)

    def process(self, batch: DataFrame, epoch: int) -> None:
        if self.ledger.has_epoch(epoch):
            force_evaluation(batch)
            return
        with cache_batch(self._new_or_revised(batch)) as earliest_deliveries:
            revised = earliest_deliveries.filter("seen_before")
            day_ranges = revised.select("first_day", "last_day").distinct().collect()
            days = {
                day
                for first_day, last_day in day_ranges
                for day in range(first_day, last_day + 1)
            }
            stale_rows = (
                self.ledger.read(days).join(revised, "post_id", "left_semi")
                if days
                else None
            )
            self.ledger.record(
                self._ledger_rows(earliest_deliveries), epoch, stale_rows
            )

    def _new_or_revised(self, batch: DataFrame) -> DataFrame:
        """Return the earliest delivery of each new or revised post, with its state columns."""
        field_aggs = [
            F.min_by(name, "received_at").alias(name)
            for name in ("received_at", "text", *self.post_columns)
        ]
        state_aggs = [F.max(name).alias(name) for name in _STATE_COLUMNS]
        return (
            batch.groupBy("post_id")
            .agg(*field_aggs, *state_aggs)
            .filter("IF(seen_before, first_day IS NOT NULL, text IS NOT NULL)")
            # New posts have no marker, and constants use less cache space than nulls.
            .fillna({"seen_before": False, "first_day": 0, "last_day": 0})
        )

    def _ledger_rows(self, earliest_deliveries: DataFrame) -> DataFrame:
        return self.describe(
            earliest_deliveries.filter("text IS NOT NULL").drop(*_STATE_COLUMNS)
        )


class LedgerChanges:
    """The last micro-batch's changes to a ledger: inserted rows (``added``) and retracted rows (``withdrawn``)."""

    def __init__(self, ledger: ChangeLog):
        self._rows = ledger.last_written().drop("epoch")
        self._clock = ledger.clock
        self.both = self._rows.drop("withdrawn")
        self.added = self._rows.filter("NOT withdrawn").drop("withdrawn")
        self.withdrawn = self._rows.filter("withdrawn").drop("withdrawn")

    @property
    def earliest(self) -> int:
        return min(span.first for span in self._spans)

    @property
    def days_with_withdrawals(self) -> set[int]:
        return {span.first // DAY for span in self._spans if span.withdrawn}

    def days(self, before: int = 0, after: int = 0) -> set[int]:
        """Return the days of the changed rows, padded by ``before`` and ``after`` microseconds (each under a day)."""
        timestamps_by_day = [
            (span.first - before, span.first, span.last + after) for span in self._spans
        ]
        return {
            timestamp // DAY
            for timestamps in timestamps_by_day
            for timestamp in timestamps
        }

    def days_onward(self, before: int) -> range:
        """Return an open-ended range of days, starting ``before`` microseconds prior to the earliest change."""
        return range((self.earliest - before) // DAY, sys.maxsize)

    @cached_property
    def _spans(self) -> list[Row]:
        micros = F.unix_micros(self._clock)
        aggs = [
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
            F.max("withdrawn").alias("withdrawn"),
        ]
        return self._rows.groupBy(period_number(self._clock, DAY)).agg(*aggs).collect()


class IncrementalView(PostLedger):
    """A ledger with derived tables that are updated incrementally from each micro-batch's changes."""

    @abstractmethod
    def build(self, posts: DataFrame, epoch: int) -> None:
        """Initialize the view's tables from the first micro-batch's ledger rows."""

    @abstractmethod
    def fold(self, changes: LedgerChanges, epoch: int) -> None:
        """Update the keys affected by ``changes`` in the view's tables, reading only the relevant day partitions."""

    def process(self, batch: DataFrame, epoch: int) -> None:
        super().process(batch, epoch)
        changes = LedgerChanges(self.ledger)
        if epoch == 0:
            self.build(changes.added, epoch)
        elif changes.days():
            self.fold(changes, epoch)


def update_running_totals(
    table: ChangeLog,
    aggregate: Callable[[DataFrame], DataFrame],
    changes: LedgerChanges,
    epoch: int,
    days: Container[int] | None = None,
) -> None:
    """Apply ``changes`` so ``table`` equals ``aggregate`` of the full ledger. All non-key columns must be sums."""
    deltas = aggregate(changes.added)
    sum_columns = [name for name in deltas.columns if name not in table.key]
    if changes.days_with_withdrawals:
        retractions = aggregate(changes.withdrawn).withColumns(
            {name: -F.col(name) for name in sum_columns}
        )
        deltas = deltas.unionByName(retractions)
    deltas = checkpoint(deltas)
    previous_totals = checkpoint(table.read(days).join(deltas, table.key, "left_semi"))
    totals = (
        deltas.unionByName(previous_totals)
        .groupBy(*table.key)
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )
    table.record(
        totals.filter(" OR ".join(f"{name} <> 0" for name in sum_columns)),
        epoch,
        withdrawn=previous_totals,
    )
