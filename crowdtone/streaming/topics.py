"""Streaming per-topic reports: running totals, sliding windows and alerts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import is_late, utc_date
from crowdtone.functions.sentiment import (
    SENTIMENTS,
    net_sentiment,
    class_counts,
    class_total,
    sum_class_counts,
)
from crowdtone.operators.alerts import (
    SLIDING_LENGTH,
    alert_window_counts,
    detect_negative_alerts,
    sliding_window_counts,
)
from crowdtone.operators.scoring import rate_posts
from crowdtone.operators.topics import track_keywords
from crowdtone.sources.change_log import ChangeLog
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.table import Table
from crowdtone.streaming.job import AVAILABLE_NOW, TriggerConfig
from crowdtone.streaming.live_view import (
    LedgerChanges,
    IncrementalView,
    update_running_totals,
)


class TopicView(IncrementalView):
    """Base class for incremental views whose ledger has one row per post and topic."""

    counts_late_posts = True

    def arrival_fact(self) -> Column:
        """Return a predicate that excludes late-arriving posts unless ``counts_late_posts`` is set."""
        return F.lit(True) if self.counts_late_posts else ~is_late()

    def describe(self, posts: DataFrame) -> DataFrame:
        topic_posts = track_keywords(
            posts.filter(self.arrival_fact()), self.corpus.phrase_index
        )
        rated_posts = rate_posts(
            topic_posts, self.corpus.vocabulary, key=["post_id", "topic"]
        )
        return rated_posts.select("post_id", "topic", "ts", "ratings")


class TopicTotals(TopicView):
    """Maintains ``topic_totals``, a rollup of ``topic_days`` with one row for every tracked topic."""

    @cached_property
    def days(self) -> ChangeLog:
        return self.change_log("topic_days", key=["topic", "day"])

    @cached_property
    def totals(self) -> Table:
        return self.table("topic_totals")

    def build(self, posts: DataFrame, epoch: int) -> None:
        self.days.record(_aggregate_by_topic_day(posts), epoch)
        self._add_up(epoch)

    def fold(self, changes: LedgerChanges, epoch: int) -> None:
        """Apply changes to the daily counts and refresh the totals.

        A retracted post may have been its topic's latest, and ``last_ts`` cannot be rolled back
        incrementally, so the affected day is recomputed from the ledger.
        """
        key = self.days.key
        added_counts = _aggregate_by_topic_day(changes.added)
        retracted_counts = _aggregate_by_topic_day(changes.withdrawn)
        stored_counts = self.days.read().join(
            _aggregate_by_topic_day(changes.both), key, "left_semi"
        )
        updated_counts = _sum_counts(added_counts.unionByName(stored_counts), *key)
        if changes.days_with_withdrawals:
            recomputed_counts = _aggregate_by_topic_day(
                self.ledger.read(changes.days_with_withdrawals)
            ).join(retracted_counts, key, "left_semi")
            updated_counts = updated_counts.join(
                retracted_counts, key, "left_anti"
            ).unionByName(recomputed_counts)
        self.days.record(updated_counts, epoch, withdrawn=stored_counts)
        self._add_up(epoch)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _add_up(self, epoch: int) -> None:
        daily_counts = self.days.read().unionByName(
            self.corpus.table("topics").select("topic"), allowMissingColumns=True
        )
        self.totals.replace(
            _sum_counts(daily_counts.fillna(0, list(SENTIMENTS)), "topic"), epoch
        )


class SlidingSentiment(TopicView):
    """Maintains ``sliding_windows``. A window is inserted on its first post and updated by subsequent posts."""

    counts_late_posts = False

    @cached_property
    def windows(self) -> ChangeLog:
        return self.change_log(
            "sliding_windows",
            key=["topic", "window_start", "window_end"],
            clock="window_start",
        )

    def build(self, posts: DataFrame, epoch: int) -> None:
        self.windows.record(sliding_window_counts(posts), epoch)

    def fold(self, changes: LedgerChanges, epoch: int) -> None:
        update_running_totals(
            self.windows,
            sliding_window_counts,
            changes,
            epoch,
            changes.days(before=SLIDING_LENGTH),
        )

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "mean_rating", net_sentiment() / class_total()
        )


class NegativeAlerts(TopicView):
    """Maintains ``alerts``. New posts can extend, merge or split alerts, so they are recomputed from ``alert_windows``."""

    counts_late_posts = False

    @cached_property
    def windows(self) -> ChangeLog:
        return self.change_log("alert_windows", key=["topic", "window_start"])

    @cached_property
    def alerts(self) -> Table:
        return self.table("alerts")

    def build(self, posts: DataFrame, epoch: int) -> None:
        self.windows.record(alert_window_counts(posts), epoch)
        self.alerts.replace(detect_negative_alerts(self.windows.read()), epoch)

    def fold(self, changes: LedgerChanges, epoch: int) -> None:
        update_running_totals(self.windows, alert_window_counts, changes, epoch)
        self.alerts.replace(detect_negative_alerts(self.windows.read()), epoch)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_topic_totals(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running sentiment class counts for all tracked topics."""
    return TopicTotals(spark, data, output).run(pace)


def stream_sliding_sentiment(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-topic sentiment over five-minute windows that slide by one minute, excluding late posts."""
    return SlidingSentiment(spark, data, output).run(pace)


def stream_negative_alerts(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alert for each contiguous period in which a topic's posts are mostly negative."""
    return NegativeAlerts(spark, data, output).run(pace)


def _aggregate_by_topic_day(posts: DataFrame) -> DataFrame:
    return posts.groupBy("topic", utc_date("ts").alias("day")).agg(
        *class_counts(), F.max("ts").alias("last_ts")
    )


def _sum_counts(counts: DataFrame, *key: str) -> DataFrame:
    return counts.groupBy(*key).agg(
        *sum_class_counts(), F.max("last_ts").alias("last_ts")
    )
