"""Incremental views of user activity: repeated texts, author sessions, replies and trending hashtags."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import (
    DAY,
    HOUR,
    elapsed_micros,
    period_number,
    period_start,
    add_micros,
)
from crowdtone.functions.text import extract_hashtags, text_digest
from crowdtone.operators.authors import (
    SESSION_COLUMNS,
    SESSION_GAP,
    merge_sessions,
    single_post_sessions,
)
from crowdtone.operators.conversations import MAX_REPLY_DELAY, join_replies_to_parents
from crowdtone.operators.hashtags import count_tags_by_hour, rank_trending_tags
from crowdtone.operators.posts import has_tag_symbol
from crowdtone.operators.repeats import SUPPRESSION_WINDOW, suppress_repeats
from crowdtone.operators.scoring import rate_posts
from crowdtone.operators.staging import checkpoint, prepare_lookup
from crowdtone.sources.change_log import ChangeLog
from crowdtone.sources.inputs import DataLocation
from crowdtone.streaming.job import AVAILABLE_NOW, TriggerConfig, cache_batch
from crowdtone.streaming.live_view import (
    LedgerChanges,
    IncrementalView,
    update_running_totals,
)


class RepeatSuppressor(IncrementalView):
    """Maintains ``reported_posts``, in which a text appears at most once per suppression window."""

    post_columns = ()
    ledger_clock = "received_at"

    @cached_property
    def reported(self) -> ChangeLog:
        return self.change_log("reported_posts", key=["post_id"], clock="received_at")

    def arrival_fact(self) -> Column:
        return F.col("received_at")

    def describe(self, posts: DataFrame) -> DataFrame:
        # Include the digest in the key: a variable-width non-key column would force scoring to sort all tokens.
        key = ["post_id", "digest"]
        rated = rate_posts(
            posts.withColumn("digest", text_digest("text")),
            self.corpus.vocabulary,
            key=key,
        )
        return rated.select("digest", "received_at", "post_id", "ratings")

    def process(self, batch: DataFrame, epoch: int) -> None:
        if epoch > 0 or self.ledger.has_epoch(epoch):
            super().process(batch, epoch)
            return
        # The first micro-batch can be an entire backlog and has no revisions. Cache its ledger rows
        # instead of its texts, so they don't have to be read back for each pass.
        with cache_batch(self._ledger_rows(self._new_or_revised(batch))) as posts:
            self.ledger.record(posts, epoch)
            self.build(posts, epoch)

    def build(self, posts: DataFrame, epoch: int) -> None:
        self.reported.record(suppress_repeats(posts), epoch)

    def fold(self, changes: LedgerChanges, epoch: int) -> None:
        """Replay suppression for each changed text, starting from the window that was open at the earliest change."""
        days = changes.days_onward(SUPPRESSION_WINDOW)
        earliest_change = F.timestamp_micros(F.lit(changes.earliest))
        changed_digests = changes.both.select("digest").distinct()
        recent_reports = self.reported.read(days).filter(
            elapsed_micros("received_at", earliest_change) <= SUPPRESSION_WINDOW
        )
        affected_reports = checkpoint(
            recent_reports.join(changed_digests, "digest", "left_semi")
        )
        replay_starts = prepare_lookup(
            affected_reports.select("digest", "received_at")
            .union(changed_digests.withColumn("received_at", earliest_change))
            .groupBy("digest")
            .agg(F.min("received_at").alias("start"))
        )
        replay_posts = (
            self.ledger.read(days)
            .join(replay_starts, "digest")
            .filter("received_at >= start")
            .drop("start")
        )
        self.reported.record(
            suppress_repeats(checkpoint(replay_posts)),
            epoch,
            withdrawn=affected_reports,
        )

    def result(self) -> DataFrame:
        return self.reported.read().select(
            "post_id", "received_at", "ratings", "n_suppressed"
        )


class AuthorSessions(IncrementalView):
    """Maintains ``sessions``, re-merging only the stored sessions that a new post can affect.

    Retracting a post may split its session, so that session is rebuilt from its remaining posts.
    """

    post_columns = ("ts", "user_id")

    @cached_property
    def sessions(self) -> ChangeLog:
        return self.change_log(
            "sessions", key=["user_id", "session_start"], clock="session_end"
        )

    def describe(self, posts: DataFrame) -> DataFrame:
        return rate_posts(posts, self.corpus.vocabulary).select(
            "post_id", "user_id", "ts", "ratings"
        )

    def build(self, posts: DataFrame, epoch: int) -> None:
        self.sessions.record(merge_sessions(single_post_sessions(posts)), epoch)

    def fold(self, changes: LedgerChanges, epoch: int) -> None:
        changed_authors = changes.both.groupBy("user_id").agg(
            F.min("ts").alias("first_change")
        )
        affected_sessions = (
            self.sessions.read(changes.days_onward(SESSION_GAP))
            .join(changed_authors, "user_id")
            .filter(elapsed_micros("session_end", "first_change") <= SESSION_GAP)
            .drop("first_change")
        )
        intact_sessions = affected_sessions
        posts = changes.added
        if changes.days_with_withdrawals:
            invalidated_sessions = _filter_overlapping(
                affected_sessions, changes.withdrawn
            )
            intact_sessions = affected_sessions.join(
                invalidated_sessions, self.sessions.key, "left_anti"
            )
            posts = posts.unionByName(self._posts_of(invalidated_sessions)).distinct()
        self.sessions.record(
            merge_sessions(single_post_sessions(posts).unionByName(intact_sessions)),
            epoch,
            affected_sessions,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().select(*SESSION_COLUMNS)

    def _posts_of(self, sessions: DataFrame) -> DataFrame:
        day_bounds = [
            period_number(F.min("session_start"), DAY),
            period_number(F.max("session_end"), DAY),
        ]
        first_day, last_day = sessions.agg(*day_bounds).first()
        return _filter_overlapping(
            self.ledger.read(range(first_day, last_day + 1)), sessions
        )


class ReplyReactions(IncrementalView):
    """Appends each reply-parent pair to ``reactions`` as soon as both posts have arrived."""

    post_columns = ("ts", "reply_to_id")

    @cached_property
    def reactions(self) -> ChangeLog:
        return self.change_log("reactions", key=["reply_id"])

    def describe(self, posts: DataFrame) -> DataFrame:
        return rate_posts(posts, self.corpus.vocabulary).select(
            "post_id", "reply_to_id", "ts", "ratings"
        )

    def build(self, posts: DataFrame, epoch: int) -> None:
        self.reactions.record(join_replies_to_parents(posts, posts), epoch)

    def fold(self, changes: LedgerChanges, epoch: int) -> None:
        candidate_posts = self.ledger.read(
            changes.days(before=MAX_REPLY_DELAY, after=MAX_REPLY_DELAY)
        )
        unchanged = candidate_posts.join(changes.added, "post_id", "left_anti")

        def find_reply_pairs(posts: DataFrame) -> DataFrame:
            return join_replies_to_parents(posts, unchanged.unionByName(posts)).union(
                join_replies_to_parents(unchanged, posts)
            )

        stale_pairs = (
            find_reply_pairs(changes.withdrawn)
            if changes.days_with_withdrawals
            else None
        )
        self.reactions.record(find_reply_pairs(changes.added), epoch, stale_pairs)

    def result(self) -> DataFrame:
        return self.reactions.read()


class TrendingHashtags(IncrementalView):
    """Maintains ``tag_counts`` and ``ranking``. A new post affects the ranking for its own hour and the next."""

    @cached_property
    def counts(self) -> ChangeLog:
        return self.change_log(
            "tag_counts", key=["hour_start", "tag"], clock="hour_start"
        )

    @cached_property
    def ranking(self) -> ChangeLog:
        return self.change_log("ranking", key=["hour_start"], clock="hour_start")

    def describe(self, posts: DataFrame) -> DataFrame:
        tagged = posts.filter(has_tag_symbol("#")).withColumn(
            "tags", extract_hashtags("text")
        )
        return rate_posts(tagged, self.corpus.vocabulary).select(
            "post_id", "ts", "tags", "ratings"
        )

    def build(self, posts: DataFrame, epoch: int) -> None:
        self.counts.record(count_tags_by_hour(posts), epoch)
        self.ranking.record(rank_trending_tags(self.counts.read()), epoch)

    def fold(self, changes: LedgerChanges, epoch: int) -> None:
        update_running_totals(
            self.counts, count_tags_by_hour, changes, epoch, changes.days()
        )
        hour = period_start("ts", HOUR)
        affected_hours = changes.both.select(
            F.explode(F.array(hour, add_micros(hour, HOUR))).alias("hour_start")
        ).distinct()
        counts = self.counts.read(changes.days(before=HOUR, after=HOUR))
        self.ranking.record(
            rank_trending_tags(counts).join(affected_hours, "hour_start", "left_semi"),
            epoch,
            withdrawn=affected_hours,
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


def stream_suppress_repeats(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Report each text at most once an hour, and count the duplicates suppressed after each report."""
    return RepeatSuppressor(spark, data, output).run(pace)


def stream_author_sessions(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each author's posts on gaps of over 30 minutes, with each session's first and last rating."""
    return AuthorSessions(spark, data, output).run(pace)


def stream_reply_reactions(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join each reply written within an hour to its parent post, and report whether their sentiments agree."""
    return ReplyReactions(spark, data, output).run(pace)


def stream_trending_hashtags(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each hour's five fastest-growing hashtags, with the mean rating of their posts."""
    return TrendingHashtags(spark, data, output).run(pace)


def _filter_overlapping(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Semi-join sessions to posts, or posts to sessions, where the post falls within its author's session."""
    join_condition = F.expr(
        "user_id = author AND ts BETWEEN session_start AND session_end"
    )
    return rows.join(
        other_df.withColumnRenamed("user_id", "author"), join_condition, "left_semi"
    )
