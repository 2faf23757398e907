"""The main job: rate incoming posts that match the tracked phrases, and log each batch's distinct results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import DAY, period_number
from crowdtone.functions.sentiment import class_counts, to_rating
from crowdtone.operators import feed, results
from crowdtone.operators.distributions import compute_class_shares
from crowdtone.operators.posts import LANGUAGE, TRACKED_PHRASES
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.stored import result_log
from crowdtone.sources.table import Table
from crowdtone.streaming.job import AVAILABLE_NOW, TriggerConfig, StreamJob, cache_batch


class ResultStream(StreamJob):
    """Writes results to ``result_log`` and each arrival batch's post count to ``batch_counts``.

    An arrival batch can span micro-batches, so new results are deduplicated against the matching day
    partitions of ``logged_keys``. This is exact, needs no state or watermark, and never reads the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: DataLocation,
        output: str | None = None,
        phrases: Sequence[str] = TRACKED_PHRASES,
        language: str = LANGUAGE,
    ):
        super().__init__(spark, data, output)
        self.phrases = phrases
        self.language = language
        self.vocabulary = self.corpus.vocabulary
        self.log = result_log(spark, f"{self.output}/result_log")
        self.counts = self.table("batch_counts")
        self.keys = self.table("logged_keys", clock=self.log.clock)

    @property
    def journal(self) -> Table:
        return self.log

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._tracked(stream)

    def process(self, batch: DataFrame, epoch: int) -> None:
        with cache_batch(results.dedup_per_batch(batch)) as deduped_df:
            self.log.append(
                results.rate_results(self._unlogged(deduped_df), self.vocabulary), epoch
            )
            self.keys.append(deduped_df.select(*results.RESULT_KEY), epoch)
            self.counts.append(
                deduped_df.groupBy("batch_id").agg(F.sum("n_posts").alias("n_posts")),
                epoch,
            )

    def result(self) -> DataFrame:
        return self.log.read()

    def batch_summary(self) -> DataFrame:
        """Return each arrival batch's post count before deduplication, and its total and per-class result counts."""
        post_counts = (
            self.counts.read()
            .groupBy("batch_id")
            .agg(F.sum("n_posts").alias("n_posts"))
        )
        result_counts = (
            self.log.read()
            .groupBy("batch_id")
            .agg(F.count("*").alias("n_results"), *class_counts())
        )
        return post_counts.join(result_counts, "batch_id")

    def _tracked(self, deliveries: DataFrame) -> DataFrame:
        tracked = results.filter_tracked_deliveries(
            deliveries, self.phrases, self.language
        )
        return tracked.select("batch_id", "text", "lat", "lon")

    def _unlogged(self, deduped_df: DataFrame) -> DataFrame:
        if not self.keys.exists():
            return deduped_df
        min_batch_by_day = dict(
            deduped_df.groupBy(period_number(self.keys.clock, DAY))
            .min("batch_id")
            .collect()
        )
        logged_keys = self.keys.read(min_batch_by_day).filter(
            F.col("batch_id") >= min(min_batch_by_day.values(), default=0)
        )
        return deduped_df.join(logged_keys, results.RESULT_KEY, "left_anti")


class FeedReportStream(ResultStream):
    """Runs the main job on raw feed lines, also maintaining ``quarantined_lines`` and a ``report`` of class shares."""

    source = "feed_lines"

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.quarantine = self.table("quarantined_lines")
        self.report = self.table("report")

    def transform(self, stream: DataFrame) -> DataFrame:
        return feed.parse_feed(stream)

    def process(self, batch: DataFrame, epoch: int) -> None:
        with cache_batch(batch):
            self.quarantine.append(feed.extract_malformed_lines(batch), epoch)
            super().process(self._tracked(feed.feed_posts(batch)), epoch)
        # Update the report incrementally from this micro-batch's results to avoid rescanning the log.
        weighted_ratings = self.log.last_written().select(
            "ratings", F.lit(1).alias("n_posts")
        )
        if self.report.exists():
            weighted_ratings = weighted_ratings.union(
                self.report.read().select(to_rating(F.col("sentiment")), "n_posts")
            )
        self.report.replace(
            compute_class_shares(
                weighted_ratings.agg(*class_counts(weight="n_posts")).fillna(0)
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        return self.report.read()


def stream_sentiment(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Rate incoming posts that match the tracked phrases, and log each 10-second batch's distinct results."""
    return ResultStream(spark, data, output, phrases, language).run(pace)


def resume_sentiment_stream(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Resume the main job from its checkpoint, and summarize every batch from its output tables."""
    job = ResultStream(spark, data, output, phrases, language)
    job.run(pace)
    return job.batch_summary()


def stream_feed_to_report(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the raw JSON feed into the result log and a continuously updated report of class shares."""
    return FeedReportStream(spark, data, output, phrases, language).run(pace)
