"""Jobs for receiver feeds: ingesting raw lines, merging them into the ratings, and monitoring delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.operators import deliveries, feed
from crowdtone.operators.posts import (
    LANGUAGE,
    TRACKED_PHRASES,
    drop_retweets,
    filter_language,
)
from crowdtone.operators.scoring import rate_posts
from crowdtone.operators.shaping import prune_by_id_range
from crowdtone.operators.staging import stage_to_parquet
from crowdtone.plans.corpus import Corpus
from crowdtone.plans.ratings import get_or_create_ratings_table
from crowdtone.session import resolve_output_folder
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.table import Table


def ingest_feed(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Ingest raw JSON lines into ``feed_posts``, ``feed_deletions`` and ``quarantined_lines``; return all rows."""
    output = resolve_output_folder(spark, output)
    parsed = _parse_once(Corpus(spark, data))
    _append_new_lines(feed.feed_posts(parsed), f"{output}/feed_posts")
    _append_new_lines(feed.feed_deletions(parsed), f"{output}/feed_deletions")
    _append_new_lines(
        feed.extract_malformed_lines(parsed), f"{output}/quarantined_lines"
    )
    return parsed.drop("raw_line")


def merge_feed_into_ratings(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert a feed's new and edited posts into ``rated_posts``, and apply its deletions.

    The ``feed_messages`` table stores each post's final message, so deletions are permanent and a
    replayed or out-of-order feed can't restore an older version.
    """
    corpus = Corpus(spark, data)
    output = resolve_output_folder(spark, output)
    ratings = get_or_create_ratings_table(corpus, output)
    parsed = _parse_once(corpus)
    _append_new_lines(
        feed.extract_malformed_lines(parsed), f"{output}/quarantined_lines"
    )

    messages = Table(spark, f"{output}/feed_messages", key=["post_id"])
    messages.upsert(
        _merge_messages(feed.extract_messages(parsed), messages, ratings.read())
    )
    final_messages = messages.last_written()
    accepted = drop_retweets(filter_language(feed.feed_posts(final_messages))).drop(
        "line_id"
    )
    ratings.upsert(rate_posts(accepted, corpus.vocabulary), removed=final_messages)

    merged = ratings.read().join(
        messages.read().select("post_id", "origin"), "post_id", "left"
    )
    return merged.selectExpr(
        "post_id", "ts", "user_id", "ratings", "coalesce(origin, 'kept') AS origin"
    )


def filter_funnel(
    spark: SparkSession,
    data: DataLocation,
    *,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
) -> DataFrame:
    """Report daily delivery counts through the main job's topic, language, retweet and duplicate filters."""
    return deliveries.build_filter_funnel(
        Corpus(spark, data).deliveries, phrases, language
    )


def feed_delay_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the receiver's delays and redeliveries by hour, to detect outages."""
    return deliveries.build_feed_delay_report(Corpus(spark, data).deliveries)


def compare_receivers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare the secondary receiver to the primary by day: additional posts, earlier arrivals and text mismatches."""
    corpus = Corpus(spark, data)
    secondary_posts = feed.feed_posts(feed.parse_feed(corpus.table("feed_lines")))
    return deliveries.compare_receivers(corpus.deliveries, secondary_posts)


def _parse_once(corpus: Corpus) -> DataFrame:
    """Parse the feed and stage it to Parquet for reuse. Raw text is retained only for malformed lines."""
    parsed = feed.parse_feed(corpus.table("feed_lines"))
    return stage_to_parquet(
        parsed.withColumn("raw_line", F.expr("IF(kind = 'malformed', raw_line, NULL)"))
    )


def _append_new_lines(lines: DataFrame, path: str) -> None:
    table = Table(lines.sparkSession, path)
    if table.exists():
        lines = lines.join(
            prune_by_id_range(table.read(), lines, "line_id"), "line_id", "left_anti"
        )
    table.append(lines)


def _merge_messages(
    incoming: DataFrame, messages_table: Table, rated: DataFrame
) -> DataFrame:
    """Return the final message for each post in ``incoming``, with the ``origin`` from its first feed appearance."""
    origins = rated.selectExpr("post_id", "'updated' AS origin")
    if messages_table.exists():
        existing = messages_table.read().join(
            incoming.select("post_id").distinct(), "post_id", "left_semi"
        )
        incoming = incoming.unionByName(existing.drop("origin"))
        origins = origins.join(existing, "post_id", "left_anti").union(
            existing.select("post_id", "origin")
        )
    final_messages = feed.resolve_final_messages(incoming).join(
        origins, "post_id", "left"
    )
    return final_messages.withColumn("origin", F.coalesce("origin", F.lit("inserted")))
