"""Segment sentiment by club allegiance and flag automated accounts.

Posts are pre-aggregated per author, so high-volume accounts do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.clock import HOUR, period_number, utc_date
from crowdtone.functions.sentiment import (
    net_sentiment,
    class_counts,
    class_total,
    sum_class_counts,
)
from crowdtone.functions.text import text_digest
from crowdtone.operators.staging import checkpoint, prepare_lookup


def sentiment_by_allegiance(
    by_topic: DataFrame, clubs: DataFrame, min_posts: int = 2
) -> DataFrame:
    """Each topic's sentiment among its own ``supporters``, ``other supporters`` and the ``unattached``.

    An author supports the one of ``clubs``, a table of topics, that gets at least ``least_posts`` of their
    positive posts, more than half of those on clubs, and more positive posts than negative ones.
    """
    author_window = Window.partitionBy("user_id")
    club_positives = F.when(F.col("is_club"), F.col("positive"))
    is_supporter = (
        (club_positives >= min_posts)
        & (2 * club_positives > F.sum(club_positives).over(author_window))
        & (net_sentiment() > 0)
    )
    audience = (
        F.when(F.col("supports"), "supporters")
        .when(F.bool_or("supports").over(author_window), "other supporters")
        .otherwise("unattached")
    )
    return (
        by_topic.groupBy("user_id", "topic")
        .agg(*class_counts())
        .join(
            prepare_lookup(clubs.selectExpr("topic", "true AS is_club").distinct()),
            "topic",
            "left",
        )
        .withColumn("supports", is_supporter)
        .withColumn("audience", audience)
        .groupBy("topic", "audience")
        .agg(F.count("*").alias("n_authors"), *sum_class_counts())
        .withColumn("mean_rating", net_sentiment() / class_total())
    )


def flag_automated_accounts(
    rated_posts: DataFrame, min_posts: int = 20, min_active_hours: int = 20
) -> DataFrame:
    """Return two automation signals and the mean rating for each author with at least ``min_posts`` posts.

    ``is_suspect`` is true if the author posted in at least ``min_active_hours`` distinct hours of one UTC day,
    or if at least half of their posts are duplicates.
    """
    posts = checkpoint(
        rated_posts.select(
            "user_id", "ts", "ratings", text_digest("text").alias("digest")
        )
    )
    post_stats = posts.groupBy("user_id").agg(
        F.count("*").alias("n_posts"),
        F.count_distinct("digest").alias("n_texts"),
        F.avg("ratings").alias("mean_rating"),
    )
    active_hours = (
        posts.groupBy("user_id", utc_date("ts"))
        .agg(F.count_distinct(period_number("ts", HOUR)).alias("n_hours"))
        .groupBy("user_id")
        .agg(F.max("n_hours").alias("most_hours_in_a_day"))
    )
    return (
        post_stats.filter(F.col("n_posts") >= min_posts)
        .join(active_hours, "user_id")
        .selectExpr(
            "user_id",
            "n_posts",
            "n_texts",
            "most_hours_in_a_day",
            "mean_rating",
            f"most_hours_in_a_day >= {min_active_hours} OR 2 * n_texts <= n_posts AS is_suspect",
        )
    )
