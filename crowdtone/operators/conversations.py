"""Reply and retweet graph analysis. The input has one row per post, with null ``ratings`` for unrated posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.clock import HOUR, SECOND, elapsed_micros, floor_div
from crowdtone.functions.sentiment import class_counts
from crowdtone.operators.graph import find_roots, page_rank
from crowdtone.operators.skew import salted_join
from crowdtone.operators.staging import checkpoint

MAX_REPLY_DELAY = HOUR


def thread_sentiment(posts: DataFrame) -> DataFrame:
    """Compute the size, author count, depth and class counts of every thread with two or more posts.

    A reply joins a thread only if its parent is present and has a smaller id, which rules out cycles.
    """
    posts = checkpoint(posts.select("post_id", "user_id", "reply_to_id", "ratings"))
    replies = posts.filter("reply_to_id < post_id").selectExpr(
        "post_id AS node", "reply_to_id AS parent"
    )
    edges = checkpoint(
        salted_join(
            replies, posts.selectExpr("post_id AS parent"), "parent", "left_semi"
        )
    )
    descendants = checkpoint(
        find_roots(edges).selectExpr("node AS post_id", "root AS root_id", "depth")
    )
    roots = descendants.selectExpr(
        "root_id AS post_id", "root_id", "0 AS depth"
    ).distinct()
    return (
        posts.join(descendants.union(roots), "post_id")
        .groupBy("root_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_authors"),
            F.max("depth").alias("depth"),
            F.min_by("ratings", "depth").alias("root_ratings"),
            *class_counts(),
        )
    )


def rank_influential_authors(posts: DataFrame, iterations: int = 15) -> DataFrame:
    """Compute each author's mean rating and PageRank over the graph of replies and retweets between authors."""
    posts = checkpoint(
        posts.select("post_id", "user_id", "reply_to_id", "retweet_of_id", "ratings")
    )
    references = posts.selectExpr(
        "post_id",
        "user_id AS source",
        "explode(array(reply_to_id, retweet_of_id)) AS named",
    )
    targets = posts.selectExpr("post_id AS named", "user_id AS target")
    edges = (
        salted_join(references.filter("named IS NOT NULL"), targets, "named")
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    authors = posts.groupBy(F.col("user_id").alias("node")).agg(
        F.avg("ratings").alias("mean_rating")
    )
    return page_rank(authors, edges, iterations).selectExpr(
        "node AS user_id", "rank AS influence", "mean_rating"
    )


def join_replies_to_parents(
    replies: DataFrame, parents: DataFrame, max_delay: int = MAX_REPLY_DELAY
) -> DataFrame:
    """Join rated ``replies`` to their rated ``parents``, keeping replies posted at most ``max_delay`` later."""
    delay = elapsed_micros("parent_ts", "ts")
    agreement = F.col("reply_ratings") * F.col("parent_ratings")
    keyed_replies = replies.filter("reply_to_id <> post_id").selectExpr(
        "post_id AS reply_id",
        "reply_to_id AS parent_id",
        "ts",
        "ratings AS reply_ratings",
    )
    keyed_parents = parents.selectExpr(
        "post_id AS parent_id", "ts AS parent_ts", "ratings AS parent_ratings"
    )
    return (
        salted_join(keyed_replies, keyed_parents, "parent_id")
        .filter(delay.between(0, max_delay))
        .select(
            "reply_id",
            "parent_id",
            floor_div(delay, SECOND).alias("delay_seconds"),
            "reply_ratings",
            "parent_ratings",
            F.when(agreement > 0, "same")
            .when(agreement < 0, "opposite")
            .otherwise("unclear")
            .alias("reaction"),
        )
    )
