"""Per-topic reports. The input is rated posts, with one row per post and ``topic``.

Window functions here run over per-period aggregates, so partition size depends on the time range, not post volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.clock import MINUTE, period_start, add_micros, utc_date
from crowdtone.functions.sentiment import (
    SCORE_COLUMNS,
    SENTIMENTS,
    net_sentiment,
    class_counts,
    class_total,
    to_sentiment,
)
from crowdtone.operators.shaping import top_k_per_group


def build_sentiment_timeline(
    by_topic: DataFrame, window_minutes: int = 15
) -> DataFrame:
    """Return class counts per topic and minute, with a moving average rating and cumulative net sentiment."""
    minute_counts = by_topic.groupBy(
        "topic", period_start("ts", MINUTE).alias("minute_start")
    ).agg(*class_counts())
    topic_window = Window.partitionBy("topic").orderBy("micros")
    moving_window = topic_window.rangeBetween(-(window_minutes - 1) * MINUTE, 0)
    cumulative_window = topic_window.rowsBetween(Window.unboundedPreceding, 0)
    return minute_counts.withColumn("micros", F.unix_micros("minute_start")).select(
        *minute_counts.columns,
        (
            F.sum(net_sentiment()).over(moving_window)
            / F.sum(class_total()).over(moving_window)
        ).alias("moving_mean"),
        F.sum(net_sentiment()).over(cumulative_window).alias("running_net"),
    )


def find_sentiment_swings(
    by_topic: DataFrame, window_micros: int = 10 * MINUTE, top: int = 10
) -> DataFrame:
    """Return each topic's ``top`` time windows by absolute change in net sentiment from the previous window."""
    # Assign each post to its own window and to the next one's previous_net, so the next gets a row even if empty.
    exploded = by_topic.select(
        "topic",
        "ts",
        F.col("ratings").cast("bigint"),
        F.explode(F.lit([0, 1])).alias("ahead"),
    )
    window_start = add_micros(
        period_start("ts", window_micros), F.col("ahead").cast("bigint") * window_micros
    )
    swings = (
        exploded.groupBy("topic", window_start.alias("window_start"))
        .agg(
            F.expr("sum(ratings * (1 - ahead)) AS net"),
            F.expr("sum(ratings * ahead) AS previous_net"),
        )
        .selectExpr("*", "net - previous_net AS swing")
        .filter("swing <> 0")
    )
    ranked = top_k_per_group(
        swings, ["topic"], [F.abs("swing").desc(), "window_start"], top
    )
    return ranked.select(
        "topic", "rank", "window_start", "net", "previous_net", "swing"
    )


def build_topic_day_rollup(by_topic: DataFrame) -> DataFrame:
    """Roll up post, author and class counts and share of voice by topic and day. Subtotals count each post once."""
    # A null topic represents all topics. A plain cube would count a post once per topic in that subtotal.
    grouped_posts = (
        by_topic.select(
            "post_id",
            "user_id",
            "ratings",
            utc_date("ts").alias("day"),
            F.explode(F.array("topic", F.lit(None))).alias("topic"),
        )
        .distinct()
        .groupingSets([["topic", "day"], ["topic"]], "topic", "day")
    )
    counts = grouped_posts.agg(
        F.count("*").alias("n_posts"),
        F.count_distinct("user_id").alias("n_authors"),
        *class_counts(),
    )
    has_topic = F.col("topic").isNotNull()
    has_day = F.col("day").isNotNull()
    level = (
        F.when(has_topic & has_day, "topic_day")
        .when(has_topic, "topic")
        .when(has_day, "day")
        .otherwise("all")
    )
    # The subtotal is the maximum count in its day or topic partition.
    subtotal = F.when(
        has_topic, F.max("n_posts").over(Window.partitionBy("day"))
    ).otherwise(F.max("n_posts").over(Window.partitionBy("topic")))
    return counts.select(
        level.alias("level"), "*", (F.col("n_posts") / subtotal).alias("share_of_voice")
    )


def rank_sentiment_terms(matches: DataFrame, top: int = 10) -> DataFrame:
    """Return the top positive and negative terms per topic and lexicon, from lexicon matches with a ``topic``."""
    totals = (
        matches.groupBy("topic", "lexicon", "term")
        .agg(F.count("*").alias("n_tokens"), F.sum("score").alias("contribution"))
        .filter("contribution <> 0")
        .withColumn("side", to_sentiment(F.col("contribution")))
    )
    ranked = top_k_per_group(
        totals,
        ["topic", "lexicon", "side"],
        [F.abs("contribution").desc(), "term"],
        top,
    )
    return ranked.select(
        "topic", "lexicon", "side", "rank", "term", "n_tokens", "contribution"
    )


def find_strongest_posts(by_topic: DataFrame, top: int = 5) -> DataFrame:
    """Return the most positive and most negative distinct texts per topic and day, by total lexicon score."""
    distinct_texts = (
        by_topic.filter("ratings <> 0")
        .groupBy("topic", utc_date("ts").alias("day"), "sentiment", "text")
        .agg(
            F.min("post_id").alias("post_id"),
            F.expr(f"min({' + '.join(SCORE_COLUMNS)}) AS total"),
        )
    )
    strength = F.expr("IF(sentiment = 'positive', total, -total)")
    ranked = top_k_per_group(
        distinct_texts, ["topic", "day", "sentiment"], [strength.desc(), "post_id"], top
    )
    return ranked.select(
        "topic", "day", "sentiment", "rank", "post_id", "total", "text"
    )


def compute_author_weighted_sentiment(by_topic: DataFrame) -> DataFrame:
    """Compute each class's share of a topic in two ways: weighting posts equally and weighting authors equally."""
    author_counts = (
        by_topic.groupBy("topic", "user_id")
        .agg(*class_counts())
        .withColumn("total", class_total())
    )
    shares_sql = ", ".join(
        f"struct('{name}' AS sentiment, sum({name}) / sum(total) AS post_share, avg({name} / total) AS author_share)"
        for name in SENTIMENTS
    )
    return (
        author_counts.groupBy("topic")
        .agg(F.count("*").alias("n_authors"), F.expr(f"array({shares_sql}) AS shares"))
        .select("topic", "n_authors", F.inline_outer("shares"))
        .select("topic", "sentiment", "n_authors", "post_share", "author_share")
    )


def compute_retweet_weighted_sentiment(
    by_topic: DataFrame, posts: DataFrame
) -> DataFrame:
    """Compute post counts, retweet counts and share of reach per topic and class. ``posts`` has every post once."""
    retweet_counts = (
        posts.filter("retweet_of_id <> post_id")
        .groupBy(F.col("retweet_of_id").alias("post_id"))
        .count()
    )
    reach = F.col("n_posts") + F.col("n_retweets")
    return (
        by_topic.join(retweet_counts, "post_id", "left")
        .fillna(0, ["count"])
        .groupBy("topic", "sentiment")
        .agg(
            F.count("*").alias("n_posts"),
            F.sum("count").alias("n_retweets"),
            F.max("count").alias("max_retweets"),
        )
        .withColumn(
            "reach_share", reach / F.sum(reach).over(Window.partitionBy("topic"))
        )
    )
