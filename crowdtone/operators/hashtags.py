"""Hashtag analysis: polarity propagation, trend detection and lexicon induction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.clock import HOUR, elapsed_micros, period_start
from crowdtone.functions.sentiment import EMOTIONS
from crowdtone.functions.text import extract_hashtags
from crowdtone.operators.graph import propagate_labels
from crowdtone.operators.posts import has_tag_symbol
from crowdtone.operators.shaping import top_k_per_group
from crowdtone.operators.staging import (
    checkpoint,
    checkpoint_with_metrics,
    prepare_lookup,
)
from crowdtone.operators.tokens import explode_distinct_terms

_NEUTRAL_POSITIVITY = 0.5


def count_tag_sets(posts: DataFrame, **aggregations: Column) -> DataFrame:
    """Return ``(set_id, tags, n_posts)`` per distinct hashtag set, so duplicate posts are processed only once."""
    by_tag_set = posts.filter(has_tag_symbol("#")).groupBy(
        extract_hashtags("text").alias("tags")
    )
    extra_aggs = [expr.alias(name) for name, expr in aggregations.items()]
    return checkpoint(
        by_tag_set.agg(
            F.min("post_id").alias("set_id"), F.count("*").alias("n_posts"), *extra_aggs
        )
    )


def propagate_hashtag_polarity(
    posts: DataFrame, hashtag_lexicon: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score each hashtag's ``positivity`` from 0 to 1 by propagating fixed lexicon seeds to co-occurring hashtags."""
    memberships = count_tag_sets(posts).selectExpr(
        "set_id AS group_id", "n_posts AS weight", "explode(tags) AS node"
    )
    seed_entries = hashtag_lexicon.filter("startswith(term, '#') AND score <> 0")
    seeds = prepare_lookup(
        seed_entries.selectExpr("term AS node", "double(score > 0) AS seed")
    )
    propagated = propagate_labels(memberships, seeds, _NEUTRAL_POSITIVITY, iterations)
    # Clamp to [0, 1], since floating-point rounding can push values slightly out of range.
    positivity_sql = (
        f"least(1D, greatest(0D, coalesce(seed, value, {_NEUTRAL_POSITIVITY})))"
    )
    return (
        memberships.select("node")
        .distinct()
        .join(seeds, "node", "left")
        .join(propagated, "node", "left")
        .selectExpr(
            "node AS tag",
            "seed IS NOT NULL AS known",
            f"{positivity_sql} AS positivity",
        )
    )


def induce_hashtag_lexicon(
    posts: DataFrame, stopwords: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Learn ``(emotion, term, score, n_posts)`` from the posts that contain exactly one emotion hashtag.

    The score is the log2 likelihood ratio of the term under that emotion versus all other
    emotions, with additive smoothing of 0.5 on each count.
    """
    emotion_tags = F.array_intersect(
        extract_hashtags("text"), F.lit([f"#{emotion}" for emotion in EMOTIONS])
    )
    labelled_posts = (
        posts.filter(has_tag_symbol("#"))
        .select("text", emotion_tags.alias("named"))
        .filter("size(named) = 1")
        .selectExpr("text", "substr(named[0], 2) AS emotion")
    )
    count_exprs = {
        emotion: F.count_if(F.col("emotion") == emotion) for emotion in EMOTIONS
    }
    labelled_posts, counts = checkpoint_with_metrics(labelled_posts, **count_exprs)
    total_posts = sum(counts.values())

    rows = ", ".join(
        f"'{emotion}', {emotion}, {n}L, {total_posts - n}L"
        for emotion, n in counts.items()
    )
    return (
        explode_distinct_terms(labelled_posts, stopwords)
        .groupBy("term")
        .agg(
            F.count("*").alias("term_posts"),
            *[expr.alias(emotion) for emotion, expr in count_exprs.items()],
        )
        .filter(F.col("term_posts") >= min_posts)
        .selectExpr(
            "term",
            "term_posts",
            f"stack({len(counts)}, {rows}) AS (emotion, n_posts, own_size, other_size)",
        )
        .selectExpr(
            "*",
            "CAST(2 * n_posts + 1 AS decimal(18)) * (other_size + 1) AS inside",
            "CAST(2 * (term_posts - n_posts) + 1 AS decimal(18)) * (own_size + 1) AS outside",
        )
        .filter("n_posts > 0 AND inside > outside")
        .selectExpr(
            "emotion",
            "term",
            "log2(double(inside) / double(outside)) AS score",
            "n_posts",
        )
    )


def count_tags_by_hour(tagged: DataFrame) -> DataFrame:
    """Aggregate rated posts with a ``tags`` array into ``(hour_start, tag, n_posts, net)``."""
    post_tags = tagged.select(
        period_start("ts", HOUR).alias("hour_start"),
        F.explode("tags").alias("tag"),
        "ratings",
    )
    return post_tags.groupBy("hour_start", "tag").agg(
        F.count("*").alias("n_posts"), F.sum("ratings").alias("net")
    )


def rank_trending_tags(counts: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each hour's ``top_k`` hashtags by hour-over-hour growth, given the output of ``count_tags_by_hour``."""
    tag_window = Window.partitionBy("tag").orderBy("hour_start")
    is_consecutive_hour = (
        elapsed_micros(F.lag("hour_start").over(tag_window), "hour_start") == HOUR
    )
    growth = F.col("n_posts") - F.when(
        is_consecutive_hour, F.lag("n_posts").over(tag_window)
    ).otherwise(0)
    growing_tags = counts.withColumn("growth", growth).filter("growth > 0")
    ranked = top_k_per_group(
        growing_tags, ["hour_start"], [F.desc("growth"), "tag"], top_k
    )
    return ranked.selectExpr(
        "hour_start", "rank", "tag", "n_posts", "growth", "net / n_posts AS mean_rating"
    )
