"""Sketch- and sample-based approximations for metrics that are too expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.clock import utc_date
from crowdtone.functions.sentiment import (
    LEXICONS,
    SENTIMENTS,
    class_counts,
    class_total,
    score_column,
)
from crowdtone.operators.shaping import top_k_per_group
from crowdtone.operators.staging import (
    checkpoint,
    checkpoint_with_metrics,
    prepare_lookup,
)

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Sketches of 2^14 entries have a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has a count error of at most about 0.02% of the total tokens.
_MAX_TRACKED_TERMS = 10_000
_MERGE_SHARDS = 64
_Z_95 = 1.96


def build_daily_author_sketches(topic_posts: DataFrame) -> DataFrame:
    """Count posts and build a HyperLogLog sketch of their authors per topic, sentiment and day."""
    return topic_posts.groupBy("topic", "sentiment", utc_date("ts").alias("day")).agg(
        F.count("*").alias("n_posts"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("authors"),
    )


def estimate_authors_between(
    sketches: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Merge daily sketches into post counts and author estimates per topic and sentiment. Both dates are inclusive."""
    return (
        sketches.filter(
            F.col("day").between(start_date.isoformat(), end_date.isoformat())
        )
        .groupBy("topic", "sentiment")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
        )
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per day, plus a rollup across all days with a null ``day``."""
    daily = sketches.withColumn(
        "approx_authors", F.hll_sketch_estimate("authors")
    ).drop("authors")
    return daily.unionByName(
        estimate_authors_between(sketches), allowMissingColumns=True
    )


def estimate_audience_overlap(topic_posts: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of authors for each pair of topics.

    Each topic's authors are first aggregated into a theta sketch, so the self-join pairs topics rather
    than posts or authors.
    """
    audiences = topic_posts.groupBy("topic").agg(
        F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("audience")
    )
    audiences, metrics = checkpoint_with_metrics(audiences, n_topics=F.count("*"))
    topic_indices = audiences.select(
        "topic", F.row_number().over(Window.orderBy("topic")).alias("number")
    )
    indexed = audiences.join(topic_indices, "topic")
    topic_b_index = F.explode(
        F.sequence(F.col("number") + 1, F.lit(metrics["n_topics"]))
    ).alias("number")
    return (
        indexed.filter(F.col("number") < metrics["n_topics"])
        .select(
            F.col("topic").alias("topic_a"), F.col("audience").alias("a"), topic_b_index
        )
        .join(
            indexed.selectExpr("topic AS topic_b", "audience AS b", "number"), "number"
        )
        .selectExpr(
            "topic_a",
            "topic_b",
            f"theta_sketch_estimate(theta_union(a, b, {_SKETCH_BITS})) AS approx_either",
            "least(theta_sketch_estimate(theta_intersection(a, b)), approx_either) AS approx_both",
        )
    )


def estimate_score_quantiles(
    rated_posts: DataFrame, percentiles: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate percentiles of each lexicon's post scores per day."""
    fractions = [pct / 100 for pct in percentiles]
    quantiles = [
        F.percentile_approx(
            F.col(score_column(name)).cast("double"), fractions, _QUANTILE_ACCURACY
        ).alias(name)
        for name in LEXICONS
    ]
    return (
        rated_posts.groupBy(utc_date("ts").alias("day"))
        .agg(F.count("*").alias("n_posts"), *quantiles)
        .unpivot(["day", "n_posts"], list(LEXICONS), "lexicon", "scores")
        .select(
            "lexicon", "day", "n_posts", F.posexplode("scores").alias("nth", "score")
        )
        .select(
            "lexicon",
            "day",
            F.get(F.lit(list(percentiles)), "nth").alias("pct"),
            "n_posts",
            "score",
        )
    )


def estimate_frequent_terms(
    tokens: DataFrame, least_share: float = 0.0015
) -> DataFrame:
    """Return the terms estimated to make up at least ``least_share`` of the tokens in each ``sentiment``.

    There are only three groups, so sketches are merged in two stages to avoid a bottleneck on three tasks.
    """
    if least_share < 2 / _MAX_TRACKED_TERMS:
        raise ValueError(
            f"A sketch of {_MAX_TRACKED_TERMS} terms can't find shares below {2 / _MAX_TRACKED_TERMS}."
        )
    top_terms_sql = f"approx_top_k_estimate(sketch, {int(2 / least_share)})"
    return (
        tokens.withColumn("shard", F.spark_partition_id() % _MERGE_SHARDS)
        .groupBy("sentiment", "shard")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(term, {_MAX_TRACKED_TERMS}) AS sketch"),
        )
        .groupBy("sentiment")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TERMS}) AS sketch"),
        )
        .selectExpr(
            "sentiment", f"inline({top_terms_sql}) AS (term, approx_count)", "n_tokens"
        )
        .filter(F.col("approx_count") >= least_share * F.col("n_tokens"))
    )


def sample_posts(posts: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each post, with all its deliveries, with probability ``fraction``.

    Sampling uses a hash of ``post_id``, so it is deterministic regardless of row order or task retries.
    """
    n_buckets = 2**40
    return posts.filter(
        F.pmod(F.xxhash64(F.lit(seed), "post_id"), F.lit(n_buckets))
        < int(fraction * n_buckets)
    )


def estimate_class_shares(sampled_posts: DataFrame) -> DataFrame:
    """Compute each class's count and share in a rated sample, with the share's 95% margin of error."""
    counts = sampled_posts.agg(*class_counts()).withColumn("n", class_total())
    return counts.unpivot("n", list(SENTIMENTS), "sentiment", "n_sampled").selectExpr(
        "sentiment",
        "n_sampled",
        "try_divide(n_sampled, n) AS share",
        f"{_Z_95} * sqrt(try_divide(share * (1 - share), n)) AS margin",
    )


def stratified_sample(
    topic_posts: DataFrame, posts: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` posts per topic and sentiment, then look up text in ``posts`` for only those rows."""
    stratum = ["topic", "sentiment"]
    post_ids = checkpoint(topic_posts.select(*stratum, "post_id"))
    stratum_sizes = post_ids.groupBy(*stratum).agg(F.count("*").alias("group_size"))
    sampled = top_k_per_group(
        post_ids,
        stratum,
        [F.xxhash64(F.lit(seed), "topic", "post_id"), "post_id"],
        size,
        "draw",
    )
    sampled = prepare_lookup(sampled.join(stratum_sizes, stratum))
    texts = posts.join(sampled, "post_id", "left_semi")
    return texts.join(sampled, "post_id").select(
        *stratum, "draw", "group_size", "post_id", "text"
    )
