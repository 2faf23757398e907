"""Counts of posts by sentiment: overall, by lexicon, by vote rule, by place, by tag and by emoji."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.place import grid_cell
from crowdtone.functions.sentiment import (
    GATE_LEXICON,
    LEXICONS,
    SCORE_COLUMNS,
    SENTIMENTS,
    net_sentiment,
    class_counts,
    class_total,
    gated_vote,
    majority_vote,
    score_column,
    to_sentiment,
    decimal_sign,
)
from crowdtone.functions.text import extract_emoji, extract_tags
from crowdtone.operators.shaping import fill_missing_combinations, unpivot_expr


def compute_sentiment_distribution(rated_posts: DataFrame) -> DataFrame:
    """Return ``(sentiment, n_posts, pct)`` for all three classes of ``ratings``."""
    return compute_class_shares(rated_posts.agg(*class_counts()))


def compute_class_shares(counts: DataFrame) -> DataFrame:
    """Unpivot a row of ``class_counts`` into one row per class, with percentages rounded to one decimal place."""
    by_class = counts.withColumn("total", class_total()).unpivot(
        "total", list(SENTIMENTS), "sentiment", "n_posts"
    )
    # Decimal division represents ties such as 0.35 exactly, so they round half up.
    pct = F.round(
        F.try_divide(F.col("n_posts").cast("decimal(19,0)") * 100, "total"), 1
    )
    return by_class.select("sentiment", "n_posts", pct.cast("double").alias("pct"))


def count_sign_patterns(rated_posts: DataFrame) -> DataFrame:
    """Count posts for each combination of signs of the four lexicon scores (at most 81 rows).

    Every vote rule depends only on these signs, so rules can be compared without rescanning the posts.
    """
    signs = [decimal_sign(F.col(name)).alias(name) for name in SCORE_COLUMNS]
    return rated_posts.groupBy(*signs).agg(F.count("*").alias("n_posts"))


def compare_lexicons(rated_posts: DataFrame) -> DataFrame:
    """Compute class counts for each lexicon, classifying posts by the sign of that lexicon's score."""
    predictions = unpivot_expr(
        "lexicon", {name: {"verdict": F.col(score_column(name))} for name in LEXICONS}
    )
    by_lexicon = (
        count_sign_patterns(rated_posts)
        .select("n_posts", predictions)
        .groupBy("lexicon")
    )
    return fill_missing_combinations(
        by_lexicon.agg(*class_counts("verdict", weight="n_posts")), lexicon=LEXICONS
    )


def compare_vote_rules(rated_posts: DataFrame) -> DataFrame:
    """Count posts for every combination of gated-vote and majority-vote sentiment."""
    gated = to_sentiment(gated_vote(SCORE_COLUMNS, score_column(GATE_LEXICON))).alias(
        "gated"
    )
    majority = to_sentiment(majority_vote(SCORE_COLUMNS)).alias("majority")
    counts = (
        count_sign_patterns(rated_posts)
        .groupBy(gated, majority)
        .agg(F.sum("n_posts").alias("n_posts"))
    )
    return fill_missing_combinations(counts, gated=SENTIMENTS, majority=SENTIMENTS)


def run_lexicon_ablation(rated_posts: DataFrame) -> DataFrame:
    """Leave each lexicon out of the vote in turn, and report class counts and the number of reclassified posts."""
    gate_col = score_column(GATE_LEXICON)
    votes = {}
    for name in LEXICONS:
        remaining_cols = [
            score_col for score_col in SCORE_COLUMNS if score_col != score_column(name)
        ]
        votes[name] = {
            "vote": gated_vote(
                remaining_cols, gate_col if gate_col in remaining_cols else None
            )
        }
    counts = (
        count_sign_patterns(rated_posts)
        .select(
            "n_posts",
            gated_vote(SCORE_COLUMNS, gate_col).alias("ratings"),
            unpivot_expr("left_out", votes),
        )
        .groupBy("left_out")
        .agg(
            *class_counts("vote", weight="n_posts"),
            F.expr("sum(IF(vote <> ratings, n_posts, 0)) AS n_changed"),
        )
    )
    return fill_missing_combinations(counts, left_out=LEXICONS)


def aggregate_sentiment_by_place(rated_posts: DataFrame) -> DataFrame:
    """Compute class counts, distinct authors and mean rating per grid cell (null for posts without a location)."""
    return rated_posts.groupBy(*grid_cell(F.col("lat"), F.col("lon"))).agg(
        *_sentiment_agg_exprs()
    )


def aggregate_sentiment_by_tag(rated_posts: DataFrame) -> DataFrame:
    """Compute class counts, distinct authors and mean rating per hashtag or mention, counting each once per post."""
    post_tags = rated_posts.select(
        "user_id",
        "ratings",
        F.explode(F.array_distinct(extract_tags("text"))).alias("tag"),
    )
    tag_kind = (
        F.when(F.col("tag").startswith("#"), "hashtag")
        .otherwise("mention")
        .alias("kind")
    )
    return post_tags.groupBy("tag", tag_kind).agg(*_sentiment_agg_exprs())


def aggregate_sentiment_by_emoji(rated_posts: DataFrame) -> DataFrame:
    """Compute class counts, distinct authors and mean rating per emoji, counting each once per post.

    ``score`` is the mean rating with Laplace (add-one) smoothing, as in Kralj Novak et al. (2015),
    which keeps rare emoji near zero.
    """
    post_emoji = rated_posts.select(
        "user_id", "ratings", F.explode(extract_emoji("text")).alias("emoji")
    )
    emoji_stats = post_emoji.groupBy("emoji").agg(*_sentiment_agg_exprs())
    return emoji_stats.withColumn(
        "score", net_sentiment() / (class_total() + len(SENTIMENTS))
    )


def _sentiment_agg_exprs() -> list[Column]:
    return [
        *class_counts(),
        F.count_distinct("user_id").alias("n_authors"),
        F.avg("ratings").alias("mean_rating"),
    ]
