"""Filter and deduplicate deliveries into the posts to rate. A post can be delivered more than once."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.text import matches_phrase
from crowdtone.operators.shaping import top_k_per_group

# Default filter settings, which jobs can override: the tracked phrases, the language tag, and the
# prefix that marks a retweet.
TRACKED_PHRASES = ("crystal palace",)
LANGUAGE = "en"
RETWEET_PREFIX = "RT"


def in_language(language: str = LANGUAGE) -> Column:
    """Return whether the source's language tag equals ``language`` exactly."""
    return F.col("lang") == language


def is_original(prefix: str = RETWEET_PREFIX) -> Column:
    """Return whether the text does not start with the retweet prefix, or null if the text is null."""
    return ~F.col("text").startswith(prefix)


def is_tracked(phrases: Sequence[str] = TRACKED_PHRASES) -> Column:
    """Return whether the text matches any of ``phrases``. Always true if ``phrases`` is empty."""
    tracked = F.lit(not phrases)
    for phrase in phrases:
        tracked |= matches_phrase("text", phrase)
    return tracked


def has_tag_symbol(symbols: str = "#@") -> Column:
    """Return whether the text contains any of ``symbols``, as a cheap prefilter for jobs that process tags."""
    return reduce(operator.or_, [F.col("text").contains(symbol) for symbol in symbols])


def filter_language(posts: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Keep posts whose source language tag equals ``language`` exactly. No language detection is performed."""
    return posts.filter(in_language(language))


def drop_retweets(posts: DataFrame, prefix: str = RETWEET_PREFIX) -> DataFrame:
    """Drop posts whose text is null or starts with ``prefix``: ``RTE news`` is dropped, ``rt @fan`` is kept."""
    return posts.filter(is_original(prefix))


def filter_phrases(
    posts: DataFrame, phrases: Sequence[str] = TRACKED_PHRASES
) -> DataFrame:
    """Keep posts that contain every word of at least one of ``phrases``."""
    return posts.filter(is_tracked(phrases))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries, keeping the earliest received row for each post.

    Each task emits one row per post, regardless of how often it was delivered. The result is
    partitioned by ``post_id``, so scoring needs no further shuffle.
    """
    return top_k_per_group(
        deliveries, ["post_id"], ["received_at"], 1, "delivery"
    ).drop("delivery")


def nullify_unrated_texts(
    deliveries: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Null out the text of retweets, other languages and rows that fail ``condition``, to reduce shuffle size.

    The rows must be kept: dropping a post's first delivery would let a later one be treated as the first.
    """
    return deliveries.withColumn(
        "text", F.when(in_language() & is_original() & condition, F.col("text"))
    )


def get_accepted_posts(
    deliveries: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Return posts whose first delivery is in ``LANGUAGE``, has text, is not a retweet and meets ``condition``."""
    return first_deliveries(nullify_unrated_texts(deliveries, condition)).filter(
        "text IS NOT NULL"
    )
