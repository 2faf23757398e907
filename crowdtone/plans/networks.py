"""Jobs that analyse authors, conversation threads and hashtag co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators import audiences, authors, campaigns, conversations, hashtags
from crowdtone.operators.posts import has_tag_symbol
from crowdtone.plans.corpus import Corpus
from crowdtone.sources.inputs import DataLocation


def author_sentiment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarise sentiment per author, including how often it flips and the longest negative streak."""
    return authors.author_sentiment(Corpus(spark, data).rated)


def sentiment_by_allegiance(
    spark: SparkSession, data: DataLocation, *, least_posts: int = 2
) -> DataFrame:
    """Break down each topic's sentiment by audience: its own supporters, other clubs' supporters and everyone else."""
    corpus = Corpus(spark, data)
    return audiences.sentiment_by_allegiance(
        corpus.rated_by_topic, corpus.table("phases"), least_posts
    )


def automated_accounts(
    spark: SparkSession,
    data: DataLocation,
    *,
    least_posts: int = 20,
    sleepless_hours: int = 20,
) -> DataFrame:
    """Flag high-volume authors who post at all hours or mostly post duplicates, which skews sentiment shares."""
    return audiences.flag_automated_accounts(
        Corpus(spark, data).rated, least_posts, sleepless_hours
    )


def thread_sentiment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Resolve each reply to its root post and aggregate sentiment per thread."""
    return conversations.thread_sentiment(Corpus(spark, data).posts_with_ratings)


def rank_influential_authors(
    spark: SparkSession, data: DataLocation, *, iterations: int = 15
) -> DataFrame:
    """Rank authors by influence in the retweet and reply graph, and report each author's own sentiment."""
    return conversations.rank_influential_authors(
        Corpus(spark, data).posts_with_ratings, iterations
    )


def group_hashtags(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cluster co-occurring hashtags into campaigns and report each campaign's sentiment."""
    return campaigns.group_hashtags(
        Corpus(spark, data).rated_where(has_tag_symbol("#"))
    )


def propagate_hashtag_polarity(
    spark: SparkSession, data: DataLocation, *, iterations: int = 10
) -> DataFrame:
    """Propagate polarity from known hashtags to co-occurring hashtags that are missing from the lexicon."""
    corpus = Corpus(spark, data)
    tagged_posts = corpus.accepted_where(has_tag_symbol("#"))
    return hashtags.propagate_hashtag_polarity(
        tagged_posts, corpus.lexicons(["hashtag"]), iterations
    )
