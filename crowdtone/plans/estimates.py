"""Jobs that compute approximate results from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators import estimates
from crowdtone.operators.tokens import tokenize_posts
from crowdtone.operators.topics import track_keywords
from crowdtone.plans.corpus import Corpus
from crowdtone.session import resolve_output_folder
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.table import publish_table


def approx_distinct_authors(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct authors for each topic and sentiment, per day and overall.

    Daily sketches are stored in ``author_sketches``, which ``estimate_authors_between`` can query for any date range.
    """
    sketches = estimates.build_daily_author_sketches(Corpus(spark, data).rated_by_topic)
    return estimates.estimate_distinct_authors(
        publish_table(
            sketches, f"{resolve_output_folder(spark, output)}/author_sketches"
        )
    )


def approx_audience_overlap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate how many authors each pair of topics shares, across all languages and including retweets."""
    corpus = Corpus(spark, data)
    return estimates.estimate_audience_overlap(
        track_keywords(corpus.posts, corpus.phrase_index)
    )


def approx_score_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate daily quantiles of each lexicon's post scores, to monitor drift and set thresholds."""
    return estimates.estimate_score_quantiles(Corpus(spark, data).rated)


def approx_frequent_terms(
    spark: SparkSession, data: DataLocation, *, least_share: float = 0.0015
) -> DataFrame:
    """Find frequent terms in positive, negative and neutral posts, with estimated counts."""
    corpus = Corpus(spark, data)
    tokens = tokenize_posts(corpus.rated.select("sentiment", "text"), corpus.stopwords)
    return estimates.estimate_frequent_terms(tokens, least_share)


def estimate_sentiment_shares(
    spark: SparkSession, data: DataLocation, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate an archive's sentiment shares by rating a random sample. Other posts are dropped at scan time."""
    sampled = Corpus(spark, data).rated_after(
        lambda posts: estimates.sample_posts(posts, fraction, seed)
    )
    return estimates.estimate_class_shares(sampled)


def sample_for_review(
    spark: SparkSession, data: DataLocation, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample rated posts, stratified by topic and sentiment, for manual review of their ratings."""
    corpus = Corpus(spark, data)
    return estimates.stratified_sample(
        corpus.rated_by_topic, corpus.accepted, size, seed
    )
