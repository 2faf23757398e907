"""Each pipeline stage from delivery to result as a standalone job, for tracing and explaining ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crowdtone.functions.sentiment import SCORE_COLUMNS
from crowdtone.operators import posts, results, scoring, tokens, topics
from crowdtone.operators.posts import LANGUAGE, RETWEET_PREFIX, TRACKED_PHRASES
from crowdtone.operators.shaping import cast_decimals_to_double
from crowdtone.plans.corpus import Corpus
from crowdtone.sources.inputs import DataLocation


def read_posts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read all deliveries with the declared schema."""
    return Corpus(spark, data).deliveries


def track_keywords(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign each post to every topic whose phrases it matches, including retweets and all languages."""
    corpus = Corpus(spark, data)
    return topics.track_keywords(corpus.posts, corpus.phrase_index).select(
        "post_id", "topic", "n_phrases"
    )


def filter_language(
    spark: SparkSession, data: DataLocation, *, language: str = LANGUAGE
) -> DataFrame:
    """Return the deliveries that pass the language filter."""
    return posts.filter_language(Corpus(spark, data).deliveries, language)


def drop_retweets(
    spark: SparkSession, data: DataLocation, *, prefix: str = RETWEET_PREFIX
) -> DataFrame:
    """Return the deliveries that pass the retweet filter."""
    return posts.drop_retweets(Corpus(spark, data).deliveries, prefix)


def drop_noise_tokens(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Tokenize the accepted posts, dropping links, mentions and hashtags but keeping stop words."""
    return tokens.drop_noise_tokens(
        tokens.split_posts(Corpus(spark, data).accepted.select("post_id", "text"))
    )


def remove_stopwords(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Tokenize the accepted posts, dropping stop words but keeping links, mentions and hashtags."""
    corpus = Corpus(spark, data)
    return tokens.remove_stopwords(
        tokens.split_posts(corpus.accepted.select("post_id", "text")), corpus.stopwords
    )


def tokenize_posts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the token table from the accepted posts, excluding noise tokens and stop words."""
    return Corpus(spark, data).tokens


def match_lexicons(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return every token that matches a lexicon entry, to explain the ratings."""
    corpus = Corpus(spark, data)
    return cast_decimals_to_double(
        tokens.match_lexicons(corpus.tokens, corpus.lexicons())
    )


def score_posts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each accepted post's total score per lexicon."""
    return cast_decimals_to_double(
        Corpus(spark, data).rated.select("post_id", *SCORE_COLUMNS)
    )


def vote_sentiment(
    spark: SparkSession, data: DataLocation, *, rule: str = "gated"
) -> DataFrame:
    """Rate each accepted post by gated or majority vote."""
    return scoring.vote_sentiment(Corpus(spark, data).rated, rule).select(
        "post_id", "ratings", "sentiment"
    )


def label_place(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Label each post with its place as it would appear in the result log."""
    return results.label_place(Corpus(spark, data).posts).select("post_id", "place")


def project_results(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Project all rated posts to the result schema, regardless of topic."""
    return results.project_results(results.label_place(Corpus(spark, data).rated))


def results_json(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Serialize all rated posts as JSON result records, regardless of topic."""
    return results.results_json(project_results(spark, data))


def count_per_batch(
    spark: SparkSession,
    data: DataLocation,
    *,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
) -> DataFrame:
    """Count the deliveries that the main job accepts in each 10-second arrival batch."""
    return results.count_per_batch(
        results.filter_tracked_deliveries(
            Corpus(spark, data).deliveries, phrases, language
        )
    )


def dedup_per_batch(
    spark: SparkSession,
    data: DataLocation,
    *,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
) -> DataFrame:
    """Deduplicate each batch by text and place, counting the deliveries in each group."""
    tracked = results.filter_tracked_deliveries(
        Corpus(spark, data).deliveries, phrases, language
    )
    return results.dedup_per_batch(tracked).select(
        "batch_id", "text", "place", "n_posts"
    )
