"""Jobs that report sentiment by lexicon, topic, time, match phase, place, tag and text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.text import extract_emoji
from crowdtone.operators import alerts, distributions, phases, repeats, trends
from crowdtone.operators.posts import TRACKED_PHRASES, has_tag_symbol, is_tracked
from crowdtone.operators.shaping import cast_decimals_to_double
from crowdtone.operators.tokens import match_lexicons, tokenize_posts
from crowdtone.plans.corpus import Corpus
from crowdtone.session import resolve_output_folder
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.table import publish_table


def compare_lexicons(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    phrases: Sequence[str] = TRACKED_PHRASES,
) -> DataFrame:
    """Write ``lexicon_comparison``: the sentiment distribution of tracked posts under each individual lexicon."""
    tracked = Corpus(spark, data).rated_where(is_tracked(phrases))
    return publish_table(
        distributions.compare_lexicons(tracked),
        f"{resolve_output_folder(spark, output)}/lexicon_comparison",
    )


def sentiment_by_phase(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write ``sentiment_by_phase``: the sentiment distribution per match and phase, from one club's perspective."""
    corpus = Corpus(spark, data)
    match_phases = corpus.table("phases")
    report = phases.sentiment_by_phase(corpus.rated_within(match_phases), match_phases)
    return publish_table(
        report, f"{resolve_output_folder(spark, output)}/sentiment_by_phase"
    )


def emotions_by_phase(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate the eight emotions per match and phase, from one club's perspective."""
    corpus = Corpus(spark, data)
    return phases.aggregate_emotions_by_phase(
        corpus.accepted_by_topic, corpus.table("phases"), corpus.emotion_vocabulary
    )


def sentiment_around_goals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate a club's sentiment in the minutes before and after goals, across all matches."""
    corpus = Corpus(spark, data)
    match_phases = corpus.table("phases")
    return phases.aggregate_sentiment_around_goals(
        corpus.rated_within(phases.build_goal_windows(match_phases)), match_phases
    )


def phase_keywords(
    spark: SparkSession, data: DataLocation, *, top: int = 10
) -> DataFrame:
    """Extract the most distinctive keywords for each type of match phase."""
    corpus = Corpus(spark, data)
    return phases.extract_phase_keywords(
        corpus.accepted_by_topic, corpus.table("phases"), corpus.stopwords, top
    )


def phase_mood_transitions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count authors' sentiment transitions between consecutive match phases."""
    corpus = Corpus(spark, data)
    match_phases = corpus.table("phases")
    return phases.count_phase_sentiment_transitions(
        corpus.rated_within(match_phases), match_phases
    )


def sentiment_timeline(
    spark: SparkSession, data: DataLocation, *, moving_minutes: int = 15
) -> DataFrame:
    """Build a per-minute sentiment time series for each topic, with a moving average and a running balance."""
    return trends.build_sentiment_timeline(
        Corpus(spark, data).rated_by_topic, moving_minutes
    )


def sentiment_swings(
    spark: SparkSession, data: DataLocation, *, top: int = 10
) -> DataFrame:
    """Find each topic's largest sentiment shifts without using the match schedule."""
    return trends.find_sentiment_swings(Corpus(spark, data).rated_by_topic, top=top)


def volume_bursts(
    spark: SparkSession, data: DataLocation, *, factor: int = 3, least_posts: int = 3
) -> DataFrame:
    """Detect spikes in a topic's post volume relative to the preceding hour, and report their sentiment."""
    return alerts.detect_volume_bursts(
        Corpus(spark, data).rated_by_topic, factor, least_posts
    )


def topic_day_rollup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report volume, authors and sentiment by topic and day, with subtotals and a grand total."""
    return trends.build_topic_day_rollup(Corpus(spark, data).rated_by_topic)


def top_sentiment_terms(
    spark: SparkSession, data: DataLocation, *, top: int = 10
) -> DataFrame:
    """Rank the terms with the largest positive and negative score contributions per topic and lexicon."""
    corpus = Corpus(spark, data)
    tokens = tokenize_posts(
        corpus.accepted_by_topic.select("topic", "text"), corpus.stopwords
    )
    return cast_decimals_to_double(
        trends.rank_sentiment_terms(match_lexicons(tokens, corpus.lexicons()), top)
    )


def strongest_posts(
    spark: SparkSession, data: DataLocation, *, top: int = 5
) -> DataFrame:
    """Select the most positive and most negative texts per topic and day, for quoting."""
    return cast_decimals_to_double(
        trends.find_strongest_posts(Corpus(spark, data).rated_by_topic, top)
    )


def author_weighted_sentiment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Weight authors equally per topic, so high-volume and automated accounts can't dominate sentiment shares."""
    return trends.compute_author_weighted_sentiment(Corpus(spark, data).rated_by_topic)


def retweet_weighted_sentiment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Weight each rated post by its retweets to show which sentiment is amplified."""
    corpus = Corpus(spark, data)
    return trends.compute_retweet_weighted_sentiment(
        corpus.rated_by_topic, corpus.posts
    )


def sentiment_by_place(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate sentiment on a one-degree latitude/longitude grid."""
    return distributions.aggregate_sentiment_by_place(Corpus(spark, data).rated)


def tag_sentiment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate sentiment for each hashtag and mentioned account."""
    return distributions.aggregate_sentiment_by_tag(
        Corpus(spark, data).rated_where(has_tag_symbol())
    )


def emoji_sentiment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score each emoji from the ratings of the posts containing it, since the lexicons cover very few emoji."""
    return distributions.aggregate_sentiment_by_emoji(
        Corpus(spark, data).rated_where(F.size(extract_emoji("text")) > 0)
    )


def repeated_texts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find texts duplicated across batches, such as chants and copy-paste campaigns, which inflate the totals."""
    corpus = Corpus(spark, data)
    return repeats.find_repeated_texts(corpus.accepted, corpus.vocabulary)
