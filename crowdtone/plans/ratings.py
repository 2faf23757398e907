"""Jobs that rate an archive of posts, update stored ratings or apply alternative scoring methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.sentiment import EMOTIONS, SCORE_COLUMNS
from crowdtone.operators import edits, scoring, variants
from crowdtone.operators.scoring import Vocabulary
from crowdtone.operators.shaping import cast_decimals_to_double
from crowdtone.operators.staging import checkpoint_with_metrics
from crowdtone.plans.corpus import Corpus
from crowdtone.session import resolve_output_folder
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.stored import open_rated_table
from crowdtone.sources.table import FILE_COLUMN, Table, publish_table


def rate_posts(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Rate an archive against all four lexicons and write ``rated_posts`` for downstream jobs."""
    published = publish_table(
        Corpus(spark, data).rated, f"{resolve_output_folder(spark, output)}/rated_posts"
    )
    return cast_decimals_to_double(
        published.select(
            "post_id", "ts", "user_id", *SCORE_COLUMNS, "ratings", "sentiment"
        )
    )


def get_or_create_ratings_table(corpus: Corpus, output: str) -> Table:
    """Return the ``rated_posts`` table in ``output``, building it from the archive if it doesn't exist."""
    table = open_rated_table(corpus.spark, f"{output}/rated_posts")
    if not table.exists():
        table.replace(corpus.rated)
    return table


def rerate_after_edits(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Update ``rated_posts`` to reflect the lexicon edits and return the posts changed by this run."""
    corpus = Corpus(spark, data)
    table = get_or_create_ratings_table(corpus, resolve_output_folder(spark, output))
    lexicon_edits = corpus.table("lexicon_edits")
    edited_vocabulary = Vocabulary.of_lexicons(
        edits.apply_edits(corpus.lexicons(), lexicon_edits), corpus.stopwords
    )
    rerated = edits.rerate_changed(
        table.read_with_files(), lexicon_edits, edited_vocabulary
    )
    # The table has one row per post, so only the files containing changed posts need to be rewritten.
    changed, metrics = checkpoint_with_metrics(
        rerated, files=F.collect_set(FILE_COLUMN)
    )
    if metrics["files"]:
        table.upsert(changed.drop("old_ratings", FILE_COLUMN), files=metrics["files"])
    return cast_decimals_to_double(
        changed.selectExpr(
            "post_id", *SCORE_COLUMNS, "old_ratings", "ratings AS new_ratings"
        )
    )


def rate_posts_as_of(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rate each post using the lexicons as of its timestamp, to reproduce historical reports."""
    corpus = Corpus(spark, data)
    history = edits.build_lexicon_history(
        corpus.lexicons(), corpus.table("lexicon_edits")
    )
    rated = scoring.rate_posts(
        corpus.accepted,
        Vocabulary.of_lexicons(history, corpus.stopwords),
        as_of=F.col("ts"),
    )
    return cast_decimals_to_double(
        rated.select("post_id", "ts", *SCORE_COLUMNS, "ratings")
    )


def score_phrases(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score posts with the phrase lexicon's bigrams and trigrams, which single-token matching misses."""
    corpus = Corpus(spark, data)
    entries = variants.build_phrase_entries(
        corpus.lexicons(["phrase"]), corpus.stopwords
    )
    return cast_decimals_to_double(variants.score_phrases(corpus.accepted, entries))


def score_hashtags(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rate posts with their hashtags included, using the hashtag lexicon's ``#`` entries."""
    corpus = Corpus(spark, data)
    return cast_decimals_to_double(
        variants.score_hashtags(
            corpus.accepted, corpus.vocabulary, corpus.lexicons(["hashtag"])
        )
    )


def score_with_negation(
    spark: SparkSession, data: DataLocation, *, reach: int = 3
) -> DataFrame:
    """Rate posts, inverting the score of words up to ``reach`` positions after a negation."""
    corpus = Corpus(spark, data)
    return cast_decimals_to_double(
        variants.score_with_negation(corpus.accepted, corpus.vocabulary, reach)
    )


def score_without_punctuation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rate posts, ignoring attached punctuation and line breaks that would prevent lexicon matches."""
    corpus = Corpus(spark, data)
    return cast_decimals_to_double(
        variants.score_without_punctuation(
            corpus.accepted, corpus.lexicons(), corpus.stopwords
        )
    )


def score_emotions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score each post on the eight emotions that a rating combines into a single value."""
    return Corpus(spark, data).emotions.select("post_id", *EMOTIONS, "dominant")


def score_near_topic(
    spark: SparkSession, data: DataLocation, *, reach: int = 5
) -> DataFrame:
    """Rate each post once per topic it mentions, using the context window around the mention."""
    corpus = Corpus(spark, data)
    return variants.score_near_topic(corpus.accepted_by_topic, corpus.vocabulary, reach)


def score_intensity(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute an intensity score per post, normalised for post length and each lexicon's scale."""
    corpus = Corpus(spark, data)
    return variants.score_intensity(corpus.accepted, corpus.vocabulary)
