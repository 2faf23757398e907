"""Build the main job's results, ``(batch_id, Tweet, ratings, place)``, deduplicated within each arrival batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.clock import arrival_batch_id
from crowdtone.functions.place import place_label
from crowdtone.functions.text import text_digest
from crowdtone.operators.posts import (
    LANGUAGE,
    TRACKED_PHRASES,
    drop_retweets,
    filter_language,
    filter_phrases,
)
from crowdtone.operators.scoring import Vocabulary, rate_posts

# Result fields, with the exact names and order that the report pages expect.
RESULT_FIELDS = ("Tweet", "ratings", "place")
RESULT_SCHEMA = "Tweet string, ratings double, place string"

RESULT_KEY = ["batch_id", "digest", "place"]


def filter_tracked_deliveries(
    deliveries: DataFrame,
    phrases: Sequence[str] = TRACKED_PHRASES,
    language: str = LANGUAGE,
) -> DataFrame:
    """Keep the deliveries that the main job rates, including redeliveries, and add ``batch_id``."""
    tracked = filter_phrases(
        drop_retweets(filter_language(deliveries, language)), phrases
    )
    return tracked.withColumn("batch_id", arrival_batch_id())


def label_place(posts: DataFrame) -> DataFrame:
    """Add ``place``, the coordinates formatted as a string."""
    return posts.withColumn("place", place_label(F.col("lat"), F.col("lon")))


def count_per_batch(tracked: DataFrame) -> DataFrame:
    """Return ``(batch_id, n_posts)``, counted before deduplication. Empty batches have no row."""
    return tracked.groupBy("batch_id").agg(F.count("*").alias("n_posts"))


def dedup_per_batch(tracked: DataFrame) -> DataFrame:
    """Deduplicate by batch, text and place, with each group's delivery count as ``n_posts``.

    A rating depends only on the text, so it is safe to deduplicate before rating.
    """
    keyed = label_place(tracked).withColumn("digest", text_digest("text"))
    return keyed.groupBy(*RESULT_KEY).agg(
        F.first("text").alias("text"), F.count("*").alias("n_posts")
    )


def rate_results(deduplicated: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rate the output of ``dedup_per_batch`` and select the result fields."""
    return project_results(rate_posts(deduplicated, vocabulary, key=RESULT_KEY))


def project_results(rated: DataFrame) -> DataFrame:
    """Select ``batch_id``, if present, and the result fields from posts that have ``ratings`` and ``place``."""
    batch_columns = ["batch_id"] if "batch_id" in rated.columns else []
    return rated.withColumnRenamed("text", "Tweet").select(
        *batch_columns, *RESULT_FIELDS
    )


def results_json(results: DataFrame) -> DataFrame:
    """Replace the result fields with ``value``, their single-line JSON representation."""
    return results.withColumn("value", F.to_json(F.struct(*RESULT_FIELDS))).drop(
        *RESULT_FIELDS
    )


def parse_results(records: DataFrame) -> DataFrame:
    """Parse the ``(batch_id, value)`` records from ``results_json`` back into results."""
    return records.withColumn("result", F.from_json("value", RESULT_SCHEMA)).select(
        "batch_id", "result.*"
    )
