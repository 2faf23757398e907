"""Curator edits to lexicons: ``(edit_id, edited_at, lexicon, term, score)``, where a null score deletes the term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.exact import SCORE_TYPE
from crowdtone.functions.sentiment import LEXICONS, SCORE_COLUMNS
from crowdtone.functions.text import split_tokens
from crowdtone.operators.scoring import Vocabulary, rate_posts
from crowdtone.operators.staging import prepare_lookup

ENTRY_KEY = ["lexicon", "term"]


def get_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that reference a known lexicon. Replayed rows are not deduplicated."""
    return edits.filter(F.col("lexicon").isin(*LEXICONS)).withColumn(
        "score", F.col("score").cast(SCORE_TYPE)
    )


def rejected_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct edits that reference an unknown lexicon."""
    return edits.filter(~F.col("lexicon").isin(*LEXICONS)).distinct()


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each entry, breaking timestamp ties by the highest ``edit_id``."""
    latest = F.max(F.struct("edited_at", "edit_id", "score")).alias("last")
    return (
        get_valid_edits(edits)
        .groupBy(*ENTRY_KEY)
        .agg(latest)
        .select(*ENTRY_KEY, "last.*")
    )


def apply_edits(lexicons: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply upserts and deletes, returning ``(lexicon, term, score, edit_id)``; ``edit_id`` is null if unedited."""
    latest_edits = get_latest_edits(edits).select(*ENTRY_KEY, "score", "edit_id")
    unedited = lexicons.select(*ENTRY_KEY, "score").join(
        latest_edits, ENTRY_KEY, "left_anti"
    )
    return unedited.unionByName(
        latest_edits.filter("score IS NOT NULL"), allowMissingColumns=True
    )


def build_lexicon_history(lexicons: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every entry, with each version valid over ``[valid_from, valid_to)``.

    ``valid_from`` is null for entries from the base lexicons, and ``valid_to`` is null for current versions.
    """
    changes = (
        get_valid_edits(edits)
        .groupBy(*ENTRY_KEY, F.col("edited_at").alias("valid_from"))
        .agg(F.max_by("score", "edit_id").alias("score"))
    )
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy(
        F.asc_nulls_first("valid_from")
    )
    return (
        changes.unionByName(
            lexicons.select(*ENTRY_KEY, "score"), allowMissingColumns=True
        )
        .withColumn("valid_to", F.lead("valid_from").over(entry_window))
        .filter("score IS NOT NULL")
        .select(
            *ENTRY_KEY,
            F.row_number().over(entry_window).alias("version"),
            "score",
            "valid_from",
            "valid_to",
        )
    )


def rerate_changed(
    rated_posts: DataFrame, edits: DataFrame, updated_vocabulary: Vocabulary
) -> DataFrame:
    """Re-rate and return the posts whose scores change under ``updated_vocabulary``, adding ``old_ratings``.

    Only posts that contain an edited term are shuffled and scored.
    """
    edited_terms = prepare_lookup(get_valid_edits(edits).select("term").distinct())
    candidates = (
        rated_posts.withColumn(
            "term", F.explode(F.array_distinct(split_tokens("text")))
        )
        .join(edited_terms, "term", "left_semi")
        # Pack the columns into a struct: scoring sorts one row per scored token, and each column widens those rows.
        .select(
            "post_id",
            F.struct(*rated_posts.drop("post_id", "sentiment").columns).alias("old"),
        )
        .dropDuplicates(["post_id"])
    )
    previous = F.col("old")
    rerated = rate_posts(candidates, updated_vocabulary, split=split_tokens("old.text"))
    changed = rerated.filter(
        F.array(*SCORE_COLUMNS) != F.array(*[previous[name] for name in SCORE_COLUMNS])
    )
    columns = [
        name if name in rerated.columns else previous[name].alias(name)
        for name in rated_posts.columns
    ]
    return changed.select(*columns, previous["ratings"].alias("old_ratings"))
