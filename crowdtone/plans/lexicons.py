"""Jobs that build, edit and inspect the lexicons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.operators import curation, edits, hashtags, lexicons, word_lists
from crowdtone.operators.posts import has_tag_symbol
from crowdtone.operators.shaping import cast_decimals_to_double
from crowdtone.operators.variants import build_phrase_entries
from crowdtone.plans.corpus import Corpus
from crowdtone.session import resolve_output_folder
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.stored import open_lexicon_table
from crowdtone.sources.table import Table, publish_table


def parse_lexicon_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Classify every line of the four word lists as an entry, skipped or malformed."""
    return cast_decimals_to_double(
        word_lists.parse_lines(Corpus(spark, data).lines()).drop("raw_line")
    )


def build_lexicons(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Build the ``lexicons`` table from the word lists, and write their malformed lines to ``malformed_lines``."""
    raw_lists = Corpus(spark, data).lines()
    output = resolve_output_folder(spark, output)
    malformed = (
        word_lists.parse_lines(raw_lists)
        .filter("status = 'malformed'")
        .select("lexicon", "line_no", "raw_line")
    )
    Table(spark, f"{output}/malformed_lines").replace(malformed)
    return cast_decimals_to_double(
        publish_table(lexicons.build_lexicons(raw_lists), f"{output}/lexicons")
    )


def search_lexicon(
    spark: SparkSession,
    data: DataLocation,
    *,
    substring: str = "angry",
    lexicon: str = "emotion",
) -> DataFrame:
    """Look up the net scores of a lexicon's terms that contain a substring."""
    return cast_decimals_to_double(
        lexicons.search_lexicon(Corpus(spark, data).lexicons([lexicon]), substring)
    )


def merge_lexicon_edits(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Apply the curators' edits to the ``lexicons`` table, building it first if it doesn't exist.

    Edits to unknown lexicons go to the ``rejected_edits`` table. The latest edit per entry is stored in
    ``applied_edits``, so an older edit that arrives in a later run can't overwrite it.
    """
    corpus = Corpus(spark, data)
    output = resolve_output_folder(spark, output)
    lexicon_table = open_lexicon_table(spark, f"{output}/lexicons")
    if not lexicon_table.exists():
        lexicon_table.replace(lexicons.label_terms(corpus.lexicons()))

    incoming = corpus.table("lexicon_edits")
    Table(spark, f"{output}/rejected_edits", key=["edit_id"]).upsert(
        edits.rejected_edits(incoming)
    )
    applied = Table(spark, f"{output}/applied_edits")
    applied.replace(
        edits.get_latest_edits(
            incoming.unionByName(applied.read()) if applied.exists() else incoming
        )
    )

    latest_edits = lexicons.label_terms(applied.read()).select(
        "lexicon", "term", "score", "sentiment", "edit_id"
    )
    lexicon_table.upsert(
        latest_edits.filter("score IS NOT NULL"),
        removed=latest_edits.filter("score IS NULL"),
    )
    return cast_decimals_to_double(lexicon_table.read().drop("sentiment"))


def lexicon_history(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write the ``lexicon_history`` table: every version of every entry, with its validity period."""
    corpus = Corpus(spark, data)
    history = edits.build_lexicon_history(
        corpus.lexicons(), corpus.table("lexicon_edits")
    )
    return cast_decimals_to_double(
        publish_table(
            history, f"{resolve_output_folder(spark, output)}/lexicon_history"
        )
    )


def lexicon_coverage(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Measure how much of the corpus each lexicon covers, and how much of each lexicon is used."""
    corpus = Corpus(spark, data)
    return curation.lexicon_coverage(
        corpus.accepted, corpus.lexicons(), corpus.stopwords
    )


def lexicon_term_usage(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report each entry's match count and score contribution, and why some entries can never match."""
    corpus = Corpus(spark, data)
    return curation.lexicon_term_usage(
        corpus.accepted, corpus.lexicons(), corpus.stopwords
    )


def lexicon_conflicts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find terms with conflicting polarity across lexicons, and count the affected posts."""
    corpus = Corpus(spark, data)
    return cast_decimals_to_double(
        curation.find_lexicon_conflicts(
            corpus.rated, corpus.lexicons(), corpus.stopwords
        )
    )


def decisive_terms(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the ratings that would change without each term, so that curators know which scores to review first."""
    corpus = Corpus(spark, data)
    return curation.decisive_terms(corpus.rated_in_portions, corpus.vocabulary)


def missing_terms(
    spark: SparkSession, data: DataLocation, *, top: int = 500
) -> DataFrame:
    """List the most frequent out-of-vocabulary terms, as candidates to add to the lexicons."""
    corpus = Corpus(spark, data)
    return curation.find_missing_terms(corpus.rated, corpus.vocabulary, top)


def misread_phrases(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find lexicon phrases whose word-by-word score has the wrong polarity, and count the posts containing them."""
    corpus = Corpus(spark, data)
    entries = build_phrase_entries(corpus.lexicons(["phrase"]), corpus.stopwords)
    return cast_decimals_to_double(
        curation.find_misscored_phrases(corpus.accepted, entries)
    )


def induce_hashtag_lexicon(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    least_posts: int = 5,
) -> DataFrame:
    """Learn an emotion word list from the emotion hashtags that authors add to their posts.

    The ``induced_hashtag_lines`` table also stores each entry as a raw line, so other jobs can use it
    as their ``hashtag_lines`` input.
    """
    corpus = Corpus(spark, data)
    entries = hashtags.induce_hashtag_lexicon(
        corpus.accepted_where(has_tag_symbol("#")), corpus.stopwords, least_posts
    )
    # A tab inside a term would shift the line's fields, so the lexicon build reads them from a separate column.
    lines = entries.withColumn(
        "fields", F.array("emotion", "term", F.col("score").cast("string"))
    ).withColumns(
        {
            "line_no": F.monotonically_increasing_id() + 1,
            "raw_line": F.array_join("fields", "\t"),
        }
    )
    return publish_table(
        lines, f"{resolve_output_folder(spark, output)}/induced_hashtag_lines"
    ).select(*entries.columns)
