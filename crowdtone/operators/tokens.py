"""Tokenize posts into one row per token, preserving each post's other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.text import (
    NOISE_PREFIXES,
    is_alphabetic,
    is_noise,
    split_non_empty_tokens,
    split_tokens,
)
from crowdtone.operators.scoring import Vocabulary
from crowdtone.operators.staging import prepare_lookup


def split_posts(posts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``pos`` and ``term``, one row per non-empty token."""
    tokens = posts.select("*", F.posexplode(split_tokens("text")).alias("pos", "term"))
    return tokens.drop("text").filter("term <> ''")


def drop_noise_tokens(
    tokens: DataFrame, prefixes: Sequence[str] = NOISE_PREFIXES
) -> DataFrame:
    """Drop links, mentions and hashtags. This is a plain prefix match, so ``t.v.`` is also dropped."""
    return tokens.filter(~is_noise(F.col("term"), prefixes))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop rows whose ``term`` exactly matches a stop word."""
    return tokens.join(
        prepare_lookup(stopwords), F.col("term") == F.col("word"), "left_anti"
    )


def tokenize_posts(posts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Split posts into tokens for lexicon lookup, removing noise and stop words."""
    return remove_stopwords(drop_noise_tokens(split_posts(posts)), stopwords)


def explode_distinct_pieces(posts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``term``, one row per distinct non-noise token in each post."""
    return drop_noise_tokens(
        posts.select(
            "*", F.explode(F.array_distinct(split_tokens("text"))).alias("term")
        ).drop("text")
    )


def explode_piece_counts(posts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``term`` and ``n_tokens``, one row per distinct non-empty token in each post.

    Counts come from run-length encoding the sorted tokens within each row, so no state is kept across posts.
    """
    run_bounds_sql = "filter(sequence(0, size(pieces)), at -> NOT get(pieces, at - 1) <=> get(pieces, at))"
    run_lengths_sql = "transform(slice(bounds, 2, size(bounds)), (stop, run) -> struct(pieces[stop - 1], stop - bounds[run]))"
    return (
        posts.withColumn("pieces", F.sort_array(split_non_empty_tokens("text")))
        .withColumn("bounds", F.expr(run_bounds_sql))
        .selectExpr(
            "* EXCEPT (text, pieces, bounds)",
            f"inline({run_lengths_sql}) AS (term, n_tokens)",
        )
    )


def explode_distinct_terms(posts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Like ``tokenize_posts``, but deduplicate terms within each post and omit the position."""
    return remove_stopwords(explode_distinct_pieces(posts), stopwords)


def find_out_of_vocabulary_words(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``explode_distinct_terms``, but keep only alphabetic terms that are not in any lexicon."""
    return (
        explode_distinct_pieces(posts)
        .join(vocabulary.terms, "term", "left_anti")
        .filter(is_alphabetic(F.col("term")))
    )


def match_lexicons(tokens: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Add ``lexicon`` and ``score``, one row per token and lexicon that contains its term."""
    entries = prepare_lookup(lexicons.select("term", "lexicon", "score"))
    return tokens.join(entries, "term").select(*tokens.columns, "lexicon", "score")


def count_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(term, n_tokens, n_posts)`` for each of ``terms`` that occurs as a token in at least one post."""
    # Sorting makes repeated tokens adjacent, so posts can be counted without a distinct aggregation.
    first_in_post = ~F.get("pieces", F.col("pos") - 1).eqNullSafe(F.col("term"))
    return (
        posts.select(F.sort_array(split_tokens("text")).alias("pieces"))
        .select("pieces", F.posexplode_outer("pieces").alias("pos", "term"))
        .select("term", first_in_post.alias("first_in_post"))
        .join(prepare_lookup(terms.select("term").distinct()), "term", "left_semi")
        .groupBy("term")
        .agg(
            F.count("*").alias("n_tokens"), F.count_if("first_in_post").alias("n_posts")
        )
    )
