"""Lexicon curation reports on coverage, missing terms and conflicting scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.exact import multiply_score_sql
from crowdtone.functions.sentiment import (
    LEXICONS,
    SCORE_COLUMNS,
    score_column,
    decimal_sign,
)
from crowdtone.functions.text import is_noise
from crowdtone.operators.scoring import (
    Vocabulary,
    is_token,
    score_posts,
    vote_sentiment,
)
from crowdtone.operators.staging import checkpoint, prepare_lookup
from crowdtone.operators.tokens import (
    count_terms,
    explode_piece_counts,
    explode_distinct_terms,
    find_out_of_vocabulary_words,
)
from crowdtone.operators.variants import explode_ngrams

ANY_LEXICON = "any"


def lexicon_term_usage(
    posts: DataFrame, lexicons: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Report each lexicon entry's match counts, total score contribution and any reason it can never match."""
    term = F.col("term")
    exclusion_reason = (
        F.when(term.contains(" "), "space")
        .when(F.lower(term) != term, "case")
        .when(is_noise(term), "prefix")
        .when(F.col("word").isNotNull(), "stopword")
        .otherwise("none")
    )
    entries = checkpoint(
        lexicons.join(stopwords, term == F.col("word"), "left").withColumn(
            "obstacle", exclusion_reason
        )
    )
    usage = count_terms(posts, entries.filter("obstacle = 'none'"))
    return (
        entries.join(usage, "term", "left")
        .fillna(0, ["n_tokens", "n_posts"])
        .selectExpr(
            "lexicon",
            "term",
            "obstacle",
            "n_tokens",
            "n_posts",
            "IF(n_tokens = 0, 0, n_tokens * CAST(score AS double)) AS contribution",
        )
    )


def lexicon_coverage(
    posts: DataFrame, lexicons: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Report total and used term counts, and token and post coverage, for each lexicon and for their union."""
    lexicons = checkpoint(lexicons)
    term_stats = (
        lexicon_term_usage(posts, lexicons, stopwords)
        .select(
            F.explode(F.array("lexicon", F.lit(ANY_LEXICON))).alias("lexicon"),
            "term",
            "n_tokens",
        )
        .distinct()
        .groupBy("lexicon")
        .agg(
            F.count("*").alias("n_terms"),
            F.count_if(F.col("n_tokens") > 0).alias("n_terms_used"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )

    match_conditions = {
        name: F.col(score_column(name)).isNotNull() for name in LEXICONS
    } | {ANY_LEXICON: F.col("is_scored")}
    per_post = score_posts(
        posts,
        Vocabulary.of_lexicons(lexicons, stopwords),
        counts={**match_conditions, "tokens": is_token()},
    )
    post_coverage = per_post.agg(
        F.count("*").alias("all_posts"),
        F.sum("tokens").alias("all_tokens"),
        *[F.count_if(F.col(name) > 0).alias(name) for name in match_conditions],
    ).unpivot(["all_posts", "all_tokens"], list(match_conditions), "lexicon", "n_posts")

    return (
        post_coverage.join(term_stats, "lexicon", "left")
        .fillna(0)
        .select(
            *term_stats.columns,
            "n_posts",
            F.try_divide("n_tokens", "all_tokens").alias("token_share"),
            F.try_divide("n_posts", "all_posts").alias("post_share"),
        )
    )


def find_lexicon_conflicts(
    rated_posts: DataFrame, lexicons: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Return terms scored positive by one lexicon and negative by another, with their post counts."""
    scores = [
        F.max(F.when(F.col("lexicon") == name, F.col("score"))).alias(
            score_column(name)
        )
        for name in LEXICONS
    ]
    by_term = lexicons.groupBy("term").agg(*scores)
    conflicts = checkpoint(
        by_term.filter((F.greatest(*SCORE_COLUMNS) > 0) & (F.least(*SCORE_COLUMNS) < 0))
    )
    post_counts = (
        explode_distinct_terms(rated_posts.select("text", "ratings"), stopwords)
        .join(prepare_lookup(conflicts.select("term")), "term", "left_semi")
        .groupBy("term")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("ratings") == 0).alias("n_neutral"),
        )
    )
    return conflicts.join(post_counts, "term", "left").fillna(
        0, ["n_posts", "n_neutral"]
    )


def decisive_terms(rated_posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each scored term in use, count the posts containing it and those whose rating it raises or lowers.

    ``rated_posts`` has one row per post. The leave-one-out vote subtracts the term's contribution from the post's
    totals, so no text is rescored. Nothing is grouped by post, so a task keeps only three counts per term.
    """
    scored_terms = vocabulary.terms.filter("is_scored")
    term_scores = scored_terms.selectExpr(
        "term", *[f"coalesce({name}, 0) AS own_{name}" for name in SCORE_COLUMNS]
    )
    leave_one_out_exprs = [
        f"{name} - {multiply_score_sql(f'own_{name}', 'n_tokens')} AS {name}"
        for name in SCORE_COLUMNS
    ]
    leave_one_out_scores = (
        explode_piece_counts(rated_posts.select("text", "ratings", *SCORE_COLUMNS))
        .join(term_scores, "term")
        .selectExpr("term", "ratings AS whole_ratings", *leave_one_out_exprs)
    )
    return (
        vote_sentiment(leave_one_out_scores)
        .groupBy("term")
        .agg(
            F.count("*").alias("n_posts"),
            F.expr("count_if(whole_ratings > ratings) AS n_lifted"),
            F.expr("count_if(whole_ratings < ratings) AS n_lowered"),
        )
    )


def find_missing_terms(
    rated_posts: DataFrame, vocabulary: Vocabulary, top_k: int = 500
) -> DataFrame:
    """Return the ``top_k`` most frequent out-of-vocabulary alphabetic tokens, with the mean rating of their posts."""
    order_cols = [F.desc("n_posts"), "term"]
    return (
        find_out_of_vocabulary_words(rated_posts.select("text", "ratings"), vocabulary)
        .groupBy("term")
        .agg(F.count("*").alias("n_posts"), F.avg("ratings").alias("mean_rating"))
        .orderBy(*order_cols)
        .limit(top_k)
        .select(F.row_number().over(Window.orderBy(*order_cols)).alias("rank"), "*")
    )


def find_misscored_phrases(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return multi-word ``build_phrase_entries`` rows whose word-by-word score has the wrong sign, with post counts."""
    misscored = entries.filter(
        (F.col("n_pieces") > 1)
        & (decimal_sign(F.col("listed_score")) != decimal_sign(F.col("word_score")))
    )
    misscored = prepare_lookup(misscored)
    ngram_lengths = [
        row.n_pieces for row in misscored.select("n_pieces").distinct().collect()
    ]
    post_counts = (
        explode_ngrams(posts, ngram_lengths)
        .join(misscored, "term", "left_semi")
        .dropDuplicates(["post_id", "term"])
        .groupBy("term")
        .agg(F.count("*").alias("n_posts"))
    )
    return misscored.join(post_counts, "term", "left").selectExpr(
        "term", "listed_score", "word_score", "coalesce(n_posts, 0) AS n_posts"
    )
