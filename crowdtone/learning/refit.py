"""Refit a lexicon's scores to gold labels using ridge regression."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.sentiment import to_rating
from crowdtone.operators.shaping import create_local_df
from crowdtone.operators.staging import (
    checkpoint_with_metrics,
    prepare_lookup_with_metrics,
)
from crowdtone.operators.tokens import tokenize_posts

_CHANGES_SCHEMA = "term string, change double"


def refit_scores(
    labelled_posts: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    l2_penalty: float = 5.0,
) -> DataFrame:
    """Refit ``lexicon`` on posts with ``gold`` labels, returning ``(term, old_score, n_posts, new_score)`` per term.

    The new scores minimise the squared error between post scores and their targets (1, -1 or 0), plus ``l2_penalty``
    times the squared score changes. This is a ridge regression of the original residuals on the term counts.
    """
    old_scores, lexicon_metrics = prepare_lookup_with_metrics(
        lexicon.selectExpr("term", "double(score) AS old_score"), n_terms=F.count("*")
    )
    residuals = (
        tokenize_posts(
            labelled_posts.select(
                "post_id", "text", to_rating(F.col("gold")).alias("target")
            ),
            stopwords,
        )
        .join(old_scores, "term")
        .groupBy("post_id", "target")
        .agg(
            F.collect_list("term").alias("terms"),
            (F.col("target") - F.sum("old_score")).alias("label"),
        )
        .select("terms", "label")
    )
    # Spark ignores zero-variance features. One empty post gives them all nonzero variance without adding to the loss.
    empty_post = labelled_posts.sparkSession.sql(
        "SELECT CAST(array() AS array<string>) AS terms, 0D AS label"
    )
    residuals, residual_metrics = checkpoint_with_metrics(
        residuals.union(empty_post).hint("rebalance"),
        n_rows=F.count("*"),
        spread=F.stddev("label"),
    )

    score_changes = []
    if residual_metrics["spread"]:
        vectorizer = CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=lexicon_metrics["n_terms"]
        ).fit(residuals)
        # Rescale the penalty: Spark averages the squared errors and divides regParam by the label standard deviation.
        ridge = LinearRegression(
            regParam=l2_penalty
            * residual_metrics["spread"]
            / residual_metrics["n_rows"],
            fitIntercept=False,
            standardization=False,
            solver="l-bfgs",
            maxIter=1000,
        )
        score_changes = list(
            zip(
                vectorizer.vocabulary,
                ridge.fit(vectorizer.transform(residuals))
                .coefficients.toArray()
                .tolist(),
            )
        )

    post_counts = (
        residuals.selectExpr("explode(array_distinct(terms)) AS term")
        .groupBy("term")
        .count()
    )
    return (
        old_scores.join(post_counts, "term", "left")
        .join(
            create_local_df(
                labelled_posts.sparkSession, score_changes, _CHANGES_SCHEMA
            ),
            "term",
            "left",
        )
        .fillna(0, ["count", "change"])
        .selectExpr(
            "term", "old_score", "count AS n_posts", "old_score + change AS new_score"
        )
    )
