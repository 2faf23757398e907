"""Evaluate ratings against human annotations and measure agreement between lexicons."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.sentiment import (
    LEXICONS,
    SCORE_COLUMNS,
    SENTIMENTS,
    majority_vote,
    score_column,
    to_sentiment,
    decimal_sign,
)
from crowdtone.operators.distributions import count_sign_patterns
from crowdtone.operators.shaping import (
    fill_missing_combinations,
    unpivot_expr,
    create_local_df,
)


def get_latest_annotations(labels: DataFrame) -> DataFrame:
    """Return each annotator's latest valid label per post as ``(post_id, annotator_id, sentiment)``."""
    valid_labels = labels.filter(F.col("sentiment").isin(*SENTIMENTS))
    return valid_labels.groupBy("post_id", "annotator_id").agg(
        F.max_by("sentiment", "label_id").alias("sentiment")
    )


def count_label_votes(labels: DataFrame) -> DataFrame:
    """Count the annotators who labelled each post ``positive``, ``negative`` and ``neutral``."""
    return labels.groupBy("post_id").agg(
        *[F.count_if(F.col("sentiment") == name).alias(name) for name in SENTIMENTS]
    )


def derive_gold_labels(labels: DataFrame) -> DataFrame:
    """Derive ``(post_id, gold)`` by plurality vote of the annotators, dropping posts with a tie."""
    plurality_cases = [
        F.when(
            F.col(name) > F.greatest(*[other for other in SENTIMENTS if other != name]),
            name,
        )
        for name in SENTIMENTS
    ]
    vote_counts = count_label_votes(get_latest_annotations(labels))
    return vote_counts.select(
        "post_id", F.coalesce(*plurality_cases).alias("gold")
    ).filter("gold IS NOT NULL")


def evaluate_ratings(labelled_posts: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1 for both vote rules and each lexicon on rated posts with ``gold``."""
    methods = {"gated": F.col("ratings"), "majority": majority_vote(SCORE_COLUMNS)}
    methods |= {name: F.col(score_column(name)) for name in LEXICONS}
    return build_classification_report(
        labelled_posts, {name: to_sentiment(expr) for name, expr in methods.items()}
    )


def build_classification_report(
    labelled_posts: DataFrame, methods: Mapping[str, Column]
) -> DataFrame:
    """Compute counts, precision, recall and F1 per method and class, given each method's predicted sentiment."""
    predictions = unpivot_expr(
        "method", {name: {"predicted": expr} for name, expr in methods.items()}
    )
    counts = (
        labelled_posts.select("gold", predictions)
        .withColumn(
            "sentiment", F.explode(F.array_distinct(F.array("gold", "predicted")))
        )
        .groupBy("method", "sentiment")
        .agg(
            F.expr("count_if(gold = sentiment) AS n_gold"),
            F.expr("count_if(predicted = sentiment) AS n_predicted"),
            F.expr("count_if(gold = predicted) AS n_correct"),
        )
    )
    return fill_missing_combinations(
        counts, method=methods, sentiment=SENTIMENTS
    ).selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS precision_score",
        "try_divide(n_correct, n_gold) AS recall_score",
        "try_divide(2 * n_correct, n_gold + n_predicted) AS f1_score",
    )


def tune_neutral_band(
    labelled_posts: DataFrame, max_band_tenths: int = 30
) -> DataFrame:
    """Compute each lexicon's accuracy as the band of scores around zero treated as neutral widens in steps of 0.1."""

    def build_prediction(score: Column) -> dict[str, Column]:
        min_neutral_band = F.least(
            F.ceil(F.abs(score) * 10), F.lit(max_band_tenths + 1)
        ).cast("int")
        return {"verdict": to_sentiment(score), "neutral_from": min_neutral_band}

    bands = range(max_band_tenths + 1)
    predictions = unpivot_expr(
        "lexicon",
        {name: build_prediction(F.col(score_column(name))) for name in LEXICONS},
    )
    # Pre-aggregate posts by the narrowest band containing their score, so only a histogram is exploded per band.
    counts = (
        labelled_posts.select("gold", predictions)
        .groupBy("lexicon", "gold", "verdict", "neutral_from")
        .count()
        .withColumn("band_tenths", F.explode(F.lit(list(bands))))
        .groupBy("lexicon", "band_tenths")
        .agg(
            F.expr(
                "sum(IF(gold = IF(band_tenths < neutral_from, verdict, 'neutral'), count, 0)) AS n_correct"
            ),
            F.sum("count").alias("n_posts"),
        )
    )
    band_rank = F.row_number().over(
        Window.partitionBy("lexicon").orderBy(F.desc("n_correct"), "band_tenths")
    )
    return fill_missing_combinations(
        counts, lexicon=LEXICONS, band_tenths=bands
    ).select(
        "lexicon",
        "band_tenths",
        "n_correct",
        F.try_divide("n_correct", "n_posts").alias("accuracy"),
        (band_rank == 1).alias("is_best"),
    )


def compute_lexicon_agreement(rated_posts: DataFrame) -> DataFrame:
    """Compute class agreement, Cohen's kappa and score correlation for each pair of lexicons."""
    scores = rated_posts.select(
        *[
            decimal_sign(F.col(score_column(name))).alias(f"{name}_sign")
            for name in LEXICONS
        ],
        *[F.col(score_column(name)).cast("double").alias(name) for name in LEXICONS],
    )

    def build_pair_sql(a: str, b: str) -> str:
        chance_sql = " + ".join(
            f"avg(int({a}_sign = {sign})) * avg(int({b}_sign = {sign}))"
            for sign in (-1, 0, 1)
        )
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return f"""struct(
            '{a}' AS lexicon_a, '{b}' AS lexicon_b, count_if({a}_sign = {b}_sign) AS n_agree, {chance_sql} AS by_chance,
            IF({both_vary}, try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})), NULL) AS correlation)"""

    pairs_sql = ", ".join(
        build_pair_sql(a, b) for a, b in combinations(sorted(LEXICONS), 2)
    )
    kappa_sql = "try_divide(try_divide(n_agree, n_posts) - by_chance, 1 - by_chance)"
    return (
        scores.selectExpr("count(*) AS n_posts", f"array({pairs_sql}) AS pairs")
        .selectExpr("n_posts", "inline_outer(pairs)")
        .selectExpr(
            "lexicon_a", "lexicon_b", "n_agree", f"{kappa_sql} AS kappa", "correlation"
        )
    )


def estimate_lexicon_reliability(
    rated_posts: DataFrame, iterations: int = 20
) -> DataFrame:
    """Estimate each lexicon's confusion matrix and the class priors using Dawid and Skene's (1979) EM algorithm.

    Posts with the same four predictions have the same posterior, so Spark aggregates the corpus to at
    most 81 counts in one pass and the EM iterations run on the driver.
    """
    patterns = np.array(
        sorted(count_sign_patterns(rated_posts).collect()), dtype=float
    ).reshape(-1, len(LEXICONS) + 1)
    n_posts = patterns[:, -1]
    # One-hot predictions indexed by [pattern, lexicon, predicted class], with classes in SENTIMENTS order.
    one_hot = (patterns[:, :-1, None] == np.array([1, -1, 0])).astype(float)

    posterior = one_hot.mean(axis=1)
    for _ in range(iterations):
        counts = posterior * n_posts[:, None]
        prior = (counts.sum(axis=0) + 1) / (n_posts.sum() + len(SENTIMENTS))
        confusion = (np.einsum("pc,plv->lcv", counts, one_hot) + 1) / (
            counts.sum(axis=0)[:, None] + len(SENTIMENTS)
        )
        posterior = prior * np.einsum("lcv,plv->plc", confusion, one_hot).prod(axis=1)
        posterior /= posterior.sum(axis=1, keepdims=True)

    rows = [
        (
            LEXICONS[lexicon],
            SENTIMENTS[actual],
            SENTIMENTS[predicted],
            float(probability),
            float(prior[actual]),
        )
        for (lexicon, actual, predicted), probability in np.ndenumerate(confusion)
    ]
    schema = "lexicon string, true_sentiment string, verdict string, probability double, prior double"
    return create_local_df(rated_posts.sparkSession, rows, schema)
