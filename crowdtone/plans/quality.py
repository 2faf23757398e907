"""Jobs that evaluate rating quality against manual labels, across voting rules and between lexicons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtone.operators import distributions, evaluation
from crowdtone.plans.corpus import Corpus
from crowdtone.sources.inputs import DataLocation


def compare_vote_rules(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare ratings from the vote gated by the hashtag lexicon with those from a majority vote."""
    return distributions.compare_vote_rules(Corpus(spark, data).rated)


def lexicon_ablation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Measure each lexicon's contribution to the vote by rating all posts without it."""
    return distributions.run_lexicon_ablation(Corpus(spark, data).rated)


def lexicon_agreement(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Measure pairwise agreement between lexicons on the same posts."""
    return evaluation.compute_lexicon_agreement(Corpus(spark, data).rated)


def estimate_lexicon_reliability(
    spark: SparkSession, data: DataLocation, *, iterations: int = 20
) -> DataFrame:
    """Estimate each lexicon's per-class accuracy without manual labels."""
    return evaluation.estimate_lexicon_reliability(
        Corpus(spark, data).rated, iterations
    )


def evaluate_ratings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Evaluate the gated vote, the majority vote and each individual lexicon against the manual labels."""
    return evaluation.evaluate_ratings(Corpus(spark, data).labelled)


def tune_neutral_band(
    spark: SparkSession, data: DataLocation, *, widest_tenths: int = 30
) -> DataFrame:
    """Tune the width of each lexicon's neutral band around zero to fit the manual labels."""
    return evaluation.tune_neutral_band(Corpus(spark, data).labelled, widest_tenths)
