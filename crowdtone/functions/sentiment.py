"""Column expressions that convert per-lexicon scores to ratings, and ratings to sentiment classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LEXICONS = ("emotion", "hashtag", "phrase", "affect")
SENTIMENTS = ("positive", "negative", "neutral")
EMOTIONS = (
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "sadness",
    "surprise",
    "trust",
)

# A post can only be rated negative if its score for this lexicon is negative.
GATE_LEXICON = "hashtag"

# Word-list labels that contribute negatively to a term's score.
NEGATIVE_EMOTIONS = ("anger", "disgust", "fear", "negative", "sadness")


def score_column(lexicon: str) -> str:
    """Return the name of the column holding a post's total score for ``lexicon``."""
    return f"score_{lexicon}"


SCORE_COLUMNS = tuple(score_column(lexicon) for lexicon in LEXICONS)


def gated_vote(score_cols: Sequence[str], gate_col: str | None) -> Column:
    """Compute a rating by majority vote, counting negative votes only when ``gate_col`` is negative.

    Positive scores vote +1. All other scores vote -1 if ``gate_col`` is below zero, and abstain
    otherwise. Without a gate, no post is rated negative.
    """
    non_positive_vote = f"IF({gate_col} < 0, -1, 0)" if gate_col else "0"
    return F.signum(
        F.expr(
            " + ".join(
                f"IF({score} > 0, 1, {non_positive_vote})" for score in score_cols
            )
        )
    )


def majority_vote(score_cols: Sequence[str]) -> Column:
    """Compute a rating by majority vote over the signs of the scores."""
    return F.signum(
        F.expr(
            " + ".join(
                f"IF({score} > 0, 1, IF({score} < 0, -1, 0))" for score in score_cols
            )
        )
    )


def decimal_sign(value: Column) -> Column:
    """Return the sign as 1, -1 or 0. Unlike ``signum``, this doesn't cast a decimal to a double first."""
    return F.when(value > 0, 1).when(value < 0, -1).otherwise(0)


def to_sentiment(value: Column) -> Column:
    """Map a rating or score to a sentiment class by its sign."""
    return (
        F.when(value > 0, "positive").when(value < 0, "negative").otherwise("neutral")
    )


def to_rating(sentiment: Column) -> Column:
    """Map a sentiment class to its numeric rating."""
    return (
        F.when(sentiment == "positive", 1.0)
        .when(sentiment == "negative", -1.0)
        .otherwise(0.0)
    )


def dominant_emotion() -> Column:
    """Return the name of the highest-valued emotion column, breaking ties alphabetically, or null if all are 0."""
    max_value = F.greatest(*EMOTIONS)
    return F.when(
        max_value > 0,
        F.coalesce(
            *[F.when(F.col(name) == max_value, name) for name in sorted(EMOTIONS)]
        ),
    )


def class_counts(value_col: str = "ratings", weight: str | None = None) -> list[Column]:
    """Return aggregates that count ``positive``, ``negative`` and ``neutral`` rows by the sign of ``value_col``.

    Rows are weighted by ``weight`` if given. Nulls are excluded from all classes.
    """
    template = f"sum(IF({{}}, {weight}, 0))" if weight else "count_if({})"
    conditions = {
        "positive": f"{value_col} > 0",
        "negative": f"{value_col} < 0",
        "neutral": f"{value_col} = 0",
    }
    return [
        F.expr(f"{template.format(condition)} AS {name}")
        for name, condition in conditions.items()
    ]


def sum_class_counts() -> list[Column]:
    """Return aggregates that sum the columns produced by ``class_counts``."""
    return [F.sum(sentiment).alias(sentiment) for sentiment in SENTIMENTS]


def class_total() -> Column:
    """Return the total post count of a ``class_counts`` row."""
    return F.col("positive") + F.col("negative") + F.col("neutral")


def net_sentiment() -> Column:
    """Return positive minus negative posts for a ``class_counts`` row, which equals the sum of their ratings."""
    return F.col("positive") - F.col("negative")
