"""Build lexicons with one signed score per term from word-list entries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.exact import SCORE_TYPE
from crowdtone.functions.sentiment import NEGATIVE_EMOTIONS
from crowdtone.operators.word_lists import LAYOUTS, Layout, load_entries


def apply_emotion_polarity(
    entries: DataFrame, negative_emotions: Sequence[str] = NEGATIVE_EMOTIONS
) -> DataFrame:
    """Relabel the entries for ``negative_emotions`` as negative, and negate their scores if positive."""
    is_negative = F.col("emotion").isin(*negative_emotions)
    return entries.withColumns(
        {
            "emotion": F.when(is_negative, "negative").otherwise(F.col("emotion")),
            "score": F.when(is_negative, -F.abs("score")).otherwise(F.col("score")),
        }
    )


def net_term_scores(entries: DataFrame) -> DataFrame:
    """Sum the signed scores per term in a single word list, returning ``(term, score, sentiment)``."""
    return _score_terms(entries, ["term"], _net_score())


def resolve_duplicate_terms(entries: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Deduplicate a single word list by keeping each term's last entry, returning ``(term, score, sentiment)``."""
    return _score_terms(entries, ["term"], _last_score(order_by))


def build_lexicons(
    word_lists: Mapping[str, DataFrame], layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Build ``(lexicon, term, score, sentiment)`` from the raw lines of all ``word_lists`` in one pass.

    Lists with one line per emotion are summed as in ``net_term_scores``. Other lists keep each term's last
    entry, as in ``resolve_duplicate_terms``. Malformed lines are skipped.
    """
    score_agg = F.when(F.count("emotion") > 0, _net_score()).otherwise(
        _last_score("line_no")
    )
    return _score_terms(
        apply_emotion_polarity(load_entries(word_lists, layouts)),
        ["lexicon", "term"],
        score_agg,
    )


def label_terms(terms: DataFrame) -> DataFrame:
    """Add ``sentiment`` based on the sign of the score. Unlike posts, terms have no neutral class."""
    return terms.selectExpr("*", "IF(score < 0, 'negative', 'positive') AS sentiment")


def search_lexicon(lexicon: DataFrame, substring: str) -> DataFrame:
    """Return ``(term, score)`` for the terms that contain ``substring``, using a literal, case-sensitive match."""
    return lexicon.filter(F.col("term").contains(substring)).select("term", "score")


def _net_score() -> Column:
    return F.sum("score").cast(SCORE_TYPE)


def _last_score(order_by: str) -> Column:
    return F.max_by("score", order_by)


def _score_terms(
    entries: DataFrame, group_cols: Sequence[str], score_agg: Column
) -> DataFrame:
    return label_terms(entries.groupBy(*group_cols).agg(score_agg.alias("score")))
