"""Assign posts to the topics whose phrases they match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.text import extract_words
from crowdtone.operators.staging import prepare_lookup

_LONGEST_WORD_SQL = (
    "array_max(transform(words, word -> struct(length(word) AS n, word AS word))).word"
)

# Searching the post's words as one padded string is several times faster here than searching the array.
_CONTAINS_PHRASE_SQL = (
    "forall(phrase.words, word -> contains(padded_words, concat(' ', word, ' ')))"
)

# A post can match a topic on several keywords. Only the keyword of the first matching phrase emits a
# row, so no deduplication is needed afterwards. Written as a filter, this predicate would be pushed
# into the join and disable code generation for it.
_MATCHED_PHRASES_SQL = f"""
    explode(filter(array(filter(phrases, phrase -> {_CONTAINS_PHRASE_SQL})), matched -> get(matched, 0).keyword = keyword))"""


class PhraseIndex:
    """Inverted index of tracked ``(topic, phrase)`` rows, keying each topic by the longest word of each phrase.

    A post is only compared with the topics indexed under its own words, so the work per post doesn't
    grow with the number of topics. Long words tend to be rare, which keeps the candidate set small.
    """

    def __init__(self, topics: DataFrame):
        self.entries = prepare_lookup(
            topics.select("topic", extract_words("phrase").alias("words"))
            .filter("size(words) > 0")
            .groupBy("topic")
            .agg(
                F.expr(
                    f"collect_list(struct({_LONGEST_WORD_SQL} AS keyword, words)) AS phrases"
                )
            )
            .selectExpr("*", "explode(array_distinct(phrases.keyword)) AS keyword")
        )


def track_keywords(posts: DataFrame, index: PhraseIndex) -> DataFrame:
    """Return one row per post and matching topic. No shuffle or state is needed, so ``posts`` can be a stream.

    Adds ``topic``, ``n_phrases`` (the number of matching phrases) and ``topic_words`` (their distinct words).
    """
    return (
        posts.withColumn("post_words", F.array_distinct(extract_words("text")))
        .selectExpr("*", "concat_ws(' ', '', post_words, '') AS padded_words")
        .selectExpr("*", "explode_outer(post_words) AS keyword")
        .join(index.entries, "keyword")
        .selectExpr("*", f"{_MATCHED_PHRASES_SQL} AS matched")
        .select(
            *posts.columns,
            "topic",
            F.expr("bigint(size(matched)) AS n_phrases"),
            F.expr("array_distinct(flatten(matched.words)) AS topic_words"),
        )
    )
