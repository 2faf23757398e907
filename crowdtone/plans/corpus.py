"""Pipeline stages shared by most jobs, built lazily from one set of inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.sentiment import LEXICONS
from crowdtone.operators.edits import ENTRY_KEY
from crowdtone.operators.evaluation import derive_gold_labels
from crowdtone.operators.lexicons import build_lexicons
from crowdtone.operators.phases import join_periods
from crowdtone.operators.posts import (
    get_accepted_posts,
    nullify_unrated_texts,
    first_deliveries,
)
from crowdtone.operators.scoring import Vocabulary, rate_nullable_texts, rate_posts
from crowdtone.operators.shaping import union_all
from crowdtone.operators.staging import prepare_lookup
from crowdtone.operators.tokens import tokenize_posts
from crowdtone.operators.topics import PhraseIndex, track_keywords
from crowdtone.operators.variants import emotion_vocabulary, score_emotions
from crowdtone.operators.word_lists import load_emotion_lexicon, load_stopwords
from crowdtone.sources.inputs import Inputs
from crowdtone.sources.schemas import POST_COLUMNS
from crowdtone.sources.table import read_table

PORTION_BYTES_SETTING = "spark.crowdtone.portionBytes"
DEFAULT_PORTION_BYTES = 32 * 1024 * 1024


class Corpus(Inputs):
    """Lazy views of the inputs. Spark prunes each view to the columns that a job uses.

    If the locations include stored ``lexicons`` or ``rated_posts`` tables, those are read instead of rebuilt.
    """

    def lines(self, names: Sequence[str] = LEXICONS) -> dict[str, DataFrame]:
        """Return the raw lines of the named word lists."""
        if unknown := set(names) - set(LEXICONS):
            raise ValueError(
                f"Unknown lexicons {sorted(unknown)}; choose from {list(LEXICONS)}"
            )
        return {name: self.table(f"{name}_lines") for name in names}

    def lexicons(self, names: Sequence[str] = LEXICONS) -> DataFrame:
        """Return ``(lexicon, term, score)`` for the named lexicons. Any not stored are built from their word lists."""
        lexicon_dfs = []
        if path := self.locations.paths.get("lexicons"):
            stored = read_table(self.spark, path).filter(F.col("lexicon").isin(*names))
            stored_names = {
                row.lexicon for row in stored.select("lexicon").distinct().collect()
            }
            names = [name for name in names if name not in stored_names]
            lexicon_dfs.append(stored)
        if names:
            lexicon_dfs.append(build_lexicons(self.lines(names)))
        return union_all(df.select(*ENTRY_KEY, "score") for df in lexicon_dfs)

    @cached_property
    def stopwords(self) -> DataFrame:
        return load_stopwords(self.table("stopword_lines"))

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.of_lexicons(self.lexicons(), self.stopwords)

    @cached_property
    def phrase_index(self) -> PhraseIndex:
        return PhraseIndex(self.table("topics"))

    @cached_property
    def deliveries(self) -> DataFrame:
        """All received rows, including redeliveries."""
        return self.table("posts")

    @cached_property
    def posts(self) -> DataFrame:
        """Deduplicated posts in all languages, including retweets."""
        return first_deliveries(self.deliveries)

    @cached_property
    def stored_ratings(self) -> DataFrame | None:
        """The stored table of rated posts, if its location is configured."""
        path = self.locations.paths.get("rated_posts")
        return read_table(self.spark, path) if path else None

    def accepted_where(self, predicate: Column | bool) -> DataFrame:
        """Return the accepted posts that match ``predicate``. The text of all other posts is dropped at scan time."""
        if self.stored_ratings is not None:
            return self.stored_ratings.filter(F.lit(predicate)).select(*POST_COLUMNS)
        return get_accepted_posts(self.deliveries, predicate)

    def rated_where(self, predicate: Column | bool) -> DataFrame:
        """Return rated posts that match ``predicate``, scoring only those. The predicate must not depend on scores."""
        if self.stored_ratings is not None:
            return self.stored_ratings.filter(F.lit(predicate))
        return rate_posts(self.accepted_where(predicate), self.vocabulary)

    def rated_after(
        self,
        transform: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = ("post_id",),
    ) -> DataFrame:
        """Return the equivalent of ``transform(self.rated)``, scoring only the rows that the transform outputs.

        The transform must not depend on scores, and its output must be unique by ``key``.
        """
        if self.stored_ratings is not None:
            return transform(self.stored_ratings)
        return rate_posts(transform(self.accepted), self.vocabulary, key=key)

    @cached_property
    def accepted(self) -> DataFrame:
        """The posts that are eligible for rating."""
        return self.accepted_where(True)

    @cached_property
    def accepted_by_topic(self) -> DataFrame:
        """The accepted posts, with one row per post and matching ``topic``."""
        return track_keywords(self.accepted, self.phrase_index)

    @cached_property
    def tokens(self) -> DataFrame:
        """``(post_id, pos, term)`` for the accepted posts."""
        return tokenize_posts(self.accepted.select("post_id", "text"), self.stopwords)

    @cached_property
    def rated(self) -> DataFrame:
        """The accepted posts with their four lexicon scores, ``ratings`` and ``sentiment``."""
        return self.rated_where(True)

    @cached_property
    def rated_in_portions(self) -> DataFrame:
        """The rows of ``rated``, repartitioned before scoring to bound the amount of text per task.

        To retain the text, scoring sorts one row per scored token, which takes several times the text's size.
        An extra shuffle makes the task count, rather than memory per task, scale with the archive.
        """
        if self.stored_ratings is not None:
            return self.stored_ratings
        partition_bytes = int(
            self.spark.conf.get(PORTION_BYTES_SETTING, str(DEFAULT_PORTION_BYTES))
        )
        n_bytes = (
            nullify_unrated_texts(self.deliveries)
            .agg(F.sum(F.octet_length("text")))
            .first()[0]
            or 0
        )
        n_partitions = max(
            n_bytes // partition_bytes + 1, self.spark.sparkContext.defaultParallelism
        )
        return self.rated_after(
            lambda posts: posts.repartition(n_partitions, "post_id")
        )

    @cached_property
    def rated_by_topic(self) -> DataFrame:
        """The rated posts, with one row per post and matching ``topic``."""
        return self.rated_after(
            lambda posts: track_keywords(posts, self.phrase_index),
            key=["post_id", "topic"],
        )

    def rated_within(self, periods: DataFrame) -> DataFrame:
        """Return the ``rated_by_topic`` rows that fall in one of their topic's ``periods``, scoring only those."""

        def filter_to_periods(posts: DataFrame) -> DataFrame:
            return join_periods(
                track_keywords(posts, self.phrase_index), periods, "left_semi"
            )

        return self.rated_after(filter_to_periods, key=["post_id", "topic"])

    @cached_property
    def posts_with_ratings(self) -> DataFrame:
        """All deduplicated posts, without their text. ``ratings`` is null for posts that are not accepted."""
        if self.stored_ratings is not None:
            return self.posts.drop("text").join(
                self.rated.select("post_id", "ratings"), "post_id", "left"
            )
        return rate_nullable_texts(
            first_deliveries(nullify_unrated_texts(self.deliveries)), self.vocabulary
        )

    @cached_property
    def emotion_vocabulary(self) -> Vocabulary:
        return emotion_vocabulary(
            load_emotion_lexicon(self.table("emotion_lines")), self.stopwords
        )

    @cached_property
    def emotions(self) -> DataFrame:
        """The accepted posts with a token count for each emotion."""
        return score_emotions(self.accepted, self.emotion_vocabulary)

    @cached_property
    def gold(self) -> DataFrame:
        """The annotators' consensus labels, as ``(post_id, gold)``."""
        return prepare_lookup(derive_gold_labels(self.table("post_labels")))

    @cached_property
    def accepted_with_labels(self) -> DataFrame:
        """The accepted posts joined to their ``gold`` label. Unlabelled posts are dropped before any shuffle."""
        if self.stored_ratings is not None:
            return self.accepted.join(self.gold, "post_id")
        return get_accepted_posts(
            self.deliveries.join(self.gold, "post_id", "left_semi")
        ).join(self.gold, "post_id")

    @cached_property
    def labelled(self) -> DataFrame:
        """The rated posts that have a manual label, in the ``gold`` column."""
        if self.stored_ratings is not None:
            return self.stored_ratings.join(self.gold, "post_id")
        return rate_posts(self.accepted_with_labels, self.vocabulary)
