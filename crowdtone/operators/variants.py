"""Alternative scoring methods, each addressing one limitation of word-by-word lookup."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtone.functions import text
from crowdtone.functions.exact import SCORE_TYPE
from crowdtone.functions.sentiment import (
    EMOTIONS,
    GATE_LEXICON,
    SCORE_COLUMNS,
    dominant_emotion,
    gated_vote,
    score_column,
)
from crowdtone.operators.scoring import (
    Vocabulary,
    is_token,
    rate_posts,
    score_posts,
    vote_sentiment,
)
from crowdtone.operators.staging import checkpoint_with_metrics, prepare_lookup
from crowdtone.operators.tokens import drop_noise_tokens

MAX_PHRASE_LENGTH = 3


def build_phrase_entries(phrase_lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return ``(term, n_pieces, listed_score, word_score)``, where ``word_score`` is the word-by-word score."""
    vocabulary = Vocabulary.of_lexicons(phrase_lexicon, stopwords, ["phrase"])
    entries = phrase_lexicon.selectExpr(
        "term AS text", "size(split(term, ' ')) AS n_pieces", "score AS listed_score"
    )
    scored = score_posts(entries, vocabulary, key=["text"])
    return scored.withColumnsRenamed({"text": "term", "score_phrase": "word_score"})


def explode_ngrams(posts: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Return ``(post_id, pos, n_pieces, term)`` for n-grams of the given ``lengths`` starting at each non-empty token.

    Every post has a row at ``pos`` 0. An n-gram that would extend past the end of the text has a null ``term``.
    """
    ngram_sql = "IF(pos + n_pieces <= size(pieces), concat_ws(' ', slice(pieces, pos + 1, n_pieces)), NULL)"
    return (
        posts.select("post_id", text.split_non_empty_tokens("text").alias("pieces"))
        .selectExpr(
            "*", "explode_outer(sequence(0, greatest(size(pieces) - 1, 0))) AS pos"
        )
        .withColumn(
            "n_pieces", F.explode_outer(F.lit(list(lengths)).cast("array<int>"))
        )
        .selectExpr("post_id", "pos", "n_pieces", f"{ngram_sql} AS term")
    )


def score_phrases(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Score posts using leftmost-longest, non-overlapping matches against the output of ``build_phrase_entries``.

    Each selected phrase adjusts the word-by-word score by a fixed amount, so only the few phrase
    matches need to be processed sequentially, rather than every token.
    """
    greedy_match_sql = f"""
        aggregate(
            fits,
            struct(0 AS free_from, 0L AS n, CAST(0 AS {SCORE_TYPE}) AS gain),
            (taken, fit) -> IF(
                fit.pos < taken.free_from,
                taken,
                struct(
                    fit.pos + fit.n_pieces AS free_from,
                    taken.n + 1 AS n,
                    CAST(taken.gain + fit.listed_score - fit.word_score AS {SCORE_TYPE}) AS gain)))"""
    longest_first = -F.col("n_pieces")
    candidate = F.when(
        F.col("n_pieces") > 1,
        F.struct("pos", longest_first, "n_pieces", "listed_score", "word_score"),
    )
    return (
        explode_ngrams(posts, range(1, MAX_PHRASE_LENGTH + 1))
        .join(prepare_lookup(entries), ["term", "n_pieces"], "left")
        .filter("listed_score IS NOT NULL OR (pos = 0 AND n_pieces = 1)")
        .groupBy("post_id")
        .agg(
            F.expr(
                f"CAST(coalesce(sum(word_score) FILTER (WHERE n_pieces = 1), 0) AS {SCORE_TYPE}) AS score_phrase"
            ),
            F.sort_array(F.collect_list(candidate)).alias("fits"),
        )
        .selectExpr("post_id", "score_phrase", f"{greedy_match_sql} AS taken")
        .selectExpr(
            "post_id",
            "taken.n AS n_phrases",
            "score_phrase",
            "score_phrase + taken.gain AS score_with_phrases",
        )
    )


def score_hashtags(
    posts: DataFrame, vocabulary: Vocabulary, hashtag_lexicon: DataFrame
) -> DataFrame:
    """Rate posts with each hashtag's score added to ``score_hashtag``, and flag the ratings that ``changed``."""
    tag_scores = hashtag_lexicon.filter(F.col("term").startswith("#")).selectExpr(
        "term", "score AS score_tags"
    )
    counts = {"n_scored_tags": F.col("is_scored")}
    tagged = score_posts(
        posts,
        Vocabulary.of_terms(tag_scores),
        split=text.extract_tags("text", "#"),
        counts=counts,
    )
    baseline = rate_posts(tagged, vocabulary).withColumnRenamed(
        "ratings", "plain_ratings"
    )
    adjusted = vote_sentiment(
        baseline.withColumn(
            "score_hashtag", F.col("score_hashtag") + F.col("score_tags")
        )
    )
    changed = F.col("ratings") != F.col("plain_ratings")
    return adjusted.select(
        "post_id", "n_scored_tags", "score_hashtag", "ratings", changed.alias("changed")
    )


def score_with_negation(
    posts: DataFrame, vocabulary: Vocabulary, max_distance: int = 3
) -> DataFrame:
    """Rate posts, negating a token's score if a negator is among the preceding ``max_distance`` raw tokens."""
    is_negated = F.lit(False)
    for distance in range(1, max_distance + 1):
        is_negated |= text.is_negator(F.get("pieces", F.col("pos") - distance))
    rated = rate_posts(
        posts,
        vocabulary,
        split=text.split_non_empty_tokens("text"),
        weights={"": F.when(is_negated, -1).otherwise(1)},
        counts={"n_negated": F.expr("weight < 0 AND is_scored")},
    )
    return rated.select("post_id", "n_negated", *SCORE_COLUMNS, "ratings")


def score_without_punctuation(
    posts: DataFrame, lexicons: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Rate posts using ``extract_clean_tokens``, so that ``Glad!!`` matches ``glad``, and flag changed ratings.

    The raw tokens are scored in the same pass, positioned before the cleaned ones.
    """
    # Noise is filtered before punctuation is stripped, so "(httpd)" yields a token that must keep its score.
    vocabulary = Vocabulary.of_lexicons(lexicons, stopwords, prefixes=())
    is_clean = F.col("pos") >= F.size("plain")
    rated = rate_posts(
        posts.withColumn("plain", text.split_tokens("text")),
        vocabulary,
        split=F.concat("plain", text.extract_clean_tokens("text")),
        weights={
            "": is_clean.cast("int"),
            "_plain": (~is_clean & ~text.is_noise(F.col("term"))).cast("int"),
        },
        counts={"n_tokens": (F.col("weight") > 0) & is_token(prefixes=())},
    )
    changed = F.col("ratings") != _gated_vote_for_suffix("_plain")
    return rated.select(
        "post_id", "n_tokens", *SCORE_COLUMNS, "ratings", changed.alias("changed")
    )


def emotion_vocabulary(emotion_entries: DataFrame, stopwords: DataFrame) -> Vocabulary:
    """Build a vocabulary with a 0/1 indicator per term for each of the eight emotions in the word list."""
    flagged = emotion_entries.filter(
        F.col("emotion").isin(*EMOTIONS) & (F.col("score") > 0)
    )
    flags = [
        F.max((F.col("emotion") == emotion).cast("bigint")).alias(emotion)
        for emotion in EMOTIONS
    ]
    terms = drop_noise_tokens(flagged).groupBy("term").agg(*flags)
    return Vocabulary.of_terms(
        terms.join(stopwords, F.col("term") == F.col("word"), "left_anti")
    )


def score_emotions(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a token count for each emotion, and the ``dominant`` emotion."""
    return score_posts(posts, vocabulary).withColumn("dominant", dominant_emotion())


def score_near_topic(
    by_topic: DataFrame, vocabulary: Vocabulary, max_distance: int = 5
) -> DataFrame:
    """Rate ``track_keywords`` rows on the full text, and on the tokens within ``max_distance`` of a topic mention."""

    def mentions_topic(token: Column) -> Column:
        # Prefilter by substring so that few tokens need to be split into words.
        is_candidate = F.exists("topic_words", lambda word: token.contains(word))
        return is_candidate & F.arrays_overlap(text.extract_words(token), "topic_words")

    start = f"greatest(pos - {max_distance}, 0)"
    is_near = f"array_contains(slice(anchors, {start} + 1, pos + {max_distance} - {start} + 1), true)"
    rated = rate_posts(
        by_topic.withColumn(
            "anchors", F.transform(text.split_tokens("text"), mentions_topic)
        ),
        vocabulary,
        key=["post_id", "topic"],
        weights={"": F.lit(1), "_near": F.expr(f"int({is_near})")},
        counts={"n_near": (F.col("weight_near") > 0) & is_token()},
    )
    return rated.select(
        "post_id",
        "topic",
        "n_near",
        _gated_vote_for_suffix("_near").alias("ratings_near"),
        "ratings",
    )


def score_intensity(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute each post's intensity: the z-score of its score per token, averaged across lexicons."""
    scored = score_posts(posts, vocabulary, counts={"n_tokens": is_token()})
    per_token = [
        f"CAST(coalesce(try_divide({name}, n_tokens), 0) AS double) AS {name}"
        for name in vocabulary.scores
    ]
    metrics = {}
    for name in vocabulary.scores:
        metrics[f"mean_{name}"] = F.avg(name)
        metrics[f"spread_{name}"] = F.when(
            F.min(name) < F.max(name), F.stddev_pop(name)
        )
    densities, stats = checkpoint_with_metrics(
        scored.selectExpr("post_id", "n_tokens", *per_token), **metrics
    )

    z_score_sum = F.lit(0.0)
    for name in vocabulary.scores:
        if stddev := stats[f"spread_{name}"]:
            z_score_sum += (F.col(name) - stats[f"mean_{name}"]) / stddev
    return densities.select(
        "post_id", "n_tokens", (z_score_sum / len(vocabulary.scores)).alias("intensity")
    )


def _gated_vote_for_suffix(suffix: str) -> Column:
    """Return the gated vote over the score columns ending in ``suffix``."""
    return gated_vote(
        [name + suffix for name in SCORE_COLUMNS], score_column(GATE_LEXICON) + suffix
    )
