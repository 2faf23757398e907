"""Core sentiment scoring: look up a post's tokens, sum their scores per lexicon, and vote on a rating."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.exact import combine_score_sql, split_score_sql
from crowdtone.functions.sentiment import (
    GATE_LEXICON,
    LEXICONS,
    gated_vote,
    majority_vote,
    score_column,
    to_sentiment,
)
from crowdtone.functions.text import NOISE_PREFIXES, is_noise, split_tokens
from crowdtone.operators.staging import prepare_lookup

_VALIDITY_COLUMNS = ("valid_from", "valid_to")


@dataclass(frozen=True)
class Vocabulary:
    """Term scores and stop word flags, combined in one lookup table so that scoring needs a single join.

    ``terms`` has one row per term, with ``is_stopword``, ``is_scored`` and the columns named in
    ``scores``. When built from a lexicon history, it has one row per term and validity period.
    """

    terms: DataFrame
    scores: tuple[str, ...]

    @classmethod
    def of_lexicons(
        cls,
        lexicons: DataFrame,
        stopwords: DataFrame,
        names: Sequence[str] = LEXICONS,
        prefixes: Sequence[str] = NOISE_PREFIXES,
    ) -> Vocabulary:
        """Build a vocabulary from ``(lexicon, term, score)``, with a ``score_<name>`` column for each of ``names``.

        Scores for stop words and terms with noise ``prefixes`` are removed here, which avoids filtering
        every token of every post.
        """
        validity_columns = [
            name for name in _VALIDITY_COLUMNS if name in lexicons.columns
        ]
        entries = lexicons.filter(F.col("lexicon").isin(*names))
        stopword_terms = stopwords.selectExpr("word AS term", "true AS stopped")
        if validity_columns:
            entries = entries.join(stopword_terms, "term", "left_anti")
        agg_exprs = [
            "count(stopped) > 0 AS is_stopword",
            "count(stopped) = 0 AS is_scored",
        ] + [
            f"IF(count(stopped) = 0, max(score) FILTER (WHERE lexicon = '{name}'), NULL) AS {score_column(name)}"
            for name in names
        ]
        terms = (
            entries.unionByName(stopword_terms, allowMissingColumns=True)
            .filter(~is_noise(F.col("term"), prefixes))
            .groupBy("term", *validity_columns)
            .agg(*map(F.expr, agg_exprs))
        )
        return cls(prepare_lookup(terms), tuple(map(score_column, names)))

    @classmethod
    def of_terms(cls, terms: DataFrame) -> Vocabulary:
        """Build a vocabulary from a table unique by ``term``. All other columns are scores, and nothing is filtered."""
        scores = tuple(name for name in terms.columns if name != "term")
        return cls(
            prepare_lookup(
                terms.selectExpr("*", "false AS is_stopword", "true AS is_scored")
            ),
            scores,
        )


def is_token(prefixes: Sequence[str] = NOISE_PREFIXES) -> Column:
    """Return whether a token, scored or not, is neither noise nor a stop word. For ``counts`` in ``score_posts``."""
    return ~is_noise(F.col("term"), prefixes) & F.expr("is_stopword IS NOT TRUE")


def score_posts(
    posts: DataFrame,
    vocabulary: Vocabulary,
    *,
    key: Sequence[str] = ("post_id",),
    split: Column | None = None,
    weights: Mapping[str, Column] | None = None,
    as_of: Column | None = None,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each of the vocabulary's scores, summed over a post's tokens, or 0 if no token matches.

    ``posts`` must be unique by ``key``. If it is also partitioned by ``key``, no shuffle is needed.

    ``split``: the array of tokens to look up. Defaults to the tokens of ``text``.
    ``weights``: the weighted sums to compute in a single pass. Maps an output column suffix to
    the weight of the ``term`` at ``pos`` in ``pieces``, such as -1, 0 or 1.
    ``as_of``: the timestamp for a point-in-time lookup in a vocabulary built from a lexicon history.
    ``counts``: additional columns, each counting the tokens that meet a condition on ``term``,
    ``weight<suffix>`` or the vocabulary's columns.
    """
    weights, counts = weights or {"": F.lit(1)}, counts or {}
    passthrough_columns = [
        f"`{name}`" for name in posts.columns if name not in (*key, *vocabulary.scores)
    ]
    token_columns = {f"weight{suffix}": weight for suffix, weight in weights.items()}
    join_condition = "term = entry"
    if as_of is not None:
        token_columns["as_of"] = as_of
        join_condition += " AND (valid_from IS NULL OR valid_from <= as_of) AND (valid_to IS NULL OR as_of < valid_to)"
    # Keep passthrough columns only on a post's last token. This avoids joining the sums back to the
    # posts, and avoids copying long text for every token and at every aggregation step.
    tokens = (
        posts.withColumn("pieces", split_tokens("text") if split is None else split)
        .selectExpr("*", "posexplode_outer(pieces) AS (pos, term)")
        .withColumns(
            {
                "is_last": F.expr("pos IS NULL OR pos = size(pieces) - 1"),
                **token_columns,
            }
        )
        .selectExpr(
            *key,
            "term",
            "is_last",
            *token_columns,
            *[f"IF(is_last, {name}, NULL) AS {name}" for name in passthrough_columns],
        )
    )

    token_filter = F.expr("is_last OR is_scored")
    for condition in counts.values():
        token_filter |= condition
    part_exprs, total_exprs = _build_score_sum_exprs(vocabulary, list(weights))
    entries = vocabulary.terms.selectExpr(
        "term AS entry", "* EXCEPT (term)", *part_exprs
    )
    return (
        tokens.join(entries, F.expr(join_condition), "left")
        .filter(token_filter)
        .groupBy(*key)
        .agg(
            *[F.expr(f"first({name}, true) AS {name}") for name in passthrough_columns],
            *[F.count_if(condition).alias(name) for name, condition in counts.items()],
            *map(F.expr, total_exprs),
        )
    )


def vote_sentiment(
    scored: DataFrame,
    rule: str = "gated",
    gate_lexicon: str = GATE_LEXICON,
    names: Sequence[str] = LEXICONS,
) -> DataFrame:
    """Add ``ratings`` (1.0, -1.0 or 0.0) and ``sentiment`` using the ``gated`` or ``majority`` voting rule."""
    scores = [score_column(name) for name in names]
    if rule == "majority":
        ratings = majority_vote(scores)
    elif rule != "gated":
        raise ValueError(f"Unknown vote rule {rule!r}; use 'gated' or 'majority'")
    elif gate_lexicon not in names:
        raise ValueError(
            f"The gate lexicon {gate_lexicon!r} is not among {list(names)}"
        )
    else:
        ratings = gated_vote(scores, score_column(gate_lexicon))
    return scored.withColumn("ratings", ratings).withColumn(
        "sentiment", to_sentiment(F.col("ratings"))
    )


def rate_posts(posts: DataFrame, vocabulary: Vocabulary, **options) -> DataFrame:
    """Run ``score_posts`` with ``options``, then apply the gated vote."""
    return vote_sentiment(score_posts(posts, vocabulary, **options))


def rate_nullable_texts(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``ratings``. A null text gets a null rating."""
    rated = rate_posts(
        posts.withColumn("has_text", F.col("text").isNotNull()), vocabulary
    )
    return rated.selectExpr(
        *posts.drop("text").columns, "IF(has_text, ratings, NULL) AS ratings"
    )


def _build_score_sum_exprs(
    vocabulary: Vocabulary, suffixes: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Build SQL expressions that split decimal scores into integer parts, and that sum each score per post."""
    dtypes = dict(vocabulary.terms.dtypes)
    part_exprs, total_exprs = [], []
    for name in vocabulary.scores:
        parts, combine = [name], str
        if dtypes[name].startswith("decimal"):
            parts, combine = [f"{name}_millionths", f"{name}_rest"], combine_score_sql
            part_exprs += [
                f"{value} AS {part}"
                for value, part in zip(split_score_sql(name), parts)
            ]
        for suffix in suffixes:
            sums = [f"coalesce(sum(weight{suffix} * {part}), 0)" for part in parts]
            total_exprs.append(f"{combine(*sums)} AS {name}{suffix}")
    return part_exprs, total_exprs
