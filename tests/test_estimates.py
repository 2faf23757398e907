"""Test sketch-based and sample-based estimates against exact results."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product

import pytest

from crowdtone.functions.sentiment import LEXICONS, SCORE_COLUMNS, SENTIMENTS
from crowdtone.operators.estimates import (
    estimate_audience_overlap,
    estimate_authors_between,
    estimate_frequent_terms,
)
from crowdtone.plans import estimates, quality
from crowdtone.sources.inputs import Locations
from crowdtone.sources.table import Table
from tests import awkward
from tests.support import append_input_file, run_sql_definition, collect_records, rows


@pytest.fixture(scope="module")
def data(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def rated(data):
    return collect_records(run_sql_definition(data, "rate_posts"))


@pytest.fixture(scope="module")
def by_topic(data):
    return collect_records(run_sql_definition(data, "rated_by_topic"))


def is_within_tolerance(estimate, exact, of=None):
    return abs(estimate - exact) <= max(2, 0.05 * (of or exact))


def test_estimates_distinct_authors_by_day_overall_and_for_date_range(
    spark, data, by_topic, tmp_path
):
    start_date = date(2024, 3, 8)
    end_date = date(2024, 3, 10)
    authors = defaultdict(list)
    authors_in_range = defaultdict(set)
    for row in by_topic:
        for day in (row["day"], None):
            authors[row["topic"], row["sentiment"], day].append(row["user_id"])
        if start_date <= row["day"] <= end_date:
            authors_in_range[row["topic"], row["sentiment"]].add(row["user_id"])

    actual = {
        row[:3]: row[3:]
        for row in rows(estimates.approx_distinct_authors(spark, data, tmp_path))
    }
    assert actual.keys() == authors.keys()
    for key, (n_posts, estimate) in actual.items():
        assert n_posts == len(authors[key]) and is_within_tolerance(
            estimate, len(set(authors[key]))
        )

    range_estimates = rows(
        estimate_authors_between(
            Table(spark, tmp_path / "author_sketches").read(), start_date, end_date
        )
    )
    assert len(range_estimates) == len(authors_in_range)
    assert all(
        is_within_tolerance(estimate, len(authors_in_range[topic, sentiment]))
        for topic, sentiment, _, estimate in range_estimates
    )


def test_estimates_audience_overlap_beyond_sketch_capacity(spark):
    audiences = {
        "a": range(100_000),
        "b": range(60_000, 200_000),
        "c": range(5),
        "é": range(300_000, 300_001),
    }
    values_sql = ", ".join(
        f"('{topic}', {users[0]}L, {users[-1]}L)" for topic, users in audiences.items()
    )
    topic_users_df = spark.sql(
        f"SELECT topic, explode(sequence(a, z)) AS user_id FROM VALUES {values_sql} t(topic, a, z)"
    )
    actual = {
        row[:2]: row[2:] for row in rows(estimate_audience_overlap(topic_users_df))
    }
    assert list(actual) == list(combinations(audiences, 2))
    for (a, b), (union_estimate, intersection_estimate) in actual.items():
        union_size = len({*audiences[a], *audiences[b]})
        intersection_size = len(set(audiences[a]) & set(audiences[b]))
        assert is_within_tolerance(union_estimate, union_size) and is_within_tolerance(
            intersection_estimate, intersection_size, of=union_size
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data, rated):
    scores_by_group = defaultdict(list)
    for row, (lexicon, column) in product(rated, zip(LEXICONS, SCORE_COLUMNS)):
        scores_by_group[lexicon, row["ts"].date()].append(row[column])
    actual = rows(estimates.approx_score_quantiles(spark, data))
    assert len(actual) == 7 * len(scores_by_group)
    for lexicon, day, pct, n_posts, score in actual:
        values = scores_by_group[lexicon, day]
        assert n_posts == len(values) and score in values
        assert sum(value < score for value in values) <= (pct + 0.5) / 100 * n_posts + 1
        assert (
            sum(value <= score for value in values) >= (pct - 0.5) / 100 * n_posts - 1
        )


def test_finds_frequent_terms_beyond_sketch_capacity(spark):
    term_expr = "string(IF(id % 2 = 0, -id, floor(1000 / (1 + id % 997))))"
    tokens_df = spark.range(300_000, numPartitions=70).selectExpr(
        "IF(id < 10, 'neutral', 'positive') AS sentiment", term_expr
    )
    tokens_df = tokens_df.toDF("sentiment", "term")
    exact_counts = Counter(rows(tokens_df))
    totals = {"neutral": 10, "positive": 299_990}
    actual = {row[:2]: row[2:] for row in rows(estimate_frequent_terms(tokens_df))}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * totals[key[0]]
    } <= actual.keys()
    for key, (estimate, n_tokens) in actual.items():
        assert n_tokens == totals[key[0]]
        assert (
            exact_counts[key] >= 0.001 * n_tokens >= abs(estimate - exact_counts[key])
        )


def test_estimates_sentiment_shares_from_ten_percent_sample(spark, data, rated):
    exact_counts = Counter(row["sentiment"] for row in rated)
    actual = rows(estimates.estimate_sentiment_shares(spark, data))
    sample_size = sum(n_sampled for _, n_sampled, _, _ in actual)
    assert abs(sample_size - len(rated) / 10) <= 1 + 1.5 * math.sqrt(len(rated))
    for sentiment, n_sampled, share, margin in actual:
        assert (
            share
            == n_sampled / sample_size
            == pytest.approx(
                exact_counts[sentiment] / len(rated), abs=2.5 / math.sqrt(sample_size)
            )
        )
        assert margin == pytest.approx(
            1.96 * math.sqrt(share * (1 - share) / sample_size)
        )


def test_review_sample_fills_every_stratum_without_time_bias(spark, data, by_topic):
    strata = defaultdict(list)
    sampled_ranks = defaultdict(list)
    for row in sorted(by_topic, key=lambda row: (row["ts"], row["post_id"])):
        strata[row["topic"], row["sentiment"]].append((row["post_id"], row["text"]))
    for topic, sentiment, draw, stratum_size, *sampled_post in rows(
        estimates.sample_for_review(spark, data)
    ):
        sampled_ranks[topic, sentiment].append(
            (strata[topic, sentiment].index(tuple(sampled_post)) + 0.5) / stratum_size
        )
        assert (draw, stratum_size) == (
            len(sampled_ranks[topic, sentiment]),
            len(strata[topic, sentiment]),
        )

    assert all(
        len(set(sampled_ranks[key])) == min(20, len(posts))
        for key, posts in strata.items()
    )
    pooled_ranks = [
        rank
        for key, posts in strata.items()
        if len(posts) > 20
        for rank in sampled_ranks[key]
    ]
    assert abs(sum(pooled_ranks) / len(pooled_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(pooled_ranks)
    )


@pytest.mark.parametrize(
    "job", [estimates.sample_for_review, estimates.estimate_sentiment_shares]
)
def test_samples_do_not_depend_on_row_order(spark, awkward_data, tmp_path, job):
    append_input_file(tmp_path, "posts", reversed(awkward.TABLES["posts"]))
    reordered_inputs = Locations(
        awkward_data, paths={"posts": f"{tmp_path}/posts.parquet"}
    )
    assert rows(job(spark, reordered_inputs)) == rows(job(spark, awkward_data))


def test_lexicon_reliability_matches_per_post_em_reference(spark, awkward_data):
    post_scores = rows(run_sql_definition(awkward_data, "rate_posts"), *SCORE_COLUMNS)
    post_labels = [
        [
            "positive" if score > 0 else "negative" if score < 0 else "neutral"
            for score in row
        ]
        for row in post_scores
    ]
    posteriors = [
        {sentiment: labels.count(sentiment) / 4 for sentiment in SENTIMENTS}
        for labels in post_labels
    ]
    for _ in range(20):
        soft_counts = {
            sentiment: sum(posterior[sentiment] for posterior in posteriors)
            for sentiment in SENTIMENTS
        }
        prior = {
            sentiment: (soft_counts[sentiment] + 1) / (len(post_labels) + 3)
            for sentiment in SENTIMENTS
        }
        likelihood = {
            (i, sentiment, predicted): (
                sum(
                    posterior[sentiment]
                    for posterior, labels in zip(posteriors, post_labels)
                    if labels[i] == predicted
                )
                + 1
            )
            / (soft_counts[sentiment] + 3)
            for i, sentiment, predicted in product(range(4), SENTIMENTS, SENTIMENTS)
        }
        joint_probs = [
            {
                sentiment: prior[sentiment]
                * math.prod(
                    likelihood[i, sentiment, predicted]
                    for i, predicted in enumerate(labels)
                )
                for sentiment in SENTIMENTS
            }
            for labels in post_labels
        ]
        posteriors = [
            {sentiment: prob / sum(row.values()) for sentiment, prob in row.items()}
            for row in joint_probs
        ]

    actual = rows(quality.estimate_lexicon_reliability(spark, awkward_data))
    assert len(actual) == 36
    for lexicon, sentiment, predicted, *probs in actual:
        assert probs == pytest.approx(
            [
                likelihood[LEXICONS.index(lexicon), sentiment, predicted],
                prior[sentiment],
            ],
            rel=1e-9,
        )
