"""End-to-end tests on sixteen synthetic posts and four small word lists, with hand-computed expected values."""

import pytest

from crowdtone.functions.sentiment import SCORE_COLUMNS
from crowdtone.plans import lexicons, ratings, result_log, stages
from tests.support import make_post, rows, write_inputs

POSTS = [
    make_post(1, "So GLAD today"),
    make_post(2, "grim day"),
    make_post(3, "cheer the ref"),
    make_post(4, "calm"),
    make_post(5, "grim keeper"),
    make_post(6, "glad! #gutted @glad http://x t.co/y"),
    make_post(7, "glad ref ref"),
    make_post(8, "the so"),
    make_post(9, "RT @a glad"),
    make_post(10, "RTE is glad"),
    make_post(11, "rt glad"),
    make_post(12, "glad", lang="fr"),
    make_post(13, "glad\nglad"),
    make_post(14, "So GLAD today"),
    make_post(15, "So GLAD today", lat=51.5, lon=-0.25),
    make_post(16, "So GLAD today", ts=10),
]

# Keyed by post_id: the four lexicon score sums, the gated rating and the majority rating.
EXPECTED = {
    1: (2, 0.5, 0.5, 0.5, 1, 1),
    2: (-3, 0, -0.5, -0.5, 0, -1),
    3: (0, -0.5, 0.5, 0, -1, 0),
    4: (0, -0.25, 0.25, 0.25, 0, 1),
    5: (-3, 0.5, -0.5, -0.5, 1, -1),
    6: (0, 0, 0, 0, 0, 0),
    7: (2, -0.5, 0.5, 0.5, 1, 1),
    8: (0, 0, 0, 0, 0, 0),
    11: (2, 0.5, 0.5, 0.5, 1, 1),
    13: (0, 0, 0, 0, 0, 0),
    14: (2, 0.5, 0.5, 0.5, 1, 1),
    15: (2, 0.5, 0.5, 0.5, 1, 1),
    16: (2, 0.5, 0.5, 0.5, 1, 1),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("example"), posts=POSTS)


def test_lexicons(spark, data):
    scores_by_lexicon = {}
    for lexicon, term, score in rows(
        lexicons.build_lexicons(spark, data), "lexicon", "term", "score"
    ):
        scores_by_lexicon.setdefault(lexicon, {})[term] = score
    assert scores_by_lexicon == {
        "emotion": {"glad": 2, "grim": -3, "shock": 0, "b1g": 0},
        "hashtag": {
            "glad": 0.5,
            "ref": -0.5,
            "#gutted": -1.5,
            "calm": -0.25,
            "keeper": 0.5,
        },
        "phrase": {
            "cheer": 0.5,
            "glad": 0.5,
            "grim day": -1,
            "calm": 0.25,
            "so": -1,
            "grim": -0.5,
        },
        "affect": {"glad": 0.5, "calm": 0.25, "grim": -0.5},
    }


def test_score_sums_and_gated_ratings(spark, data):
    actual = rows(ratings.rate_posts(spark, data), "post_id", *SCORE_COLUMNS, "ratings")
    assert actual == [(post_id, *values[:5]) for post_id, values in EXPECTED.items()]


def test_majority_ratings(spark, data):
    actual = rows(
        stages.vote_sentiment(spark, data, rule="majority"), "post_id", "ratings"
    )
    assert actual == [(post_id, values[5]) for post_id, values in EXPECTED.items()]


def test_batches_count_posts_before_deduplication(spark, data):
    assert [
        n_posts for _, n_posts in rows(stages.count_per_batch(spark, data, phrases=[]))
    ] == [12, 1]


def test_result_log_and_sentiment_distribution(spark, data, tmp_path):
    log_rows = rows(
        result_log.export_results_json(spark, data, tmp_path, phrases=[]), "value"
    )
    assert len(log_rows) == 12
    assert ('{"Tweet":"cheer the ref","ratings":-1.0,"place":"NONE"}',) in log_rows
    assert ('{"Tweet":"So GLAD today","ratings":1.0,"place":"51.5 -0.25"}',) in log_rows

    distribution = rows(result_log.sentiment_distribution(spark, data, tmp_path))
    assert distribution == [
        ("negative", 1, 8.3),
        ("neutral", 5, 41.7),
        ("positive", 6, 50.0),
    ]
