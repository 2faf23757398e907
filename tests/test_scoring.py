"""Test text processing, place labels, score aggregation and sentiment voting."""

import math
import random
from decimal import Decimal, localcontext
from itertools import product

import pytest
from pyspark.sql import functions as F

from crowdtone.functions import text
from crowdtone.functions.exact import SCORE_TYPE
from crowdtone.functions.place import place_label
from crowdtone.functions.sentiment import SCORE_COLUMNS
from crowdtone.operators.posts import get_accepted_posts, filter_phrases
from crowdtone.operators.scoring import Vocabulary, score_posts, vote_sentiment
from crowdtone.operators.shaping import create_local_df
from crowdtone.operators.staging import BROADCAST_LIMIT_SETTING
from crowdtone.plans.ratings import rate_posts
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    create_input_df,
    make_post,
    collect_records,
    rows,
    override_spark_conf,
    write_inputs,
)


def sign(value):
    return (value > 0) - (value < 0)


@pytest.fixture(scope="module")
def every_combination_of_signs(spark):
    return create_local_df(
        spark,
        list(product([-1, 0, 1], repeat=4)),
        ", ".join(f"{name} int" for name in SCORE_COLUMNS),
    )


def test_gated_vote(every_combination_of_signs):
    for *scores, rating in rows(
        vote_sentiment(every_combination_of_signs), *SCORE_COLUMNS, "ratings"
    ):
        positive_votes = scores.count(1)
        negative_votes = 4 - positive_votes if scores[1] < 0 else 0
        assert rating == sign(positive_votes - negative_votes)


def test_majority_vote(every_combination_of_signs):
    for *scores, rating in rows(
        vote_sentiment(every_combination_of_signs, "majority"),
        *SCORE_COLUMNS,
        "ratings",
    ):
        assert rating == sign(sum(scores))


def test_vote_sentiment_rejects_unknown_rules_and_gates(every_combination_of_signs):
    with pytest.raises(ValueError, match="rule"):
        vote_sentiment(every_combination_of_signs, "loudest")
    with pytest.raises(ValueError, match="gate"):
        vote_sentiment(every_combination_of_signs, names=["emotion", "affect"])


def test_score_sums_preserve_full_decimal_precision(spark):
    rng = random.Random(0)
    scores = {
        f"w{n}": Decimal(rng.randint(-(10**n), 10**n - 1)).scaleb(-18)
        for n in range(25)
    }
    scores["most"] = Decimal("999999.999999999999999999")
    word_lists = [rng.choices(list(scores), k=length) for length in range(40)] + [
        ["most"] * 50_000
    ]
    vocabulary = Vocabulary.of_terms(
        create_local_df(spark, list(scores.items()), f"term string, score {SCORE_TYPE}")
    )
    posts_df = create_input_df(
        spark,
        "posts",
        [make_post(n, " ".join(words)) for n, words in enumerate(word_lists)],
    )

    actual = {
        row["post_id"]: row["score"]
        for row in collect_records(score_posts(posts_df, vocabulary))
    }
    with localcontext() as context:
        context.prec = 40
        assert actual == {
            n: sum(scores[word] for word in words) for n, words in enumerate(word_lists)
        }


def test_ratings_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward_data
):
    no_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_spark_conf(
        spark, no_broadcast_conf | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert_tables_equal(
            rate_posts(spark, awkward_data),
            run_sql_definition(awkward_data, "rate_posts"),
        )


def test_scores_ignore_stopwords_urls_tags_and_word_order(spark, tmp_path):
    rng = random.Random(0)
    word_lists = [
        rng.choices(["glad", "grim", "ref", "calm", "keeper", "other"], k=length)
        for length in range(30)
    ]
    noise_tokens = ["so", "THE", "", "http://glad", "t.co/glad", "@glad", "#gutted"]
    noisy_word_lists = [
        rng.sample(words + noise_tokens, len(words + noise_tokens))
        for words in word_lists
    ]
    data = write_inputs(
        tmp_path,
        posts=[
            make_post(n, " ".join(words))
            for n, words in enumerate(word_lists + noisy_word_lists)
        ],
    )
    scores = [
        row[1:] for row in rows(rate_posts(spark, data), "post_id", *SCORE_COLUMNS)
    ]
    assert scores[:30] == scores[30:] and len(set(scores)) > 20


def test_redelivery_does_not_replace_rejected_first_delivery(spark):
    deliveries = [
        make_post(1, "b", received=2),
        make_post(1, "a", lang="fr"),
        make_post(2, "RT", received=2),
        make_post(2, "first"),
    ]
    assert rows(
        get_accepted_posts(create_input_df(spark, "posts", deliveries)),
        "post_id",
        "text",
    ) == [(2, "first")]


def test_phrases_match_whole_words_in_any_order(spark):
    texts = [
        "#Palace, CRYSTAL!",
        "crystal_palace",
        "crystals palace",
        "élan",
        "elan",
        None,
    ]
    posts_df = create_input_df(
        spark, "posts", [make_post(n, content) for n, content in enumerate(texts)]
    )
    assert rows(
        filter_phrases(posts_df, ["crystal palace", "Élan", " - "]), "post_id"
    ) == [(0,), (3,)]


def test_tokenizers_return_expected_tokens(spark):
    tokenizers = [
        text.split_tokens,
        text.extract_words,
        text.extract_tags,
        text.extract_clean_tokens,
        text.extract_emoji,
    ]
    actual = (
        spark.range(1)
        .select(
            *[
                tokenize(F.lit("(#Up#we!  Isn't\tit @Fan ⚽⚽"))
                for tokenize in tokenizers
            ]
        )
        .first()
    )
    assert list(actual) == [
        ["(#up#we!", "", "isn't\tit", "@fan", "⚽⚽"],
        ["up", "we", "isn", "t", "it", "fan"],
        ["#up", "#we", "@fan"],
        ["up#we", "isn't", "it"],
        ["⚽"],
    ]


def test_place_label_uses_shortest_float_representation(spark):
    expected = {
        (51.0, -0.25): "51.0 -0.25",
        (0.0005, 1e7): "5.0E-4 1.0E7",
        (0.001, -0.0): "0.001 -0.0",
        (2e23, 9999999.5): "2.0E23 9999999.5",
        (math.nan, -math.inf): "NaN -Infinity",
        (1.0, None): "NONE",
    }
    points_df = create_local_df(spark, list(expected), "lat double, lon double")
    assert [
        row[0]
        for row in points_df.select(place_label(points_df.lat, points_df.lon)).collect()
    ] == list(expected.values())
