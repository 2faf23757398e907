"""Test reports against manually computed values. All posts are synthetic test data."""

import pytest

from crowdtone.operators.alerts import detect_volume_bursts
from crowdtone.operators.audiences import sentiment_by_allegiance
from crowdtone.operators.distributions import aggregate_sentiment_by_emoji
from crowdtone.operators.estimates import estimate_frequent_terms
from crowdtone.operators.shaping import create_local_df
from tests.support import timestamp_at, rows


@pytest.mark.parametrize("first_post", [0, 270])
def test_burst_detection_flags_spikes_and_ignores_steady_traffic(spark, first_post):
    steady = [
        (topic, timestamp_at(second), 0.0)
        for topic in ("calm", "goal")
        for second in range(first_post, 9000, 30)
    ]
    spike = [("goal", timestamp_at(1200 + second), 1.0) for second in range(30)]
    bursts_df = detect_volume_bursts(
        create_local_df(
            spark, steady + spike, "topic string, ts timestamp, ratings double"
        )
    )
    assert rows(bursts_df) == [
        ("goal", timestamp_at(1200), timestamp_at(1500), 40, 40, 0.75)
    ]


def test_emoji_aggregation_preserves_sequences_and_excludes_other_symbols(spark):
    england_flag = (
        "\U0001f3f4\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f"
    )
    emojis = ["🇬🇧", "👨‍👩‍👧", "👍🏽", "1️⃣", "‼️", "❤️", "🏳️‍🌈", "⚽", england_flag]
    posts = [(1, "".join(emojis) + " 20° ── © 1 #", 1.0), (2, "🇧🇬🇧🇬", -1.0)]
    sentiment_df = aggregate_sentiment_by_emoji(
        create_local_df(spark, posts, "user_id bigint, text string, ratings double")
    )
    assert dict(rows(sentiment_df, "emoji", "mean_rating")) == dict.fromkeys(
        emojis, 1
    ) | {"🇧🇬": -1}


def test_author_with_only_negative_posts_about_club_is_not_a_supporter(spark):
    negative_only_posts = [(1, "reds", -1.0)] * 3
    rival_supporter_posts = [(2, "blues", 1.0)] * 2 + [(2, "reds", -1.0)] * 5
    posts_df = create_local_df(
        spark,
        negative_only_posts + rival_supporter_posts,
        "user_id bigint, topic string, ratings double",
    )
    report_df = sentiment_by_allegiance(
        posts_df, create_local_df(spark, [("reds",), ("blues",)], "topic string")
    )
    assert rows(report_df, "topic", "audience", "positive", "negative") == [
        ("blues", "supporters", 2, 0),
        ("reds", "other supporters", 0, 5),
        ("reds", "unattached", 0, 3),
    ]


def test_rejects_frequency_threshold_below_sketch_resolution(spark):
    with pytest.raises(ValueError, match="can't find shares"):
        estimate_frequent_terms(
            create_local_df(spark, [], "sentiment string, term string"),
            least_share=1e-5,
        )
