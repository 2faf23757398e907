"""Test that skew handling preserves results when one author, text, post or hour is a hot key."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from crowdtone.functions.clock import SECOND
from crowdtone.operators.authors import author_sentiment
from crowdtone.operators.conversations import join_replies_to_parents
from crowdtone.operators.deliveries import compute_exact_percentiles
from crowdtone.operators.graph import page_rank
from crowdtone.operators.repeats import suppress_repeats
from crowdtone.operators.scoring import Vocabulary, score_posts
from crowdtone.operators.shaping import create_local_df
from crowdtone.operators.skew import ROWS_PER_SALT_SETTING, salted_join
from crowdtone.operators.staging import BROADCAST_LIMIT_SETTING
from crowdtone.plans.networks import thread_sentiment
from tests.support import (
    assert_tables_equal,
    timestamp_at,
    run_sql_definition,
    get_executed_plan,
    rows,
    override_spark_conf,
)

MANY_SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_author_sentiment_flips_and_runs_are_preserved_across_partitions(spark):
    rng = random.Random(0)
    runs = [
        [rng.choice([-1.0, -1.0, 0.0, 1.0])] * rng.choice([1, 1, 2, 70, 150])
        for _ in range(30)
    ]
    ratings_by_user = {
        1: sum(runs, []),
        2: [-1.0] * 200,
        3: [0.0] * 200,
        4: [1.0, *[0.0] * 200, -1.0],
    }
    posts = [
        (user, n, timestamp_at(0), rating)
        for user, ratings in ratings_by_user.items()
        for n, rating in enumerate(ratings)
    ]
    rated_df = create_local_df(
        spark, posts, "user_id bigint, post_id bigint, ts timestamp, ratings double"
    )

    def compute_expected_stats(ratings):
        polarity_runs = list(groupby(filter(None, ratings)))
        return max(len(polarity_runs) - 1, 0), max(
            (len(list(run)) for polarity, run in groupby(ratings) if polarity < 0),
            default=0,
        )

    with override_spark_conf(spark, MANY_SMALL_PARTITIONS_CONF):
        actual = rows(
            author_sentiment(rated_df), "user_id", "n_flips", "longest_negative_run"
        )
    assert actual == [
        (user, *compute_expected_stats(ratings))
        for user, ratings in ratings_by_user.items()
    ]


@pytest.mark.parametrize("most_copies_per_row", [20, 10_000])
def test_suppresses_repeats_with_and_without_hot_key_splitting(
    spark, most_copies_per_row
):
    rng = random.Random(0)
    arrivals = sorted(
        (rng.choice(["chant", "chant", f"text {n % 40}"]), rng.randrange(-300, 900), n)
        for n in range(600)
    )
    expected, last_emitted = {}, {}
    for digest, second, post_id in arrivals:
        if digest not in last_emitted or second - last_emitted[digest][0] >= 100:
            last_emitted[digest] = (second, post_id)
            expected[post_id] = 0
        else:
            expected[last_emitted[digest][1]] += 1

    posts = [
        (digest, timestamp_at(second), post_id, 1.0)
        for digest, second, post_id in arrivals
    ]
    posts = create_local_df(
        spark,
        posts,
        "digest string, received_at timestamp, post_id bigint, ratings double",
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        deduplicated_df = suppress_repeats(posts, 100 * SECOND, most_copies_per_row)
    assert rows(deduplicated_df, "post_id", "n_suppressed") == sorted(expected.items())


def test_suppress_repeats_counts_null_digests_and_duplicate_rows_with_hot_key(spark):
    posts = [
        (digest, timestamp_at(n), first_id + n, 1.0)
        for digest, first_id in [(None, 10), ("chant", 20)]
        for n in (0, 1, 1)
    ]
    posts = create_local_df(
        spark,
        posts,
        "digest string, received_at timestamp, post_id bigint, ratings double",
    )
    assert rows(
        suppress_repeats(posts, most_copies_per_row=2), "post_id", "n_suppressed"
    ) == [(10, 2), (20, 2)]


def test_histogram_percentiles_match_sort_based_percentiles(spark):
    rng = random.Random(0)
    delays_by_hour = {
        1: [rng.randint(-9000, 90_000) for _ in range(999)],
        2: [7] * 300 + [10**12],
        3: [-1],
    }
    records = [
        (hour, delay) for hour, delays in delays_by_hour.items() for delay in delays
    ]
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    actual_df = compute_exact_percentiles(
        create_local_df(spark, records, "hour int, delay bigint"),
        "hour",
        "delay",
        percentiles,
    )
    assert rows(actual_df) == [
        (
            hour,
            *[
                sorted(delays)[-(-len(delays) * percentile // 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for hour, delays in delays_by_hour.items()
    ]


def test_replies_to_viral_post_are_distributed_across_partitions(spark):
    posts_df = spark.range(1, 30_001, numPartitions=8).selectExpr(
        "id AS post_id",
        "IF(id % 2 = 0, 1, id - 1) AS reply_to_id",
        "timestamp_millis(id) AS ts",
        "1D AS ratings",
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_SALT_SETTING: "100",
    }
    with override_spark_conf(spark, MANY_SMALL_PARTITIONS_CONF | large_input_conf):
        partition_sizes = Counter(
            rows(
                join_replies_to_parents(posts_df, posts_df).select(
                    F.spark_partition_id()
                )
            )
        )
    assert partition_sizes.total() == 29_999 and max(partition_sizes.values()) < 3000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = create_local_df(
        spark,
        list(enumerate([1] * 50 + [2] * 30 + [None] * 20 + [3, 4])),
        "id int, key int",
    )
    lookup_df = create_local_df(
        spark,
        [(1, "hot"), (3, "cold"), (5, "unused"), (None, "null")],
        "key int, name string",
    )
    with override_spark_conf(spark, {ROWS_PER_SALT_SETTING: "7"}):
        assert_tables_equal(
            salted_join(skewed_df, lookup_df, "key", how),
            skewed_df.join(lookup_df, "key", how),
        )


def test_thread_sentiment_is_unchanged_when_most_parent_keys_are_salted(
    spark, awkward_data
):
    with override_spark_conf(spark, {ROWS_PER_SALT_SETTING: "1"}):
        assert_tables_equal(
            thread_sentiment(spark, awkward_data),
            run_sql_definition(awkward_data, "thread_sentiment"),
        )


def test_page_rank_without_broadcast_salts_hub_and_avoids_reshuffling_edges(
    spark, monkeypatch, capsys
):
    nodes_df = spark.range(20_000, numPartitions=8).toDF("node")
    edges_df = nodes_df.selectExpr(
        "IF(node % 2 = 0, 1, node - 1) AS source", "node AS target", "1 AS weight"
    )
    unsalted_ranks = dict(rows(page_rank(nodes_df, edges_df, iterations=3)))
    checkpoint = type(nodes_df).checkpoint
    persist = type(nodes_df).persist
    plans = []
    partition_sizes = Counter()

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return checkpointed_df

    def persist_spy(df):
        partition_sizes.update(rows(df.select(F.spark_partition_id())))
        return persist(df)

    monkeypatch.setattr(type(nodes_df), "checkpoint", checkpoint_spy)
    monkeypatch.setattr(type(nodes_df), "persist", persist_spy)
    with override_spark_conf(
        spark,
        MANY_SMALL_PARTITIONS_CONF | NO_BROADCAST_CONF | {ROWS_PER_SALT_SETTING: "100"},
    ):
        assert dict(rows(page_rank(nodes_df, edges_df, iterations=3))) == pytest.approx(
            unsalted_ranks, rel=1e-9
        )
    assert partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 2000
    for plan in plans[-2:]:
        shuffle_inputs = re.findall(
            r"\) Exchange\s+Input (.*)\s+Arguments: .*ENSURE_REQUIREMENTS", plan
        )
        assert any("arrived#" in columns for columns in shuffle_inputs)
        assert not any("share#" in columns for columns in shuffle_inputs)


def test_aqe_splits_skewed_term_when_vocabulary_exceeds_broadcast_limit(spark):
    posts_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS post_id", "concat('the w', id) AS text"
    )
    with override_spark_conf(spark, MANY_SMALL_PARTITIONS_CONF | NO_BROADCAST_CONF):
        scored_df = score_posts(
            posts_df,
            Vocabulary.of_terms(
                create_local_df(spark, [("the", 2)], "term string, score bigint")
            ),
        )
        assert rows(scored_df, "score") == [(2,)] * 20_000
        assert "skew=true" in get_executed_plan(scored_df)
