"""Test iterative graph jobs against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from crowdtone.operators import campaigns
from crowdtone.operators.campaigns import group_hashtags, build_tag_links
from crowdtone.operators.graph import connected_components, find_roots
from crowdtone.operators.hashtags import count_tag_sets
from crowdtone.operators.shaping import create_local_df
from crowdtone.operators.skew import ROWS_PER_SALT_SETTING, salted_join
from crowdtone.plans import networks
from tests.support import (
    run_sql_definition,
    make_post,
    collect_records,
    rows,
    override_spark_conf,
    write_inputs,
)


def compute_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def create_tagged_posts_df(spark, tag_lists):
    posts = [(n, " ".join(tags), 1.0) for n, tags in enumerate(tag_lists)]
    return create_local_df(spark, posts, "post_id bigint, text string, ratings double")


def test_find_roots_handles_deep_chain(spark):
    chain_df = spark.range(1, 70_000).selectExpr("id AS node", "id - 1 AS parent")
    assert find_roots(chain_df).filter("root = 0 AND depth = node").count() == 69_999


def test_connected_components_handles_paths_stars_and_cycles(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 130)],
        (300, 300),
        (400, 401),
        (401, 400),
    ]
    expected = compute_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        rows(connected_components(create_local_df(spark, edges, "a bigint, b bigint")))
    )
    assert actual == {
        node: min_node for node, min_node in expected.items() if node != min_node
    }


@pytest.mark.parametrize("crowded_above", [2, 5, 1000])
def test_hashtag_groups_are_independent_of_tag_count_threshold(spark, crowded_above):
    rng = random.Random(3)
    tag_pool = [f"#t{n:03d}" for n in range(150)]
    posts = [
        rng.sample(tag_pool, rng.choice([1] * 12 + [2] * 6 + [4, 9]))
        for _ in range(1300)
    ]
    posts += [["#twin1", "#twin2"]] * 2 + [["#once1", "#once2"]]
    # These two tags are linked only if their co-occurrence in the post with many tags is counted.
    posts += [["#near1", "#near2"], ["#near1", "#near2", *tag_pool[:9]], ["#near1"]]

    tag_counts = Counter(tag for tags in posts for tag in tags)
    pair_counts = Counter(
        pair for tags in posts for pair in combinations(sorted(tags), 2)
    )
    links = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 2 and 10 * n >= tag_counts[a] + tag_counts[b] - n
    ]
    expected = compute_connected_components(tag_counts, links)
    assert 10 < len(set(expected.values())) < len(expected) - 10

    assert (
        dict(
            rows(
                group_hashtags(create_tagged_posts_df(spark, posts), crowded_above),
                "tag",
                "group_tag",
            )
        )
        == expected
    )


def test_tag_links_avoid_pair_explosion_for_near_duplicate_spam(spark):
    spam_tags = [f"#t{n}" for n in range(3000)]
    assert (
        build_tag_links(
            count_tag_sets(
                create_tagged_posts_df(spark, [spam_tags, [*spam_tags, "#extra"]])
            )
        ).count()
        == 2999
    )


def test_tag_links_stay_sparse_for_spam_from_shared_tag_pool(spark):
    rng, tag_pool = random.Random(0), [f"#t{n}" for n in range(1000)]
    links = rows(
        build_tag_links(
            count_tag_sets(
                create_tagged_posts_df(
                    spark, [rng.sample(tag_pool, 800) for _ in range(20)]
                )
            )
        )
    )
    assert len(links) < 2000 and set(
        compute_connected_components(tag_pool, links).values()
    ) == {"#t0"}


def test_pair_pruning_preserves_groups_for_large_tag_pool(spark, monkeypatch):
    rng, tag_pool = random.Random(0), [f"#t{n}" for n in range(20_000)]
    posts = [rng.sample(tag_pool, 200) for _ in range(100)]
    tag_counts = Counter(tag for tags in posts for tag in tags)
    pair_counts = Counter(
        pair
        for tags in posts
        for pair in combinations(sorted(t for t in tags if tag_counts[t] > 1), 2)
    )
    links = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 2 and 10 * n >= tag_counts[a] + tag_counts[b] - n
    ]

    generate_pairs = campaigns.meetings
    candidate_counts = []

    def generate_pairs_spy(df):
        candidate_counts.append(generate_pairs(df).count())
        return generate_pairs(df)

    monkeypatch.setattr(campaigns, "meetings", generate_pairs_spy)
    assert dict(
        rows(group_hashtags(create_tagged_posts_df(spark, posts)), "tag", "group_tag")
    ) == compute_connected_components(tag_counts, links)
    assert sum(candidate_counts) < pair_counts.total() / 100


def test_hot_hashtag_is_distributed_across_partitions(spark, monkeypatch):
    max_partition_fractions = []

    def salted_join_spy(*args):
        joined_df = salted_join(*args)
        partition_sizes = Counter(rows(joined_df.select(F.spark_partition_id())))
        max_partition_fractions.append(
            max(partition_sizes.values()) / partition_sizes.total()
        )
        return joined_df

    monkeypatch.setattr(campaigns, "salted_join", salted_join_spy)
    large_input_conf = {
        ROWS_PER_SALT_SETTING: "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, large_input_conf):
        groups_df = group_hashtags(
            create_tagged_posts_df(spark, [["#all", f"#t{n}"] for n in range(5000)])
        )
        assert rows(groups_df, "tag", "group_posts")[0] == ("#all", 5000)
    assert len(max_partition_fractions) == 2 and max(max_partition_fractions) < 0.25


def test_author_influence_matches_power_iteration(spark, awkward_data):
    posts = collect_records(run_sql_definition(awkward_data, "first_deliveries"))
    author_by_post = {row["post_id"]: row["user_id"] for row in posts}
    out_edges = defaultdict(list)
    for row in posts:
        for target in map(
            author_by_post.get, (row["reply_to_id"], row["retweet_of_id"])
        ):
            if target not in (None, row["user_id"]):
                out_edges[row["user_id"]].append(target)

    users = set(author_by_post.values())
    influence = dict.fromkeys(users, 1 / len(users))
    for _ in range(15):
        contributions = Counter()
        for user in users:
            for target in (targets := out_edges.get(user, users)):
                contributions[target] += influence[user] / len(targets)
        influence = {
            user: 0.15 / len(users) + 0.85 * contributions[user] for user in users
        }

    ratings = defaultdict(list)
    for user, rating in rows(
        run_sql_definition(awkward_data, "rate_posts"), "user_id", "ratings"
    ):
        ratings[user].append(rating)
    mean_ratings = {
        user: sum(ratings[user]) / len(ratings[user]) if ratings[user] else None
        for user in users
    }

    ranked = networks.rank_influential_authors(spark, awkward_data).toArrow()
    assert dict(rows(ranked, "user_id", "influence")) == pytest.approx(
        influence, rel=1e-9
    )
    assert dict(rows(ranked, "user_id", "mean_rating")) == pytest.approx(mean_ratings)


def test_polarity_propagation_matches_pairwise_averaging(spark, tmp_path):
    rng = random.Random(1)
    tag_pool = [f"#t{n}" for n in range(25)]
    tag_lists = (
        [rng.sample(tag_pool, rng.randint(1, 4)) for _ in range(40)]
        + [["#alone"]]
        + [["#t0", "#copied"]] * 3
    )
    seeds = {"#t0": 1.0, "#t1": 0.0, "#t2": 0.0}
    lines = [
        "joy\t#t0\t1",
        "anger\t#t1\t1",
        "joy\t#t2\t-1",
        "joy\t#t3\t0",
        "joy\tt4\t1",
        "joy\t#unused\t1",
    ]
    posts = [make_post(n, "".join(tags)) for n, tags in enumerate(tag_lists)]
    data = write_inputs(tmp_path, posts=posts, hashtag_lines=lines)

    neighbours = {tag: [] for tags in tag_lists for tag in tags}
    for tags in tag_lists:
        for tag, other in permutations(tags, 2):
            neighbours[tag].append(other)
    polarity = dict.fromkeys(neighbours, 0.5) | seeds
    for _ in range(10):
        polarity |= {
            tag: sum(map(polarity.get, adjacent)) / len(adjacent)
            for tag, adjacent in neighbours.items()
            if adjacent
        } | seeds

    actual = networks.propagate_hashtag_polarity(spark, data).toArrow()
    assert dict(rows(actual, "tag", "positivity")) == pytest.approx(polarity, abs=1e-12)
    assert {tag for tag, known in rows(actual, "tag", "known") if known} == set(seeds)
