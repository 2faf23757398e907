"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from crowdtone.catalog import JOBS
from crowdtone.operators.staging import BROADCAST_LIMIT_SETTING, prepare_lookup
from crowdtone.plans.corpus import Corpus
from crowdtone.sources.inputs import Locations
from tests.support import get_executed_plan, override_spark_conf


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "job",
    [
        "score_posts",
        "track_keywords",
        "score_with_negation",
        "score_near_topic",
        "score_phrases",
        "score_hashtags",
    ],
)
def test_plan_has_single_shuffle_and_no_python_udfs_or_expensive_joins(
    spark, awkward_data, job
):
    plan = get_executed_plan(JOBS[job](spark, awkward_data))
    assert count_shuffles(plan) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_plan_deduplicates_before_shuffle_and_prunes_columns(spark, awkward_data):
    plan = get_executed_plan(JOBS["vote_sentiment"](spark, awkward_data))
    assert re.search(
        r"Exchange hashpartitioning\(post_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert (
        "ReadSchema: struct<post_id:bigint,received_at:timestamp,lang:string,text:string>"
        in plan
    )


def test_sampling_filter_is_applied_at_scan(spark, awkward_data):
    plan = get_executed_plan(JOBS["estimate_sentiment_shares"](spark, awkward_data))
    assert re.search(r"Filter .*xxhash64.*\n.*FileScan", plan)


def test_stored_ratings_are_matched_to_topics_without_shuffle(
    spark, awkward_data, tmp_path
):
    JOBS["rate_posts"](spark, awkward_data, tmp_path)
    corpus = Corpus(
        spark, Locations(awkward_data, paths={"rated_posts": f"{tmp_path}/rated_posts"})
    )
    assert count_shuffles(get_executed_plan(corpus.rated_by_topic)) == 0


def test_unlabelled_posts_are_filtered_before_shuffle(spark, awkward_data):
    plan = get_executed_plan(Corpus(spark, awkward_data).accepted_with_labels)
    assert count_shuffles(plan) == 1 and plan.index(
        "Exchange hashpartitioning"
    ) < plan.index("LeftSemi")


def test_posts_outside_all_phases_are_filtered_before_scoring(spark, awkward_data):
    corpus = Corpus(spark, awkward_data)
    plan = get_executed_plan(corpus.rated_within(corpus.table("phases")))
    assert count_shuffles(plan) == 1 and plan.index("posexplode(pieces") < plan.index(
        "LeftSemi"
    )


@pytest.mark.parametrize("limit, is_broadcast", [("1000000", True), ("1000", False)])
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, limit, is_broadcast
):
    with override_spark_conf(
        spark,
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        lookup_df = prepare_lookup(
            spark.range(10).selectExpr("id", "repeat('x', 500) AS name")
        )
        assert (
            "BroadcastHashJoin"
            in get_executed_plan(spark.range(100).join(lookup_df, "id"))
        ) == is_broadcast
