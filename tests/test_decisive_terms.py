"""Tests for finding the terms that determine ratings, and the per-task state required. All posts are synthetic."""

import re

from crowdtone.operators.shaping import create_local_df
from crowdtone.operators.tokens import explode_piece_counts
from crowdtone.plans.corpus import PORTION_BYTES_SETTING
from crowdtone.plans.lexicons import decisive_terms
from crowdtone.plans.ratings import rate_posts
from crowdtone.sources.inputs import Locations
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    get_executed_plan,
    make_post,
    rows,
    override_spark_conf,
    write_inputs,
)


def test_tokens_are_counted_per_post(spark):
    texts = [
        (1, "Ref  glad ref a REF "),
        (2, "ref"),
        (3, ""),
        (4, "  "),
        (5, None),
        (6, "go on " * 50_000),
    ]
    counts_df = explode_piece_counts(
        create_local_df(spark, texts, "post_id bigint, text string")
    )
    assert rows(counts_df) == [
        (1, "a", 1),
        (1, "glad", 1),
        (1, "ref", 3),
        (2, "ref", 1),
        (6, "go", 50_000),
        (6, "on", 50_000),
    ]


def test_all_term_occurrences_are_subtracted_without_precision_loss(spark, tmp_path):
    phrases = [
        "third\t0.333333333333333333\tN\t1",
        "minus\t-0.999999999999999999\tN\t1",
    ]
    posts = [
        make_post(1, "third Third third"),
        make_post(2, "third minus third third"),
        make_post(3, "ref keeper the ref keeper"),
    ]
    terms_df = decisive_terms(
        spark, write_inputs(tmp_path, posts=posts, phrase_lines=phrases)
    )
    assert rows(terms_df) == [
        ("keeper", 1, 1, 0),
        ("minus", 1, 0, 1),
        ("ref", 1, 0, 1),
        ("third", 2, 1, 0),
    ]


def test_plan_does_not_aggregate_by_post_term_pair(spark, awkward_data):
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]",
        get_executed_plan(decisive_terms(spark, awkward_data)),
    )
    assert {re.sub(r"#\w+", "", keys) for keys in grouping_keys} == {"post_id", "term"}


def test_partition_count_scales_with_text_size(spark, tmp_path):
    for n_posts, n_partitions in [(30, 3), (300, 27)]:
        folder = write_inputs(
            tmp_path / str(n_posts),
            posts=[make_post(post_id, "glad glad") for post_id in range(n_posts)],
        )
        with override_spark_conf(spark, {PORTION_BYTES_SETTING: "101"}):
            terms_df = decisive_terms(spark, folder)
        assert re.search(
            r"Exchange hashpartitioning\(post_id#\w+, (\d+)\)",
            get_executed_plan(terms_df),
        )[1] == str(n_partitions)
        assert rows(terms_df) == [("glad", n_posts, n_posts, 0)]


def test_stored_ratings_produce_same_terms_without_shuffling_posts(
    spark, awkward_data, tmp_path
):
    rate_posts(spark, awkward_data, tmp_path)
    terms_df = decisive_terms(
        spark, Locations(awkward_data, paths={"rated_posts": f"{tmp_path}/rated_posts"})
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_executed_plan(terms_df)
    ) == ["term"]
    assert_tables_equal(terms_df, run_sql_definition(awkward_data, "decisive_terms"))
