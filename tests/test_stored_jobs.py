"""Test jobs that persist tables: idempotent reruns, failure recovery and downstream reuse of their output."""

import json
from decimal import Decimal

import pytest

from crowdtone.catalog import JOBS
from crowdtone.functions.sentiment import SCORE_COLUMNS
from crowdtone.plans import daily_totals, lexicons, ratings, result_log
from crowdtone.plans.corpus import Corpus
from crowdtone.sources import table as tables
from crowdtone.sources.inputs import Locations
from crowdtone.sources.table import Table
from tests import awkward
from tests.awkward import DAY
from tests.support import (
    append_input_file,
    assert_tables_equal,
    timestamp_at,
    run_sql_definition,
    create_input_df,
    make_post,
    rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def stored_ratings(spark, awkward_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("ratings")
    for _ in range(2):
        ratings.rate_posts(spark, awkward_data, output_dir)
    return f"{output_dir}/rated_posts"


@pytest.mark.parametrize(
    "job",
    [
        "sentiment_by_phase",
        "compare_lexicons",
        "evaluate_ratings",
        "thread_sentiment",
        "tokenize_posts",
    ],
)
def test_downstream_jobs_reuse_stored_ratings(spark, awkward_data, stored_ratings, job):
    data = Locations(
        awkward_data,
        paths={"rated_posts": stored_ratings, "affect_lines": "never read"},
    )
    assert_tables_equal(JOBS[job](spark, data), run_sql_definition(awkward_data, job))


def test_rerun_leaves_no_duplicates_in_parquet_output(
    spark, awkward_data, stored_ratings
):
    expected = rows(
        run_sql_definition(awkward_data, "rate_posts"), "post_id", "ratings"
    )
    assert rows(spark.read.parquet(stored_ratings), "post_id", "ratings") == expected


def test_merging_edit_batches_is_order_independent_and_idempotent(
    spark, awkward_data, tmp_path
):
    edits = sorted(awkward.TABLES["lexicon_edits"], key=lambda edit: edit["edited_at"])
    for batch_id, batch in enumerate([edits[35:], edits[:35], edits[:35]]):
        append_input_file(tmp_path / str(batch_id), "lexicon_edits", batch)
        data = Locations(
            awkward_data,
            paths={"lexicon_edits": f"{tmp_path}/{batch_id}/lexicon_edits.parquet"},
        )
        merged_df = lexicons.merge_lexicon_edits(spark, data, tmp_path)
    assert_tables_equal(
        merged_df, run_sql_definition(awkward_data, "merge_lexicon_edits")
    )
    invalid_edit_ids = {
        (edit["edit_id"],) for edit in edits if edit["lexicon"] == "Affect"
    }
    assert rows(Table(spark, tmp_path / "rejected_edits").read(), "edit_id") == sorted(
        invalid_edit_ids
    )


def test_incremental_rerating_matches_full_recompute_with_edited_lexicons(
    spark, awkward_data, tmp_path
):
    assert ratings.rerate_after_edits(spark, awkward_data, tmp_path).count() > 0
    assert ratings.rerate_after_edits(spark, awkward_data, tmp_path).count() == 0
    lexicons.merge_lexicon_edits(spark, awkward_data, tmp_path)
    recomputed_df = Corpus(
        spark, Locations(awkward_data, paths={"lexicons": f"{tmp_path}/lexicons"})
    ).rated
    columns = ("post_id", "text", *SCORE_COLUMNS, "ratings", "sentiment")
    assert rows(spark.read.parquet(f"{tmp_path}/rated_posts"), *columns) == rows(
        recomputed_df, *columns
    )


def test_rerating_scans_table_once_and_rereads_only_affected_files(
    spark, tmp_path, monkeypatch
):
    edit = {
        "edit_id": 1,
        "edited_at": timestamp_at(0),
        "lexicon": "hashtag",
        "term": "slang",
        "score": Decimal(-1),
    }
    posts = [
        make_post(1, "slang slang"),
        make_post(1, "slang slang"),
        make_post(2, "glad"),
        make_post(3, None),
        make_post(4, ""),
    ]
    data = write_inputs(tmp_path / "in", posts=posts, lexicon_edits=[edit, edit])
    ratings_table = ratings.get_or_create_ratings_table(Corpus(spark, data), tmp_path)
    initial_files = set(ratings_table.read().inputFiles())
    ratings_table.append(
        Corpus(
            spark, write_inputs(tmp_path / "more", posts=[make_post(5, "ref")])
        ).rated
    )
    unaffected_files = set(ratings_table.read().inputFiles()) - initial_files
    scan, scanned_files = tables._scan, []

    def scan_spy(*args):
        scanned_df = scan(*args)
        scanned_files.extend(scanned_df.inputFiles())
        return scanned_df

    monkeypatch.setattr(tables, "_scan", scan_spy)
    assert rows(ratings.rerate_after_edits(spark, data, tmp_path)) == [
        (1, 0, -2, 0, 0, 0, -1)
    ]
    assert {scanned_files.count(file) for file in unaffected_files} == {1}
    assert unaffected_files < set(ratings_table.read().inputFiles())
    assert rows(ratings_table.read().filter("lat IS NULL"), "post_id", "ratings") == [
        (1, -1),
        (2, 1),
        (4, 0),
        (5, -1),
    ]
    assert ratings_table.read().dtypes == Corpus(spark, data).rated.dtypes
    metadata = ratings_table.note()
    assert (
        ratings.rerate_after_edits(spark, data, tmp_path).isEmpty()
        and ratings_table.note() == metadata
    )


def test_induced_lexicon_can_be_loaded_as_hashtag_lexicon(spark, tmp_path):
    posts = [
        make_post(n, "yay hip\thip #joy" if n % 2 else "boo #anger") for n in range(10)
    ]
    data = write_inputs(tmp_path / "in", posts=posts)
    lexicons.induce_hashtag_lexicon(spark, data, tmp_path)
    induced_locations = Locations(
        data, paths={"hashtag_lines": f"{tmp_path}/induced_hashtag_lines"}
    )
    lexicon_df = lexicons.build_lexicons(spark, induced_locations).filter(
        "lexicon = 'hashtag'"
    )
    assert rows(lexicon_df, "term", "sentiment") == [
        ("boo", "negative"),
        ("hip\thip", "positive"),
        ("yay", "positive"),
    ]


def test_exports_preserve_earlier_batches_and_overwrite_reprocessed_batches(
    spark, tmp_path
):
    first_input = write_inputs(
        tmp_path / "first",
        posts=[make_post(1, "kept\nline"), make_post(2, "replaced", 10)],
    )
    second_input = write_inputs(
        tmp_path / "second", posts=[make_post(3, "glad", 15), make_post(4, "ref", 20)]
    )
    for data in (first_input, second_input, second_input):
        exported_df = result_log.export_results_json(spark, data, tmp_path, phrases=[])
        result_log.append_results(spark, data, tmp_path / "typed", phrases=[])
    assert [json.loads(value)["Tweet"] for _, value in rows(exported_df)] == [
        "kept\nline",
        "glad",
        "ref",
    ]
    assert Table(spark, tmp_path / "results_json").last_written().isEmpty()
    assert rows(
        spark.read.text(f"{tmp_path}/results_json"), "batch_id", "value"
    ) == rows(exported_df)
    assert rows(exported_df)[1][1] == '{"Tweet":"glad","ratings":1.0,"place":"NONE"}'
    for log_dir in ("results_json", "typed/result_log"):
        assert rows(spark.read.json(f"{tmp_path}/{log_dir}"), "Tweet") == [
            ("glad",),
            ("kept\nline",),
            ("ref",),
        ]
    assert (
        rows(result_log.sentiment_distribution(spark, first_input, tmp_path), "n_posts")
        == [(1,)] * 3
    )


def test_archive_matches_log_after_repeated_compaction(spark, awkward_data, tmp_path):
    partial_input = write_inputs(
        tmp_path / "part", **awkward.TABLES | {"posts": awkward.TABLES["posts"][:200]}
    )
    for data in (partial_input, awkward_data, awkward_data):
        result_log.append_results(spark, data, tmp_path)
        daily_summary_df = result_log.compact_result_log(spark, data, tmp_path)
    assert Table(spark, tmp_path / "result_archive").last_written().isEmpty()
    assert_tables_equal(
        daily_summary_df.drop("n_files"),
        run_sql_definition(awkward_data, "archived_days"),
    )
    assert set(rows(daily_summary_df, "n_files")) == {(1,)}
    archive_df = spark.read.parquet(f"{tmp_path}/result_archive")
    assert_tables_equal(
        archive_df.drop("day"), run_sql_definition(awkward_data, "stream_sentiment")
    )
    assert all("/result_archive/day=" in path for path in archive_df.inputFiles())


def test_archive_verification_fails_on_single_modified_record(spark):
    log_df = create_input_df(spark, "posts", [make_post(1, "a"), make_post(2, "b")])
    with pytest.raises(result_log.ArchiveMismatchError):
        result_log.verify_same_records(
            log_df,
            create_input_df(spark, "posts", [make_post(1, "a"), make_post(2, "B")]),
        )


def test_daily_totals_are_correct_after_failed_and_repeated_loads(
    spark, awkward_data, tmp_path, monkeypatch
):
    arrivals = sorted(awkward.TABLES["posts"], key=lambda row: row["received_at"])
    data = Locations(awkward_data, paths={"posts": f"{tmp_path}/posts.parquet"})

    def fail_upsert(*_, **__):
        raise OSError("lost the file system")

    append_input_file(tmp_path, "posts", arrivals[:300])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", fail_upsert)
        daily_totals.refresh_daily_totals(spark, data, tmp_path, loads=1)
    append_input_file(tmp_path, "posts", arrivals[300:])
    for _ in range(2):
        totals_df = daily_totals.refresh_daily_totals(spark, data, tmp_path, loads=1)
        assert_tables_equal(
            totals_df, run_sql_definition(awkward_data, "refresh_daily_totals")
        )


def test_daily_totals_include_post_with_same_arrival_time_as_last_loaded_post(
    spark, tmp_path
):
    data = write_inputs(tmp_path, posts=[make_post(1, "glad")])
    daily_totals.refresh_daily_totals(spark, data, tmp_path / "out")
    append_input_file(tmp_path, "posts", [make_post(2, "ref")])
    assert rows(
        daily_totals.refresh_daily_totals(spark, data, tmp_path / "out"),
        "positive",
        "negative",
    ) == [(1, 1)]


def test_daily_totals_include_late_arriving_file(spark, tmp_path):
    data = write_inputs(
        tmp_path, posts=[make_post(1, "glad", 0, 100), make_post(2, "glad", -DAY, 100)]
    )
    daily_totals.refresh_daily_totals(spark, data, tmp_path / "out", loads=1)
    append_input_file(
        tmp_path,
        "posts",
        [
            make_post(3, "glad", 0, 99),
            make_post(2, "ref", 0, 50),
            make_post(1, "ref", 0, 101),
        ],
    )
    totals_df = daily_totals.refresh_daily_totals(
        spark, data, tmp_path / "out", loads=1
    )
    assert rows(totals_df, "positive", "negative", "n_arrived_later") == [(2, 1, 0)]
