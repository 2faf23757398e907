"""Test how many rows live views read from their own tables and include in each micro-batch."""

from crowdtone.streaming.activity import RepeatSuppressor, stream_suppress_repeats
from crowdtone.streaming.topics import SlidingSentiment
from tests.support import (
    append_input_file,
    assert_tables_equal,
    run_sql_definition,
    get_executed_plan,
    make_post,
    rows,
    track_rows_read,
    write_inputs,
)

# All posts in this module are synthetic test data.
BACKLOG = [
    make_post(1, "glad", 0, 60),
    make_post(1, "glad", 0, 60),
    make_post(2, "glad", 70),
    make_post(3, None),
    make_post(4, "", 0, 80),
]
TOPICS = [{"phrase_id": 1, "topic": "mood", "phrase": "glad"}]


def test_emits_markers_only_for_previously_seen_posts(spark, tmp_path):
    markers = []

    class RepeatSuppressorSpy(RepeatSuppressor):
        def process(self, batch_df, batch_id):
            markers_df = batch_df.filter("seen_before IS NOT NULL").selectExpr(
                "post_id", "first_day IS NOT NULL AS revised"
            )
            markers.append(rows(markers_df))
            super().process(batch_df, batch_id)

    data = write_inputs(tmp_path, posts=BACKLOG)
    RepeatSuppressorSpy(spark, data, tmp_path / "out").run()
    redelivered = [
        make_post(1, "ref", 0, 30),
        make_post(2, "ref", 70, 90),
        make_post(3, "ref", 0, 5),
    ]
    append_input_file(tmp_path, "posts", [*redelivered, make_post(5, "ref", 95)])
    assert_tables_equal(
        RepeatSuppressorSpy(spark, data, tmp_path / "out").run(),
        run_sql_definition(data, "stream_suppress_repeats"),
    )
    assert markers == [[], [(1, True), (2, False), (3, False)]]


def test_repeat_suppression_processes_backlog_without_reading_ledger(spark, tmp_path):
    with track_rows_read(spark, tmp_path / "ledger") as rows_read:
        deduplicated_df = stream_suppress_repeats(
            spark, write_inputs(tmp_path, posts=BACKLOG), tmp_path
        )
    assert rows(deduplicated_df, "post_id", "n_suppressed") == [(1, 1), (4, 0)]
    assert rows_read.value == 0


def test_incremental_repeat_suppression_reads_reported_posts_once(spark, tmp_path):
    job = RepeatSuppressor(spark, write_inputs(tmp_path, posts=BACKLOG), tmp_path)
    stored_count = job.run().count()
    append_input_file(tmp_path, "posts", [make_post(5, "glad", 100)])
    with track_rows_read(spark, tmp_path / "reported_posts") as rows_read:
        job.run()
    assert rows_read.value == stored_count
    assert rows(job.result(), "post_id", "n_suppressed") == [(1, 2), (4, 0)]


def test_backlog_windows_are_read_in_single_scan(spark, tmp_path):
    data = write_inputs(tmp_path, posts=BACKLOG, topics=TOPICS)
    windows_df = SlidingSentiment(spark, data, tmp_path).run()
    plan = get_executed_plan(windows_df)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert_tables_equal(
        windows_df, run_sql_definition(data, "stream_sliding_sentiment")
    )


def test_sliding_windows_count_new_posts_once(spark, tmp_path):
    data = write_inputs(tmp_path, posts=BACKLOG, topics=TOPICS)
    job = SlidingSentiment(spark, data, tmp_path)
    job.run()
    append_input_file(
        tmp_path,
        "posts",
        [
            make_post(5, "glad ref", 100),
            make_post(5, "glad ref", 100),
            make_post(6, None),
            *BACKLOG,
        ],
    )
    with track_rows_read(spark, tmp_path / "ledger") as rows_read:
        job.run()
    # The single new ledger row is read twice: once to find its day and once to aggregate it.
    assert rows_read.value == 2
    assert_tables_equal(
        job.result(), run_sql_definition(data, "stream_sliding_sentiment")
    )
