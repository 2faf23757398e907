"""Streaming jobs produce the same tables regardless of batching, input order or failures."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from crowdtone.catalog import JOBS
from crowdtone.operators.authors import single_post_sessions
from crowdtone.sources import table
from crowdtone.sources.change_log import get_active_rows
from crowdtone.sources.files import Folder
from crowdtone.sources.inputs import Locations
from crowdtone.sources.table import read_table
from crowdtone.streaming.activity import AuthorSessions
from crowdtone.streaming.job import TriggerConfig, CheckpointMismatchError
from crowdtone.streaming.lexicon_refresh import DailyLexiconRater
from crowdtone.streaming.results import (
    ResultStream,
    stream_feed_to_report,
    stream_sentiment,
)
from crowdtone.streaming.routing import ROUTES, DeliveryRouter, stream_route_deliveries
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
    run_concurrently,
    write_inputs,
)

STREAMING_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("crowdtone.streaming")
]
LEDGER_STREAMING_JOBS = [
    name
    for name in STREAMING_JOBS
    if JOBS[name].__module__.endswith(("topics", "activity", "lexicon_refresh"))
]
CRASH_MESSAGE = "crashed just after a write"


def split_into_three_batches(source, in_order):
    records = awkward.TABLES[source]
    if in_order:
        records = sorted(records, key=lambda row: row["received_at"])
    batch_size = len(records) // 3 + 1
    return [
        records[start : start + batch_size]
        for start in range(0, len(records), batch_size)
    ]


@pytest.fixture(scope="module")
def crashes():
    """Inject a failure right after each published write to a table under a ``crashing`` directory."""
    original_move = Folder.move
    crash_counts = Counter()

    def move_and_crash(folder, name, target):
        original_move(folder, name, target)
        if "/crashing/" in target.path and target.path.endswith("/ready"):
            crash_counts[target.path.rsplit("/", 2)[0]] += 1
            raise OSError(CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move", move_and_crash)
        yield crash_counts


@pytest.fixture(scope="module")
def stream_results(request, spark, awkward_data, tmp_path_factory, crashes):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_job(job, course):
        job_dir = base_dir / f"{job}-{course}"
        source = "feed_lines" if job == "stream_feed_to_report" else "posts"
        data = Locations(awkward_data, paths={source: f"{job_dir}/{source}.parquet"})
        output = f"{job_dir}/{course}"
        if course == "shuffled":
            for batch in [*split_into_three_batches(source, in_order=False), []]:
                append_input_file(job_dir, source, batch)
            JOBS[job](spark, data, output, pace=TriggerConfig(max_files_per_trigger=1))
        else:
            for batch in split_into_three_batches(source, in_order=True):
                append_input_file(job_dir, source, batch)
                while hits_injected_crash(lambda: JOBS[job](spark, data, output)):
                    assert crashes[output] < 20
            assert crashes[output] >= 3
        return JOBS[job](spark, data, output).toArrow()

    def hits_injected_crash(func):
        try:
            func()
        except StreamingQueryException as error:
            if CRASH_MESSAGE not in str(error):
                raise
            return True
        return False

    with run_concurrently(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", STREAMING_JOBS)
@pytest.mark.parametrize("course", ["crashing", "shuffled"])
def test_stream_matches_sql_definition(stream_results, awkward_data, job, course):
    assert_tables_equal(
        stream_results[job, course].result(), run_sql_definition(awkward_data, job)
    )


def test_running_job_is_readable_and_deduplicates_across_micro_batches(spark, tmp_path):
    data = write_inputs(tmp_path, posts=[make_post(1, "glad")])
    job = ResultStream(spark, data, tmp_path / "out", phrases=[])
    query = job.start(TriggerConfig("100 milliseconds"))
    try:
        query.processAllAvailable()
        assert rows(read_table(spark, tmp_path / "out/result_log"), "Tweet") == [
            ("glad",)
        ]
        append_input_file(
            tmp_path,
            "posts",
            [make_post(2, "glad", 9), make_post(3, "ref", 9), make_post(4, "glad", 10)],
        )
        query.processAllAvailable()
        assert query.isActive
        assert [row[1:] for row in rows(job.batch_summary())] == [
            (3, 2, 1, 1, 0),
            (1, 1, 1, 0, 0),
        ]
    finally:
        query.stop()


def test_running_job_picks_up_new_lexicon_edits(spark, tmp_path):
    job = DailyLexiconRater(
        spark, write_inputs(tmp_path, posts=[make_post(1, "slang")]), tmp_path / "out"
    )
    query = job.start(TriggerConfig("100 milliseconds"))
    try:
        query.processAllAvailable()
        edit = {
            "edit_id": 1,
            "edited_at": timestamp_at(60),
            "lexicon": "hashtag",
            "term": "slang",
            "score": Decimal(-1),
        }
        append_input_file(tmp_path, "lexicon_edits", [edit])
        append_input_file(
            tmp_path,
            "posts",
            [
                make_post(2, "slang", DAY - 1),
                make_post(3, "slang", 0, DAY),
                make_post(1, "slang", 0, DAY),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "post_id", "n_edits", "ratings") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, -1),
    ]


@pytest.mark.parametrize("lost", ["progress", "result_log"])
def test_missing_checkpoint_or_result_log_raises_mismatch_error(spark, tmp_path, lost):
    data = write_inputs(tmp_path, posts=[make_post(1, "crystal palace")])
    stream_sentiment(spark, data, tmp_path / "out")
    (tmp_path / "out" / lost).rename(tmp_path / "mislaid")
    with pytest.raises(CheckpointMismatchError):
        stream_sentiment(spark, data, tmp_path / "out")


def test_file_with_old_modification_time_is_still_read(spark, tmp_path):
    data = write_inputs(tmp_path, posts=[make_post(1, "glad")])
    stream_sentiment(spark, data, tmp_path / "out", phrases=[])
    append_input_file(tmp_path, "posts", [make_post(2, "ref")])
    os.utime(tmp_path / "posts.parquet/part-0001.parquet", (DAY, DAY))
    assert rows(
        stream_sentiment(spark, data, tmp_path / "out", phrases=[]), "Tweet"
    ) == [("glad",), ("ref",)]


def test_earlier_delivery_moves_post_from_late_to_on_time_table(spark, tmp_path):
    data = write_inputs(
        tmp_path, posts=[make_post(1, "a", 0, 601), make_post(2, "b", 0, 601)]
    )
    stream_route_deliveries(spark, data, tmp_path)
    append_input_file(tmp_path, "posts", [make_post(1, "a", 0, 600)])
    stream_route_deliveries(spark, data, tmp_path)
    on_time_df, late_df = (
        get_active_rows(read_table(spark, tmp_path / f"{route}_posts"), ["post_id"])
        for route in ROUTES
    )
    assert rows(on_time_df, "post_id", "n_deliveries") == [(1, 2)]
    assert rows(late_df, "post_id", "n_deliveries") == [(2, 1)]


@pytest.fixture(scope="module")
def revised_results(request, spark, tmp_path_factory):
    """Run each ledger stream on 600 posts, then on a new file with earlier, conflicting deliveries of three of them."""
    base_dir = tmp_path_factory.mktemp("revised")

    def make_delivery(post_id, text, ts_offset=0, delay=1, **fields):
        ts = 1200 * post_id + ts_offset
        return make_post(
            post_id,
            text,
            ts,
            1200 * post_id + delay,
            **{"user_id": post_id // 5, "reply_to_id": post_id - 1} | fields,
        )

    def run_job(job):
        topics = [{"phrase_id": 1, "topic": "mood", "phrase": "match"}]
        posts = [
            make_delivery(n, f"match glad #t{n // 2}", delay=60) for n in range(600)
        ]
        data = write_inputs(base_dir / job, posts=posts, topics=topics)
        JOBS[job](spark, data, base_dir / job / "out")
        earlier_deliveries = [
            make_delivery(302, "match ref #new", user_id=-1),
            make_delivery(72, "RT"),
            make_delivery(599, "match", ts_offset=-5),
        ]
        append_input_file(base_dir / job, "posts", earlier_deliveries)
        return data, JOBS[job](spark, data, base_dir / job / "out").toArrow()

    with run_concurrently(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", LEDGER_STREAMING_JOBS)
def test_earlier_delivery_writes_only_affected_keys(spark, revised_results, job):
    data, result = revised_results[job,].result()
    assert_tables_equal(result, run_sql_definition(data, job))
    table_names = [
        name
        for name in os.listdir(f"{data}/out")
        if name != "progress" and not name.startswith("_")
    ]
    assert (
        0
        < sum(
            table.Table(spark, f"{data}/out/{name}").last_written().count()
            for name in table_names
        )
        < 40
    )


def test_files_scanned_for_late_post_do_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    job = AuthorSessions(spark, write_inputs(tmp_path), tmp_path / "out")
    original_scan = table._scan
    scanned_files = set()

    def scan_and_record_files(*args):
        scanned_df = original_scan(*args)
        scanned_files.update(scanned_df.inputFiles())
        return scanned_df

    monkeypatch.setattr(table, "_scan", scan_and_record_files)
    new_post_exprs = ["false AS seen_before", "0 AS first_day", "0 AS last_day"]
    file_counts = []
    for hour in range(1, 217):
        scanned_files.clear()
        if hour in (72, 216):
            late_df = create_input_df(
                spark, "posts", [make_post(-hour, "glad", 3600 * (hour + 1) - 2 * DAY)]
            )
            job.process(late_df.selectExpr("*", *new_post_exprs), hour)
            file_counts.append(len(scanned_files))
        else:
            rated_df = create_input_df(
                spark, "posts", [make_post(hour, "glad", 3600 * hour)]
            ).selectExpr("*", "1D AS ratings")
            job.sessions.record(single_post_sessions(rated_df), hour)
    assert file_counts[1] <= file_counts[0] < 25
    assert rows(job.result(), "n_posts") == [(1,)] * 212 + [(2,)] * 2


def test_concurrently_started_streams_all_use_rocksdb_state_store(spark, tmp_path):
    session = spark.newSession()
    data = write_inputs(tmp_path, posts=[make_post(1, "glad")])
    with ThreadPoolExecutor(3) as pool:
        queries = list(
            pool.map(
                lambda n: DeliveryRouter(session, data, tmp_path / f"out{n}").start(),
                range(3),
            )
        )
    for query in queries:
        query.awaitTermination()
        assert (
            "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
        )


def test_job_reads_caller_provided_stream(spark, tmp_path):
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 4).load()
    )
    text_expr = "IF(value % 2 = 0, 'glad', 'ref') AS text"
    posts_df = rate_df.selectExpr(
        "value AS post_id", "timestamp AS received_at", "'en' AS lang", text_expr
    )
    data = Locations(write_inputs(tmp_path, posts=None), streams={"posts": posts_df})
    result_df = stream_sentiment(spark, data, tmp_path / "out", phrases=[])
    assert rows(result_df) == [(0, "glad", 1, "NONE"), (0, "ref", -1, "NONE")]


def test_malformed_lines_are_quarantined_without_stopping_the_stream(spark, tmp_path):
    # Both malformed lines are synthetic test data.
    report_df = stream_feed_to_report(
        spark, write_inputs(tmp_path, feed_lines=["oops", "", '{"id":']), tmp_path
    )
    assert rows(report_df, "n_posts", "pct") == [(0, None)] * 3
    assert rows(read_table(spark, tmp_path / "quarantined_lines"), "raw_line") == [
        ("oops",),
        ('{"id":',),
    ]
