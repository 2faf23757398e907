"""Tests for parsing the raw feed and merging it into stored ratings. All lines, valid or malformed, are synthetic."""

import json

import pytest

from crowdtone.operators.feed import parse_feed
from crowdtone.plans.feed import ingest_feed, merge_feed_into_ratings
from crowdtone.sources.files import Folder
from crowdtone.sources.stored import open_rated_table
from tests.support import (
    timestamp_at,
    create_input_df,
    make_post,
    collect_records,
    rows,
    write_inputs,
)


def make_post_message(post_id=1, text="glad", **fields) -> str:
    defaults = {
        "id": post_id,
        "created_at": "2024-03-09T00:00:05Z",
        "user": {"id": 7},
        "lang": "en",
        "text": text,
    }
    return json.dumps(defaults | fields)


def make_delete_message(post_id) -> str:
    return json.dumps({"delete": {"id": post_id}})


def make_feed_line(line_id, raw_line):
    return {
        "line_id": line_id,
        "received_at": timestamp_at(line_id),
        "raw_line": raw_line,
    }


LINES_BY_KIND = {
    "blank": ["", " \t\r\n"],
    "delete": [make_delete_message(5), make_post_message(delete={"id": 5}, limit={})],
    "limit": ['{"limit":{}}', make_post_message(limit={"missed": 2})],
    "post": [
        f" {make_post_message()}\r",
        make_post_message(2**63 - 1),
        make_post_message(limit=3, delete={"id": "5"}),
        make_post_message(text=None),
    ],
    "malformed": [
        *[
            "\xa0",
            "null",
            "[]",
            "oops",
            f"[{make_post_message()}]",
            make_delete_message("5"),
            make_delete_message(5.0),
            "{'delete':{'id':5}}",
        ],
        *[
            make_post_message()[:-1],
            make_post_message() + "x",
            make_post_message() + "}",
            make_post_message() * 2,
            f"{make_post_message()},{make_post_message()}",
        ],
        *[
            f"{make_post_message()},null",
            f"{make_post_message()}]}}",
            f'{make_post_message()}],"more":[1',
        ],
        *[
            make_post_message("1"),
            make_post_message(1.0),
            make_post_message(True),
            make_post_message(2**63),
            make_post_message(user=7),
            make_post_message(user={"id": None}),
        ],
        *[
            make_post_message(created_at=timestamp)
            for timestamp in (
                "2023-02-29T00:00:00Z",
                "2024-03-09T24:00:00Z",
                "2024-03-09T23:59:60Z",
                "2024-03-09T00:00:00",
                "2024-03-09 00:00:00Z",
                "2024-03-09T00:00:00.5Z",
                "2024-03-09T00:00:00Z\n",
                1709942400,
            )
        ],
    ],
}


def test_lines_are_classified_by_first_matching_kind(spark):
    expected = {
        raw_line: kind for kind, lines in LINES_BY_KIND.items() for raw_line in lines
    }
    assert (
        dict(
            rows(
                parse_feed(create_input_df(spark, "feed_lines", expected)),
                "raw_line",
                "kind",
            )
        )
        == expected
    )


def test_type_mismatches_become_null_and_escapes_are_decoded(spark):
    raw_line = make_post_message(
        text='é "😀"\n',
        lang=3,
        geo={"lat": 51, "lon": "0.1"},
        reply_to_id=2.5,
        retweet_of_id=9,
    )
    (parsed,) = collect_records(
        parse_feed(create_input_df(spark, "feed_lines", [raw_line])).drop(
            "line_id", "received_at", "raw_line"
        )
    )
    assert list(parsed.values()) == [
        "post",
        1,
        timestamp_at(5),
        7,
        None,
        'é "😀"\n',
        51.0,
        None,
        None,
        9,
    ]


def test_ingest_handles_extreme_values_without_corrupting_posts(spark, tmp_path):
    extreme_values = [
        "1e400",
        "1" + "0" * 60,
        "0." + "0" * 60 + "1",
        '"\\ud83d"',
        '[1,"a",{"b":[]}]',
        "[" * 200 + "]" * 200,
    ]
    lines = [
        f'{make_post_message()[:-1]},"limit":{value},"reply_to_id":{value}}}'
        for value in extreme_values
    ]
    lines += [
        make_post_message(created_at="0001-01-01T00:00:00Z"),
        make_post_message(created_at="9999-12-31T23:59:59Z"),
        "[" * 100_000,
    ]
    parsed_df = ingest_feed(spark, write_inputs(tmp_path, feed_lines=lines))
    actual = rows(
        parsed_df.selectExpr("line_id", "kind", "unix_seconds(ts)", "reply_to_id")
    )
    assert [row[1:] for row in actual] == [
        *[("post", timestamp_at(5).timestamp(), None)] * len(extreme_values),
        ("post", -62_135_596_800, None),
        ("post", 253_402_300_799, None),
        ("malformed", None, None),
    ]


def test_ingest_is_idempotent(spark, tmp_path):
    input_folder = write_inputs(
        tmp_path / "in",
        feed_lines=[
            make_post_message(),
            make_post_message(),
            make_delete_message(4),
            "oops",
            "",
        ],
    )
    for _ in range(2):
        ingest_feed(spark, input_folder, tmp_path)

    def read_rows(table_name, column):
        return rows(spark.read.parquet(str(tmp_path / table_name)), "line_id", column)

    assert read_rows("feed_posts", "text") == [(1, "glad"), (2, "glad")]
    assert read_rows("feed_deletions", "post_id") == [(3, 4)]
    assert read_rows("quarantined_lines", "raw_line") == [(4, "oops")]


def test_merge_handles_replayed_and_out_of_order_feeds(spark, tmp_path):
    posts = [make_post(post_id, "glad") for post_id in (1, 2, 3, 4)]
    newer_lines = [
        make_feed_line(11, make_post_message(2, "ref")),
        make_feed_line(12, make_delete_message(3)),
        make_feed_line(13, make_post_message(4, "RT")),
        make_feed_line(14, make_post_message(5, "so")),
    ]
    older_lines = [
        make_feed_line(1, make_post_message(2)),
        make_feed_line(2, make_post_message(3)),
        make_feed_line(3, make_post_message(4)),
        make_feed_line(4, make_post_message(5)),
    ]
    for attempt, lines in enumerate([newer_lines, newer_lines, older_lines]):
        input_folder = write_inputs(
            tmp_path / f"in{attempt}", posts=posts, feed_lines=lines
        )
        merged = rows(
            merge_feed_into_ratings(spark, input_folder, tmp_path / "out"),
            "post_id",
            "ratings",
            "origin",
        )
        assert merged == [(1, 1, "kept"), (2, -1, "updated"), (5, 0, "inserted")]


def test_failed_merge_preserves_existing_table_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    input_folder = write_inputs(
        tmp_path / "in",
        posts=[make_post(1, "glad")],
        feed_lines=[make_delete_message(1), make_post_message(2)],
    )
    original_move = Folder.move

    def fail_to_publish_ratings(folder, name, target):
        if (
            target.path.endswith("_rated_posts/ready")
            and (tmp_path / "rated_posts").exists()
        ):
            raise OSError("lost the file system")
        original_move(folder, name, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", fail_to_publish_ratings)
        merge_feed_into_ratings(spark, input_folder, tmp_path)
    assert rows(
        open_rated_table(spark, tmp_path / "rated_posts").read(), "post_id"
    ) == [(1,)]
    assert rows(
        merge_feed_into_ratings(spark, input_folder, tmp_path), "post_id", "origin"
    ) == [(2, "inserted")]
