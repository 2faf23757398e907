"""Tests for the CLI and for resolving input paths and the shared folder."""

import json
from types import SimpleNamespace

import pytest

from crowdtone import cli
from crowdtone.catalog import JOBS
from crowdtone.session import (
    SHARED_FOLDER_SETTING,
    resolve_output_folder,
    resolve_shared_folder,
)
from crowdtone.sources.inputs import Locations
from crowdtone.sources.table import Table
from tests.support import make_post, rows, write_inputs


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def mock_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


@pytest.mark.parametrize("job", JOBS)
def test_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "--data" in capsys.readouterr().out


def test_stream_sentiment_filters_json_posts_by_phrase(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    posts = [
        make_post(1, "glad rovers"),
        make_post(2, "ref United"),
        make_post(3, "glad crystal palace"),
    ]
    (tmp_path / "landing/posts.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in posts)
    )
    input_args = [
        "--data",
        tmp_path,
        "--word-lists",
        write_inputs(tmp_path / "lists"),
        "--post-format",
        "json",
    ]
    options = [
        "--input",
        f"posts={tmp_path}/landing",
        "--output",
        tmp_path / "out",
        "--phrases",
        "rovers",
        "united",
    ]
    run(spark, "stream_sentiment", *input_args, *options)

    result_log_df = Table(spark, tmp_path / "out/result_log").read()
    assert rows(result_log_df) == [
        (170994240, "glad rovers", 1, "NONE"),
        (170994240, "ref United", -1, "NONE"),
    ]
    assert "glad rovers" in capsys.readouterr().out


def test_save_option_writes_result(spark, tmp_path):
    options = [
        "--lexicon",
        "hashtag",
        "--substring",
        "ee",
        "--save",
        tmp_path / "found",
        "--save-format",
        "csv",
    ]
    run(spark, "search_lexicon", "--data", write_inputs(tmp_path), *options)
    assert rows(
        spark.read.csv(str(tmp_path / "found"), header=True), "term", "score"
    ) == [("keeper", "0.5")]


def test_locations_rejects_unknown_inputs():
    with pytest.raises(ValueError, match="tweets"):
        Locations("folder", paths={"tweets": "elsewhere"})


def test_cluster_uses_configured_shared_folder():
    session, checkpoint_dirs = mock_cluster_session(
        {SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert resolve_output_folder(session, None).startswith("hdfs:///shared/crowdtone-")
    assert checkpoint_dirs == ["hdfs:///shared/"]


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        resolve_shared_folder(mock_cluster_session({})[0])
