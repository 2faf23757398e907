"""End-to-end pipeline tests and empty-input tests for every job."""

import pytest

import corpus_pipeline
from crowdtone import cli
from crowdtone.catalog import discover_jobs
from crowdtone.llm import jobs
from crowdtone.operators.staging import stage_to_parquet
from tests.llm.corpora import (
    FOOTER,
    documents,
    encode_with_reference,
    make_prose,
    make_words,
)
from tests.support import simulate_executor_loss, rows, run_concurrently

JOBS = discover_jobs(jobs) | {"pipeline": corpus_pipeline.run}


def test_pipeline_stages_tolerate_repeated_executor_loss(
    spark, word_tokenizer, monkeypatch
):
    one_line = " ".join(make_words(9, 200))
    expected_texts = {
        1: make_prose(1, 80),
        2: make_prose(2, 80),
        3: f"{make_prose(3, 80)}\n{FOOTER}",
        4: one_line,
        None: make_prose(4, 80),
    }
    docs = documents(
        spark,
        [
            *[(doc_id, f"{make_prose(doc_id, 80)}\n{FOOTER}") for doc_id in (1, 2, 3)],
            *[(4, one_line), (4, one_line), (5, f"{one_line} more")],
            *[(None, make_prose(4, 80)), (6, None), (7, FOOTER), (8, one_line.upper())],
        ],
    )
    original_checkpoint = type(docs).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_with_executor_loss)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage_to_parquet(stage(spark, results[-1], "unused")))

    _, filtered_df, trimmed_df, deduplicated_df, packed_df = results
    assert (
        filtered_df.dtypes == trimmed_df.dtypes == deduplicated_df.dtypes == docs.dtypes
    )
    assert (
        rows(filtered_df, "doc_id")
        == rows(trimmed_df, "doc_id")
        == list(zip([None, 1, 2, 3, 4, 4, 5]))
    )
    assert rows(deduplicated_df) == rows(documents(spark, list(expected_texts.items())))
    expected_token_ids = {
        doc_id: [*encode_with_reference(word_tokenizer, text), 2]
        for doc_id, text in expected_texts.items()
    }
    assert dict(rows(packed_df, "doc_id", "ids")) == expected_token_ids


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-documents")
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    spark.range(0).selectExpr("id AS vec_id", "array(1F) AS embedding").write.parquet(
        f"{folder}/embeddings.parquet"
    )
    with run_concurrently(
        request, lambda job: JOBS[job](spark, str(folder)).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_produces_empty_output(empty_results, job):
    assert empty_results[job,].result().num_rows == 0


def test_job_runs_from_cli(spark, odd_data, tmp_path):
    options = [
        "--data",
        odd_data,
        "--n-shards",
        "2",
        "--maps",
        f"{tmp_path}/maps",
        "--save",
        f"{tmp_path}/placed",
    ]
    cli.run(
        spark,
        cli.build_parser(discover_jobs(jobs)).parse_args(["shard_documents", *options]),
    )
    assert set(rows(spark.read.parquet(f"{tmp_path}/placed"), "shard")) == {(0,), (1,)}
