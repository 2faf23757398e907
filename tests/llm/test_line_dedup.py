"""Tests for line deduplication against SQL and hand-written cases, and for the Bloom filters that reduce its shuffle."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crowdtone.definitions import build_sql
from crowdtone.llm import jobs
from crowdtone.llm.bloom import DuplicateBloomFilter, find_candidate_duplicates
from crowdtone.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpora import FOOTER, documents
from tests.support import assert_tables_equal, rows

TWENTY_CHAR_LINE = "é" * 20


@pytest.mark.parametrize("corpus", ["odd", "sample"])
def test_job_matches_reference_sql(spark, odd_data, sample_data, corpus):
    data_dir = odd_data if corpus == "odd" else str(sample_data / "sf0.01")
    parquet_path = f"{data_dir}/documents.parquet" + (
        "/*.parquet" if corpus == "odd" else ""
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{parquet_path}'")
        expected = pa.table(connection.sql(build_sql("deduplicated_lines")))
    assert_tables_equal(jobs.dedup_lines(spark, data_dir), expected)
    assert any(expected["n_dropped"].to_pylist())


@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_drops_repeated_lines_for_any_bloom_filter_size(spark, filter_bytes):
    cases = [
        (1, f"own\n  {FOOTER.upper()}\t\r\n{FOOTER}\n", "own\n"),
        (2, FOOTER, ""),
        (3, f"{FOOTER}\n{FOOTER}", f"{FOOTER}\n{FOOTER}"),
        (None, f"{FOOTER}\nnameless", "nameless"),
        (4, f"{TWENTY_CHAR_LINE}\n{TWENTY_CHAR_LINE[1:]}", TWENTY_CHAR_LINE[1:]),
        (
            5,
            f"{TWENTY_CHAR_LINE}\n{TWENTY_CHAR_LINE[1:]}\n{TWENTY_CHAR_LINE.upper()}",
            f"{TWENTY_CHAR_LINE[1:]}\n{TWENTY_CHAR_LINE.upper()}",
        ),
        (
            6,
            f"{TWENTY_CHAR_LINE}\n{TWENTY_CHAR_LINE[1:]}",
            f"{TWENTY_CHAR_LINE}\n{TWENTY_CHAR_LINE[1:]}",
        ),
        *[
            (doc_id, "only two documents hold this", "only two documents hold this")
            for doc_id in (7, 7, 8)
        ],
        (9, None, None),
    ]
    input_docs, expected_docs = (
        documents(spark, [(row[0], row[i]) for row in cases]) for i in (1, 2)
    )
    assert_tables_equal(
        drop_repeated_lines(input_docs, filter_bytes=filter_bytes), expected_docs
    )


def test_keep_first_retains_line_in_first_document(spark):
    deduped = dedup_lines(
        documents(spark, [(None, FOOTER), (5, FOOTER), (6, FOOTER)]),
        least_docs=2,
        keep="first",
    )
    assert rows(deduped, "doc_id", "n_dropped") == [(None, 1), (5, 0), (6, 1)]


def test_merged_bloom_filters_match_single_filter_over_all_hashes():
    hashes = (
        np.random.default_rng(0).integers(-(2**63), 2**63, 500).repeat([1, 2] * 250)
    )
    full_filter = DuplicateBloomFilter(900)
    even_filter = DuplicateBloomFilter(900)
    odd_filter = DuplicateBloomFilter(900)
    for bloom_filter, batch in [
        (full_filter, hashes),
        (even_filter, hashes[::2]),
        (odd_filter, hashes[1:400:2]),
        (odd_filter, hashes[401::2]),
    ]:
        bloom_filter.add(batch.copy())
    even_filter.merge(odd_filter.once, odd_filter.twice)
    assert (even_filter.once == full_filter.once).all() and (
        even_filter.twice == full_filter.twice
    ).all()


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    values = spark.range(101_000, numPartitions=4).select(
        (F.col("id") % 100_000).alias("value")
    )
    candidates = [
        value
        for (value,) in rows(
            find_candidate_duplicates(values, F.xxhash64("value"), 101_000)
        )
    ]
    assert candidates[:2000] == sorted([*range(1000)] * 2)
    assert len(candidates) - 2000 < 0.02 * 100_000
