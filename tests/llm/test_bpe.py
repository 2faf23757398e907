"""Tests for join-based BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from crowdtone.llm import bpe, jobs
from crowdtone.llm.batches import to_list_array
from crowdtone.llm.subwords import Encoder
from crowdtone.operators.shaping import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference,
    load_reference_tokenizer,
    sort_rows,
)
from tests.support import get_executed_plan, rows


def make_fuzz_texts(count):
    """Generate random strings from the characters on which tokenizers are most likely to disagree."""
    rng = random.Random(0)
    fragments = [*"".join(EDGE_CASE_TEXTS), "'s", "'re", "<|endoftext|>", "  ", "\n\n"]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def pieces(spark, byte_tokenizer):
    return bpe.build_piece_table(spark, byte_tokenizer)


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, bpe.DEFAULT_BROADCAST_BYTES])
def test_encode_matches_reference_for_any_broadcast_limit(
    spark, byte_tokenizer, broadcast_bytes
):
    corpus = [*EDGE_CASE_ROWS, *enumerate(make_fuzz_texts(1000), 100)]
    docs = documents(spark, corpus)
    encoded = bpe.encode(
        docs, bpe.build_word_table(docs, byte_tokenizer, broadcast_bytes)
    )
    assert rows(encoded) == sort_rows(
        (doc_id, encode_with_reference(byte_tokenizer, text)) for doc_id, text in corpus
    )


def test_job_checksums_match_lossless_round_trip(spark, odd_data, byte_tokenizer):
    def compute_checksums(text):
        ids = encode_with_reference(byte_tokenizer, text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        return len(ids), *[hashlib.sha256(payload).hexdigest() for payload in payloads]

    actual = jobs.encode_and_decode(spark, odd_data, n_passes=2)
    assert rows(actual) == sort_rows(
        (doc_id, *compute_checksums(text)) for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_matches_reference_for_arbitrary_ids_without_shuffle(
    spark, byte_tokenizer, pieces
):
    rng = random.Random(0)
    invalid_utf8_sequences = [rng.choices(range(90, 256), k=9) for _ in range(200)]
    sequences = [
        None,
        [],
        [50256, 60_000, 0],
        list(range(50257)),
        *invalid_utf8_sequences,
    ]
    decoded = bpe.decode(
        create_local_df(spark, list(enumerate(sequences)), "piece int, ids array<int>"),
        pieces,
    )
    expected_texts = [
        load_reference_tokenizer(byte_tokenizer).decode(
            ids or [], skip_special_tokens=False
        )
        for ids in sequences
    ]
    assert rows(decoded) == list(enumerate(expected_texts))
    assert "Exchange hashpartitioning" not in get_executed_plan(decoded)


def test_decode_requires_only_ids_and_overwrites_text_column(spark, pieces):
    for extra_columns in ([], ["'old' AS text"]):
        assert rows(
            bpe.decode(
                spark.range(1).selectExpr("array(0, 1) AS ids", *extra_columns), pieces
            )
        ) == [('!"',)]


def test_encode_raises_on_word_missing_from_table(spark, byte_tokenizer):
    word_table = bpe.build_word_table(documents(spark, [(1, "known")]), byte_tokenizer)
    with pytest.raises(SparkRuntimeException, match="lacks"):
        bpe.encode(documents(spark, [(1, "known unknown")]), word_table).collect()


def test_rejects_non_byte_level_tokenizer(odd_docs, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.build_word_table(odd_docs, word_tokenizer)


@pytest.mark.parametrize("kind", ["word_tokenizer", "byte_tokenizer"])
def test_encoder_matches_reference_under_frequent_cache_eviction(request, kind):
    path = request.getfixturevalue(kind)
    encoder = Encoder(Path(path).read_bytes(), most_remembered=300)
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + make_fuzz_texts(2000)
    for start in range(0, len(texts), 25):
        batch = pa.array(texts).slice(start, 25)
        expected = [
            [*encode_with_reference(path, text), 7] for text in batch.to_pylist()
        ]
        assert to_list_array(*encoder.encode(batch, end_id=7)).to_pylist() == expected
