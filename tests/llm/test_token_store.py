"""Tests for lossless round trips through bit-packed token files."""

import io
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from crowdtone.llm import jobs
from crowdtone.llm.bit_packing import (
    PackedReader,
    PackedWriter,
    min_bit_width,
    pack_bits,
    unpack_bits,
)
from crowdtone.llm.token_store import read_span, read_tokens, write_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, encode_with_reference, sort_rows
from tests.support import rows, override_spark_conf


def serialize_token_ids(ids, bits):
    stream = io.BytesIO()
    writer = PackedWriter(stream, bits, block_ids=100)
    writer.add(pa.array([None, 5]), ids[:130], np.array([0, 30, 130]))
    writer.add(pa.array([-6]), ids[130:], np.array([0, len(ids) - 130]))
    writer.finish()
    return stream.getvalue()


def test_min_bit_width_returns_smallest_width_for_vocab_size():
    assert [
        min_bit_width(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 49_408, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]


@pytest.mark.parametrize("bits", range(1, 32))
def test_packed_ids_match_little_endian_integer_encoding(bits):
    for count in (0, 1, 8, 61):
        ids = np.append(
            np.random.default_rng(bits).integers(0, 2**bits, 60), 2**bits - 1
        )[61 - count :]
        packed_int = sum(
            int(token_id) << bits * position for position, token_id in enumerate(ids)
        )
        assert pack_bits(ids, bits) == packed_int.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert unpack_bits(pack_bits(ids, bits), bits, count).tolist() == ids.tolist()


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError):
        pack_bits(np.array([8]), 3)


def test_range_read_accesses_only_overlapping_blocks():
    ids = np.arange(1000, 1450)
    serialized = bytearray(serialize_token_ids(ids, 11))
    # Deliberately corrupt the first block.
    serialized[3] ^= 1
    reader = PackedReader(io.BytesIO(serialized))
    assert [column.tolist() for column in reader.documents()] == [
        [None, 5, -6],
        [30, 100, 320],
    ]
    for start, stop in [(100, 101), (199, 201), (100, 450), (449, 450)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="damaged"):
        reader.read(99, 101)
    with pytest.raises(IndexError):
        reader.read(449, 451)
    with pytest.raises(ValueError, match="whole file"):
        PackedReader(io.BytesIO(serialized[:-1]))


def test_multi_file_store_round_trips_edge_cases_as_contiguous_stream(
    spark, odd_docs, word_tokenizer, tmp_path
):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store_path = write_tokens(odd_docs, word_tokenizer, 1, f"{tmp_path}/a store")
    assert len(list(Path(store_path, "ids").iterdir())) > 3
    Path(store_path, "ids", "left-by-a-lost-task.bits").write_bytes(
        serialize_token_ids(np.arange(200), 16)
    )

    starts, doc_ids, id_lists = zip(
        *rows(read_tokens(spark, store_path), "start", "doc_id", "ids")
    )
    assert list(zip(doc_ids)) == sort_rows((doc_id,) for doc_id, _ in EDGE_CASE_ROWS)
    assert sort_rows(zip(doc_ids, id_lists)) == sort_rows(
        (doc_id, [*encode_with_reference(word_tokenizer, text), 1])
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert list(starts) == list(accumulate(map(len, id_lists[:-1]), initial=0))

    chunks = rows(read_span(spark, store_path, 500, 9000))
    assert (
        len(chunks) > 1
        and sum((ids for _, ids in chunks), []) == sum(id_lists, [])[500:9000]
    )
    with pytest.raises(FileExistsError):
        write_tokens(odd_docs, word_tokenizer, 1, store_path)


def test_store_tokens_reports_token_counts_and_checksums(
    spark, odd_data, word_tokenizer
):
    encoded = [
        (doc_id, [*encode_with_reference(word_tokenizer, text), 1])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = sort_rows(
        (doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, ids in encoded
    )
    assert (
        rows(jobs.store_tokens(spark, odd_data), "doc_id", "n_tokens", "ids_crc32")
        == expected
    )
