"""Tests that sequence packing preserves all token ids in order and chooses minimum-cost splits."""

import random
import struct
import zlib
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from crowdtone.llm import jobs
from crowdtone.llm.ordering import with_run_ids
from crowdtone.llm.packing import (
    SplitPenalties,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from crowdtone.operators.shaping import create_local_df
from crowdtone.operators.staging import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference,
    sort_rows,
)
from tests.support import get_executed_plan, collect_records, rows, override_spark_conf

EOS_TOKEN_ID = 2
PACKED_COLUMNS = (
    "sequence_id",
    "offset",
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "ids",
)


def unpack_documents(segments, sequence_length):
    """Reassemble the documents in packing order, validating each segment's offsets and lengths."""
    docs = []
    for _, sequence in groupby(segments, lambda segment: segment[0]):
        n_packed = 0
        for _, offset, doc_id, start, n_ids, doc_tokens, ids in sequence:
            if start == 0:
                docs.append((doc_id, doc_tokens, []))
            assert (offset, start, n_ids, doc_id, doc_tokens) == (
                n_packed,
                len(docs[-1][2]),
                len(ids),
                *docs[-1][:2],
            )
            docs[-1][2].extend(ids)
            n_packed += n_ids
        assert 0 < n_packed <= sequence_length
    return docs


@pytest.mark.parametrize("seed", range(20))
def test_optimal_split_cost_matches_brute_force(seed):
    rng, sequence_length = random.Random(seed), 12
    positions = list(accumulate([rng.randint(1, 7) for _ in range(11)], initial=0))
    penalties = {position: rng.choice([0, 1, 5, 30]) for position in positions}

    def compute_cost(splits):
        sizes = [stop - start for start, stop in pairwise(splits)]
        return (
            sum(sequence_length - size for size in sizes)
            + sum(map(penalties.get, splits[1:]))
            if max(sizes) <= sequence_length
            else 10**9
        )

    all_splits = [
        [0, *inner, positions[-1]]
        for n_splits in range(11)
        for inner in combinations(positions[1:-1], n_splits)
    ]
    assert compute_cost(
        find_optimal_splits(positions, list(penalties.values()), sequence_length)
    ) == min(map(compute_cost, all_splits))


def test_edge_case_rows_round_trip_in_order_for_any_partitioning(
    odd_docs, word_tokenizer
):
    segments, repartitioned_segments = (
        rows(
            pack_documents(
                docs, word_tokenizer, EOS_TOKEN_ID, length=100, run_bytes=3000
            ),
            *PACKED_COLUMNS,
        )
        for docs in (odd_docs, odd_docs.repartition(5))
    )
    assert segments == repartitioned_segments
    docs = unpack_documents(segments, 100)
    assert [(doc_id,) for doc_id, *_ in docs] == sort_rows(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )
    expected = [
        (doc_id, [*encode_with_reference(word_tokenizer, text), EOS_TOKEN_ID])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(docs) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )


@pytest.mark.parametrize("most_runs, run_size", [(100, 20), (4, 63)])
def test_runs_follow_key_order_and_grow_to_respect_max_run_count(
    spark, most_runs, run_size
):
    values = [None, -(2**63), -1, 0, 2**63 - 1]
    keys = [(major, minor) for major in values for minor in values]
    duplicated_keys = create_local_df(
        spark, random.Random(0).sample(keys * 2, 50), "major bigint, minor bigint"
    )
    actual = with_run_ids(duplicated_keys, ["major", "minor"], F.lit(5), 20, most_runs)
    assert rows(actual) == [
        (*key, 10 * index // run_size)
        for index, key in enumerate(keys)
        for _ in range(2)
    ]


def test_shuffles_once_with_broadcast_disabled(spark, odd_docs, word_tokenizer):
    with override_spark_conf(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        plan = get_executed_plan(pack_documents(odd_docs, word_tokenizer, EOS_TOKEN_ID))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_splits_prefer_document_then_sentence_then_word_boundaries(
    spark, word_tokenizer
):
    texts = [
        "one two three .",
        "four five . six seven .",
        "a b c d e f . g h i j k l .",
    ]
    segments = pack_documents(
        documents(spark, list(enumerate(texts))),
        word_tokenizer,
        EOS_TOKEN_ID,
        10,
        SplitPenalties(4, 40, 2),
    )
    assert rows(segments, "sequence_id", "doc_id", "start", "length") == [
        (0, 0, 0, 5),
        (1, 1, 0, 7),
        (2, 2, 0, 7),
        (3, 2, 7, 8),
    ]
    sequences = rows(assemble_sequences(segments, pad_id=-1, length=10))
    assert [(len(ids), ids.count(-1)) for *_, ids in sequences] == [
        (10, 5),
        (10, 3),
        (10, 3),
        (8, 0),
    ]


def test_job_packs_corpus_with_little_padding(spark, sample_data, word_tokenizer):
    data_dir = str(sample_data / "sf0.01")
    texts = rows(jobs.read_documents(spark, data_dir), "doc_id", "text")
    ids_by_doc = {
        doc_id: [*encode_with_reference(word_tokenizer, text), EOS_TOKEN_ID]
        for doc_id, text in texts
    }
    segments = collect_records(jobs.pack_documents(spark, data_dir))
    for segment in segments:
        token_ids = ids_by_doc[segment["doc_id"]][segment["start"] :][
            : segment["length"]
        ]
        assert segment["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{segment['length']}I", *token_ids)
        )
    n_ids = sum(segment["length"] for segment in segments)
    assert (
        n_ids
        == sum(map(len, ids_by_doc.values()))
        >= 0.985 * 4096 * len({segment["sequence_id"] for segment in segments})
    )
