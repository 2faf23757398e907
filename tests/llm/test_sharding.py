"""Tests for slot map balance, stability and versioning."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from crowdtone.llm import jobs
from crowdtone.llm.sharding import SlotMap, balance_slots, shard_documents, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows
from tests.support import get_executed_plan, rows


def loads(shards, sizes):
    totals = Counter()
    for shard, size in zip(shards, sizes):
        totals[shard] += size
    return totals


def test_edge_cases_get_sizes_checksums_and_contiguous_positions_without_python_udfs(
    spark, odd_data
):
    sharded_df = jobs.shard_documents(spark, odd_data)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == sort_rows(
        (doc_id, len(payload) + 1, zlib.crc32(payload)) for doc_id, payload in encoded
    )
    positions_by_shard = defaultdict(list)
    for shard, position in rows(sharded_df, "shard", "slot"):
        positions_by_shard[shard].append(position)
    assert set(positions_by_shard) <= set(range(16)) and all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert not any(
        name in get_executed_plan(sharded_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_duplicate_texts_are_colocated_unless_they_cause_skew(spark):
    text_expr = "IF(id % 3 = 0, repeat('hot', 20), repeat(string(id div 6), 1 + id div 6 % 40)) AS text"
    assignments = rows(
        shard_documents(spark.range(9000).selectExpr("id AS doc_id", text_expr), 16),
        "doc_id",
        "shard",
        "size",
    )
    shard_sizes = loads(*list(zip(*assignments))[1:])
    assert len(shard_sizes) == 16 and max(shard_sizes.values()) < 1.01 * min(
        shard_sizes.values()
    )
    assert (
        len({(doc_id // 6, shard) for doc_id, shard, _ in assignments if doc_id % 3})
        == 1500
    )
    assert len({shard for doc_id, shard, _ in assignments if doc_id % 3 == 0}) == 16


@pytest.mark.parametrize("n_shards", [15, 16, 17, 24])
def test_rebalancing_keeps_data_movement_near_minimum(n_shards):
    rng = random.Random(0)
    slot_sizes = [int(rng.expovariate(1 / 5000)) for _ in range(4096)]
    before = balance_slots([-1] * 4096, slot_sizes, 16)
    after = balance_slots(before, slot_sizes, n_shards)
    shard_sizes = loads(after, slot_sizes)
    assert set(shard_sizes) == set(range(n_shards)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    moved_bytes = sum(
        size for size, old, new in zip(slot_sizes, before, after) if old != new
    )
    assert moved_bytes <= 1.01 * sum(slot_sizes) * abs(n_shards - 16) / max(
        n_shards, 16
    )


def test_previous_slot_map_versions_remain_usable(spark, odd_docs, tmp_path):
    maps_path = f"{tmp_path}/maps"
    v1_assignments = rows(shard_documents(odd_docs, 2, maps_path), "doc_id", "shard")
    assert set(rows(shard_documents(odd_docs, 3, maps_path), "map_version")) == {(2,)}
    assert SlotMap.load(spark, maps_path).n_shards == 3
    write_shards(
        odd_docs, SlotMap.load(spark, maps_path, version=1), f"{tmp_path}/shards"
    )
    assert (
        rows(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard")
        == v1_assignments
    )
    with pytest.raises(FileExistsError):
        SlotMap.load(spark, maps_path).save(spark, maps_path)
