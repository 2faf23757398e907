"""Size-balanced sharding using a fixed ring of virtual slots and a versioned slot-to-shard map.

Documents are hashed to slots by text, so identical texts land in the same shard. The exception is a hot key,
a text whose duplicates would fill over half a shard: its rows are salted by id. Rebalancing updates the map and
moves whole slots. Documents are processed with DataFrame functions only; just the aggregates are collected.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtone.llm.documents import select_texts_with_rows, select_texts
from crowdtone.operators.staging import prepare_lookup, stage_to_parquet
from crowdtone.session import resolve_output_folder
from crowdtone.sources.files import Folder

DEFAULT_SLOTS = 4096

# A shard's rows are numbered in this many independent subpartitions, so that no task sorts a whole shard.
_N_SUBPARTITIONS = 1024


@dataclass(frozen=True)
class SlotMap:
    """The shard assignment of each virtual slot, plus the hot text hashes that are salted across slots."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]

    def slot(self) -> Column:
        """Return a row's virtual slot, computed from ``doc_id`` and ``text_hash``."""
        salt = F.when(F.col("text_hash").isin(self.spread_texts), F.col("doc_id"))
        return F.pmod(
            F.xxhash64("text_hash", salt), F.lit(len(self.shard_of_slot))
        ).cast("int")

    def shard(self) -> Column:
        return F.from_json(F.lit(json.dumps(self.shard_of_slot)), "array<int>")[
            self.slot()
        ]

    def save(self, spark: SparkSession, maps: str) -> None:
        """Atomically write this version to the folder ``maps``. An existing version is never overwritten."""
        Folder(spark, maps).publish_text(
            _slot_map_file_name(self.version), json.dumps(asdict(self))
        )

    @staticmethod
    def load(
        spark: SparkSession, maps: str, version: int | None = None
    ) -> SlotMap | None:
        """Load a version from the folder ``maps``. By default, return the latest, or None if none exists."""
        folder = Folder(spark, maps)
        names = [name for name in folder.names() if name.startswith("slots-")]
        if version is None and not names:
            return None
        return SlotMap(
            **json.loads(
                folder.read_text(
                    names[-1] if version is None else _slot_map_file_name(version)
                )
            )
        )


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    maps: str | None = None,
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Assign the rows of ``docs`` to balanced shards and save the slot map as the next version in ``maps``.

    If ``maps`` has a previous version, it is the starting point: its slot count is kept, and slots move
    only to improve the balance. Returns ``(doc_id, size, text_crc32, virtual_slot, shard, position,
    map_version)``, where ``position`` numbers a shard's rows from 0 in a deterministic pseudorandom order.

    A row's size is its text length in bytes plus one, with null text treated as empty. Duplicate rows and
    rows with a null id each get their own position.
    """
    spark = docs.sparkSession
    maps = resolve_output_folder(docs.sparkSession, maps)
    previous_map = SlotMap.load(spark, maps) or SlotMap(0, 0, [-1] * n_slots, [])
    if not 1 <= n_shards <= len(previous_map.shard_of_slot):
        raise ValueError(
            f"n_shards must lie between 1 and the number of slots, {len(previous_map.shard_of_slot)}."
        )
    records = stage_to_parquet(_with_size_and_hashes(select_texts(docs)).drop("text"))
    slot_map = _build_next_slot_map(previous_map, records, n_shards)
    slot_map.save(spark, maps)
    assignments = _with_positions(
        records.withColumns(
            {"virtual_slot": slot_map.slot(), "shard": slot_map.shard()}
        )
    )
    version = F.lit(slot_map.version).alias("map_version")
    return assignments.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", "position", version
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, output: str) -> None:
    """Write ``docs`` to ``output/shard=N`` in evenly sized files, replacing any existing ``shard`` column."""
    sharded = _with_size_and_hashes(select_texts_with_rows(docs.drop("shard"))).select(
        "row.*", slot_map.shard().alias("shard")
    )
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output)


def balance_slots(
    shard_of_slot: Sequence[int], slot_bytes: Sequence[int], n_shards: int
) -> list[int]:
    """Return updated slot assignments that give shards ``0 .. n_shards - 1`` nearly equal load.

    Slots without a valid shard are assigned, largest first, to the least-loaded shard. A second largest-first pass
    moves a slot to the least-loaded shard if that narrows their gap and the source keeps at least the mean load.
    """
    shards = list(shard_of_slot)
    largest_first = sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot])
    # Give empty slots a small weight so that they are also evenly distributed for future documents.
    weights = [n_bytes * len(shards) + 1 for n_bytes in slot_bytes]
    loads = [0] * n_shards
    for slot, shard in enumerate(shards):
        if 0 <= shard < n_shards:
            loads[shard] += weights[slot]
    heap = sorted((load, shard) for shard, load in enumerate(loads))

    def get_least_loaded_shard() -> int:
        while heap[0][0] != loads[heap[0][1]]:
            heapq.heappop(heap)
        return heap[0][1]

    def add_load(shard: int, weight: int) -> None:
        loads[shard] += weight
        heapq.heappush(heap, (loads[shard], shard))

    for slot in largest_first:
        if not 0 <= shards[slot] < n_shards:
            shards[slot] = get_least_loaded_shard()
            add_load(shards[slot], weights[slot])
    mean_load = sum(loads) // n_shards
    for slot in largest_first:
        source = shards[slot]
        target = get_least_loaded_shard()
        if loads[source] - weights[slot] >= max(mean_load, loads[target] + 1):
            shards[slot] = target
            add_load(source, -weights[slot])
            add_load(target, weights[slot])
    return shards


def _with_size_and_hashes(texts: DataFrame) -> DataFrame:
    size = F.octet_length("text").cast("long") + 1
    checksum = F.crc32(F.col("text").cast("binary"))
    return texts.withColumns(
        {"size": size, "text_crc32": checksum, "text_hash": F.xxhash64("text")}
    )


def _build_next_slot_map(
    previous_map: SlotMap, records: DataFrame, n_shards: int
) -> SlotMap:
    next_map = SlotMap(
        previous_map.version + 1,
        n_shards,
        previous_map.shard_of_slot,
        _find_hot_keys(records, n_shards),
    )
    totals = dict(records.groupBy(next_map.slot()).sum("size").collect())
    slot_bytes = [totals.get(slot, 0) for slot in range(len(next_map.shard_of_slot))]
    return replace(
        next_map,
        shard_of_slot=balance_slots(next_map.shard_of_slot, slot_bytes, n_shards),
    )


def _find_hot_keys(records: DataFrame, n_shards: int) -> list[int]:
    """Return the hashes of duplicated texts exceeding half an average shard's bytes or rows (at most four per shard)."""
    aggregates = [
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("n_bytes"),
    ]
    n_rows, n_bytes = records.agg(*aggregates).first()
    is_hot = (F.col("n_rows") * 2 * n_shards > n_rows) | (
        F.col("n_bytes") * 2 * n_shards > n_bytes
    )
    hot_keys = (
        records.groupBy("text_hash")
        .agg(*aggregates)
        .filter(is_hot & (F.col("n_rows") > 1))
    )
    return sorted(row.text_hash for row in hot_keys.collect())


def _with_positions(records: DataFrame) -> DataFrame:
    salted = records.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(_N_SUBPARTITIONS))
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offsets = (
        salted.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", rows_before.alias("lane_start"))
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy("shard", "lane").orderBy("doc_id", "text_hash")
        )
        - 1
    )
    return salted.join(prepare_lookup(offsets), ["shard", "lane"]).withColumn(
        "position", F.col("lane_start") + local_index
    )


def _slot_map_file_name(version: int) -> str:
    return f"slots-{version:08d}.json"
