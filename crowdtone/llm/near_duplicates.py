"""Detect near-duplicate documents with a self-join on the Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. An LSH forest puts the remaining texts into candidate groups, and only
the candidates are read a second time. Within a group, pairs are verified on their full shingle sets, so there
are no false positives, and a pair the trees missed is still found if it is connected transitively. In very
long chains of texts, where that would be quadratic, each text is verified only against those in its buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.llm.batches import (
    Batches,
    iter_chunks,
    from_matrix,
    map_batches,
    to_list_array,
)
from crowdtone.llm.copies import collapse_exact_duplicates, assign_duplicate_clusters
from crowdtone.llm.documents import (
    join_on_document,
    select_texts_with_rows,
    select_texts,
)
from crowdtone.llm.lsh_forest import (
    LSHForestConfig,
    find_candidate_groups,
    assign_buckets,
)
from crowdtone.llm.shingles import (
    hash_shingles,
    jaccard_matrix,
    compute_minhash_signatures,
)
from crowdtone.llm.tiles import NO_CORE, link_within_groups
from crowdtone.operators.staging import (
    checkpoint,
    prepare_lookup,
    prepare_lookup_with_metrics,
    stage_to_parquet,
)

DEFAULT_BLOCK_SHINGLES = 1 << 20

# MinHash scans the shingles once per signature digit, so a chunk should fit in the CPU cache.
_MINHASH_CHUNK_BYTES = 512 * 1024
# Per-text overhead in a block, on top of its shingles. This caps the row count of a block of short texts.
_ROOM_PER_TEXT = 1024
_TEXTS_PER_CONSENSUS = 64


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    config: LSHForestConfig = LSHForestConfig(),
    block_shingles: int = DEFAULT_BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, class_id, n_links, kept)`` for every row of ``docs``.

    Rows are linked if the Jaccard similarity of their ``shingle_size``-word shingles is at least
    ``config.threshold``. ``class_id`` is the minimum id in the connected component, and ``kept`` flags the
    document with that id.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_size`` words is one
    shingle, so all null, empty and blank texts form one cluster. Duplicate rows are linked to each other and
    get the same result. A row with a null id is kept only if every id in its cluster is null.
    """
    return _cluster_documents(docs, shingle_size, config, block_shingles).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    config: LSHForestConfig = LSHForestConfig(),
    block_shingles: int = DEFAULT_BLOCK_SHINGLES,
) -> DataFrame:
    """Return exactly one row of ``docs`` per ``jaccard_join`` cluster, preserving all columns."""
    duplicates, metrics = prepare_lookup_with_metrics(
        _cluster_documents(docs, shingle_size, config, block_shingles)
        .filter("n_links > 0")
        .groupBy("doc_id", "digest", "kept")
        .count()
        .filter("NOT kept OR count > 1"),
        n_repeated=F.count_if("kept"),
    )
    flagged = join_on_document(
        _with_digest(select_texts_with_rows(docs)), duplicates, "digest", "left"
    )
    deduped = flagged.filter("kept IS NULL").select("row")
    if metrics["n_repeated"]:
        canonical_row = F.min_by("row", F.to_json("row")).alias("row")
        deduped = deduped.union(
            flagged.filter("kept")
            .groupBy("doc_id", "digest")
            .agg(canonical_row)
            .select("row")
        )
    return deduped.select("row.*")


def _cluster_documents(
    docs: DataFrame, shingle_size: int, config: LSHForestConfig, block_shingles: int
) -> DataFrame:
    def compute_signatures(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, size=_MINHASH_CHUNK_BYTES):
            labels = compute_minhash_signatures(
                *hash_shingles(chunk["text"], shingle_size), config.n_digits
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "id": chunk["doc_id"],
                    "digest": chunk["digest"],
                    "signature": from_matrix(labels),
                }
            )

    def is_similar(left: pa.Table, right: pa.Table) -> np.ndarray:
        return jaccard_matrix(left["shingles"], right["shingles"]) >= config.threshold

    texts = _with_digest(select_texts(docs))
    signatures = stage_to_parquet(
        map_batches(
            texts, compute_signatures, "id long, digest binary, signature array<long>"
        )
    )
    nodes, n_nodes = collapse_exact_duplicates(signatures, "signature")
    bucket_members = assign_buckets(nodes, n_nodes, config)
    candidates = nodes.join(find_candidate_groups(bucket_members, config), "node")
    members = _with_core_flags(
        _with_shingles(candidates, texts, shingle_size),
        config.threshold,
        block_shingles,
    )
    links = link_within_groups(
        members,
        is_similar,
        block_shingles,
        bucket_members.selectExpr("group AS bucket", "node"),
    )
    return assign_duplicate_clusters(signatures, nodes, links).withColumnRenamed(
        "id", "doc_id"
    )


def _with_digest(texts: DataFrame) -> DataFrame:
    return texts.withColumn("digest", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_size: int
) -> DataFrame:
    """Re-read and shingle one text per candidate. The join key includes the id to avoid skew from duplicates."""

    def compute_shingles(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "shingles", to_list_array(*hash_shingles(chunk["text"], shingle_size))
            )

    lookup = prepare_lookup(
        candidates.selectExpr("least_id AS doc_id", "digest", "group", "node", "weight")
    )
    matched = (
        join_on_document(texts, lookup, "digest")
        .select("group", "node", "weight", "text")
        .dropDuplicates(["node"])
    )
    shingled = map_batches(
        matched,
        compute_shingles,
        "group long, node long, weight long, shingles array<long>",
    )
    shingle_sets = shingled.withColumn("shingles", F.array_distinct("shingles"))
    return stage_to_parquet(
        shingle_sets.withColumn("size", F.size("shingles") + _ROOM_PER_TEXT)
    )


def _with_core_flags(
    members: DataFrame, threshold: float, block_shingles: int
) -> DataFrame:
    """Flag texts in large groups that are within half the maximum distance of their group's consensus shingles.

    Jaccard distance obeys the triangle inequality, so all such texts match each other. This holds for any
    reference set, so building the consensus from a sample can affect performance but never loses a match.
    """
    large_groups, metrics = prepare_lookup_with_metrics(
        members.groupBy("group")
        .agg(F.sum("size").alias("total"), F.count("*").alias("n_texts"))
        .filter(F.col("total") > block_shingles)
        .select(
            "group",
            "n_texts",
            F.ceil(F.col("n_texts") / _TEXTS_PER_CONSENSUS).alias("stride"),
        ),
        n_groups=F.count("*"),
    )
    if not metrics["n_groups"]:
        return members.withColumn("core", F.lit(NO_CORE).cast("long"))
    consensus = (
        members.join(large_groups, "group")
        .filter("pmod(xxhash64(node), stride) = 0")
        .selectExpr(
            "group", "n_texts / stride AS n_voters", "explode(shingles) AS shingle"
        )
        .groupBy("group", "n_voters", "shingle")
        .count()
        .filter("2 * count > n_voters")
        .groupBy("group")
        .agg(F.collect_list("shingle").alias("consensus"))
    )
    n_shared = F.array_size(F.array_intersect("shingles", "consensus"))
    similarity = n_shared / (
        F.array_size("shingles") + F.array_size("consensus") - n_shared
    )
    core = F.when(similarity > (1 + threshold) / 2, F.col("group")).otherwise(NO_CORE)
    return checkpoint(
        members.join(prepare_lookup(consensus), "group", "left").select(
            *members.columns, core.alias("core")
        )
    )
