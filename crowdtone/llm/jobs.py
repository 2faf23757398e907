"""Jobs that run each operator on a full table with production settings.

Each job takes the directory containing ``documents.parquet`` or ``embeddings.parquet``. If the operator's
output is as large as the corpus, the job returns counts and checksums that can be used to compare runs.
"""

from __future__ import annotations

import hashlib
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from crowdtone.llm import (
    bpe,
    embedding_dedup,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_store,
)
from crowdtone.llm.batches import from_list_array
from crowdtone.llm.passes import run_in_passes
from crowdtone.llm.subwords import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
STORE_END_ID = 1


def judge_quality(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the quality ledger and evaluate every document against the minimal and latest policies."""
    ledger = quality.build_ledger(read_documents(spark, data), output)
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    evaluated = quality.apply_policy(ledger).withColumn(
        "base_failed", ~quality.MINIMAL.keeps()
    )
    return evaluated.select(*base_cols, *evaluated.drop(*base_cols).columns)


def dedup_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.95, keeping the lowest id in each cluster."""
    return embedding_dedup.dedup_embeddings(
        spark.read.parquet(f"{data}/embeddings.parquet")
    )


def join_similar_documents(spark: SparkSession, data: str) -> DataFrame:
    """Cluster documents whose five-word shingles have Jaccard similarity >= 0.8, and count links per document."""
    return near_duplicates.jaccard_join(read_documents(spark, data))


def encode_and_decode(
    spark: SparkSession, data: str, tokenizers: str | None = None, n_passes: int = 5
) -> DataFrame:
    """Round-trip every text through byte-level BPE and return checksums of the token ids and decoded text."""
    docs = read_documents(spark, data)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    word_table = bpe.build_word_table(docs, tokenizer_path)
    piece_table = bpe.build_piece_table(spark, tokenizer_path)

    def round_trip(subset: DataFrame) -> DataFrame:
        metrics = {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": _sha256_of_ids("ids"),
        }
        decoded = bpe.decode(
            bpe.encode(subset, word_table).withColumns(metrics), piece_table
        )
        return decoded.select(
            "doc_id", *metrics, F.sha2("text", 256).alias("decoded_sha256")
        )

    return run_in_passes(docs, round_trip, n_passes)


def dedup_lines(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the last; report lines dropped."""
    deduped = line_dedup.dedup_lines(read_documents(spark, data))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def score_documents(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Train a language model on 6/7 of the documents, then score all documents with the model and a baseline."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    return language_model.score_documents(
        read_documents(spark, data), tokenizer_path, is_held_out
    )


def pack_documents(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return the location of each document chunk."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    chunks = packing.pack_documents(
        read_documents(spark, data), tokenizer_path, PACKING_END_ID
    )
    checksum = _crc32_of_ids("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def shard_documents(
    spark: SparkSession, data: str, n_shards: int = 16, maps: str | None = None
) -> DataFrame:
    """Assign each document a shard and a position within it (``slot``). Shards are balanced by size in bytes."""
    return sharding.shard_documents(
        read_documents(spark, data), n_shards, maps
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def store_tokens(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, read them back, and return per-document counts and checksums."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    store = token_store.write_tokens(
        read_documents(spark, data), tokenizer_path, STORE_END_ID, output
    )
    return token_store.read_tokens(spark, store).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        _crc32_of_ids("ids").alias("ids_crc32"),
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


@F.arrow_udf(LongType())
def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(ids) for ids in _as_uint32(lists)], pa.int64())


@F.arrow_udf(StringType())
def _sha256_of_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in _as_uint32(lists)], pa.string()
    )


def _as_uint32(lists: pa.Array) -> list[np.ndarray]:
    ids, offsets = from_list_array(lists)
    little_endian = ids.view(np.uint32).astype("<u4", copy=False)
    return [little_endian[start:stop] for start, stop in pairwise(offsets)]
