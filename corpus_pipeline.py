"""Preprocessing pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The first three
preserve the columns of ``docs``. Edge cases are handled by the underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtone.llm.jobs import PACKING_END_ID, WORD_TOKENIZER, read_documents
from crowdtone.llm.line_dedup import drop_repeated_lines
from crowdtone.llm.near_duplicates import drop_near_duplicates
from crowdtone.llm.packing import pack_documents
from crowdtone.llm.quality import filter_by_policy
from crowdtone.llm.subwords import resolve_tokenizer_path
from crowdtone.operators.staging import stage_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the latest quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each only in the last of those documents."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Each output row is a segment with its token IDs and position."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs
