"""Remove boilerplate lines repeated across documents, such as menus, footers and licence notices.

A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Bloom filters
eliminate most keys map-side. Only the candidate duplicates are shuffled and counted by their SHA-256.
"""

from __future__ import annotations

import string
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.llm.bloom import DEFAULT_FILTER_BYTES, find_candidate_duplicates
from crowdtone.llm.documents import WHITESPACE, join_on_document, select_texts_with_rows
from crowdtone.operators.skew import salted_join
from crowdtone.operators.staging import (
    checkpoint,
    prepare_lookup,
    stage_to_parquet_with_metrics,
)

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 20,
    least_docs: int = 3,
    keep: Literal["first", "last"] = "last",
    filter_bytes: int = DEFAULT_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate lines across documents, returning ``(doc_id, text, n_lines, n_dropped, row)`` for every row.

    ``text`` is the remaining text and ``row`` is the input row. Lines whose key has at least ``min_chars``
    code points and appears in at least ``least_docs`` documents are dropped from all of those documents
    except the one with the lowest (``keep="first"``) or highest (``keep="last"``) id.

    A null or empty text counts as one empty line. Rows that share an id are treated as one document, so they
    all keep or all drop a key. The same applies to rows with a null id, which keep a duplicate key only if
    no other row has it.
    """
    if least_docs < 2 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            "least_docs must be at least 2, and keep either 'first' or 'last'."
        )
    texts = select_texts_with_rows(docs).withColumn("text_hash", F.xxhash64("text"))
    keys, metrics = stage_to_parquet_with_metrics(
        _extract_line_keys(texts, min_chars), n_keys=F.count("*")
    )
    candidates = checkpoint(
        find_candidate_duplicates(
            keys, F.xxhash64("key"), metrics["n_keys"], filter_bytes
        )
    )
    duplicate_keys = (
        candidates.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(
            F.count("*").alias("n_docs"),
            _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        )
        .filter(F.col("n_docs") >= least_docs)
    )
    lines_to_drop = (
        salted_join(candidates, duplicate_keys, "key")
        .filter("NOT doc_id <=> keeper")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    return _remove_dropped_lines(
        join_on_document(texts, prepare_lookup(lines_to_drop), "text_hash", "left")
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated by ``dedup_lines`` and ``n_chars``, if present, recomputed.

    Rows with no dropped lines are unchanged. A row whose lines are all dropped is kept with an empty text.
    """
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return dedup_lines(docs, **options).select(F.inline(F.array(output_row)))


def _extract_line_keys(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    key = F.unhex(
        F.sha2(
            F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase), 256
        )
    )
    return lines.filter(F.length(stripped) >= min_chars).select(
        "doc_id", "text_hash", "line_no", key.alias("key")
    )


def _remove_dropped_lines(texts: DataFrame) -> DataFrame:
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    return texts.withColumn("lines", F.split("text", "\n")).selectExpr(
        "doc_id",
        f"if(dropped IS NULL, text, array_join({remaining_lines}, '\\n')) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
        "row",
    )
