"""Document schema helpers and word definitions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    return docs.select(*_id_and_text_columns())


def select_texts_with_rows(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text, row)``, nesting the input columns in the ``row`` struct to avoid name collisions."""
    return docs.select(*_id_and_text_columns(), F.struct("*").alias("row"))


def join_on_document(
    left: DataFrame, right: DataFrame, hash_col: str, how: str = "inner"
) -> DataFrame:
    """Join on ``doc_id`` (null-safe) and ``hash_col``, a text hash that disambiguates null or duplicate ids."""
    right = right.withColumnsRenamed({"doc_id": "fact_id", hash_col: "fact_content"})
    join_condition = F.col("doc_id").eqNullSafe(F.col("fact_id")) & (
        F.col(hash_col) == F.col("fact_content")
    )
    return left.join(right, join_condition, how).drop("fact_id", "fact_content")


def _id_and_text_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ]
