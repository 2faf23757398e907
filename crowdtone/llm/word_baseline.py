"""A word-level unigram model with add-one smoothing, used as a baseline for other language models.

Tokens are the ASCII-lowercased words of a text, followed by one end token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.llm.batches import (
    Batches,
    iter_chunks,
    map_batches,
    list_parent_indices,
    lookup_indices,
    split_words,
    to_list_array,
)
from crowdtone.llm.frequent import find_min_broadcast_count
from crowdtone.operators.staging import stage_to_parquet, stage_to_parquet_with_metrics

DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

# Words never contain whitespace, so this cannot collide with one.
_END_TOKEN = "\n"


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``(word, count)`` table and its totals, including the end token."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def count_words(texts: DataFrame) -> WordCounts:
    """Count the occurrences of each token in the ``text`` column."""

    def count_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            words = split_words(pc.ascii_lower(chunk["text"]))
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct, "count": counts}).filter(
                counts > 0
            )
            yield pa.record_batch(
                {
                    "word": pa.array([_END_TOKEN], words.distinct.type),
                    "count": [len(chunk)],
                }
            )

    partial_counts = map_batches(
        texts.select("text"), count_partition, "word string, count long"
    )
    table, metrics = stage_to_parquet_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        n_tokens=F.sum("count"),
        n_distinct=F.count("*"),
        n_texts=F.sum(F.when(F.col("word") == _END_TOKEN, F.col("count"))),
    )
    return WordCounts(table, **{name: total or 0 for name, total in metrics.items()})


def score_words(
    texts: DataFrame, counts: WordCounts, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (log10 probability).

    The most frequent words, up to ``broadcast_bytes``, are broadcast for a map-side lookup. The rest are joined.
    """
    is_common = F.col("count") >= find_min_broadcast_count(
        counts.table, 12 + F.octet_length("word"), broadcast_bytes
    )
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        counts.table.filter(is_common).toArrow().combine_chunks()
    )

    def score_common_words(batches: Batches) -> Batches:
        common_counts = np.append(common_broadcast.value["count"].to_numpy(), 0)
        for chunk in iter_chunks(batches):
            words = split_words(pc.ascii_lower(chunk["text"]))
            word_counts = common_counts[
                lookup_indices(common_broadcast.value["word"], words.distinct)
            ]
            rare_indices = np.flatnonzero((word_counts == 0)[words.codes])
            columns = {
                "n_words": np.diff(words.bounds).astype(np.int64),
                "common_logs": np.bincount(
                    list_parent_indices(words.bounds),
                    np.log10(word_counts + 1)[words.codes],
                    len(chunk),
                )
                + 0.0,
                "rare": to_list_array(
                    words.distinct.take(words.codes[rare_indices]),
                    np.searchsorted(rare_indices, words.bounds),
                ),
            }
            passthrough = chunk.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *columns.values()],
                [*passthrough.column_names, *columns],
            )

    passthrough = texts.drop("text")
    schema = f"{passthrough.schema.toDDL()}, n_words long, common_logs double, rare array<string>"
    partial_scores = stage_to_parquet(
        map_batches(texts, score_common_words, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_totals = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(counts.table.filter(~is_common), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    totals = partial_scores.withColumn(
        "n_common", F.col("n_words") - F.size("rare")
    ).join(rare_totals, "row", "left")
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("common_logs")
        + F.coalesce("rare_logs", F.lit(0.0))
        + math.log10(counts.n_texts + 1)
    )
    return totals.select(
        *passthrough.columns,
        n_tokens.alias("n_tokens"),
        (
            F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + min(counts.n_texts, 1)
        ).alias("n_known"),
        (
            log_counts - n_tokens * math.log10(counts.n_tokens + counts.n_distinct + 1)
        ).alias("base_score"),
    )
