"""Propose scores for out-of-vocabulary (OOV) words from their nearest lexicon terms in embedding space."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.functions.sentiment import majority_vote, to_sentiment
from crowdtone.learning.embedding import word_sets, word_vectors
from crowdtone.operators.scoring import Vocabulary
from crowdtone.operators.shaping import top_k_per_group
from crowdtone.operators.staging import checkpoint

# Maximum term vectors per broadcast block: about 6 MB at 16 dimensions.
TERMS_PER_BLOCK = 50_000

_DIMENSIONS = 16
_PASSES = 4
_MATMUL_BATCH_WORDS = 256
_MIN_AGREEMENT = 0.6
_MIN_EVIDENCE = 3.0


def find_nearest_terms(
    words: DataFrame, terms: DataFrame, k: int, terms_per_block: int = TERMS_PER_BLOCK
) -> DataFrame:
    """Return ``(term, neighbour, similarity)`` for each word's ``k`` nearest ``terms`` by cosine similarity.

    The search is exact and expects a unit-length ``vector``. Terms are counted, then broadcast one bounded-size
    block at a time. Each task multiplies its word vectors by the block and emits only the top ``k`` per word.
    """
    n_blocks = max(1, math.ceil(terms.count() / terms_per_block))
    block_id_col = F.pmod(F.xxhash64("term"), F.lit(n_blocks))
    top_k = None
    for block_id in range(n_blocks):
        vectors = (
            terms.filter(block_id_col == block_id)
            .select("term", "vector")
            .toArrow()
            .sort_by("term")
        )
        block = words.sparkSession.sparkContext.broadcast(vectors)
        candidates = _search_block(words, block, k)
        candidates = candidates if top_k is None else candidates.union(top_k)
        top_k = checkpoint(
            top_k_per_group(
                candidates, ["term"], [F.desc("similarity"), "neighbour"], k
            ).drop("rank")
        )
        block.unpersist()
    return top_k


def propose_scores(
    posts: DataFrame,
    vocabulary: Vocabulary,
    n_neighbours: int = 10,
    seed: int = 0,
    min_posts: int = 5,
) -> DataFrame:
    """Return each OOV word with its ``n_posts`` and the mean scores of its nearest lexicon terms.

    A word's context is the co-occurring lexicon terms that appear in at least ``min_posts`` posts. Its scores are null
    if that context is empty or exactly average. ``agreement`` measures how well its neighbours agree in polarity.
    ``is_confident`` requires high agreement and a context that differs from chance over ``min_posts`` distinct posts.
    """
    # Use only lexicon terms as context; otherwise the embeddings would capture topic rather than sentiment.
    post_words = checkpoint(
        word_sets(posts.select("post_id", "text"), vocabulary).toDF(
            "post_id", "company", "others"
        )
    )
    post_counts = (
        post_words.select(F.explode("others").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_posts"))
    )
    vectors = word_vectors(
        post_words, _DIMENSIONS, _PASSES, min_posts, seed
    ).withColumnRenamed("n_posts", "n_contexts")
    oov_vectors = vectors.filter("NOT is_company")
    lexicon_scores = vocabulary.terms.select(
        F.col("term").alias("neighbour"),
        majority_vote(vocabulary.scores).alias("side"),
        *vocabulary.scores,
    )
    proposals = (
        find_nearest_terms(oov_vectors, vectors.filter("is_company"), n_neighbours)
        .join(lexicon_scores, "neighbour")
        .groupBy("term")
        .agg(
            F.max(F.struct("similarity", "neighbour")).alias("nearest"),
            F.avg("side").alias("side"),
            *[F.avg(name).cast("double").alias(name) for name in vocabulary.scores],
        )
    )
    has_enough_evidence = (F.col("evidence") >= _MIN_EVIDENCE) & (
        F.col("n_contexts") >= min_posts
    )
    return post_counts.join(oov_vectors.join(proposals, "term"), "term", "left").select(
        "term",
        "n_posts",
        F.col("nearest.neighbour").alias("nearest_term"),
        "nearest.similarity",
        *vocabulary.scores,
        to_sentiment(F.col("side")).alias("sentiment"),
        F.abs("side").alias("agreement"),
        "evidence",
        (has_enough_evidence & (F.abs("side") >= _MIN_AGREEMENT))
        .eqNullSafe(True)
        .alias("is_confident"),
    )


def _search_block(words: DataFrame, block: Broadcast[pa.Table], k: int) -> DataFrame:
    def to_matrix(vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy().reshape(len(vectors), -1)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = block.value["term"].combine_chunks()
        if not len(terms):
            return
        term_matrix = to_matrix(block.value["vector"].combine_chunks())
        n_neighbours = min(k, len(terms))
        for batch in batches:
            for start in range(0, batch.num_rows, _MATMUL_BATCH_WORDS):
                chunk = batch.slice(start, _MATMUL_BATCH_WORDS)
                similarities = to_matrix(chunk["vector"]) @ term_matrix.T
                top_indices = np.argpartition(similarities, -n_neighbours, axis=1)[
                    :, -n_neighbours:
                ].ravel()
                rows = np.repeat(np.arange(chunk.num_rows), n_neighbours)
                yield pa.record_batch(
                    {
                        "term": chunk["term"].take(rows),
                        "neighbour": terms.take(top_indices),
                        "similarity": similarities[rows, top_indices],
                    }
                )

    return words.select("term", "vector").mapInArrow(
        search_batches, "term string, neighbour string, similarity double"
    )
