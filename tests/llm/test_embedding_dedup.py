"""Tests for embedding deduplication, using a brute-force pairwise comparison as the reference."""

import numpy as np
from pyspark.sql import functions as F

from crowdtone.llm.embedding_dedup import dedup_embeddings
from crowdtone.operators.shaping import create_local_df
from tests.llm.corpora import cluster_by_brute_force
from tests.support import rows


def table(spark, vectors):
    df = create_local_df(spark, vectors, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(("id", "vector", "digest", "kept", "group"), F.lit("theirs"))
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_dense_clusters_chains_and_duplicates_match_brute_force_with_small_blocks(
    spark,
):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    dense_cluster = [
        rotate_to_cosine(rng, base_vectors[:1].repeat(n, axis=0), cosine)
        for n, cosine in [(150, 0.997), (40, 0.96)]
    ]
    chain = [
        np.cos(angle) * base_vectors[1] + np.sin(angle) * base_vectors[2]
        for angle in np.arange(0.1, 1, 0.2)
    ]
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                *dense_cluster,
                chain,
                base_vectors[:20],
                1000 * base_vectors[10:30],
            ]
        )
    )
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95

    actual = rows(
        dedup_embeddings(table(spark, list(enumerate(vectors.tolist()))), block_rows=25)
    )
    expected = cluster_by_brute_force(
        range(len(vectors)), lambda a, b: is_similar[a, b]
    )
    assert actual == [
        (vec_id, n_links, cluster_id, vec_id == cluster_id)
        for vec_id, cluster_id, n_links in expected
    ]


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(4000, 64)))
    above = rotate_to_cosine(rng, base_vectors[:3000], 0.95 + 1e-9)
    below = rotate_to_cosine(rng, base_vectors[3000:], 0.95 - 1e-9)
    vectors = np.concatenate([base_vectors, above, below])
    actual = dedup_embeddings(
        table(spark, list(enumerate(vectors.tolist()))), fit_rows=1000
    )
    n_links = np.array(rows(actual, "vec_id", "n_links"))[:, 1]
    assert (
        n_links.max() == 1
        and n_links[:3000].mean() >= 0.99
        and not n_links[3000:4000].any()
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    vectors = [
        *enumerate(invalid_vectors * 2),
        *[
            (20, [1.0, 0.0]),
            (20, [1.0, 0.0]),
            (21, [1e300, 0.0]),
            (None, [1e-300, 0.0]),
        ],
        *[(30, [1.0, 0.0, 0.0]), (31, [0.0, 0.0, 2.0]), (32, [0.0, 0.0, 3.0])],
        (None, [0.0, 1.0]),
    ]
    assert rows(dedup_embeddings(table(spark, vectors))) == [
        (None, 0, None, True),
        (None, 3, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)],
        *[(30, 0, 30, True), (31, 1, 31, True), (32, 1, 31, False)],
    ]
