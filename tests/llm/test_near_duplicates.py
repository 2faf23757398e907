"""Tests for the Jaccard join against brute force, and for the MinHash LSH and tiling that avoid comparing all pairs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crowdtone.llm.lsh_forest import LSHForestConfig
from crowdtone.llm.near_duplicates import drop_near_duplicates, jaccard_join
from crowdtone.llm.shingles import hash_shingles, compute_minhash_signatures
from crowdtone.llm.tiles import NO_CORE, replicate_to_tiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    cluster_by_brute_force,
    documents,
    sort_rows,
    make_words,
)
from tests.support import rows


def replace_words(words, positions, suffix):
    return " ".join(
        f"edit{suffix}" if position in positions else word
        for position, word in enumerate(words)
    )


def make_near_duplicate_corpus():
    rng = random.Random(0)
    base_words = make_words(100, 200)
    shared_prefix = make_words(101, 70)
    chain_words = make_words(102, 200)
    texts = [
        *[
            replace_words(base_words, rng.sample(range(200), rng.randint(1, 5)), n)
            for n in range(90)
        ],
        *[" ".join(base_words)] * 10,
        " ".join(base_words).replace("a", "A").replace(" ", " \n"),
        *[" ".join(shared_prefix + make_words(200 + n, 15)) for n in range(60)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)],
        # The first pair has a Jaccard similarity of exactly 0.8, and the second pair is just below that.
        *[
            " ".join(make_words(seed, count))
            for seed, count in [(103, 104), (103, 84), (104, 104), (104, 83)]
        ],
        *["one two", "One  two", "two one"],
    ]
    return [*EDGE_CASE_ROWS, *zip(rng.sample(range(100, 1000), len(texts)), texts)]


def compute_expected_clusters(corpus):
    tokenized_texts = [(text or "").encode().lower().split() for _, text in corpus]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        for words in tokenized_texts
    ]

    def is_linked(a, b):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        return 5 * n_shared >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        )

    return cluster_by_brute_force([doc_id for doc_id, _ in corpus], is_linked)


@pytest.mark.parametrize("block_shingles", [10_000, 1 << 20])
def test_clusters_and_link_counts_match_brute_force(spark, block_shingles):
    corpus = make_near_duplicate_corpus()
    joined = jaccard_join(documents(spark, corpus), block_shingles=block_shingles)
    assert rows(joined, "doc_id", "class_id", "n_links") == compute_expected_clusters(
        corpus
    )


def test_links_all_pairs_in_large_near_duplicate_cluster(spark):
    base_words = make_words(0, 300)
    joined = jaccard_join(
        documents(
            spark, [(n, replace_words(base_words, [n % 300], n)) for n in range(2500)]
        )
    )
    assert Counter(rows(joined, "class_id", "n_links", "kept")) == {
        (0, 2499, True): 1,
        (0, 2499, False): 2499,
    }


def test_long_revision_chain_with_dense_cluster_matches_brute_force(spark):
    words = make_words(0, 1100)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 1000, 4)]
    corpus = list(enumerate([*chain, *[f"{chain[0]} edit{n}" for n in range(400)]]))
    joined = jaccard_join(documents(spark, corpus), block_shingles=10_000)
    assert rows(joined, "doc_id", "class_id", "n_links") == compute_expected_clusters(
        corpus
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    expected_dropped = Counter(
        [
            (31, ""),
            (32, " \n\t "),
            *EDGE_CASE_ROWS[-2:],
            *[row for row in EDGE_CASE_ROWS if row[0] == 40][1:],
        ]
    )
    deduped = drop_near_duplicates(odd_docs).toArrow()
    assert deduped.column_names == odd_docs.columns and set(rows(deduped)) <= set(
        rows(odd_docs)
    )
    assert rows(deduped, "doc_id", "text") == sort_rows(
        (Counter(EDGE_CASE_ROWS) - expected_dropped).elements()
    )


def test_minhash_recall_at_threshold_matches_lsh_forest_assumption():
    texts = [
        " ".join(f"w{pair}.{n}" for n in range(count))
        for pair in range(2000)
        for count in (104, 84)
    ]
    signatures = compute_minhash_signatures(
        *hash_shingles(pa.array(texts), 5), LSHForestConfig().n_digits
    ).reshape(2000, 2, -1, 8)
    matches = signatures[:, 0] == signatures[:, 1]
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches[:, :, :7].all(axis=2).any(axis=1).mean() >= 0.998


@pytest.mark.parametrize(
    "crowd, bounds",
    [(1, [0, 1, 2, 3, 4]), (3, [0, 2, 3, 4]), (50, [0, 3, 4]), (5000, [0, 4])],
)
def test_lsh_prefix_shortens_as_match_count_grows(crowd, bounds):
    keys_sharing_six_five_and_four_digits = np.array([0, 1 << 8, 1 << 16, 1 << 24])
    assert (
        LSHForestConfig()
        .buckets(keys_sharing_six_five_and_four_digits, np.array([crowd, 1, 1, 1]))
        .tolist()
        == bounds
    )


def test_rejects_unachievable_recall_target():
    with pytest.raises(ValueError):
        LSHForestConfig(threshold=0.3, n_trees=4)


def test_large_core_is_split_into_small_tiles_without_self_join(spark):
    core_expr = f"IF(id < 50, {NO_CORE}, 7L) AS core"
    members = spark.range(30_000).selectExpr(
        "0L AS group", core_expr, "id AS node", "1 AS size"
    )
    tile_sizes = Counter(
        rows(replicate_to_tiles(members, block_size=100), "low", "high")
    )
    assert max(tile_sizes.values()) < 200 and tile_sizes.total() < 2 * 30_000


def test_chain_nodes_are_replicated_only_to_neighbouring_tiles(spark):
    members = spark.range(30_000).selectExpr(
        "0L AS group", f"{NO_CORE}L AS core", "id AS node", "1 AS size"
    )
    buckets = members.selectExpr("explode(array(node, node + 1)) AS bucket", "node")
    tiles_by_node = defaultdict(list)
    for node, *tile in rows(
        replicate_to_tiles(members, 100, buckets), "node", "low", "high"
    ):
        tiles_by_node[node].append(tuple(tile))
    assert max(map(len, tiles_by_node.values())) == 3
    assert all(
        set(tiles_by_node[node]) & set(tiles_by_node[node + 1])
        for node in range(29_999)
    )
