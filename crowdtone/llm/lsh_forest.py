"""An LSH forest over MinHash signatures that groups candidate near-duplicate texts.

Each tree labels a text with eight MinHash digits packed into one integer. A tree's sorted labels form a
trie, since texts that share a prefix are contiguous. Starting from a text's leaf, its prefix is shortened
until the forest is expected to find all of its matches. A text in a dense region has more matches to miss,
so it gets a shorter prefix than an isolated one. Buckets are never skipped for being too large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtone.llm.batches import list_parent_indices, find_run_offsets, to_matrix
from crowdtone.llm.tiles import NO_CORE, link_within_groups
from crowdtone.operators.graph import connected_components
from crowdtone.operators.staging import checkpoint, prepare_lookup

DIGITS_PER_LABEL = 8

_MIN_PREFIX_LENGTH = 2
_LEAVES_PER_BRANCH = 1 << 18
_SIGNATURES_PER_BLOCK = 1024


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters.

    ``target_recall`` is the probability of finding all of a text's matches, even if all barely meet ``threshold``.
    """

    threshold: float = 0.8
    target_recall: float = 0.999
    n_trees: int = 32

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.expected_misses(1, _MIN_PREFIX_LENGTH) > 1 - self.target_recall
        ):
            raise ValueError(
                f"{self.n_trees} trees can't reach that recall at a similarity of {self.threshold}."
            )

    @property
    def n_digits(self) -> int:
        return self.n_trees * DIGITS_PER_LABEL

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching digits: the expected count at ``threshold`` minus five standard errors."""
        return (
            self.n_digits * self.threshold
            - 5 * (self.n_digits * self.threshold * (1 - self.threshold)) ** 0.5
        )

    def expected_misses(self, n_texts: np.ndarray | int, depth: int) -> np.ndarray:
        """Estimate a text's matches missed by all trees, if ``n_texts`` share its ``depth``-digit prefix in one."""
        collision_prob = self.threshold**depth
        return (
            np.maximum(1, (n_texts - 1) / collision_prob)
            * (1 - collision_prob) ** self.n_trees
        )

    def buckets(self, labels: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
        """Merge sorted trie leaves bottom-up into buckets to reach the target recall; return the bucket offsets."""
        first_leaf = np.arange(len(labels))
        active = np.ones(len(labels), bool)
        for depth in range(DIGITS_PER_LABEL, _MIN_PREFIX_LENGTH - 1, -1):
            offsets = find_run_offsets(labels >> 8 * (DIGITS_PER_LABEL - depth))
            prefix_idx = list_parent_indices(offsets)
            has_active_leaf = np.logical_or.reduceat(active, offsets[:-1])
            first_leaf = np.where(
                has_active_leaf[prefix_idx], offsets[prefix_idx], first_leaf
            )
            misses = self.expected_misses(np.add.reduceat(n_texts, offsets[:-1]), depth)
            active &= misses[prefix_idx] > 1 - self.target_recall
            if not active.any():
                break
        return find_run_offsets(first_leaf)


def assign_buckets(
    nodes: DataFrame, n_nodes: int, config: LSHForestConfig
) -> DataFrame:
    """Return one row per ``(node, signature)`` and bucket (``group``), omitting single-node buckets.

    In a large bucket, all nodes whose signature is close to the leader's are connected and form a ``core``.
    """
    signatures = nodes.select("node", "signature")
    labels = nodes.select("node", F.posexplode("signature").alias("tree", "label"))
    memberships = checkpoint(
        labels.join(
            prepare_lookup(_find_colliding_leaves(labels, n_nodes, config)),
            ["tree", "label"],
        )
        .groupBy("group", "node")
        .agg(F.min("leader").alias("leader"))
    )
    leaders = signatures.toDF("leader", "lead").join(
        memberships.select("leader").distinct(), "leader"
    )
    core = F.when(
        _count_matching_digits("signature", "lead") >= config.least_agreement,
        F.col("leader"),
    ).otherwise(NO_CORE)
    return checkpoint(
        memberships.join(signatures, "node")
        .join(prepare_lookup(leaders), "leader", "left")
        .select(
            "group",
            core.alias("core"),
            "node",
            F.lit(1).alias("weight"),
            F.lit(1).alias("size"),
            "signature",
        )
    )


def find_candidate_groups(
    bucket_members: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Return ``(node, group)`` for the texts from ``assign_buckets`` that have a candidate match.

    Two texts are grouped together if they share a bucket and their full signatures match on enough digits.
    The signature check stops a widely quoted passage from merging otherwise different texts into one group.
    """

    def signatures_match(left: pa.Table, right: pa.Table) -> np.ndarray:
        left_sigs, right_sigs = (
            to_matrix(side["signature"]).view(np.uint8) for side in (left, right)
        )
        return (
            np.array(
                [
                    (right_sigs == digits).sum(axis=1, dtype=np.uint16)
                    for digits in left_sigs
                ]
            )
            >= config.least_agreement
        )

    links = link_within_groups(bucket_members, signatures_match, _SIGNATURES_PER_BLOCK)
    components = connected_components(links.selectExpr("node AS a", "root AS b")).toDF(
        "node", "group"
    )
    return components.union(components.select("group", "group").distinct())


def _find_colliding_leaves(
    labels: DataFrame, n_nodes: int, config: LSHForestConfig
) -> DataFrame:
    """Return ``(tree, label, group, leader)`` for the leaves whose bucket holds more than one text.

    The bucket id is derived from its members, so a bucket that appears in several trees is searched only once.
    """

    def bucket_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("label")
        n_texts, min_node, node_xor = (
            leaves[name].to_numpy() for name in ("n_texts", "least", "mixed")
        )
        offsets = config.buckets(leaves["label"].to_numpy(), n_texts)
        bucket_idx = list_parent_indices(offsets)
        starts = offsets[:-1]
        largest_leaf = np.lexsort((-n_texts, bucket_idx))[starts]
        bucket_stats = {
            "n_texts": np.add.reduceat(n_texts, starts)[bucket_idx],
            "least": np.minimum.reduceat(min_node, starts)[bucket_idx],
            "mixed": np.bitwise_xor.reduceat(node_xor, starts)[bucket_idx],
            "leader": min_node[largest_leaf][bucket_idx],
        }
        return pa.table(
            {"tree": leaves["tree"], "label": leaves["label"], **bucket_stats}
        ).filter(bucket_stats["n_texts"] > 1)

    # Labels with a common prefix fall in the same branch, so tasks can process branches independently.
    branch_bits = min(
        max(4, (n_nodes // _LEAVES_PER_BRANCH).bit_length()), 8 * _MIN_PREFIX_LENGTH
    )
    return (
        labels.groupBy("tree", "label")
        .agg(
            F.count("*").alias("n_texts"),
            F.min("node").alias("least"),
            F.bit_xor("node").alias("mixed"),
        )
        .withColumn("branch", F.shiftright("label", 64 - branch_bits))
        .groupBy("tree", "branch")
        .applyInArrow(
            bucket_leaves,
            "tree int, label long, n_texts long, least long, mixed long, leader long",
        )
        .select(
            "tree",
            "label",
            F.xxhash64("n_texts", "least", "mixed").alias("group"),
            F.when(F.col("n_texts") > _SIGNATURES_PER_BLOCK, F.col("leader")).alias(
                "leader"
            ),
        )
    )


def _count_matching_digits(left_col: str, right_col: str) -> Column:
    """Count the positions at which two signatures have the same digit."""
    equal_digits = " + ".join(
        f"int(shiftright(a ^ b, {8 * digit}) & 255 = 0)"
        for digit in range(DIGITS_PER_LABEL)
    )
    return F.expr(
        f"aggregate(zip_with({left_col}, {right_col}, (a, b) -> {equal_digits}), 0, (total, n) -> total + n)"
    )
