"""Audit replicas of a WARC archive using Merkle trees.

Each replica's tree is built once, colocated with its data. The leaves hash the stored bytes of each record.
Higher levels cover 64 KiB ranges, 4 MiB ranges, whole files, 4,096 hash buckets of files, and the root. Matching
roots prove that two replicas are identical. Otherwise the audit descends only into the nodes that differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtone.llm.warc import read_warc
from crowdtone.operators.staging import prepare_lookup
from crowdtone.session import resolve_output_folder

# Expressions for a node's parent key ``(file, slot)`` at each level, from the leaves up. A leaf's slot is its offset.
_PARENT_KEY_EXPRS = (
    ("node.file", "node.slot div 65536"),
    ("node.file", "node.slot div 64"),
    ("node.file", "0L"),
    ("''", "pmod(xxhash64(node.file), 4096)"),
    ("''", "0L"),
)
ROOT_LEVEL = len(_PARENT_KEY_EXPRS)


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored as one Parquet table of ``(node, parent, sha256)`` per level."""

    spark: SparkSession
    path: str

    def level(self, index: int) -> DataFrame:
        """Read one level of the tree. Level 0 holds the records, with all ``read_warc`` columns except the content."""
        return self.spark.read.parquet(f"{self.path}/level-{index}")

    def root(self) -> str | None:
        """Return the root digest, or None if the archive contains no bytes."""
        root_row = self.level(ROOT_LEVEL).first()
        return root_row and root_row.sha256


def build_tree(
    spark: SparkSession, archive: str, output: str | None = None
) -> MerkleTree:
    """Build a Merkle tree over every byte of ``archive`` in the new directory ``output``. Empty files are ignored."""
    tree = MerkleTree(spark, resolve_output_folder(spark, output))
    nodes = read_warc(spark, archive, with_content=False).withColumn(
        "node", F.expr("struct(file, offset AS slot)")
    )
    # The hash includes file names and offsets, so moving a record also changes the root.
    children = F.to_json(F.sort_array(F.collect_list(F.struct("node", "sha256"))))
    for level, (file_expr, slot_expr) in enumerate(_PARENT_KEY_EXPRS):
        parent = F.expr(f"struct({file_expr} AS file, {slot_expr} AS slot)")
        nodes.withColumn("parent", parent).write.parquet(f"{tree.path}/level-{level}")
        nodes = (
            tree.level(level)
            .groupBy("parent")
            .agg(F.sha2(children, 256))
            .toDF("node", "sha256")
        )
    nodes.write.parquet(f"{tree.path}/level-{ROOT_LEVEL}")
    return tree


def audit_replica(original: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return one row per record or unreadable byte range that differs, or no rows if the replicas are identical.

    ``finding`` is ``changed`` if the replica has different bytes at that offset, ``moved`` if it has the same bytes
    elsewhere in the file, ``missing`` if it has neither, and ``unexpected`` if only the replica has them. The
    offset, length and status of each side indicate which bytes to copy, and in which direction.
    """
    left, right = (
        _prepare_join_side(leaves, side)
        for leaves, side in zip(diff_leaves(original, replica), ("a", "b"))
    )
    joined = left.join(right, ["file", "sha256", "copy"], "full")
    original_only = joined.filter("b IS NULL").select("file", "a.offset", "a")
    replica_only = joined.filter("a IS NULL").select("file", "b.offset", "b")
    moved = joined.filter("a IS NOT NULL AND b IS NOT NULL").selectExpr(
        "file", "a", "b", "'moved' AS finding"
    )
    mismatches = original_only.join(
        replica_only, ["file", "offset"], "full"
    ).selectExpr(
        "file",
        "a",
        "b",
        "CASE WHEN b IS NULL THEN 'missing' WHEN a IS NULL THEN 'unexpected' ELSE 'changed' END",
    )
    return moved.union(mismatches).selectExpr(
        "file",
        "finding",
        *[
            f"coalesce(a.{name}, b.{name}) AS {name}"
            for name in ("page_id", "url", "record_id")
        ],
        *[f"a.{name}" for name in ("offset", "length", "status")],
        *[f"b.{name} AS replica_{name}" for name in ("offset", "length", "status")],
    )


def diff_leaves(original: MerkleTree, replica: MerkleTree) -> list[DataFrame]:
    """Return the leaves unique to each tree, comparing only the children of nodes that differ."""
    trees = (original, replica)
    if original.root() == replica.root():
        return [tree.level(0).limit(0) for tree in trees]
    level_dfs = [tree.level(ROOT_LEVEL) for tree in trees]
    for level in reversed(range(ROOT_LEVEL)):
        differing_parents = _diff_nodes(*level_dfs).withColumnRenamed("node", "parent")
        level_dfs = [
            tree.level(level).join(differing_parents, "parent", "left_semi")
            for tree in trees
        ]
    differing_leaves = _diff_nodes(*level_dfs)
    return [df.join(differing_leaves, "node", "left_semi") for df in level_dfs]


def _diff_nodes(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.select("node", "sha256").union(right.select("node", "sha256"))
    differs = F.expr("count(*) = 1 OR min(sha256) <> max(sha256)").alias("differs")
    return prepare_lookup(
        combined.groupBy("node").agg(differs).filter("differs").select("node")
    )


def _prepare_join_side(leaves: DataFrame, side: str) -> DataFrame:
    """Nest each leaf in a struct named ``side``, numbering duplicates within a file so that they join one-to-one."""
    occurrence = F.row_number().over(
        Window.partitionBy("file", "sha256").orderBy("offset")
    )
    return leaves.select(
        "file", "sha256", occurrence.alias("copy"), F.struct("*").alias(side)
    )
