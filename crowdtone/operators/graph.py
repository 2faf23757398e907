"""Iterative graph algorithms on DataFrames.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after
executor loss. Sums over the edges of a high-degree node are partially aggregated map-side. Joins on skewed
keys read materialized inputs, so one side is broadcast if it is small and adaptive query execution splits
the skewed partitions otherwise. PageRank's edges never change, so it salts hot keys and partitions once instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.operators.shaping import union_all
from crowdtone.operators.skew import KeySalter, salted_join
from crowdtone.operators.staging import (
    checkpoint,
    checkpoint_with_metrics,
    prepare_lookup,
    prepare_lookup_with_metrics,
    stage_to_parquet,
    stage_to_parquet_with_metrics,
)

# Path column names for the right side of the self-join that extends each path.
_NEXT_HOP_COLUMNS = ("parent", "further", "further_depth", "further_done")


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for every ``node`` of a forest given as ``(node, parent)``.

    Uses pointer jumping: each iteration links an unresolved node to its ancestor's ancestor, so it takes
    O(log depth) iterations. Leaves, which make up most children of high-degree nodes, are excluded from
    the loop and inherit their parent's root at the end. Paths that have reached a root are not rewritten.
    """
    n_open = F.count_if(~F.col("done"))
    internal_edges = edges.join(
        edges.selectExpr("parent AS node").distinct(), "node", "left_semi"
    )
    first_hops = internal_edges.selectExpr(
        "node", "parent", "1 AS depth", "false AS done"
    )
    paths, metrics = stage_to_parquet_with_metrics(first_hops, n_open=n_open)
    resolved_paths: list[DataFrame] = []
    next_hops = paths.toDF(*_NEXT_HOP_COLUMNS)
    while metrics["n_open"]:
        resolved_paths.append(paths.filter("done"))
        extended_paths = _extend_paths(
            paths.filter("NOT done").join(next_hops, "parent", "left")
        )
        paths, metrics = stage_to_parquet_with_metrics(extended_paths, n_open=n_open)
        next_hops = union_all([*resolved_paths, paths]).toDF(*_NEXT_HOP_COLUMNS)
    full_paths = _extend_paths(
        salted_join(edges.withColumn("depth", F.lit(1)), next_hops, "parent", "left")
    )
    return full_paths.selectExpr("node", "parent AS root", "depth")


def _extend_paths(joined: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its endpoint. A path with no match has reached a root."""
    return joined.selectExpr(
        "node",
        "coalesce(further, parent) AS parent",
        "depth + coalesce(further_depth, 0) AS depth",
        "coalesce(further_done, true) AS done",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an undirected graph ``(a, b)``, using the minimum node as the component ID.

    The minimum nodes themselves are omitted. Each node is linked to its smallest neighbour with a lower ID,
    and the resulting trees are contracted. This at least halves the node count every two iterations.
    """

    def deduplicate_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
        canonical_edges = (
            pairs.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        checkpointed, metrics = checkpoint_with_metrics(
            canonical_edges, n_edges=F.count("*")
        )
        return checkpointed, metrics["n_edges"]

    edges, n_edges = deduplicate_edges(edges)
    components = edges.selectExpr("b AS node", "a AS component").limit(0)
    while n_edges:
        parent_edges = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = stage_to_parquet(find_roots(parent_edges).select("node", "root"))
        components = _replace_with_roots(components, "component", roots).union(roots)
        edges, n_edges = deduplicate_edges(
            _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
        )
    return checkpoint(components)


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots, leaving unmatched nodes unchanged."""
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("root", node_col)).select(*df.columns)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``rank`` to ``nodes``, keyed by ``node``, from ``edges`` given as ``(source, target, weight)``.

    Dangling nodes distribute their rank evenly over all nodes, so each rank is a shared base plus incoming
    contributions, and only the contributions need a table. That table is shuffled or broadcast while the edges
    stay cached in place. Edge partitions lost with an executor are recomputed from their checkpoint.
    """
    nodes, metrics = checkpoint_with_metrics(nodes, n_nodes=F.count("*"))
    n_nodes = max(metrics["n_nodes"], 1)
    edges = checkpoint(edges)
    out_weights = prepare_lookup(
        edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    )
    salter = KeySalter(edges, "source")
    keys = ["source", "salt"]
    links = (
        salter.deal(edges)
        .join(out_weights, "source")
        .selectExpr(*keys, "target", "weight / out_weight AS share")
    )
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (
        checkpoint(links)
        .repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )

    base_rank = 1 / n_nodes
    contribs = links.selectExpr(*keys, "share AS arrived").limit(0)
    try:
        for _ in range(iterations):
            damped_sum = damping * F.sum(
                (base_rank + F.coalesce("arrived", F.lit(0.0))) * F.col("share")
            )
            inflow = (
                links.join(contribs, keys, "left")
                .groupBy("target")
                .agg(damped_sum)
                .toDF("source", "arrived")
            )
            contribs, metrics = prepare_lookup_with_metrics(
                salter.copy(inflow), total=F.expr("sum(if(salt = 0, arrived, 0))")
            )
            base_rank = (1 - (metrics["total"] or 0.0)) / n_nodes
    finally:
        links.unpersist()
    ranked = nodes.join(
        contribs.filter("salt = 0").selectExpr("source AS node", "arrived"),
        "node",
        "left",
    )
    return ranked.select(
        *nodes.columns, (base_rank + F.coalesce("arrived", F.lit(0.0))).alias("rank")
    )


def propagate_labels(
    memberships: DataFrame, seeds: DataFrame, initial_value: float, iterations: int
) -> DataFrame:
    """Iteratively update each unseeded node to the weighted mean value of the nodes it shares groups with.

    ``memberships`` is ``(group_id, weight, node)`` and ``seeds`` is ``(node, seed)``. Returns
    ``(node, value)`` for the unseeded nodes that have a neighbour. The sum over a node's neighbours in a
    group is the group total minus its own value, which avoids a pairwise self-join.
    """
    group_window = Window.partitionBy("group_id")
    unseeded = checkpoint(
        memberships.join(seeds, "node", "left")
        .withColumns(
            {
                "n_others": F.count("*").over(group_window) - 1,
                "seeded": F.sum("seed").over(group_window),
            }
        )
        .filter("seed IS NULL AND n_others > 0")
        .selectExpr(
            "group_id", "weight", "node", "n_others", "coalesce(seeded, 0) AS seeded"
        )
    )
    node_values = unseeded.select("node", F.lit(initial_value).alias("value")).limit(0)
    for _ in range(iterations):
        node_values = prepare_lookup(
            unseeded.join(node_values, "node", "left")
            .fillna(initial_value, ["value"])
            .withColumn(
                "others",
                F.col("seeded") + (F.sum("value").over(group_window) - F.col("value")),
            )
            .groupBy("node")
            .agg(F.expr("sum(weight * others) / sum(weight * n_others) AS value"))
        )
    return node_values
