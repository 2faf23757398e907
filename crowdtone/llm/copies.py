"""Shared steps for near-duplicate detection: collapse exact duplicates first, and assign clusters last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtone.operators.graph import connected_components
from crowdtone.operators.skew import salted_join
from crowdtone.operators.staging import checkpoint, stage_to_parquet_with_metrics


def collapse_exact_duplicates(df: DataFrame, content_col: str) -> tuple[DataFrame, int]:
    """Deduplicate ``(id, digest, content_col)`` rows by ``digest`` and return the staged result and its row count.

    Each output row has a unique ``node`` id, the input row count (``weight``), the minimum input id
    (``least_id``) and the content.
    """
    aggs = [
        F.count("*").alias("weight"),
        F.min("id").alias("least_id"),
        F.any_value(content_col).alias(content_col),
    ]
    deduped = (
        df.groupBy("digest")
        .agg(*aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )
    staged, metrics = stage_to_parquet_with_metrics(deduped, n_nodes=F.count("*"))
    return staged, metrics["n_nodes"]


def assign_duplicate_clusters(
    df: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return ``(id, digest, n_links, class_id, kept)`` for every row of ``df``, given the ``edges`` between ``nodes``.

    A row is linked to its exact duplicates and to all rows of adjacent nodes. ``class_id`` is the minimum id in
    the cluster, and rows with that id are kept. If their contents differ, the lowest digest breaks the tie.
    """
    edges = checkpoint(edges)
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = checkpoint(
        nodes.join(degrees, "node", "left")
        .join(
            connected_components(edges.selectExpr("node AS a", "root AS b")),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "least_id",
            "weight - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        .filter("n_links > 0")
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.expr("min(struct(least_id IS NULL, least_id, digest)) AS keeper")
    )
    assignments = salted_join(linked_nodes, representatives, "component").select(
        "digest", "n_links", "keeper"
    )
    return salted_join(
        df.select("id", "digest"), assignments, "digest", "left"
    ).selectExpr(
        "id",
        "digest",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(keeper.least_id, id) AS class_id",
        "keeper IS NULL OR (id <=> keeper.least_id AND digest = keeper.digest) AS kept",
    )
