"""Detect campaigns as connected components of the hashtag co-occurrence graph.

Two hashtags are linked if they co-occur in at least two posts and their Jaccard similarity is at least
``1 / LINK_RATIO_DENOMINATOR``. Generating all pairs is quadratic in the number of hashtags per post,
so tag-heavy (``crowded``) posts yield candidate pairs only where a link could otherwise be missed:

* Posts with the same set of hashtags are processed once, and hashtags used in only one post are skipped.
* A hashtag with too few tag-heavy posts to form a link is ``incidental`` in them. Those posts are only used
  to verify its candidate pairs found elsewhere.
* Two hashtags that are ``rare`` in tag-heavy posts are paired only if they share *two* such posts.
* Each hashtag is first checked against a few likely candidates. Hashtags connected by this pass are already
  in the same component, so pairs among them are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.operators.graph import connected_components
from crowdtone.operators.hashtags import count_tag_sets
from crowdtone.operators.shaping import top_k_per_group, union_all
from crowdtone.operators.skew import salted_join
from crowdtone.operators.staging import (
    checkpoint,
    checkpoint_with_metrics,
    prepare_lookup,
)

LINK_RATIO_DENOMINATOR = 10

# A post with more hashtags than this is tag-heavy. The value affects performance only, not results.
TAG_HEAVY_THRESHOLD = 16

_MAX_CANDIDATES_PER_TAG = 4
_MIN_OVERLAP_SQL = f"greatest(2, (a.size + b.size + {LINK_RATIO_DENOMINATOR}) div {LINK_RATIO_DENOMINATOR + 1})"


def group_hashtags(
    rated_posts: DataFrame, tag_heavy_threshold: int = TAG_HEAVY_THRESHOLD
) -> DataFrame:
    """Assign each hashtag to its connected component, with the component's size, post count and mean rating."""
    tag_sets = count_tag_sets(rated_posts, net=F.sum("ratings"))
    components = connected_components(
        build_tag_links(tag_sets, tag_heavy_threshold)
    ).withColumnRenamed("node", "tag")
    occurrences = tag_sets.select(
        "set_id", "n_posts", "net", F.explode("tags").alias("tag")
    )
    tag_components = (
        occurrences.select("tag").distinct().join(components, "tag", "left")
    )
    tags = checkpoint(
        tag_components.select("tag", F.coalesce("component", "tag").alias("group_tag"))
    )
    group_sizes = tags.groupBy("group_tag").agg(F.count("*").alias("group_size"))
    group_sentiment = (
        salted_join(occurrences, tags, "tag")
        .select("group_tag", "set_id", "n_posts", "net")
        .distinct()
        .groupBy("group_tag")
        .agg(
            F.sum("n_posts").alias("group_posts"),
            (F.sum("net") / F.sum("n_posts")).alias("group_mean_rating"),
        )
    )
    with_group_stats = tags.join(
        prepare_lookup(group_sizes.join(group_sentiment, "group_tag")), "group_tag"
    )
    return with_group_stats.select(
        "tag", "group_tag", "group_size", "group_posts", "group_mean_rating"
    )


def build_tag_links(
    tag_sets: DataFrame, tag_heavy_threshold: int = TAG_HEAVY_THRESHOLD
) -> DataFrame:
    """Build edges ``(a, b)`` from ``count_tag_sets`` output that give the same components as the full graph."""
    occurrences = tag_sets.selectExpr(
        "set_id",
        "n_posts",
        f"size(tags) > {tag_heavy_threshold} AS crowded",
        "explode(tags) AS tag",
    )
    tags, metrics = checkpoint_with_metrics(
        _find_linkable_tags(occurrences, tag_heavy_threshold),
        n_crowds=F.sum("a.n_crowds"),
    )
    linkable_occurrences = salted_join(occurrences, tags, "tag")
    blocks = _block_by_post(linkable_occurrences.filter("NOT crowded"))
    if not metrics["n_crowds"]:
        return _filter_linked_pairs(
            _compute_shortfalls(meetings(blocks.withColumn("chain", F.col("tag"))))
        )

    heavy_occurrences = checkpoint(linkable_occurrences.filter("crowded"))
    heavy_blocks = _block_by_post(
        heavy_occurrences.filter("a.role <> 'incidental'")
    ).union(_block_by_post_pair(heavy_occurrences))
    seed_components = connected_components(
        _verify_with_tag_heavy_posts(
            _find_likely_pairs(heavy_blocks), heavy_occurrences
        )
    ).toDF("tag", "chain")
    with_components = salted_join(
        blocks.union(heavy_blocks), seed_components, "tag", "left"
    )
    pairs = _compute_shortfalls(
        meetings(with_components.withColumn("chain", F.coalesce("chain", "tag")))
    )
    heavy_posts_counted = (
        "'common' IN (a.role, b.role) AND 'incidental' NOT IN (a.role, b.role)"
    )
    candidates = checkpoint(
        pairs.filter(
            f"shortfall <= IF({heavy_posts_counted}, 0, least(a.in_crowds, b.in_crowds))"
        )
    )
    verified_links = _verify_with_tag_heavy_posts(
        candidates.filter("shortfall > 0"), heavy_occurrences
    )
    return union_all(
        [
            seed_components.toDF("a", "b"),
            _filter_linked_pairs(candidates),
            verified_links,
        ]
    )


def meetings(places: DataFrame) -> DataFrame:
    """Generate candidate hashtag pairs ``(a, b, n_posts)``, using ``place`` as the blocking key.

    A pair is skipped if both hashtags are in the same component (``chain``) or both are ``passive``. It is also
    skipped if their post counts differ by more than a factor of ``LINK_RATIO_DENOMINATOR``, which rules out a link.
    """
    # Set the partition count explicitly so AQE doesn't coalesce partitions that are small until pairs are exploded.
    n_partitions = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        places.repartition(n_partitions, "place")
        .groupBy("place", "n_posts", "passive", "chain")
        .agg(F.collect_list("a").alias("tags"))
        .groupBy("place", "n_posts")
        .agg(
            F.expr("sort_array(collect_list(struct(passive, chain, tags))) AS parties")
        )
        .selectExpr("n_posts", "parties", "posexplode(parties) AS (nth, ours)")
        .filter("NOT ours.passive")
        .selectExpr(
            "n_posts",
            "ours",
            "explode(slice(parties, nth + 2, size(parties))) AS theirs",
        )
        .filter("ours.chain <> theirs.chain")
        .selectExpr("n_posts", "theirs", "explode(ours.tags) AS a")
        .selectExpr("n_posts", "a", "explode(theirs.tags) AS b")
        .filter(
            f"greatest(a.size, b.size) <= {LINK_RATIO_DENOMINATOR} * least(a.size, b.size)"
        )
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "n_posts")
    )


def _find_linkable_tags(occurrences: DataFrame, tag_heavy_threshold: int) -> DataFrame:
    """Return ``(tag, a)`` for hashtags in multiple posts. ``a`` holds their counts and ``role`` in tag-heavy posts.

    Hashtags with the same posts have the same ``fingerprint``. A hashtag is ``rare`` if pairing its tag-heavy
    posts produces fewer rows than pairing it with the other hashtags in them.
    """
    role_sql = f"""CASE WHEN in_crowds < 2 OR in_crowds * {LINK_RATIO_DENOMINATOR} < size THEN 'incidental'
                    WHEN n_crowds <= {2 * tag_heavy_threshold} THEN 'rare' ELSE 'common' END"""
    return (
        occurrences.groupBy("tag")
        .agg(
            F.sum("n_posts").alias("size"),
            F.expr("sum(IF(crowded, n_posts, 0)) AS in_crowds"),
            F.count_if("crowded").alias("n_crowds"),
            F.expr("bit_xor(xxhash64(set_id)) AS fingerprint"),
        )
        .filter("size >= 2")
        .selectExpr(
            "tag",
            f"struct(n_crowds, size, fingerprint, tag, in_crowds, {role_sql} AS role) AS a",
        )
    )


def _block_by_post(occurrences: DataFrame) -> DataFrame:
    return occurrences.selectExpr(
        "array(set_id) AS place",
        "n_posts",
        "crowded AND a.role = 'rare' AS passive",
        "tag",
        "a",
    )


def _block_by_post_pair(heavy_occurrences: DataFrame) -> DataFrame:
    """Block rare hashtags by each pair of their tag-heavy posts, yielding candidates without adding to post counts."""
    return (
        heavy_occurrences.filter("a.role = 'rare'")
        .groupBy("tag", "a")
        .agg(F.expr("collect_list(struct(set_id, n_posts)) AS sets"))
        .withColumn("one", F.explode("sets"))
        .withColumn("other", F.explode("sets.set_id"))
        .filter("one.set_id < other OR (one.set_id = other AND one.n_posts >= 2)")
        .selectExpr(
            "array(one.set_id, other) AS place",
            "0L AS n_posts",
            "false AS passive",
            "tag",
            "a",
        )
    )


def _find_likely_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each hashtag with its most frequent successors in sorted blocks. ``shortfall`` is the full required overlap."""
    next_tag = F.lead("a").over(Window.partitionBy("place").orderBy("a"))
    pair_counts = (
        blocks.filter("NOT passive")
        .withColumn("b", next_tag)
        .filter("b IS NOT NULL")
        .groupBy("a", "b")
        .count()
    )
    top_pairs = top_k_per_group(
        pair_counts, ["a"], [F.desc("count"), "b"], _MAX_CANDIDATES_PER_TAG
    )
    return top_pairs.selectExpr("a", "b", f"{_MIN_OVERLAP_SQL} AS shortfall")


def _compute_shortfalls(cooccurrences: DataFrame) -> DataFrame:
    """Compute each pair's ``shortfall``, the number of additional shared posts it needs to be linked."""
    return cooccurrences.groupBy("a", "b").agg(
        F.expr(f"{_MIN_OVERLAP_SQL} - sum(n_posts) AS shortfall")
    )


def _filter_linked_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("shortfall <= 0").selectExpr("a.tag AS a", "b.tag AS b")


def _verify_with_tag_heavy_posts(
    pairs: DataFrame, heavy_occurrences: DataFrame
) -> DataFrame:
    """Return ``pairs`` whose shared tag-heavy posts cover the shortfall. Joins on ``a`` first, as it has fewer of them."""
    candidates = pairs.selectExpr("a.tag AS a", "b.tag AS b", "shortfall")
    return (
        salted_join(
            heavy_occurrences.selectExpr("tag AS a", "set_id", "n_posts"),
            candidates,
            "a",
        )
        .join(
            heavy_occurrences.selectExpr("tag AS b", "set_id"),
            ["b", "set_id"],
            "left_semi",
        )
        .groupBy("a", "b", "shortfall")
        .agg(F.sum("n_posts").alias("together"))
        .filter("together >= shortfall")
        .select("a", "b")
    )
