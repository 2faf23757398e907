"""Find posts with identical text and suppress repeats within a time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtone.functions.clock import HOUR, arrival_batch_id, floor_div
from crowdtone.functions.text import text_digest
from crowdtone.operators.scoring import Vocabulary, rate_posts
from crowdtone.operators.skew import with_range_slices
from crowdtone.operators.staging import (
    checkpoint,
    prepare_lookup,
    prepare_lookup_with_metrics,
    stage_to_parquet,
)

SUPPRESSION_WINDOW = HOUR

# Maximum copies of one text to collect and scan in a single row. Texts above this limit use the
# slower, fully distributed algorithm, which gives the same result.
MAX_COPIES_PER_ROW = 100_000


def find_repeated_texts(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return texts that arrived in two or more batches, with post, author and batch counts, time span and rating.

    Most texts occur once. A first pass over hashes filters those out, so only the remaining posts are
    shuffled with their text, and each repeated text is rated once.
    """
    hashed = posts.withColumns(
        {"text_hash": F.xxhash64("text"), "batch_id": arrival_batch_id()}
    )
    recurrence_flags = hashed.groupBy("text_hash").agg(
        F.expr("min(batch_id) < max(batch_id) AS recurs")
    )
    summaries = (
        hashed.join(
            prepare_lookup(recurrence_flags.filter("recurs").select("text_hash")),
            "text_hash",
            "left_semi",
        )
        .groupBy("text")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_authors"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter("n_batches > 1")
    )
    rated = rate_posts(
        summaries.withColumn("digest", text_digest("text")), vocabulary, key=["digest"]
    )
    return rated.select(*summaries.columns, "ratings")


def suppress_repeats(
    posts: DataFrame,
    window_micros: int = SUPPRESSION_WINDOW,
    most_copies_per_row: int = MAX_COPIES_PER_ROW,
) -> DataFrame:
    """Keep each text's first post, then each post that arrives at least ``window_micros`` after the last one kept.

    ``posts`` has columns ``(digest, received_at, post_id, ratings)``. Adds ``n_suppressed``,
    the number of posts dropped between each retained post and the next.
    """
    # A short hash is enough to choose the algorithm: both give the same result, so collisions are harmless.
    hashed = posts.withColumn("text_hash", F.xxhash64("digest"))
    copy_counts = hashed.groupBy("text_hash").agg(F.count("digest").alias("n"))
    hot_keys, metrics = prepare_lookup_with_metrics(
        copy_counts.filter(F.col("n") > most_copies_per_row).drop("n"),
        n_texts=F.count("*"),
    )
    if not metrics["n_texts"]:
        return _suppress_with_array_scan(posts, window_micros)
    array_scan_result = _suppress_with_array_scan(
        hashed.join(hot_keys, "text_hash", "left_anti"), window_micros
    )
    return array_scan_result.unionByName(
        _suppress_with_pointer_jumping(
            hashed.join(hot_keys, "text_hash", "left_semi"), window_micros
        )
    )


def _suppress_with_array_scan(posts: DataFrame, window_micros: int) -> DataFrame:
    retained_copies_sql = f"""
        aggregate(
            sequence(0, size(copies) - 1),
            array(0),
            (kept, at) -> IF(
                unix_micros(copies[at].received_at) - unix_micros(copies[element_at(kept, -1)].received_at) >= {window_micros},
                array_append(kept, at),
                kept),
            kept -> transform(kept, (at, nth) -> struct(
                copies[at] AS copy, bigint(coalesce(get(kept, nth + 1), size(copies)) - at - 1) AS n_suppressed)))"""
    return (
        posts.groupBy("digest")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("received_at", "post_id", "ratings"))
            ).alias("copies")
        )
        .selectExpr("digest", f"inline({retained_copies_sql})")
        .select("digest", "copy.*", "n_suppressed")
    )


def _suppress_with_pointer_jumping(posts: DataFrame, window_micros: int) -> DataFrame:
    """Suppress repeats like ``_suppress_with_array_scan``, but for any number of copies per text.

    Each arrival time points to the next one that would be retained. Following these pointers from
    a text's first arrival, doubling the jump length on each iteration, reaches all retained arrivals
    in a logarithmic number of joins.
    """
    arrivals = checkpoint(
        posts.groupBy("digest", F.unix_micros("received_at").alias("at")).agg(
            F.min("post_id").alias("post_id"),
            F.min_by("ratings", "post_id").alias("ratings"),
            F.count("*").alias("n"),
        )
    )
    pointers = stage_to_parquet(_find_next_allowed_arrivals(arrivals, window_micros))
    retained, metrics = prepare_lookup_with_metrics(
        arrivals.groupBy("digest").agg(F.min("at").alias("at")), n_kept=F.count("*")
    )
    while True:
        previous_count = metrics["n_kept"]
        successors = pointers.join(retained, ["digest", "at"]).selectExpr(
            "digest", "to AS at"
        )
        retained, metrics = prepare_lookup_with_metrics(
            retained.unionByName(successors), n_kept=F.count("*")
        )
        if metrics["n_kept"] == previous_count:
            break
        next_pointers = pointers.selectExpr("digest", "at AS via", "to")
        pointers = stage_to_parquet(
            pointers.withColumnRenamed("to", "via")
            .join(next_pointers, ["digest", "via"])
            .drop("via")
        )

    # Slots are one window wide, so the suppression window after a retained arrival overlaps at most two.
    slot = floor_div(F.col("at"), window_micros)
    window_slots = retained.select(
        "digest",
        F.col("at").alias("kept_at"),
        F.explode(F.array(slot, slot + 1)).alias("slot"),
    )
    return (
        arrivals.withColumn("slot", slot)
        .join(window_slots, ["digest", "slot"])
        .filter((F.col("at") - F.col("kept_at")).between(0, window_micros - 1))
        .groupBy("digest", F.timestamp_micros("kept_at").alias("received_at"))
        .agg(
            F.min_by("post_id", "at").alias("post_id"),
            F.min_by("ratings", "at").alias("ratings"),
            (F.sum("n") - 1).alias("n_suppressed"),
        )
    )


def _find_next_allowed_arrivals(arrivals: DataFrame, window_micros: int) -> DataFrame:
    """Return ``(digest, at, to)``, where ``to`` is the text's first arrival at least ``window_micros`` after ``at``.

    The search runs within each range slice of a text, and falls back to the first arrival in
    the next slice that has one.
    """
    stack_sql = f"stack(2, at, at, NULL, at + {window_micros}, NULL, at) AS (position, candidate, seeker)"
    timeline = checkpoint(
        with_range_slices(
            arrivals.selectExpr("digest", stack_sql), "digest", "position"
        )
    )
    later_slices_window = (
        Window.partitionBy("digest")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_slice_arrivals = prepare_lookup(
        timeline.groupBy("digest", "slice")
        .agg(F.min("candidate").alias("candidate"))
        .select(
            "digest",
            "slice",
            F.min("candidate").over(later_slices_window).alias("beyond"),
        )
    )
    within_slice_window = Window.partitionBy("digest", "slice").orderBy(
        F.desc("position")
    )
    return (
        timeline.withColumn("within", F.min("candidate").over(within_slice_window))
        .join(next_slice_arrivals, ["digest", "slice"])
        .selectExpr("digest", "seeker AS at", "coalesce(within, beyond) AS to")
        .dropna()
    )
